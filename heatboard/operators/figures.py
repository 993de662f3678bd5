"""Render rebased series as inline SVG charts with a shared y-axis, date labels and a legend."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    size,
    transform,
    when,
)

from heatboard.functions.text import escape_html, format_fixed
from heatboard.operators.markup import render_each, render_template

# Colourblind-safe Okabe-Ito palette, combined with three dash patterns.
COLORS = ("#0072b2", "#e69f00", "#009e73", "#d55e00", "#56b4e9", "#cc79a7")
DASHES = ("none", "8 4", "2 3")
STROKES = [
    f'stroke="{color}" stroke-dasharray="{dash}"' for dash in DASHES for color in COLORS
]

PLOT_WIDTH = 760
PLOT_HEIGHT = 340
TICKS = 5

STYLE = (
    "figure{margin:0 0 2rem}text{fill:#52514e;font-size:12px}line{stroke:#e1e0d9}"
    "line.base{stroke:#898781}polyline,path{fill:none;stroke-width:2;stroke-linejoin:round}"
    "polyline:hover{stroke-width:4}svg:has(polyline:hover) polyline:not(:hover){opacity:.25}"
    "table{width:100%;font-variant-numeric:tabular-nums}td,th{text-align:right}"
    "tr>:first-child{text-align:left;overflow-wrap:anywhere}td svg{margin-right:.5rem}"
)
FIGURE_TEMPLATE = (
    '<figure><svg role="img" aria-label="指数チャート" viewBox="-64 -12 872 384">{levels}'
    '<line class="base" x2="{width}" y1="{base}" y2="{base}"/>{dates}{lines}</svg>'
    "<table><tr><th>業種</th><th>指数</th><th>高値</th><th>安値</th></tr>{legend}</table></figure>"
)
GRIDLINE_TEMPLATE = '<line x2="{x}" y1="{y}" y2="{y}"/><text x="-8" y="{y}" text-anchor="end">{text}</text>'
DATE_LABEL_TEMPLATE = (
    '<text class="date" x="{x}" y="{y}" text-anchor="middle">{text}</text>'
)
LINE_TEMPLATE = (
    '<polyline {stroke} points="{points}"><title>{name}: {last}</title></polyline>'
)
LEGEND_ENTRY_TEMPLATE = (
    '<tr><td><svg width="28" height="8"><path {stroke} d="M0 4H28"/></svg><span>{name}</span></td>'
    "<td>{last}</td><td>{high}</td><td>{low}</td></tr>"
)


def y_axis_bounds(series: Column | str) -> dict[str, Column]:
    """Return the `low` and `high` columns required by `figures`, covering 100 and all values."""
    values = flatten(transform(series, lambda line: line["index_values"]))
    return {
        "low": least(array_min(values), lit(99.0)),
        "high": greatest(array_max(values), lit(101.0)),
    }


def figures(series: Column, labels: Column) -> Column:
    """Render `series` as charts on a shared scale, each with at most `len(STROKES)` lines."""
    chunk_starts = sequence(lit(1), greatest(size(series), lit(1)), lit(len(STROKES)))
    chunks = transform(chunk_starts, lambda start: F.slice(series, start, len(STROKES)))
    return render_each(
        chunks, lambda lines: when(size(lines) > 0, _render_figure(lines, labels))
    )


def _render_figure(lines: Column, labels: Column) -> Column:
    low = col("low")
    high = col("high")
    last_day_index = size(labels) - 1
    tick_fractions = lit([i / (TICKS - 1) for i in range(TICKS)])

    def scale_x(day_index: Column) -> Column:
        return rint(day_index * PLOT_WIDTH / greatest(last_day_index, lit(1))).cast(
            "int"
        )

    def scale_y(value: Column) -> Column:
        return rint((high - value) / (high - low) * PLOT_HEIGHT).try_cast("int")

    def render_gridline(fraction: Column) -> Column:
        value = low + fraction * (high - low)
        return render_template(
            GRIDLINE_TEMPLATE,
            x=PLOT_WIDTH,
            y=scale_y(value),
            text=format_fixed(value, 1),
        )

    def render_date_label(day_index: Column) -> Column:
        return render_template(
            DATE_LABEL_TEMPLATE,
            x=scale_x(day_index),
            y=PLOT_HEIGHT + 22,
            text=get(labels, day_index),
        )

    def format_point(value: Column, day_index: Column) -> Column:
        return when(
            value.isNotNull(), concat_ws(",", scale_x(day_index), scale_y(value))
        )

    def render_lines(template: str) -> Column:
        def render_line(line: Column, line_index: Column) -> Column:
            values = line["index_values"]
            return render_template(
                template,
                stroke=get(lit(STROKES), line_index),
                name=escape_html(line["sector_name"]),
                points=array_join(transform(values, format_point), " "),
                last=format_fixed(element_at(values, -1), 1),
                high=format_fixed(array_max(values), 1),
                low=format_fixed(array_min(values), 1),
            )

        return render_each(lines, render_line)

    tick_indices = array_distinct(
        transform(
            tick_fractions, lambda fraction: rint(fraction * last_day_index).cast("int")
        )
    )
    return render_template(
        FIGURE_TEMPLATE,
        width=PLOT_WIDTH,
        base=scale_y(lit(100.0)),
        levels=render_each(tick_fractions, render_gridline),
        dates=render_each(tick_indices, render_date_label),
        lines=render_lines(LINE_TEMPLATE),
        legend=render_lines(LEGEND_ENTRY_TEMPLATE),
    )
