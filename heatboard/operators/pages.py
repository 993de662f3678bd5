"""Render report sheets as self-contained HTML pages using Spark string functions.

Each sheet holds a bounded subset of its universe, so rendering is a projection with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from heatboard.functions.text import escape_html, format_fixed
from heatboard.operators import figures
from heatboard.operators.markup import render_each, render_template
from heatboard.operators.report import SHEET_SIZE, Report

# Relative URL template for links between sheets of the same page.
SHEET_LINK = "?sheet={number}"

NOTICES = {
    "no_data": "このレポートに使える価格はまだ届いていません。",
    "name_clash": "同じ日に同じ名前の銘柄があるため、レポートを作成できません。",
    "calm": "過熱の基準を超えた銘柄は見つかりませんでした。",
}

STYLE = (
    "body{max-width:56rem;margin:auto;padding:1rem;font:15px/1.5 system-ui,sans-serif;"
    "color:#0b0b0b;background:#fcfcfb}nav{display:flex;gap:1rem}"
    ".grid{display:grid;grid-template-columns:repeat(auto-fill,minmax(13rem,1fr));gap:.75rem}"
    "article{padding:.75rem;border:1px solid #e1e0d9;border-radius:.5rem;overflow-wrap:anywhere}"
    "article h3,article p{margin:0}article b{font-size:1.4rem}article strong{float:right}"
    "small,.note{color:#52514e}"
)
PAGE = (
    '<!DOCTYPE html><html lang="ja"><head><meta charset="utf-8"/>'
    '<meta name="viewport" content="width=device-width"/><title>{title}</title>'
    "<style>{style}</style></head><body><h1>{title}</h1>{body}</body></html>"
)
BODY = (
    '<p class="note">データ更新日: {report_date}</p>{navigation}'
    '<h2>過熱・割安パネル</h2><div class="grid">{cards}</div><p class="note">{legend}</p>'
    "<h2>過熱ランキング</h2>{ranking}"
    '<h2>指数チャート</h2><p class="note">{first_date} の終値を 100（濃い横線）とした推移。</p>'
    "{figures}"
)
LEGEND = (
    "過熱: RSI が {0.rsi_high:g} 以上、または %B が {0.band_high:g} より上。"
    "割安: RSI が {0.rsi_low:g} 以下、または %B が {0.band_low:g} より下。"
)
CARD = (
    '<article style="background:{card_color}"><h3>{name} <small>{code}</small></h3>'
    '<p><b style="color:{change_color}">{change_text}%</b><strong>{status_label}</strong></p>'
    "<small>RSI {rsi_text} / %B {pct_b_text} / {trade_date}</small></article>"
)
CARD_FIELDS = (
    "code",
    "sector_name",
    "trade_date",
    "status_label",
    "card_color",
    "change_text",
    "change_color",
    "rsi_text",
    "pct_b_text",
)
RANKING_ITEM = (
    "<li><strong>{name}</strong> <small>指数 {index_text} / RSI {rsi_text}</small></li>"
)
NAVIGATION = "<nav>{previous}<b>{sheet_no} / {n_sheets}</b>{next}</nav>"
NOTICE = '<p class="note">{}</p>'


def render_pages(
    report: Report,
    universes: DataFrame,
    sheet_size: int = SHEET_SIZE,
    url_template: str = SHEET_LINK,
) -> DataFrame:
    """Return one row of `html` per universe and sheet. Universes without a report get a notice.

    Each of a universe's `n_sheets` sheets links to the previous and next sheet via `url_template`.
    """
    body = render_template(
        BODY,
        navigation=_render_navigation(url_template),
        cards=render_each("panel", _render_card),
        legend=LEGEND.format(report.limits),
        ranking=_render_ranking(),
        first_date=get("labels", 0),
        figures=figures.figures(col("series"), col("labels")),
    )
    content = (
        when(col("state") == "ok", body)
        .when(col("state") == "name_clash", _render_notice("name_clash"))
        .otherwise(_render_notice("no_data"))
    )
    title = escape_html(coalesce("title", col("universe_id").cast("string")))
    html = render_template(
        PAGE, title=title, style=STYLE + figures.STYLE, body=content
    ).alias("html")
    return (
        report.sheets(universes, sheet_size, CARD_FIELDS)
        .withColumns(figures.y_axis_bounds("series"))
        .select(
            "universe_id",
            "sheet_no",
            "n_sheets",
            "page_id",
            "state",
            "report_date",
            html,
        )
    )


def _render_card(card: Column) -> Column:
    return render_template(
        CARD,
        card,
        name=escape_html(card["sector_name"]),
        code=escape_html(card["code"]),
    )


def _render_ranking() -> Column:
    def render_item(entry: Column) -> Column:
        return render_template(
            RANKING_ITEM,
            name=escape_html(entry["sector_name"]),
            index_text=format_fixed(entry["index_value"], 1),
            rsi_text=format_fixed(entry["rsi"], 1),
        )

    ranking_html = render_template(
        "<ol>{items}</ol>", items=render_each("top", render_item)
    )
    return when(size("top") > 0, ranking_html).otherwise(_render_notice("calm"))


def _render_navigation(url_template: str) -> Column:
    def render_link(offset: int, text: str) -> Column:
        target_sheet_no = col("sheet_no") + offset
        href = escape_html(render_template(url_template, number=target_sheet_no))
        anchor = render_template(
            '<a href="{address}">{text}</a>', address=href, text=text
        )
        return when(target_sheet_no.between(1, col("n_sheets")), anchor).otherwise("")

    navigation_html = render_template(
        NAVIGATION, previous=render_link(-1, "前へ"), next=render_link(1, "次へ")
    )
    return when(col("n_sheets") > 1, navigation_html).otherwise("")


def _render_notice(kind: str) -> Column:
    return lit(NOTICE.format(NOTICES[kind]))
