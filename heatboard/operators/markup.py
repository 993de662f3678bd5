"""Filling text templates from columns."""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, col, concat, lit, transform

MISSING = "–"


def render_template(
    template: str, source: Column | None = None, **values: Column | int | str
) -> Column:
    """A template with each `{field}` from `values`, or else from the struct `source` or the row."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field:
            own = col(field) if source is None else source[field]
            parts.append(
                coalesce(lit(values.get(field, own)).cast("string"), lit(MISSING))
            )
    return concat(*parts)


def render_each(items: Column | str, render: Callable[..., Column]) -> Column:
    """The rendered items of an array, one after the other."""
    return array_join(transform(items, render), "")
