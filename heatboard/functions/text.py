"""String helpers for ticker symbols, display formatting and chart colours."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    format_string,
    get,
    lit,
    pmod,
    regexp_replace,
    replace,
    to_json,
    try_element_at,
    when,
)

from heatboard.functions.numeric import as_column, round_scaled

EXCHANGE_SUFFIX = ".T"

# Chart line colours, assigned to series in order.
PALETTE = (
    "#1f77b4",
    "#ff7f0e",
    "#2ca02c",
    "#d62728",
    "#9467bd",
    "#8c564b",
    "#e377c2",
    "#7f7f7f",
    "#bcbd22",
    "#17becf",
    "#393b79",
    "#637939",
    "#8c6d31",
    "#843c39",
    "#7b4173",
    "#5254a3",
    "#8ca252",
    "#bd9e39",
    "#ad494a",
    "#a55194",
)

# Characters to escape in HTML text and attributes. "&" must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def ticker(code: Column | str = "code", suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Append the exchange suffix to a code to build the quote service's ticker symbol."""
    return concat(code, lit(suffix))


def format_fixed(value: Column | str, decimals: int) -> Column:
    """Format a number to exactly `decimals` places without digit grouping. Null stays null."""
    rounded = round_scaled(value, decimals)
    return when(rounded.isNotNull(), format_string(f"%.{decimals}f", rounded))


def format_signed(change: Column | str) -> Column:
    """Format a change to 2 decimals, dropping one trailing zero and signing positives: `+1.5`."""
    sign = when(as_column(change) > 0, "+").otherwise("")
    return concat(sign, regexp_replace(format_fixed(change, 2), "0$", ""))


def look_up(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    map_col = create_map(*(lit(text) for entry in mapping.items() for text in entry))
    return try_element_at(map_col, as_column(key))


def cycle_palette(index: Column | str, palette: Sequence[str] = PALETTE) -> Column:
    """Return the colour for a zero-based series index, cycling through the palette."""
    return get(lit(list(palette)), pmod(index, len(palette)).cast("int"))


def payload_json(value: Column | str) -> Column:
    """Serialize to compact JSON, keeping null fields and leaving non-ASCII text unescaped."""
    return to_json(value, {"ignoreNullFields": "false"})


def escape_html(text: Column | str) -> Column:
    """Escape text for an HTML element or attribute, replacing control characters with spaces."""
    escaped = regexp_replace(text, r"\p{Cntrl}", " ")
    for character, entity in HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
