"""Strict JSON parsing built on `from_json`.

`from_json` coerces the number 7 to the string "7" and ignores content after the first value. To
detect both cases, every string in the input is prefixed with a marker, and the input is parsed
with an unmarked end sentinel that it cannot forge. Fields are returned as tokens: a marked
string, the text representation of any other value, or null.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    from_json,
    get,
    left,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_MARKER = "~"
_END_SENTINEL = '{"end":true}'
_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}

# Possible first characters of a numeric token. Spark quotes NaN and infinite values.
_NUMBER_STARTS = '0123456789-"'

# Matches a string after its opening quote. The closing quote is optional; otherwise, a file
# truncated mid-string would be rescanned from each of its escaped quotes.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"?'

# Find unquoted tokens that Spark misparses: it reads the integer -0 as 0 and accepts +INF, -INF
# and +Infinity as numbers. Appending ".0" preserves the sign of -0 and invalidates the others.
_SAFE_TOKEN_PATTERN = rf'"{_STRING_REST}|[eE][-+]?|-(?!0[^.eE0-9]|INF)|[^-+"eE]++'
_NEXT_MISPARSED_TOKEN_PATTERN = rf"\G(?:{_SAFE_TOKEN_PATTERN})*+(?:-0|-INF|\+)"


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse exactly one JSON object into tokens for `keys`; return null for any other input."""
    return _parse(
        text, _object_type(keys), _END_SENTINEL, lambda sentinel: sentinel["end"]
    )


def parse_array(text: Column, keys: Iterable[str]) -> Column:
    """Parse exactly one JSON array of objects or nulls; return null for any other input."""
    array_type = ArrayType(_object_type(keys))
    return _parse(
        text, array_type, f"[{_END_SENTINEL}]", lambda items: get(items, 0)["end"]
    )


def get_token(parsed: Column, key: str) -> Column:
    """Return the token for `key` in a parsed object, or null if the field is missing or null."""
    return parsed[_MARKER + key]


def string_value(token: Column) -> Column:
    """Return the value of a JSON string token, or null for other types."""
    return when(token.startswith(_MARKER), substr(token, lit(len(_MARKER) + 1)))


def is_number(token: Column) -> Column:
    """Check whether a token is an unquoted number, NaN or Infinity."""
    return contains(lit(_NUMBER_STARTS), left(token, lit(1)))


def _object_type(keys: Iterable[str]) -> StructType:
    fields = [StructField(_MARKER + key, StringType()) for key in keys]
    return StructType([*fields, StructField("end", BooleanType())])


def _parse(
    text: Column,
    value_type: DataType,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    corrected = regexp_replace(text, _NEXT_MISPARSED_TOKEN_PATTERN, "$0.0")
    marked = regexp_replace(corrected, f'"({_STRING_REST})', f'"{_MARKER}$1')
    envelope = concat(lit('{"values":['), marked, lit(f",{sentinel}]}}"))
    schema = (
        StructType().add("values", ArrayType(value_type)).add("error", StringType())
    )

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["values"]
        return when(
            parsed["error"].isNull() & is_sentinel(get(values, 1)), get(values, 0)
        )

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is used.
    return transform(
        array(from_json(envelope, schema, _OPTIONS)), extract_single_value
    )[0]
