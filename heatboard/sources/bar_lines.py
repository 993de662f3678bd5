"""Parse backup feed lines into typed bars, tagging invalid lines with their first failed check."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from heatboard import schemas
from heatboard.functions import strict_json
from heatboard.functions.dates import parse_date
from heatboard.operators.versions import clean_bars

# Used as both the CSV header and the JSON Lines keys.
FIELDS = ("code", "date", "close", "volume")
WHITESPACE = " \t\r"
CLOSE_PATTERN = r"\A(NaN|-?[0-9]+(\.[0-9]+)?)\z"
VOLUME_PATTERN = r"\A[0-9]{1,18}\z"


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line of the `.csv` files into a row, skipping blank lines and headers.

    The feed never quotes fields, so every comma is a delimiter.
    """
    fields = transform(
        split("raw_line", ","), lambda field: btrim(field, lit(WHITESPACE))
    )
    parsed_df = _with_parsed(_filter_non_blank_lines(lines, ".csv"), fields)
    code, trade_date, close, volume = (
        nullif(get("parsed", i), lit("")) for i in range(4)
    )
    checks = {
        "field_count": size("parsed") == len(FIELDS),
        "code": code.isNotNull(),
        "date": parse_date(trade_date).isNotNull(),
        "close": close.isNull() | close.rlike(CLOSE_PATTERN),
        "volume": volume.isNull() | volume.rlike(VOLUME_PATTERN),
    }
    data_rows = parsed_df.filter(col("parsed") != lit(list(FIELDS)))
    return _validate_and_cast_bars(data_rows, checks, code, trade_date, close, volume)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each line of the `.jsonl` files into a row, skipping blank lines."""
    parsed = strict_json.parse_object(col("raw_line"), FIELDS)
    parsed_df = _with_parsed(_filter_non_blank_lines(lines, ".jsonl"), parsed)
    code, trade_date, close, volume = (
        strict_json.get_token(col("parsed"), key) for key in FIELDS
    )
    code = strict_json.string_value(code)
    trade_date = strict_json.string_value(trade_date)
    checks = {
        "malformed": isnotnull("parsed"),
        "code": code.isNotNull() & (code != ""),
        "date": parse_date(trade_date).isNotNull(),
        "close": close.isNull() | strict_json.is_number(close),
        "volume": volume.isNull() | volume.rlike(VOLUME_PATTERN),
    }
    return _validate_and_cast_bars(parsed_df, checks, code, trade_date, close, volume)


def _filter_non_blank_lines(lines: DataFrame, extension: str) -> DataFrame:
    is_non_blank = btrim("raw_line", lit(WHITESPACE)) != ""
    return lines.filter(col("file_name").endswith(extension) & is_non_blank)


def _with_parsed(lines: DataFrame, parsed: Column) -> DataFrame:
    """Add `parsed` via a generator, which blocks predicate pushdown and avoids reparsing lines."""
    return lines.withColumn("parsed", explode(array(parsed)))


def _validate_and_cast_bars(
    lines: DataFrame, checks: Mapping[str, Column], *raw_cols: Column
) -> DataFrame:
    """Set `problem` to each line's first failed check and cast valid lines to the bar schema."""
    first_failure = coalesce(*(when(~passed, name) for name, passed in checks.items()))
    typed_cols = [
        when(isnull("problem"), raw_col.try_cast(field.dataType)).alias(field.name)
        for raw_col, field in zip(
            raw_cols, StructType.fromDDL(schemas.BAR_SCHEMA), strict=True
        )
    ]
    validated_df = lines.withColumn("problem", first_failure)
    return clean_bars(
        validated_df.select("line_id", *typed_cols, "problem", "file_name", "raw_line")
    )
