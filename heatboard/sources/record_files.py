"""Parse and validate export files, accepting or rejecting each file as a whole."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from heatboard.functions import strict_json
from heatboard.functions.dates import parse_date, parse_stamp
from heatboard.functions.numeric import to_double
from heatboard.schemas import MEASURES, RECORD_FIELDS
from heatboard.sources.record_json import JSON_KEYS

DECIMAL_PATTERN = r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
JSON_WHITESPACE = " \t\r\n"


def parse_record_files(files: DataFrame) -> DataFrame:
    """Return one row per file with either a `problem` or its typed `records` in file order.

    The body must be a JSON array of objects or JSON Lines. `problem` is `missing` for a null body,
    `malformed` if it matches neither format, and `bad_value` if any field has the wrong type.
    """
    body, records = col("body"), col("records")
    rejection_reason = (
        when(body.isNull(), "missing")
        .when(records.isNull() | exists(records, isnull), "malformed")
        .when(array_contains(records["is_valid"], False), "bad_value")
    )
    # Parsing costs far more than shuffling the text, so repartition first for full parallelism.
    return (
        files.repartition("file_id")
        .withColumn("records", transform(_parse_json_objects(body), _cast_record))
        .select("file_id", "universe_id", "records", rejection_reason.alias("problem"))
        .withColumn("records", when(isnull("problem"), records))
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return accepted records with a non-null `trade_date`. `record_no` is 1-based per file."""
    # posexplode_outer stops Spark from inferring a filter that would parse every file twice.
    return (
        parsed.select(
            "file_id", "universe_id", posexplode_outer("records").alias("at", "record")
        )
        .select(
            "file_id",
            (col("at") + 1).alias("record_no"),
            "universe_id",
            *(f"record.{name}" for name in RECORD_FIELDS),
        )
        .filter(isnotnull("trade_date"))
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files to quarantine, with the rejection reason in `problem`."""
    return parsed.filter(isnotnull("problem")).select(
        "file_id", "universe_id", "problem"
    )


def _parse_json_objects(body: Column) -> Column:
    """Parse `body` into an array with nulls for invalid objects, or null if blank or malformed."""
    keys = JSON_KEYS.values()
    lines = F.filter(
        split(body, "\n"), lambda line: btrim(line, lit(JSON_WHITESPACE)) != ""
    )
    first_char = regexp_extract(body, f"[^{JSON_WHITESPACE}]", 0)
    return when(first_char == "[", strict_json.parse_array(body, keys)).when(
        first_char == "{",
        transform(lines, lambda line: strict_json.parse_object(line, keys)),
    )


def _cast_record(parsed: Column) -> Column:
    tokens = {
        column: strict_json.get_token(parsed, key) for column, key in JSON_KEYS.items()
    }
    string_values = {
        column: strict_json.string_value(token) for column, token in tokens.items()
    }
    values, checks = {}, []
    for column in ("code", "sector_name"):
        values[column] = string_values[column]
        checks.append(string_values[column].isNotNull())
    for column, parse in (("trade_date", parse_date), ("updated_at", parse_stamp)):
        values[column] = parse(string_values[column])
        checks.append(tokens[column].isNull() | values[column].isNotNull())
    for column in MEASURES:
        token, string_value = tokens[column], string_values[column]
        values[column] = to_double(coalesce(string_value, token))
        is_numeric = coalesce(
            string_value.rlike(DECIMAL_PATTERN), strict_json.is_number(token)
        )
        checks.append(token.isNull() | is_numeric)
    fields = [values[column].alias(column) for column in RECORD_FIELDS]
    is_valid = reduce(operator.and_, checks)
    return when(parsed.isNotNull(), struct(*fields, is_valid.alias("is_valid")))
