"""Tests for column expressions, using hand-picked and random inputs."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array

from heatboard.functions import dates, numeric, signals, text
from heatboard.schemas import TABLE_SCHEMAS
from heatboard.sources.bar_lines import parse_json_lines
from tests.brute_force import read_json_line
from tests.compare import assert_same_rows, collect_rows


def evaluate(spark, expression, schema: str, *values) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_round_scaled_matches_numpy(spark):
    values = np.arange(-20_000, 20_001) / 1000
    rounded = np.array(
        evaluate(spark, numeric.round_scaled("x", 2), "x double", *values.tolist())
    )
    assert np.array_equal(rounded, values.round(2))
    assert np.array_equal(np.signbit(rounded), np.signbit(values.round(2)))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_handles_zero_and_null_divisors(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    results = array(numeric.ratio_or_zero("a", "b"), numeric.pct_change("a", "b"))
    cases = (3.0, 2.0), (3.0, 0.0), (3.0, None)
    assert evaluate(spark, results, "a double, b double", *cases) == [
        [1.5, 50.0],
        [0.0, None],
        [None, None],
    ]


def test_classify_status_at_threshold_boundaries(spark):
    cases = {
        (70.0, 0.5): "overheated",
        (69.9, 1.0): "normal",
        (None, 1.01): "overheated",
        (25.0, 1.2): "overheated",
        (30.0, None): "undervalued",
        (30.1, -0.0): "normal",
        (50.0, -0.01): "undervalued",
        (None, None): "normal",
    }
    schema = "rsi double, pct_b double"
    assert evaluate(spark, signals.classify_status(), schema, *cases) == list(
        cases.values()
    )
    lenient_status = signals.classify_status(signals.Thresholds(rsi_high=80))
    assert evaluate(spark, lenient_status, schema, (70.0, 0.5)) == ["normal"]


def test_signed_and_fixed_number_formatting(spark):
    cases = {
        1.5: "+1.5",
        0.0: "0.0",
        -0.001: "-0.0",
        -2.25: "-2.25",
        12345.0: "+12345.0",
        None: None,
    }
    assert evaluate(spark, text.format_signed("x"), "x double", *cases) == list(
        cases.values()
    )
    fixed_expr = text.format_fixed(numeric.finite_or_null("x"), 1)
    assert evaluate(spark, fixed_expr, "x double", 0.25, 0.75, math.nan) == [
        "0.2",
        "0.8",
        None,
    ]


def test_cycle_palette_wraps_around(spark):
    colors = evaluate(spark, text.cycle_palette("n"), "n int", 0, 19, 20)
    assert colors == ["#1f77b4", "#a55194", "#1f77b4"]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_strings = (
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        "2024-02-29 00:00",
        "0000-01-01",
    )
    parsed = evaluate(spark, dates.parse_date("t"), "t string", *date_strings)
    assert parsed == [date(2024, 2, 29), None, None, None, None, None]


def test_floor_to_minutes_ignores_daylight_saving(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 34, 59, 999_999)
    floored = evaluate(
        spark, dates.floor_to_minutes("t", 5), "t timestamp_ntz", dst_gap_timestamp
    )
    assert floored == [datetime(2024, 3, 10, 2, 30)]


def test_malformed_json_handling_matches_stdlib(spark):
    # Fuzz the parser with randomly corrupted synthetic lines.
    prefix = '{"code": "0\\"7", "x": [1, {"y": -0}], "date": "2024-02-28", "volume": 30, "close": '
    tokens = [*'{}[]",:\\ -+.0e\t', "null", "NaN", "true", '"end"', "\\u00", "-0", ""]
    rng, lines = random.Random(1), []
    for line_id in range(4000):
        corrupted = prefix + rng.choice(["-1.5e2}", '"1.5"}'])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:pos]
                + rng.choice(tokens)
                + corrupted[pos + rng.randint(0, 2) :]
            )
        lines.append((line_id, "feed.jsonl", corrupted))
    parsed_df = parse_json_lines(
        spark.createDataFrame(lines, TABLE_SCHEMAS["bar_lines"])
    )
    expected = [{"line_id": line_id} | read_json_line(raw) for line_id, _, raw in lines]
    assert len({row["problem"] for row in expected}) == 6
    assert_same_rows(collect_rows(parsed_df.drop("file_name", "raw_line")), expected)
