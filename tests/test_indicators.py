"""Tests for indicators and export records, using series that can be verified by hand."""

import re
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, xxhash64

from heatboard import schemas
from heatboard.catalog import JOBS
from heatboard.operators.export import build_daily_export
from heatboard.operators.indicators import IndicatorPeriods, with_indicators
from heatboard.operators.refresh import compute_pending_changes
from heatboard.operators.technical import find_crosses
from heatboard.sources.tables import read_table
from tests.brute_force import group_rows
from tests.compare import explain_plan, collect_rows

START = date(2024, 1, 1)


def make_rising_closes(n: int = 80) -> list:
    return [100.0 + bar_no for bar_no in range(1, n + 1)]


CLOSES = {
    "rising": make_rising_closes(),
    "falling": [300 - close for close in make_rising_closes()],
    "zigzag": [100.0, 102.0] * 40,
    "flat": [100.1] * 80,
    "idle": make_rising_closes(),
    "hole": [*make_rising_closes(99), None, *make_rising_closes(200)[100:]],
    "zero": [*make_rising_closes(76), 0.0, *make_rising_closes()[77:]],
    **{f"length {n}": make_rising_closes(n) for n in (74, 75, 324, 325)},
}
VOLUMES = {"idle": [0] * 79 + [500]}


def make_bars_df(spark, closes: dict[str, list]):
    rows = [
        (
            code,
            START + timedelta(i),
            close,
            VOLUMES[code][i] if code in VOLUMES else 1000,
        )
        for code, series in closes.items()
        for i, close in enumerate(series)
    ]
    return spark.createDataFrame(rows, schemas.BAR_SCHEMA)


def collect_by_code(df) -> dict[str, list[dict]]:
    return {
        code: rows
        for (code,), rows in group_rows(
            collect_rows(df.sort("trade_date")), "code"
        ).items()
    }


@pytest.fixture(scope="module")
def frames(spark):
    return collect_by_code(with_indicators(make_bars_df(spark, CLOSES)))


@pytest.fixture(scope="module")
def records(spark):
    ingest_cols = {
        "bar_id": xxhash64("code", "trade_date"),
        "fetched_at": col("trade_date"),
    }
    instruments_df = spark.createDataFrame(
        [(code, code) for code in CLOSES], ["code", "sector_name"]
    )
    return collect_by_code(
        build_daily_export(
            make_bars_df(spark, CLOSES).withColumns(ingest_cols), instruments_df
        )
    )


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        ("rising", (175.0, 0.57, 1.16, 7.36, 26.81, 100.0, 0.9, 1.0)),
        ("falling", (125.0, -0.79, -1.57, -8.76, -22.84, 0.0, 0.1, 1.0)),
        ("zigzag", (100.0, -1.96, -0.79, -0.95, -0.98, 50.0, 0.26, 1.0)),
    ],
)
def test_export_starts_at_bar_75(records, code, expected):
    first = records[code][0]
    assert first["trade_date"] == date(2024, 3, 15)
    assert tuple(first[name] for name in schemas.MEASURES) == expected
    assert first["updated_at"] == datetime(2024, 11, 20, 15, 40)


def test_export_drops_incomplete_rows_before_keeping_latest_250(records):
    lengths = [len(records.get(f"length {n}", [])) for n in (74, 75, 324, 325)]
    assert lengths == [0, 1, 250, 250]
    bar_numbers = [
        (record["trade_date"] - START).days + 1 for record in records["hole"]
    ]
    assert bar_numbers == [*range(75, 100), *range(175, 201)]


def test_rsi_starts_at_bar_14_using_13_price_changes(frames):
    assert [row["rsi"] for row in frames["zigzag"][12:15]] == [
        None,
        pytest.approx(700 / 13),
        50.0,
    ]


def test_constant_closes_produce_exact_zeros_and_no_records(frames, records):
    last = frames["flat"][-1]
    assert (last["ma_75"], last["dev_75"], last["bb_std"], last["pct_b"]) == (
        100.1,
        0,
        0,
        0,
    )
    assert last["rsi"] is None and "flat" not in records


def test_constant_closes_produce_no_moving_average_crossovers(spark):
    flat_closes = {str(close): [close] * 120 for close in (0.1, 100.1, 1234.7, 3.3)}
    assert find_crosses(make_bars_df(spark, flat_closes)).isEmpty()


def test_volume_ratio_on_zero_volume_days(frames):
    assert [row["volume_ratio"] for row in frames["idle"]] == [None] * 4 + [
        0.0
    ] * 75 + [5.0]


def test_change_pct_is_null_after_zero_close(frames, records):
    assert [row["change_pct"] for row in frames["zero"][76:78]] == [-100.0, None]
    assert len(records["zero"]) == 5


@pytest.mark.parametrize(
    "periods", [IndicatorPeriods(), IndicatorPeriods((3, 30, 101), 9, 30, 1.5, 27)]
)
def test_indicators_match_pandas_on_random_prices(spark, periods):
    rng = np.random.default_rng(3)
    close = pd.Series(50_000 * np.exp(rng.normal(0, 0.01, 400).cumsum()))
    volume = pd.Series(rng.integers(1, 2**62, 400))
    days = [START + timedelta(i) for i in range(400)]
    bars_pdf = pd.DataFrame(
        {"code": "x", "trade_date": days, "close_price": close, "volume": volume}
    )
    bars_df = spark.createDataFrame(
        bars_pdf.sample(frac=1, random_state=0), schemas.BAR_SCHEMA
    )
    actual_pdf = with_indicators(bars_df, periods=periods).sort("trade_date").toPandas()

    deltas = close.diff().fillna(0)
    band_window = close.rolling(periods.band)
    gains = deltas.clip(lower=0).rolling(periods.rsi).sum()
    gain_ratio = gains / deltas.abs().rolling(periods.rsi).sum()
    expected = {
        **{
            f"dev_{n}": 100 * (close / close.rolling(n).mean() - 1)
            for n in periods.averages
        },
        "rsi": 100 * gain_ratio,
        "pct_b": 0.5
        + (close - band_window.mean()) / (2 * periods.band_reach * band_window.std()),
        "volume_ratio": volume / volume.rolling(periods.volume).mean(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual_pdf[name], values, rtol=1e-9, atol=1e-9, err_msg=name
        )


def export_of(spark, data_dir: str):
    return build_daily_export(
        *(read_table(spark, data_dir, name) for name in ("daily_bars", "instruments"))
    )


def test_export_shuffles_and_sorts_once_without_python_udfs(
    spark, configure, sample_dir
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = explain_plan(export_of(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count("- Sort ") == 1
    assert "GreaterThan(trade_date,2022-11-29)" in plan
    assert "Python" not in plan


def test_change_feed_pushes_down_date_filter_and_shuffles_once(
    spark, configure, sample_dir
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    names = ("daily_bars", "bar_updates", "instruments")
    plan = explain_plan(
        compute_pending_changes(
            *(read_table(spark, sample_dir, name) for name in names)
        )
    )
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("daily_bars.parquet") == 1
    )
    assert plan.count("GreaterThan(trade_date,2022-11-29)") == 2


@pytest.mark.parametrize(
    "build",
    [
        export_of,
        *map(JOBS.get, ["indicator_frame", "provisional_signals", "rsi_period_sweep"]),
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(
    spark, configure, sample_dir, build
):
    configure("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(build(spark, sample_dir), "codegen")
    )
    assert max(map(int, sizes)) <= 8000
