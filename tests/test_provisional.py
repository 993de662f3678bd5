"""Tests that provisional signals use one shuffle and handle edge cases. Prices are synthetic."""

import math
from datetime import date

import pytest

from heatboard.operators.skew import SKEW_THRESHOLD_SETTING, ROWS_PER_TASK_SETTING
from heatboard.plans.technical.jobs import provisional_signals
from heatboard.sources.tables import read_table
from tests.brute_force import check_job
from tests.compare import explain_plan, collect_rows
from tests.market import end_of_day_timestamp, weekdays, write_tables

DAYS = weekdays(date(2024, 1, 1), date(2024, 1, 30))


def test_plan_has_one_shuffle_and_no_joins(spark, crowded_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    plan = explain_plan(provisional_signals(spark, crowded_dir))
    assert plan.count("- Exchange") == 1 and "Join" not in plan


def test_partition_count_respects_rows_per_task(spark, crowded_dir, configure):
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 16
    n_rows = read_table(spark, crowded_dir, "daily_bars").count()
    configure(ROWS_PER_TASK_SETTING, str(n_rows // n_tasks))
    signals_df = provisional_signals(spark, crowded_dir)
    assert signals_df.rdd.getNumPartitions() >= n_tasks
    check_job("provisional_signals", collect_rows(signals_df), crowded_dir)


@pytest.mark.parametrize("min_heavy_rows", ["2", "50000"])
def test_handles_duplicates_nulls_and_missing_final_price(
    spark, tmp_path, configure, min_heavy_rows
):
    configure(SKEW_THRESHOLD_SETTING, min_heavy_rows)
    eod_bars = [
        (i, "1", day, 100.0 + i % 7, 5, end_of_day_timestamp(day))
        for i, day in enumerate(DAYS)
    ]
    other_versions = [
        (100, "1", DAYS[19], 120.0, None, end_of_day_timestamp(DAYS[19], -60)),
        (101, "1", DAYS[19], math.nan, 5, end_of_day_timestamp(DAYS[19], -30)),
        (102, "1", DAYS[20], None, 5, end_of_day_timestamp(DAYS[20], 60)),
    ]
    null_key_bars = [
        *((200 + bar_id, None, *rest) for bar_id, _, *rest in eod_bars),
        (300, "1", None, 100.0, 5, end_of_day_timestamp(DAYS[0])),
        (None, "1", DAYS[19], 100.0, 5, end_of_day_timestamp(DAYS[19], -10)),
    ]
    dirty_dir = write_tables(
        tmp_path / "odd",
        {"daily_bars": 2 * (eod_bars + other_versions + null_key_bars)},
    )
    rows = sorted(
        collect_rows(provisional_signals(spark, dirty_dir)),
        key=lambda row: row["bar_id"],
    )
    # The bar with a null date sorts first for its code, so the warm-up ends one day earlier.
    assert [row["bar_id"] for row in rows] == [18, 19, 20, 100]
    valid_keys_dir = write_tables(
        tmp_path / "keyed", {"daily_bars": eod_bars + other_versions}
    )
    check_job("provisional_signals", rows[1:], valid_keys_dir)


def test_empty_input_produces_no_signals(spark, empty_dir):
    assert provisional_signals(spark, empty_dir).isEmpty()
