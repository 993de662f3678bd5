"""Tests that incremental refresh uses few bars yet matches a full export. Prices are synthetic."""

import math
from datetime import date

import pytest

from heatboard.catalog import JOBS
from heatboard.operators import refresh
from heatboard.operators.indicators import DEFAULT_PERIODS, with_indicators
from heatboard.sources.tables import read_table, read_update_batches
from heatboard.streaming.records import LiveExport
from tests.brute_force import check_job
from tests.compare import assert_same_rows, collect_rows
from tests.market import end_of_day_timestamp, weekdays, write_tables

DAYS = weekdays(date(2023, 1, 2), date(2024, 6, 28))
NEXT_DAYS = weekdays(date(2024, 7, 1), date(2024, 7, 3))


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write one code's bars, plus a single-bar update that makes its last 20 closes constant."""
    closes = [100.0 + i % 7 for i in range(len(DAYS) - 20)] + [90.0] * 20
    closes[-10] = 91.0
    tables = {
        "instruments": [("1", "one", 1)],
        "daily_bars": [
            (i, "1", day, closes[i], 5, end_of_day_timestamp(day))
            for i, day in enumerate(DAYS)
        ],
        "bar_updates": [
            (1, "1", DAYS[-10], 90.0, 5, end_of_day_timestamp(DAYS[-1], 60))
        ],
    }
    return write_tables(tmp_path / "data", tables)


@pytest.fixture
def live(spark, data_dir, tmp_path) -> LiveExport:
    export = LiveExport(
        spark, f"{tmp_path}/out", read_table(spark, data_dir, "instruments")
    )
    export.apply(read_table(spark, data_dir, "daily_bars"), "first")
    return export


def test_correction_recomputes_only_affected_window(spark, data_dir, live, monkeypatch):
    row_counts = []

    def with_indicators_spy(bars_df):
        row_counts.append(bars_df.count())
        return with_indicators(bars_df)

    monkeypatch.setattr(refresh, "with_indicators", with_indicators_spy)
    live.apply(read_table(spark, data_dir, "bar_updates").replace(90.0, 92.0), "second")
    assert row_counts == [DEFAULT_PERIODS.warmup + 11]
    assert live.read().filter(f"trade_date = '{DAYS[-10]}'").first().close_price == 92.0


def test_trimmed_records_backfill_deletions_after_restart(
    spark, data_dir, live, stop_before
):
    updates_df = read_table(spark, data_dir, "bar_updates")
    with stop_before("journal", write_no=2):
        live.apply(updates_df, "second")
    resumed = LiveExport(spark, live.folder, live.instruments)
    resumed.apply(updates_df, "second")
    records = collect_rows(resumed.read())
    assert (
        len(records) == 250
        and max(record["trade_date"] for record in records) == DAYS[-7]
    )
    check_job("refresh_indicator_records", records, data_dir)


def test_plan_and_journal_metrics_are_collected_during_write(
    spark, data_dir, live, monkeypatch
):
    updates_df = read_table(spark, data_dir, "bar_updates")
    for action in ("count", "first"):
        monkeypatch.setattr(
            type(updates_df), action, lambda _: pytest.fail("a table was read back")
        )
    live.apply(updates_df, "second")
    live.apply(updates_df.limit(0), "empty")
    check_job("refresh_indicator_records", collect_rows(live.read()), data_dir)


@pytest.fixture
def backlog_dir(tmp_path) -> str:
    """Write three days of updates, where the last day needs a longer lookback for some codes."""
    codes = ["plain", "blanked", "trimmed", "levelled", "unlisted", None]
    bars = [
        (code, day, 100.0 + i % 7, 5, end_of_day_timestamp(day))
        for code in codes
        for i, day in enumerate(DAYS + NEXT_DAYS)
    ]
    corrected_at = end_of_day_timestamp(NEXT_DAYS[-1], 60)
    corrections = [
        ("blanked", NEXT_DAYS[0], math.nan, 5, corrected_at),
        ("trimmed", DAYS[-249], 99.0, 5, corrected_at),
        ("new", NEXT_DAYS[-1], None, None, corrected_at),
        *(
            (code, day, 90.0, 5, corrected_at)
            for code in ("trimmed", "levelled")
            for day in DAYS[-30:]
        ),
    ]
    bars_with_ids = [(i, *bar) for i, bar in enumerate(bars + corrections)]
    tables = {
        "instruments": [(code, code, 1) for code in [*codes[:4], "new"]],
        "daily_bars": [bar for bar in bars_with_ids if bar[-1].date() not in NEXT_DAYS],
        "bar_updates": 2
        * [bar for bar in bars_with_ids if bar[-1].date() in NEXT_DAYS],
    }
    return write_tables(tmp_path / "backlog", tables)


def test_backlog_batches_do_not_scan_initial_load(spark, backlog_dir, monkeypatch):
    original_refresh = refresh.refresh_records
    scans_initial_load = []
    plain_bar_counts = []

    def refresh_spy(summaries, bars_df, *args):
        scans_initial_load.append(
            any("/bars/00000001-" in file for file in bars_df.inputFiles())
        )
        plain_bar_counts.append(bars_df.filter("code = 'plain'").count())
        return original_refresh(summaries, bars_df, *args)

    monkeypatch.setattr(refresh, "refresh_records", refresh_spy)
    name = "refresh_indicator_records"
    check_job(name, collect_rows(JOBS[name](spark, backlog_dir)), backlog_dir)
    assert scans_initial_load[:4] == [True, False, False, False]
    assert plain_bar_counts[1:4] == [
        DEFAULT_PERIODS.warmup + 1 + n_new for n_new in (1, 2, 3)
    ]


def test_apply_backlog_matches_applying_batches_sequentially(
    spark, backlog_dir, tmp_path
):
    instruments_df = read_table(spark, backlog_dir, "instruments")
    batches = list(read_update_batches(spark, backlog_dir))
    bulk, sequential = (
        LiveExport(spark, f"{tmp_path}/{name}", instruments_df) for name in "ab"
    )
    for export in (bulk, sequential):
        export.apply(read_table(spark, backlog_dir, "daily_bars"), "first")
    bulk.apply_backlog(batches)
    for label, batch_df in batches:
        sequential.apply(batch_df, label)
        for tables in (
            (bulk.bars, sequential.bars),
            (bulk.records, sequential.records),
        ):
            assert_same_rows(
                *(collect_rows(table.log.read_commit(label)) for table in tables)
            )
    bulk.apply_backlog(batches)
    assert len(bulk.journal.commits()) == len(sequential.journal.commits())


def test_backlog_after_empty_initial_load(spark, tmp_path):
    updates = [
        (i, "1", day, 100.0 + i % 7, 5, end_of_day_timestamp(NEXT_DAYS[i % 3]))
        for i, day in enumerate(DAYS)
    ]
    data_dir = write_tables(
        tmp_path, {"instruments": [("1", "one", 1)], "bar_updates": updates}
    )
    records = collect_rows(JOBS["refresh_indicator_records"](spark, data_dir))
    assert len(records) == 250
    check_job("refresh_indicator_records", records, data_dir)
