"""Tests that output tables are independent of restarts, batch boundaries and arrival order."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import add_months
from heatboard.schemas import TABLE_SCHEMAS
from heatboard.sources.store import Table
from heatboard.sources.tables import read_table
from heatboard.streaming.records import LiveExport

# Maps each streaming job that accepts out-of-order rows to (input, last table written per batch).
ORDER_INDEPENDENT_JOBS = {
    "stream_export_records": ("daily_bars", "codes"),
    "stream_latest_quotes": ("daily_bars", "board"),
    "stream_intraday_candles": ("daily_bars", "figures"),
    "stream_feed_health": ("daily_bars", "figures"),
    "stream_record_files": ("record_files", "records"),
    "stream_status_panel": ("archived_records", "panel"),
    "stream_market_breadth": ("archived_records", "figures"),
}


@pytest.mark.parametrize("others_expire", [False, True])
def test_single_code_update_scans_small_fraction_of_files(
    spark, crowded_dir, tmp_path, monkeypatch, others_expire
):
    live = LiveExport(
        spark, str(tmp_path), read_table(spark, crowded_dir, "instruments")
    )
    bars_df = read_table(spark, crowded_dir, "daily_bars")
    live.apply(bars_df, "first")
    stored_files = {
        *live.bars.log.read().inputFiles(),
        *live.records.log.read().inputFiles(),
    }
    original_scan, scanned_files = Table._scan, set()

    def scan_spy(*args):
        df = original_scan(*args)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_scan", scan_spy)
    updates_df = bars_df.filter("code = '7'").withColumnRenamed("bar_id", "update_id")
    trade_date = add_months("trade_date", 36 if others_expire else 0)
    live.apply(updates_df.withColumn("trade_date", trade_date), "second")
    assert 0 < len(scanned_files & stored_files) <= len(stored_files) / 8
    assert live.read().filter("code != '7'").isEmpty() == others_expire
