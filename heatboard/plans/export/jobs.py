"""The daily export of indicator records, and its incremental refresh."""

from pyspark.sql import DataFrame, SparkSession

from heatboard.operators import export, refresh
from heatboard.operators.indicators import with_indicators
from heatboard.operators.versions import current_bars
from heatboard.schemas import BAR_KEY, MEASURES, RECORD_FIELDS, RECORD_KEY
from heatboard.sources.fetched_export import export_responses
from heatboard.sources.files import fingerprint
from heatboard.sources.record_json import read_universe_exports, write_records
from heatboard.sources.store import VersionedOutput, publish
from heatboard.sources.tables import (
    read_current_bars,
    read_current_records,
    read_table,
    read_update_batches,
    table_path,
)
from heatboard.streaming.records import LiveExport
from heatboard.workspace import materialize, resolve_output_dir


def export_indicator_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each instrument's latest 250 records from two years of bars and write them as JSON."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    instruments = read_table(spark, data_dir, "instruments")
    records = materialize(export.build_daily_export(deliveries, instruments))
    write_records(
        records, VersionedOutput(spark, f"{resolve_output_dir(spark, out_dir)}/export")
    )
    return records


def export_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the export directly from quote service responses and list the failed codes."""
    out_dir = resolve_output_dir(spark, out_dir)
    responses = read_table(spark, data_dir, "quote_responses")
    instruments = read_table(spark, data_dir, "instruments")
    records = export_responses(responses, instruments, out_dir)
    return records.select("code", "bar_no", *RECORD_FIELDS[1:])


def refresh_indicator_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each day's new and corrected bars to the stored records, matching a full recompute."""
    instruments = read_table(spark, data_dir, "instruments")
    live_export = LiveExport(spark, resolve_output_dir(spark, out_dir), instruments)
    initial_batch_id = fingerprint(spark, table_path(data_dir, "daily_bars"))
    live_export.apply(read_table(spark, data_dir, "daily_bars"), initial_batch_id)
    live_export.apply_backlog(read_update_batches(spark, data_dir))
    live_export.follow_instruments()
    return live_export.read()


def refresh_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the record inserts, updates and deletes caused by the pending bar updates."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    instruments = read_table(spark, data_dir, "instruments")
    updates = read_table(spark, data_dir, "bar_updates")
    change_feed = refresh.compute_pending_changes(deliveries, updates, instruments)
    return publish(change_feed, f"{resolve_output_dir(spark, out_dir)}/changes")


def indicator_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all averages, bands and indicators, unrounded, over each code's full history."""
    return with_indicators(read_current_bars(spark, data_dir)).select(
        *BAR_KEY,
        "close_price",
        "volume",
        "ma_5",
        "ma_25",
        "ma_75",
        "dev_5",
        "dev_25",
        "dev_75",
        "price_delta",
        "change_pct",
        "avg_gain",
        "avg_loss",
        "rsi",
        "bb_mid",
        "bb_std",
        "bb_upper",
        "bb_lower",
        "pct_b",
        "volume_ma_5",
        "volume_ratio",
    )


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per instrument why the export has fewer than 250 records or ends early."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    instruments = read_table(spark, data_dir, "instruments")
    as_of = export.as_of_date(deliveries)
    return export.explain_coverage(current_bars(deliveries), instruments, as_of)


def records_json_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each universe's current records as JSON in export order, and read them back."""
    output = VersionedOutput(
        spark, f"{resolve_output_dir(spark, out_dir)}/universe_exports"
    )
    sort_order = ["universe_id", *export.export_order()]
    records = read_current_records(spark, data_dir, sort_order).select(
        "universe_id", *RECORD_FIELDS
    )
    write_records(records, output, by=["universe_id"])
    return read_universe_exports(spark, output.current_path()).select(
        *RECORD_KEY, "line_no", "sector_name", *MEASURES, "updated_at"
    )


def newest_first_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each instrument's latest 250 complete records into one row, newest first."""
    return export.collect_latest_records(read_current_records(spark, data_dir))
