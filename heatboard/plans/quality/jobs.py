"""Detect missing, stale, duplicate or implausible data before it reaches a report."""

from pyspark.sql import DataFrame, SparkSession

from heatboard.operators import export, quality, splits
from heatboard.operators.revisions import build_revision_history
from heatboard.operators.versions import union_records
from heatboard.sources import bar_lines, quotes
from heatboard.sources.store import publish
from heatboard.sources.tables import (
    read_current_bars,
    read_current_records,
    read_priced_bars,
    read_table,
)
from heatboard.workspace import resolve_output_dir


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instruments that the export would skip silently because they have no bars."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    instruments = read_table(spark, data_dir, "instruments")
    return export.find_missing_series(
        instruments, deliveries, export.as_of_date(deliveries)
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instrument's final fetch outcome and attempt count."""
    responses = read_table(spark, data_dir, "quote_responses")
    return quotes.summarise_attempts(
        responses, read_table(spark, data_dir, "instruments")
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that differ between the primary and backup feeds."""
    lines = read_table(spark, data_dir, "bar_lines")
    parsed = union_records(
        bar_lines.parse_csv_lines(lines), bar_lines.parse_json_lines(lines)
    )
    valid_bars = parsed.filter("problem IS NULL").drop(
        "problem", "file_name", "raw_line"
    )
    return quality.reconcile_feeds(
        read_table(spark, data_dir, "daily_bars"), valid_bars
    )


def bar_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each code's feed: duplicates, revisions, late bars and missing or invalid values."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    return quality.profile_feed(deliveries, read_table(spark, data_dir, "instruments"))


def bar_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each bar's revision history with validity intervals (SCD Type 2)."""
    history = build_revision_history(read_table(spark, data_dir, "daily_bars"))
    return publish(history, f"{resolve_output_dir(spark, out_dir)}/history")


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days that are missing for an instrument but present in its universe."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    return quality.find_calendar_gaps(
        deliveries, read_table(spark, data_dir, "instruments")
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that stay unchanged long enough to make the RSI null and drop export records."""
    return quality.find_stale_prices(read_current_bars(spark, data_dir))


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price jumps, distinguishing one-day bad prints from level shifts such as splits."""
    return quality.find_price_jumps(read_priced_bars(spark, data_dir))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each code's history for splits that its feed left unadjusted."""
    notices = read_table(spark, data_dir, "corporate_actions")
    return splits.adjust_for_splits(read_priced_bars(spark, data_dir), notices)


def heavy_codes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: codes that make up 2% or more of a month's deliveries."""
    return quality.find_heavy_codes(read_table(spark, data_dir, "daily_bars"))


def name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple codes in a universe on the same day, which breaks its chart."""
    return quality.find_name_clashes(read_current_records(spark, data_dir))


def revision_status_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signals that were published and later changed by a revised record."""
    return quality.find_status_flips(read_table(spark, data_dir, "archived_records"))
