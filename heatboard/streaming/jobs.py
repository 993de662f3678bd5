"""Jobs that consume an input table as a stream.

When rerun with the same `out_dir`, a job resumes from its checkpoint and processes only new
files. To use a different source, pass any streaming DataFrame to the live table's `writer`.
"""

from pyspark.sql import DataFrame, SparkSession

from heatboard.schemas import MEASURES, RECORD_KEY
from heatboard.sources.tables import read_table
from heatboard.streaming.arrivals import LiveAlerts, LiveIndicators
from heatboard.streaming.boards import LivePanel, LiveQuotes
from heatboard.streaming.feed import stream_new_files
from heatboard.streaming.records import LiveArchive, LiveExport
from heatboard.streaming.summaries import LiveBreadth, LiveCandles, LiveFeedHealth
from heatboard.workspace import resolve_output_dir


def stream_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit indicators as bars arrive, and flag late or redelivered bars."""
    return stream_new_files(
        LiveIndicators(spark, resolve_output_dir(spark, out_dir)),
        data_dir,
        "daily_bars",
    )


def stream_export_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the export records, recomputing earlier ones after late or corrected bars."""
    instruments = read_table(spark, data_dir, "instruments")
    sink = LiveExport(spark, resolve_output_dir(spark, out_dir), instruments)
    stream_new_files(sink, data_dir, "daily_bars")
    sink.follow_instruments()
    return sink.read()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each code's latest price and its change from the previous trading day."""
    return stream_new_files(
        LiveQuotes(spark, resolve_output_dir(spark, out_dir)), data_dir, "daily_bars"
    )


def stream_intraday_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build five-minute candles from the prices polled during the trading day."""
    return stream_new_files(
        LiveCandles(spark, resolve_output_dir(spark, out_dir)), data_dir, "daily_bars"
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track bar delivery counts, latency and completeness per universe and day."""
    instruments = read_table(spark, data_dir, "instruments")
    sink = LiveFeedHealth(spark, resolve_output_dir(spark, out_dir), instruments)
    return stream_new_files(sink, data_dir, "daily_bars")


def stream_record_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming export files into a table of current records; quarantine invalid files."""
    records_df = stream_new_files(
        LiveArchive(spark, resolve_output_dir(spark, out_dir)), data_dir, "record_files"
    )
    return records_df.select(
        *RECORD_KEY, "file_id", "sector_name", *MEASURES, "updated_at"
    )


def stream_status_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the status panel as records and their revisions arrive."""
    return stream_new_files(
        LivePanel(spark, resolve_output_dir(spark, out_dir)),
        data_dir,
        "archived_records",
    )


def stream_status_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a record for a new trading day changes an instrument's status."""
    return stream_new_files(
        LiveAlerts(spark, resolve_output_dir(spark, out_dir)),
        data_dir,
        "archived_records",
    )


def stream_market_breadth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each universe's daily status counts as records and their revisions arrive."""
    return stream_new_files(
        LiveBreadth(spark, resolve_output_dir(spark, out_dir)),
        data_dir,
        "archived_records",
    )
