"""Ingest quotes, feed lines and export files, and deduplicate them to the latest versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from heatboard import schemas
from heatboard.operators import refresh, versions
from heatboard.schemas import BAR_KEY, BAR_VERSION, RECORD_KEY, RECORD_VERSION
from heatboard.sources import bar_lines, quotes
from heatboard.sources.files import fingerprint
from heatboard.sources.record_files import (
    get_accepted_records,
    parse_record_files,
    get_rejected_files,
)
from heatboard.sources.store import KeyedTable, Table, publish
from heatboard.sources.tables import read_table, read_update_batches, table_path
from heatboard.streaming.records import LiveArchive
from heatboard.workspace import materialize, resolve_output_dir


def fetch_universe_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each instrument's fetched bars and an error row for each failed fetch."""
    out_dir = resolve_output_dir(spark, out_dir)
    responses = read_table(spark, data_dir, "quote_responses")
    instruments = read_table(spark, data_dir, "instruments")
    latest_responses = materialize(quotes.get_latest_responses(responses, instruments))
    quote_rows = quotes.explode_responses(latest_responses).drop(
        "sector_name", "requested_at"
    )
    has_error = isnotnull("error_text")
    errors = quote_rows.filter(has_error).drop(*quotes.QUOTE_FIELDS)
    return versions.union_records(
        publish(quote_rows.filter(~has_error).drop("error_text"), f"{out_dir}/bars"),
        publish(errors, f"{out_dir}/errors"),
    )


def ingest_csv_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the backup feed's CSV lines into a typed bar table and quarantine invalid lines."""
    lines = bar_lines.parse_csv_lines(read_table(spark, data_dir, "bar_lines"))
    return _append_new_lines(lines, resolve_output_dir(spark, out_dir))


def ingest_json_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the backup feed's JSON lines into a typed bar table and quarantine invalid lines."""
    lines = bar_lines.parse_json_lines(read_table(spark, data_dir, "bar_lines"))
    return _append_new_lines(lines, resolve_output_dir(spark, out_dir))


def _append_new_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Append new lines to the bar and quarantine tables and return the union of both tables."""
    lines = materialize(lines)
    outputs = {
        "bars": lines.filter("problem IS NULL").drop(
            "problem", "file_name", "raw_line"
        ),
        "quarantine": lines.filter("problem IS NOT NULL").drop(
            *BAR_KEY, "close_price", "volume"
        ),
    }
    stored_dfs = []
    for name, df in outputs.items():
        table = Table(lines.sparkSession, f"{out_dir}/{name}", df.schema)
        table.append_new(df, ["line_id"])
        stored_dfs.append(table.read())
    return versions.union_records(*stored_dfs).drop("file_name", "raw_line")


def compact_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest bar per code and day, and check that the output keys are unique."""
    deliveries = versions.clean_bars(read_table(spark, data_dir, "daily_bars"))
    return publish(
        versions.dedup_with_version_count(deliveries, BAR_KEY, BAR_VERSION),
        f"{resolve_output_dir(spark, out_dir)}/bars",
        audit=lambda df: versions.require_unique(df, BAR_KEY),
    )


def upsert_bar_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each day's new and corrected bars into the bar table."""
    path = f"{resolve_output_dir(spark, out_dir)}/bars"
    schema = f"{schemas.MERGED_BAR_SCHEMA}, outcome string"
    table = KeyedTable(spark, path, schema, BAR_KEY, refresh.MERGE_VERSION)
    initial_batch_id = fingerprint(spark, table_path(data_dir, "daily_bars"))
    initial_bars = refresh.prepare_bars_for_merge(
        read_table(spark, data_dir, "daily_bars")
    )
    table.upsert(initial_bars.withColumn("outcome", lit("kept")), initial_batch_id)
    initial_snapshot = table.log.read_commit(initial_batch_id)
    for batch_id, batch in read_update_batches(spark, data_dir):
        table.upsert(
            refresh.with_update_outcome(
                refresh.prepare_bars_for_merge(batch), initial_snapshot
            ),
            batch_id,
        )
    return table.read().select(
        *BAR_KEY, "close_price", "volume", "fetched_at", "outcome"
    )


def load_record_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse export files in either JSON layout into typed records.

    Malformed files are quarantined in full.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = materialize(
        parse_record_files(read_table(spark, data_dir, "record_files"))
    )
    return versions.union_records(
        publish(get_accepted_records(parsed), f"{out_dir}/records"),
        publish(get_rejected_files(parsed), f"{out_dir}/quarantine").withColumn(
            "record_no", lit(0)
        ),
    )


def compact_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest version per instrument and day, and store undated records separately."""
    out_dir = resolve_output_dir(spark, out_dir)
    archived = read_table(spark, data_dir, "archived_records")
    publish(archived.filter("trade_date IS NULL"), f"{out_dir}/undated")
    current = versions.dedup_with_version_count(
        versions.validate_records(archived), RECORD_KEY, RECORD_VERSION
    )
    return publish(current, f"{out_dir}/records")


def merge_record_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert records from newly arrived export files into the record archive."""
    archive = LiveArchive(spark, resolve_output_dir(spark, out_dir))
    merge_fns = {
        "archived_records": archive.load_archive,
        "record_files": archive.apply,
    }
    for name, merge_fn in merge_fns.items():
        merge_fn(
            read_table(spark, data_dir, name),
            fingerprint(spark, table_path(data_dir, name)),
        )
    return archive.read()
