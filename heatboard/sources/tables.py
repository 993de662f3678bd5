"""Input table readers. Schemas are always explicit, never inferred."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from heatboard import schemas
from heatboard.operators.skew import SortOrder
from heatboard.operators.versions import (
    clean_bars,
    current_bars,
    current_records,
    priced_bars,
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table. Columns missing from the files are read as null."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each bar in `daily_bars`."""
    return current_bars(read_table(spark, data_dir, "daily_bars"))


def read_priced_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current bars in `daily_bars` that have a positive close price."""
    return priced_bars(read_table(spark, data_dir, "daily_bars"))


def read_current_records(
    spark: SparkSession, data_dir: str, range_order: SortOrder = ()
) -> DataFrame:
    """Read the latest version of each record in `archived_records` that has a trade date."""
    return current_records(read_table(spark, data_dir, "archived_records"), range_order)


def read_update_batches(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a `(label, batch)` pair for each fetch date in `bar_updates`, oldest first.

    A batch's label changes if more rows arrive for its date.
    """
    updates = read_table(spark, data_dir, "bar_updates")
    fetch_date_col = col("fetched_at").cast("date")
    daily_stats = updates.groupBy(fetch_date_col).agg(F.max("update_id"), count("*"))
    for fetch_date, max_id, n_rows in sorted(daily_stats.collect()):
        yield f"{fetch_date}.{max_id}.{n_rows}", updates.filter(
            fetch_date_col == fetch_date
        )


def scan_bars(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read price history from Parquet, ORC, JSON Lines or CSV with a header.

    Fails on any line that does not match the schema. Use `bar_lines` for feeds with malformed lines.
    """
    reader = spark.read.schema(schemas.BAR_SCHEMA).options(header=True, mode="FAILFAST")
    return clean_bars(reader.format(file_format).load(path))
