"""Streaming outputs that depend on arrival order: live indicators and status alerts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from heatboard import schemas
from heatboard.functions.signals import NORMAL, classify_status
from heatboard.operators.indicators import (
    DEFAULT_PERIODS,
    record_series_window,
    with_indicators,
)
from heatboard.operators.skew import (
    detect_skewed_groups,
    estimate_num_partitions,
    top_n_per_group,
)
from heatboard.operators.versions import clean_bars, union_records, validate_records
from heatboard.schemas import INDICATORS, SERIES_KEY
from heatboard.sources.store import Table
from heatboard.streaming.feed import OrderedTable
from heatboard.streaming.tails import SeriesTailStore
from heatboard.workspace import materialize

_RECORD_SCHEMA = "record_id bigint, universe_id bigint, code string, trade_date date"


class ClassifiedBatch(NamedTuple):
    """A batch deduplicated by ID: stored tails plus on-time rows in `line`, the rest in `late`."""

    line: DataFrame
    late: DataFrame


def split_late_rows(
    batch: DataFrame,
    tails: DataFrame,
    key: Sequence[str],
    arrival_col: str,
    n_rows: int | None = None,
) -> ClassifiedBatch:
    """Split `batch` into on-time rows (unioned with `tails`) and late rows in one shuffle by series.

    A row is on time if it advances its series' maximum date. `is_new` distinguishes batch rows from
    `tails`. For skewed series, only the first row per date enters that shuffle, as the rest are
    always late. `n_rows` is the batch's row count, if known.
    """
    partition_args = estimate_num_partitions(batch, n_rows)
    is_skewed = detect_skewed_groups(batch, key)
    duplicate_dfs = []
    if is_skewed is not None:
        # First arrivals and duplicates share a shuffle and columns, so skewed rows are scanned once.
        skewed_df = (
            batch.filter(is_skewed).repartition(*partition_args, arrival_col).distinct()
        )
        first_arrivals = top_n_per_group(
            skewed_df, [*key, "trade_date"], [arrival_col, *skewed_df.columns], 1
        )
        duplicate_dfs.append(skewed_df.join(first_arrivals, arrival_col, "left_anti"))
        batch = batch.filter(~is_skewed).unionByName(first_arrivals)
    combined_df = union_records(
        tails.withColumn("is_new", lit(False)), batch.withColumn("is_new", lit(True))
    )
    arrival_window = Window.partitionBy(*key).orderBy("is_new", arrival_col)
    high_watermark = F.max("trade_date").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_id = lag(when(col("is_new"), col(arrival_col))).over(arrival_window)
    window_cols = {"reached": high_watermark, "previous_id": previous_id}
    windowed_df = combined_df.repartition(*partition_args, *key).withColumns(
        window_cols
    )
    starts_series = isnull("reached") & (
        isnotnull("trade_date") | isnull("previous_id")
    )
    is_on_time = ~col("is_new") | starts_series | expr("(trade_date > reached) IS TRUE")
    late_df = windowed_df.filter(
        ~is_on_time & ~equal_null("previous_id", arrival_col)
    ).select(*batch.columns)
    return ClassifiedBatch(
        windowed_df.filter(is_on_time).drop(*window_cols),
        union_records(late_df, *duplicate_dfs),
    )


class LiveIndicators(OrderedTable):
    """Emit each bar with its indicators, or as `is_late` if its series already reached that date."""

    arrival = "bar_id"
    row_schema = f"bar_id bigint, {schemas.BAR_SCHEMA}"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        input_schema = self.row_schema
        indicator_schema = ", ".join(f"{name} double" for name in INDICATORS)
        self.tails = SeriesTailStore(
            spark, f"{base_dir}/tails", input_schema, ["code"], DEFAULT_PERIODS.warmup
        )
        self.emitted = Table(
            spark,
            f"{base_dir}/indicators",
            f"{input_schema}, is_late boolean, {indicator_schema}",
            codec="zstd",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_bars(stream).drop("fetched_at")

    def advance(self, batch: DataFrame, label: str, n_rows: int | None = None) -> None:
        if self.tails.table.has(label):
            return
        tails = self.tails.of(batch)
        series_df, late_df = split_late_rows(batch, tails, ["code"], "bar_id", n_rows)
        on_time_df = (
            with_indicators(series_df)
            .select(*series_df.columns, *INDICATORS)
            .filter("is_new")
        )
        flagged_df = union_records(on_time_df, late_df).withColumn(
            "is_late", isnull("is_new")
        )
        self.emitted.append(flagged_df, label)
        # Build the new tails from the committed output, truncating them before the shuffle.
        accepted_df = (
            self.emitted.read_commit(label).filter("NOT is_late").select(*tails.columns)
        )
        sort_order = [desc("trade_date")]
        tail_length = self.tails.length
        self.tails.save(
            top_n_per_group(
                tails.unionByName(accepted_df), ["code"], sort_order, tail_length
            ),
            label,
        )
        self.emitted.fold()

    def read(self) -> DataFrame:
        return self.emitted.read()


class LiveAlerts(OrderedTable):
    """Emit an alert when a new trading day changes a series' status. Revisions never trigger one."""

    arrival = "record_id"
    row_schema = f"{_RECORD_SCHEMA}, status string, rsi double, pct_b double"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        alert_schema = f"{_RECORD_SCHEMA}, previous_status string, status string, rsi double, pct_b double"
        self.tails = SeriesTailStore(
            spark,
            f"{base_dir}/tails",
            f"{_RECORD_SCHEMA}, status string",
            SERIES_KEY,
            1,
        )
        self.alerts = Table(spark, f"{base_dir}/alerts", alert_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = validate_records(stream).select(
            "record_id", *schemas.RECORD_KEY, "rsi", "pct_b"
        )
        return records.withColumn("status", classify_status())

    def advance(self, batch: DataFrame, label: str, n_rows: int | None = None) -> None:
        if self.tails.table.has(label):
            return
        previous_status = lag("status", default=NORMAL).over(record_series_window())
        series_df = split_late_rows(
            batch, self.tails.of(batch), SERIES_KEY, "record_id", n_rows
        ).line
        series_df = materialize(
            series_df.withColumn("previous_status", previous_status)
        )
        self.alerts.append(
            series_df.filter("is_new AND status != previous_status"), label
        )
        self.tails.save(series_df, label)
        self.alerts.fold()

    def read(self) -> DataFrame:
        return self.alerts.read()
