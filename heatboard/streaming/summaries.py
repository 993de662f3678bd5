"""Daily aggregates that remain exact with late, duplicate or revised input rows.

A watermark would drop late rows, and without one a streaming aggregate's state grows unbounded.
Instead, rows are appended to a ledger table, and each batch recomputes only the affected groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from heatboard import schemas
from heatboard.functions.dates import floor_to_minutes
from heatboard.functions.signals import STATUSES, classify_status, status_counts
from heatboard.operators.export import SCHEDULED_RUN_TIME
from heatboard.operators.skew import (
    NUM_SALTS,
    detect_skewed_groups,
    salted_join,
    estimate_num_partitions,
)
from heatboard.operators.versions import clean_bars, dedup_latest, validate_records
from heatboard.schemas import BAR_VERSION, RECORD_KEY, RECORD_VERSION
from heatboard.sources.store import KeyedTable, Table
from heatboard.streaming.feed import LiveTable


class LiveSummary(LiveTable):
    """Aggregates per `key`, each computed from ledger rows with the same `day` and `scope`."""

    ledger_schema: str
    figure_schema: str
    key: Sequence[str]
    day: str
    scope: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month_expr = f"year({self.day}) * 100 + month({self.day})"
        self.ledger = Table(
            spark, f"{folder}/ledger", self.ledger_schema, section=month_expr
        )
        self.figures = KeyedTable(
            spark, f"{folder}/figures", self.figure_schema, self.key
        )

    def summarise(self, ledger_df: DataFrame) -> DataFrame:
        """Aggregate the given ledger rows, which may contain duplicates."""
        raise NotImplementedError

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.figures.has(label):
            return
        self.ledger.append(self._in_day_ranges(batch_df), label)
        new_df = self.ledger.read_commit(label)
        # Use the batch's dates to prune the ledger's month partitions and their row groups.
        month_by_day = dict(
            new_df.selectExpr(self.day, self.ledger.section).distinct().collect()
        )
        ledger_df = self.ledger.read(sorted({*month_by_day.values()})).filter(
            col(self.day).isin([*month_by_day])
        )
        if self.scope:
            batch_keys_df = new_df.select(*self.scope).distinct()
            ledger_df = salted_join(
                ledger_df, batch_keys_df, self.scope, ledger_df.columns, "left_semi"
            )
        self.figures.upsert(self.summarise(ledger_df), label)
        self.ledger.fold(lambda df: self._in_day_ranges(df).distinct())

    def read(self) -> DataFrame:
        return self.figures.read()

    def _in_day_ranges(self, df: DataFrame) -> DataFrame:
        """Repartition into bounded day ranges, using the other columns to split skewed days."""
        other_cols = [name for name in df.columns if name != self.day]
        return df.repartitionByRange(
            *estimate_num_partitions(df), self.day, *other_cols
        )


class LiveCandles(LiveSummary):
    """Intraday candles built from prices polled on their trade date, before the evening run."""

    minutes = 5
    ledger_schema = f"{schemas.TABLE_SCHEMAS['daily_bars']}, window_start timestamp_ntz"
    figure_schema = (
        "code string, window_start timestamp_ntz, first_price double, high_price double, "
        "low_price double, last_price double, day_volume bigint, n_polls bigint"
    )
    key = scope = ("code", "window_start")
    day = "trade_date"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        midnight = col("trade_date").cast("timestamp_ntz")
        fetched_at = col("fetched_at")
        is_intraday = (fetched_at >= midnight) & (
            fetched_at < midnight + lit(SCHEDULED_RUN_TIME)
        )
        polls_df = clean_bars(stream_df).filter(is_intraday & isnotnull("close_price"))
        return polls_df.withColumn(
            "window_start", floor_to_minutes(fetched_at, self.minutes)
        )

    def summarise(self, ledger_df: DataFrame) -> DataFrame:
        poll = struct(*BAR_VERSION, "close_price", "volume")
        return (
            ledger_df.distinct()
            .groupBy(*self.key)
            .agg(
                F.min(poll)["close_price"].alias("first_price"),
                F.max("close_price").alias("high_price"),
                F.min("close_price").alias("low_price"),
                F.max(poll)["close_price"].alias("last_price"),
                F.max(poll)["volume"].alias("day_volume"),
                count("*").alias("n_polls"),
            )
        )


class LiveBreadth(LiveSummary):
    """Status counts per universe and date, based on the latest version of each record."""

    ledger_schema = (
        "universe_id bigint, code string, trade_date date, "
        "updated_at timestamp_ntz, record_id bigint, status string"
    )
    figure_schema = (
        "universe_id bigint, trade_date date, "
        "n_overheated bigint, n_undervalued bigint, n_normal bigint"
    )
    key = scope = ("universe_id", "trade_date")
    day = "trade_date"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status = classify_status().alias("status")
        return validate_records(stream_df).select(*RECORD_KEY, *RECORD_VERSION, status)

    def summarise(self, ledger_df: DataFrame) -> DataFrame:
        current_df = dedup_latest(ledger_df, RECORD_KEY, RECORD_VERSION)
        return current_df.groupBy(*self.key).agg(*status_counts(*STATUSES))


class LiveFeedHealth(LiveSummary):
    """Delivery counts, latency and completeness of the bar feed per universe and day.

    Unlisted codes are counted together under a null universe.
    """

    ledger_schema = (
        "bar_id bigint, code string, fetch_date date, delay int, is_incomplete boolean"
    )
    figure_schema = (
        "universe_id bigint, fetch_date date, n_deliveries bigint, n_codes bigint, "
        "n_late bigint, max_delay_days int, n_incomplete bigint"
    )
    key = ("universe_id", "fetch_date")
    day = "fetch_date"

    def __init__(self, spark: SparkSession, folder: str, instruments: DataFrame):
        super().__init__(spark, folder)
        self.instruments = instruments

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        fetch_date = col("fetched_at").cast("date")
        return clean_bars(stream_df).select(
            "bar_id",
            "code",
            fetch_date.alias("fetch_date"),
            datediff(fetch_date, "trade_date").alias("delay"),
            (isnull("close_price") | isnull("volume")).alias("is_incomplete"),
        )

    def summarise(self, ledger_df: DataFrame) -> DataFrame:
        partition_args = estimate_num_partitions(ledger_df)
        group_cols = ["code", "fetch_date"]
        is_skewed = detect_skewed_groups(ledger_df, group_cols)
        n_salts = (
            lit(1) if is_skewed is None else when(is_skewed, NUM_SALTS).otherwise(1)
        )
        agg_exprs = [
            F.max("max_delay_days").alias("max_delay_days"),
            *(
                F.sum(name).alias(name)
                for name in ("n_deliveries", "n_late", "n_incomplete")
            ),
        ]
        # Repartition before deduplicating to keep the tasks balanced.
        per_code_df = (
            ledger_df.withColumn("salt", pmod(F.hash("bar_id"), n_salts))
            .repartition(*partition_args, *group_cols, "salt")
            .distinct()
            .groupBy(*group_cols, "salt")
            .agg(
                count("*").alias("n_deliveries"),
                count_if(col("delay") > 0).alias("n_late"),
                F.max("delay").alias("max_delay_days"),
                count_if("is_incomplete").alias("n_incomplete"),
            )
            .repartition(*partition_args, "code")
        )
        if is_skewed is not None:
            per_code_df = per_code_df.groupBy(*group_cols).agg(*agg_exprs)
        # Pre-aggregating per code reduces a skewed code to one row per day before the join.
        return (
            per_code_df.join(
                self.instruments.repartition(*partition_args, "code"), "code", "left"
            )
            .groupBy(*self.key)
            .agg(count("*").alias("n_codes"), *agg_exprs)
        )
