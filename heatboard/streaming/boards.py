"""Streaming snapshot tables with one row of latest values per instrument."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from heatboard.functions.numeric import pct_change
from heatboard.functions.signals import classify_status
from heatboard.operators.versions import (
    clean_bars,
    dedup_latest,
    latest_values,
    validate_records,
)
from heatboard.schemas import (
    BAR_KEY,
    BAR_VERSION,
    RECORD_VERSION,
    SERIES_KEY,
    TABLE_SCHEMAS,
)
from heatboard.sources.store import KeyedTable
from heatboard.streaming.feed import LiveTable
from heatboard.streaming.tails import SeriesTailStore


class LiveQuotes(LiveTable):
    """Track each code's latest bar and change from the previous bar, with corrections to either."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.board = SeriesTailStore(
            spark, f"{base_dir}/board", TABLE_SCHEMAS["daily_bars"], ["code"], 2
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        if self.board.table.has(label):
            return
        incoming_bars = dedup_latest(clean_bars(batch), BAR_KEY, BAR_VERSION)
        combined_bars = (
            self.board.of(batch).unionByName(incoming_bars).repartition("code")
        )
        self.board.save(dedup_latest(combined_bars, BAR_KEY, BAR_VERSION), label)

    def read(self) -> DataFrame:
        latest_bar = get("newest_first", 0)
        previous_bar = get("newest_first", 1)
        output_cols = ("trade_date", "close_price", "volume", "fetched_at")
        return self.board.table.read().select(
            "code",
            *(latest_bar[name].alias(name) for name in output_cols),
            previous_bar["trade_date"].alias("previous_date"),
            previous_bar["close_price"].alias("previous_close"),
            pct_change(latest_bar["close_price"], previous_bar["close_price"]).alias(
                "change_pct"
            ),
        )


class LivePanel(LiveTable):
    """Track each series' latest record and status via a streaming aggregate, one state row each."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        schema = (
            "universe_id bigint, code string, record_id bigint, sector_name string, "
            "trade_date date, close_price double, change_pct double, rsi double, pct_b double, "
            "status string"
        )
        self.panel = KeyedTable(spark, f"{base_dir}/panel", schema, SERIES_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        measure_cols = ("close_price", "change_pct", "rsi", "pct_b")
        output_cols = ("record_id", "sector_name", "trade_date", *measure_cols)
        return (
            validate_records(stream)
            .groupBy(*SERIES_KEY)
            .agg(
                latest_values(output_cols, ["trade_date", *RECORD_VERSION]).alias(
                    "newest"
                )
            )
            .select(*SERIES_KEY, "newest.*")
            .withColumn("status", classify_status())
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        # Spark commits aggregation state only if the batch is evaluated, so replayed batches are
        # rewritten rather than skipped by label. The rows are the same, so this is idempotent.
        self.panel.upsert(batch)

    def read(self) -> DataFrame:
        return self.panel.read()
