"""Record tables updated incrementally from bars or export files, in streaming or batch jobs."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, explode, expr, inline, lit

from heatboard import schemas
from heatboard.operators import refresh
from heatboard.operators.export import as_of_date, lookback_cutoff
from heatboard.operators.refresh import MERGE_VERSION, RECORD_VALUES_SCHEMA
from heatboard.operators.versions import (
    clean_bars,
    current_records,
    dedup_latest,
    union_records,
)
from heatboard.schemas import BAR_KEY, MEASURES, RECORD_KEY
from heatboard.sources.record_files import (
    get_accepted_records,
    parse_record_files,
    get_rejected_files,
)
from heatboard.sources.store import MAX_LIVE_COMMITS, KeyedTable, PartitionIds, Table
from heatboard.streaming.feed import LiveTable
from heatboard.workspace import materialize, stage_to_table

CODE_PARTITION_EXPR = "pmod(xxhash64(code), 16)"

# Staging bars costs a scan and a write, which only pays off for at least this many batches.
MIN_BACKLOG = 3

BarReader = Callable[[PartitionIds], DataFrame]


class LiveExport(LiveTable):
    """Indicator records that match a full export of all ingested bars, regardless of arrival order.

    A batch contains `daily_bars` or `bar_updates` rows. A summary table with one row per code
    identifies the affected codes and any listed, delisted or renamed since the last refresh. Bars
    are hash-partitioned by code, and only those codes' partitions are read; expiring records needs
    no bars. Updates never read the stored records and write only those that change.
    """

    def __init__(self, spark: SparkSession, folder: str, instruments: DataFrame):
        super().__init__(spark, folder)
        bar_schema = schemas.MERGED_BAR_SCHEMA
        record_schema = f"code string, sector_name string, {RECORD_VALUES_SCHEMA}"
        self.instruments = instruments
        self.bars = KeyedTable(
            spark,
            f"{folder}/bars",
            bar_schema,
            BAR_KEY,
            MERGE_VERSION,
            CODE_PARTITION_EXPR,
        )
        self.records = KeyedTable(spark, f"{folder}/records", record_schema, BAR_KEY)
        self.codes = KeyedTable(
            spark, f"{folder}/codes", refresh.CODE_SUMMARY_SCHEMA, ["code"]
        )
        self.journal = Table(spark, f"{folder}/journal", refresh.CODE_CHANGES_SCHEMA)
        self._follows_instruments = False
        self._n_short: int | None = None

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._carry_out_journal()
        if not self.codes.has(label):
            self._merge(batch_df, label, self.bars.log.read)
        self._refill()

    def apply_backlog(self, batches: Iterable[tuple[str, DataFrame]]) -> None:
        """Apply labelled batches from one table in order, sharing a scan of the stored bars."""
        self._carry_out_journal()
        pending = [
            (label, batch_df)
            for label, batch_df in batches
            if not self.codes.has(label)
        ]
        if not pending:
            self._refill()
        while len(pending) >= MIN_BACKLOG:
            self._apply_on_one_scan(dict(pending[:MAX_LIVE_COMMITS]))
            pending = pending[MAX_LIVE_COMMITS:]
        for label, batch_df in pending:
            self.apply(batch_df, label)

    def follow_instruments(self) -> None:
        """Sync the records with the instrument list, unless a batch has already done so."""
        if not self._follows_instruments:
            self._carry_out_journal()
            self._refresh_without_bars("instruments")

    def read(self) -> DataFrame:
        return self.records.read().drop("window_start")

    def _apply_on_one_scan(self, batches: Mapping[str, DataFrame]) -> None:
        labelled_dfs = (
            df.withColumn("label", lit(label)) for label, df in batches.items()
        )
        backlog_df = stage_to_table(union_records(*labelled_dfs))
        staged_bars_df = stage_to_table(self._bars_needed_by(backlog_df))

        def read_bars(partition_ids: PartitionIds) -> DataFrame:
            return staged_bars_df.unionByName(
                self.bars.log.read_commits(batches.keys(), partition_ids)
            )

        for label in batches:
            self._merge(
                backlog_df.filter(col("label") == label).drop("label"), label, read_bars
            )
            self._refill()

    def _bars_needed_by(self, backlog_df: DataFrame) -> DataFrame:
        plan_df, scope = self._plan(clean_bars(backlog_df))
        as_of = as_of_date(
            self.codes.log.read().withColumnRenamed("last_bar_date", "trade_date")
        )
        bars_df = refresh.push_down_code_filter(
            self.bars.log.read(scope.sections), plan_df, scope
        )
        resume_points_df = refresh.find_earliest_resume_points(
            plan_df, self.codes.read()
        )
        return refresh.prefilter_bars(
            bars_df.filter(col("trade_date") > lookback_cutoff(as_of)), resume_points_df
        )

    def _merge(self, batch_df: DataFrame, label: str, read_bars: BarReader) -> None:
        self.bars.upsert(refresh.prepare_bars_for_merge(batch_df), label)
        self._refresh(self.bars.log.read_commit(label), label, read_bars)

    def _refill(self) -> None:
        """Rebuild codes with too few records. They only need to be recounted after a restart."""
        if self._n_short is None:
            self._n_short = self.journal.read().filter("is_short").count()
        if self._n_short:
            self._refresh_without_bars("refill")

    def _refresh_without_bars(self, reason: str) -> None:
        label = f"{reason}-{len(self.journal.commits())}"
        self._refresh(self.bars.log.read().limit(0), label, self.bars.log.read)

    def _plan(self, new_bars_df: DataFrame) -> tuple[DataFrame, refresh.RefreshScope]:
        plan_df = refresh.plan_refresh(self.codes.read(), new_bars_df, self.instruments)
        return refresh.materialize_plan_with_scope(plan_df, expr(CODE_PARTITION_EXPR))

    def _refresh(
        self, new_bars_df: DataFrame, label: str, read_bars: BarReader
    ) -> None:
        plan_df, scope = self._plan(new_bars_df)
        if scope.is_due:
            due_codes_df = refresh.filter_due_codes(plan_df, scope.as_of)
            summaries_df = self.codes.read(
                lambda df: df.join(due_codes_df, "code", "left_semi")
            )
            bars_df = refresh.push_down_code_filter(
                read_bars(scope.sections), plan_df, scope
            )
            self.journal.replace(
                refresh.refresh_records(
                    summaries_df, bars_df, due_codes_df, scope.as_of
                ),
                label,
            )
            self._carry_out_journal()
        self._follows_instruments = True

    def _carry_out_journal(self) -> None:
        """Update records and summaries from one journal entry, for consistency across failures."""
        for entry in self.journal.commits()[-1:]:
            if not self.codes.has(entry.label):
                self._n_short = None
                changes_df = self.journal.read()
                observation = Observation()
                upserts_df = changes_df.select("code", "sector_name", inline("fresh"))
                deletes_df = changes_df.select(
                    "code", explode("stale").alias("trade_date")
                )
                self.records.upsert(upserts_df, entry.label, delete=deletes_df)
                summaries_df = changes_df.observe(
                    observation, count_if("is_short").alias("n_short")
                )
                self.codes.upsert(summaries_df, entry.label)
                self._n_short = observation.get["n_short"]


class LiveArchive(LiveTable):
    """The latest record for each universe, code and date, merged from export files.

    The version columns alone determine the latest record per key, so files may arrive out of order
    or more than once, and merging them never requires reading the stored records.
    """

    # On equal timestamps, files take precedence over the archive: "file" sorts after "archive".
    version = ("updated_at", "origin", "file_id", "record_no")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        record_schema = f"universe_id bigint, {schemas.RECORD_SCHEMA}, origin string, file_id bigint, record_no bigint"
        quarantine_schema = "file_id bigint, universe_id bigint, problem string"
        self.records = KeyedTable(
            spark, f"{folder}/records", record_schema, RECORD_KEY, self.version
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", quarantine_schema)

    def load_archive(self, archived_df: DataFrame, label: str) -> None:
        """Upsert the current records from `archived_records`."""
        lineage_cols = {"origin": lit("archive"), "file_id": lit(None).cast("long")}
        current_df = current_records(archived_df).withColumnRenamed(
            "record_id", "record_no"
        )
        self.records.upsert(current_df.withColumns(lineage_cols), label)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.records.has(label):
            return
        parsed_df = materialize(parse_record_files(batch_df))
        self.quarantine.append_new(get_rejected_files(parsed_df), ["file_id"], label)
        lineage_cols = {
            "origin": lit("file"),
            "record_no": col("record_no").cast("long"),
        }
        records_df = get_accepted_records(parsed_df).withColumns(lineage_cols)
        self.records.upsert(dedup_latest(records_df, RECORD_KEY, self.version), label)

    def read(self) -> DataFrame:
        value_cols = ("sector_name", *MEASURES, "updated_at")
        return self.records.read().select(*RECORD_KEY, *value_cols, "origin", "file_id")
