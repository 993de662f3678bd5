"""Base classes for streaming sinks, and helpers for streaming an input table into them."""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, size
from pyspark.sql.streaming import DataStreamWriter

from heatboard import schemas
from heatboard.sources.files import FILE_LIST_SCHEMA, HadoopPath, list_files
from heatboard.sources.store import Table
from heatboard.sources.tables import table_path

BATCH_BYTES_SETTING = "spark.heatboard.batchBytes"
BATCH_BYTES = 64 << 30
BATCH_ROWS_SETTING = "spark.heatboard.batchRows"
BATCH_ROWS = 4_000_000_000

# By default, a file stream silently skips new files more than a week older than the latest one.
MAX_FILE_AGE = "36500d"


class LiveTable:
    """A result table that is stored in `folder` and updated after every micro-batch.

    Spark replays a batch after a failure. Every write is tagged with the batch's label, so a replay
    skips committed writes and runs only the remaining ones. Rows redelivered in a later batch
    have no effect.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def source_options(self) -> dict[str, str]:
        """Return the file source options that control this table's micro-batch size."""
        return {
            "maxBytesPerTrigger": self.spark.conf.get(
                BATCH_BYTES_SETTING, str(BATCH_BYTES)
            )
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge one micro-batch of prepared rows into the stored tables."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        raise NotImplementedError

    def writer(
        self, stream_df: DataFrame, source_name: str = "batch"
    ) -> DataStreamWriter:
        """Return a writer from `stream_df` to this table. The caller sets a trigger and starts it.

        Each `source_name` has its own checkpoint.
        """
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{source_name}")
            .foreachBatch(
                lambda df, batch_id: self.apply(df, f"{source_name}-{batch_id}")
            )
        )


class OrderedTable(LiveTable):
    """A live table that requires rows in `arrival` id order, which file sources do not guarantee.

    All new files form one batch, which is staged in an inbox table in a single pass, partitioned
    into id ranges of bounded size. The ranges are then processed in order. An unseen id below the
    high-water mark raises `ValueError`, because emitted output cannot be retracted.
    """

    arrival: str
    row_schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{self.row_schema}, range_no int"
        self.inbox = Table(
            spark, f"{folder}/inbox", schema, section="range_no", codec="zstd"
        )

    def source_options(self) -> dict[str, str]:
        return {}

    def advance(self, df: DataFrame, label: str, n_rows: int | None = None) -> None:
        """Process rows whose ids exceed all earlier ones, unless `label` is already committed.

        `n_rows` is the row count, if known.
        """
        raise NotImplementedError

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._work_off_inbox()
        if not self.inbox.has(label):
            new_df, range_size = self._new_rows_in_ranges(batch_df)
            self.inbox.append(new_df, label)
            self._work_off_inbox(range_size)

    def _work_off_inbox(self, range_size: int | None = None) -> None:
        """Process pending ranges. After an interruption, only the latest commit can have any."""
        for commit in self.inbox.commits()[-1:]:
            for range_no in (
                self.inbox.sections_of(commit) if commit.kind == "delta" else ()
            ):
                range_df = self.inbox.read_commit(commit.label, [range_no]).drop(
                    "range_no"
                )
                self.advance(range_df, f"{commit.label}.{range_no}", range_size)
        self.inbox.fold()

    def _new_rows_in_ranges(self, batch_df: DataFrame) -> tuple[DataFrame, int | None]:
        """Return unseen rows with a `range_no`, and their count if the batch is one new range."""
        arrival_id = col(self.arrival)
        min_id, n_rows = batch_df.agg(F.min(arrival_id), count("*")).first()
        seen_df = self.inbox.read().select(arrival_id).filter(arrival_id >= lit(min_id))
        max_seen_id = seen_df.agg(F.max(arrival_id)).first()[0]
        if max_seen_id is not None:
            late_row = (
                batch_df.filter(arrival_id <= max_seen_id)
                .join(seen_df, self.arrival, "left_anti")
                .first()
            )
            if late_row:
                raise ValueError(
                    f"{self.arrival} {late_row[self.arrival]} came after {max_seen_id} had been taken; "
                    "run the job into a new folder to include it"
                )
            batch_df = batch_df.filter(arrival_id > max_seen_id)
        n_ranges = math.ceil(
            n_rows / int(self.spark.conf.get(BATCH_ROWS_SETTING, str(BATCH_ROWS)))
        )
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        bounds = (
            quantiles
            and batch_df.agg(percentile_approx(arrival_id, quantiles)).first()[0]
        )
        bounds_below = F.filter(
            lit(bounds or []).cast("array<bigint>"), lambda bound: bound < arrival_id
        )
        range_size = n_rows if max_seen_id is None and n_ranges == 1 else None
        return batch_df.withColumn("range_no", size(bounds_below)), range_size


def stream_new_files(sink: LiveTable, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table's unprocessed files directly into `sink` and return its result."""
    spark = sink.spark
    path = table_path(data_dir, table_name)
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
    # A file stream requires a directory or a glob, so express a single file as a glob.
    pattern = f"{path[:-1]}[{path[-1]}]" if HadoopPath(spark, path).is_file() else path
    stream_df = reader.options(
        maxFileAge=MAX_FILE_AGE, **sink.source_options()
    ).parquet(pattern)
    writer = sink.writer(stream_df, _source_name(sink, path))
    writer.trigger(availableNow=True).start().awaitTermination()
    return sink.read()


def _source_name(sink: LiveTable, path: str) -> str:
    """Return a source name for `path` that changes whenever a known file is rewritten.

    Spark tracks progress by file name and would miss the new content. A new name starts a new
    checkpoint, so the table is reprocessed; previously ingested rows have no effect.
    """
    path_hash = hashlib.sha256(path.encode()).hexdigest()[:12]
    manifest = Table(sink.spark, f"{sink.folder}/sources/{path_hash}", FILE_LIST_SCHEMA)
    files_df = list_files(sink.spark, path)
    commits = manifest.commits()
    version = 0
    if commits:
        rewritten_df = files_df.join(manifest.read(), "path", "left_semi").subtract(
            manifest.read()
        )
        version = int(commits[-1].label.split(".")[0]) + (not rewritten_df.isEmpty())
    manifest.replace(files_df, f"{version}.{len(commits)}")
    return f"{path_hash}.{version}"
