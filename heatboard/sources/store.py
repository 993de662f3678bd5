"""Versioned outputs with atomic overwrite and append on any file system Spark can write to.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker is
created. A failed write therefore leaves the previous version live, and nothing is ever deleted.
An optional label acts as an idempotency key: a write is skipped if its label is already committed,
so a job can restart without duplicating rows. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from heatboard.operators.skew import Transform, salted_join
from heatboard.operators.versions import dedup_latest, union_records
from heatboard.sources.files import HadoopPath

COMMIT_MARKER = "_COMMITTED"
MAX_LIVE_COMMITS = 20
PARTITION_COLUMN = "section"

PartitionIds = Sequence[int] | None


class Commit(NamedTuple):
    """A completed write. A `full` commit supersedes all earlier ones; a `delta` appends to them.

    A `merged` commit supersedes all commits since the last `full` one.
    """

    number: int
    kind: str
    label: str
    path: str
    size: int


class VersionedOutput:
    """A directory of commits in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own_log: list[Commit] = []
        self._intact: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. The writer caches them to avoid directory listings."""
        if self._own_log:
            return self._own_log
        commits = []
        for marker in HadoopPath(self.spark, self.path).glob(f"*/{COMMIT_MARKER}-*"):
            *_, dir_name, marker_name = marker.split("/")
            number, kind, _, label = dir_name.split("-", 3)
            size = int(marker_name.removeprefix(f"{COMMIT_MARKER}-"))
            commits.append(
                Commit(int(number), kind, label, f"{self.path}/{dir_name}", size)
            )
        return sorted(commits)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def is_at(self, label: str) -> bool:
        """Return whether the latest commit has this label."""
        return any(commit.label == label for commit in self.commits()[-1:])

    def live_commits(self) -> list[Commit]:
        """Return the live commits. Verifies each size on first access and raises on a mismatch."""
        live = []
        for commit in self.commits():
            if commit.kind != "delta":
                live = [
                    base
                    for base in live
                    if commit.kind == "merged" and base.kind == "full"
                ]
            live.append(commit)
        for commit in set(live) - self._intact:
            if HadoopPath(self.spark, commit.path).size() != commit.size:
                raise OSError(f"Files in {commit.path} are missing or were changed")
            self._intact.add(commit)
        return live

    def live_paths(self) -> list[str]:
        """Return the directories of the live commits."""
        return [commit.path for commit in self.live_commits()]

    def current_path(self) -> str:
        """Return the directory of the latest commit. Raises if nothing has been committed."""
        paths = self.live_paths()
        if not paths:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return paths[-1]

    def commit(
        self,
        write_fn: Callable[[str], None],
        label: str | None = None,
        kind: str = "full",
    ) -> None:
        """Call `write_fn` with a new subdirectory path and commit it if the write succeeds.

        Skips a `delta` if any commit has its label, and a `full` write if the latest commit does.
        """
        if label is not None and not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"A label is made of letters, digits, '_', '.' and '-': {label!r}"
            )
        commits = self.commits()
        commits_to_check = commits[-1:] if kind == "full" else commits
        if any(commit.label == label for commit in commits_to_check):
            return
        number = commits[-1].number + 1 if commits else 1
        path = f"{self.path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}-{label or 'unlabelled'}"
        write_fn(path)
        commit_dir = HadoopPath(self.spark, path)
        new_commit = Commit(
            number, kind, label or "unlabelled", path, commit_dir.size()
        )
        commit_dir.touch(f"{COMMIT_MARKER}-{new_commit.size}")
        self._own_log = [*commits, new_commit]
        self._intact.add(new_commit)


class Table(VersionedOutput):
    """A versioned Parquet table that supports overwrite and append.

    `section` is an integer SQL expression to partition by, which enables partition pruning.
    `codec` overrides the session's Parquet compression codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        section: str | None = None,
        codec: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.section = section
        self.codec = codec

    def read(self, sections: PartitionIds = None) -> DataFrame:
        """Read all or selected partitions of the current snapshot; empty before the first commit."""
        return self._scan(self.live_paths(), sections)

    def read_commit(self, label: str, sections: PartitionIds = None) -> DataFrame:
        """Read the rows committed with this label."""
        paths = [commit.path for commit in self.commits() if commit.label == label]
        return self._scan(paths, sections)

    def read_commits(
        self, labels: Collection[str], sections: PartitionIds = None
    ) -> DataFrame:
        """Read the rows committed so far with any of these labels in a single scan."""
        paths = [commit.path for commit in self.commits() if commit.label in labels]
        return self._scan(paths, sections)

    def sections_of(self, commit: Commit) -> list[int]:
        """Return the IDs of a commit's non-empty partitions in ascending order."""
        return sorted(self._section_folders(commit.path))

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df`. `audit` checks the written rows and may raise to abort."""

        def write_and_audit(path: str) -> None:
            self._write(df, path)
            if audit:
                audit(self._scan([path]))

        self.commit(write_and_audit, label)

    def replace_groups(
        self, df: DataFrame, group_keys: DataFrame, label: str | None = None
    ) -> None:
        """Replace the rows matching `group_keys` with `df`, preserving all other groups."""
        if self.commits():
            unchanged_df = salted_join(
                self.read(), group_keys, group_keys.columns, df.columns, "left_anti"
            )
            df = df.unionByName(unchanged_df)
        self.replace(df, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` as a delta commit."""
        self.commit(lambda path: self._write(df, path), label, "delta")

    def append_new(
        self, df: DataFrame, key: Sequence[str], label: str | None = None
    ) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(df.join(self.read(), list(key), "left_anti"), label)

    def fold(self, merge_fn: Transform = lambda df: df) -> None:
        """Compact appended commits into one when more than `MAX_LIVE_COMMITS` commits are live.

        Rewrites the whole table through `merge_fn` only once they reach the full commit's size.
        """
        live = self.live_commits()
        if len(live) <= MAX_LIVE_COMMITS:
            return
        appended = [commit for commit in live if commit.kind != "full"]
        if 2 * sum(commit.size for commit in appended) >= sum(
            commit.size for commit in live
        ):
            self.replace(merge_fn(self.read()))
        else:
            appended_df = self._scan([commit.path for commit in appended])
            self.commit(lambda path: self._write(appended_df, path), None, "merged")

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(*self.schema.names)
        if self.section:
            writer = df.withColumn(
                PARTITION_COLUMN, expr(self.section)
            ).write.partitionBy(PARTITION_COLUMN)
        else:
            writer = df.write
        writer.parquet(path, compression=self.codec)

    def _scan(self, paths: Sequence[str], sections: PartitionIds = None) -> DataFrame:
        if sections is not None:
            paths = [
                directory
                for path in paths
                for directory in self._narrowed(path, sections)
            ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _narrowed(self, path: str, sections: Sequence[int]) -> list[str]:
        partition_dirs = self._section_folders(path)
        selected_dirs = [
            directory
            for section, directory in partition_dirs.items()
            if section in sections
        ]
        return [path] if len(selected_dirs) == len(partition_dirs) else selected_dirs

    def _section_folders(self, path: str) -> dict[int, str]:
        partition_dirs = HadoopPath(self.spark, path).glob(f"{PARTITION_COLUMN}=*")
        return {
            int(directory.rpartition("=")[2]): directory for directory in partition_dirs
        }


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only the incoming rows.

    The current row is the one with the highest `version` values, with ties broken by the latest
    write. The `section` partition expression must depend only on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        section: str | None = None,
    ):
        self.log = Table(
            spark, path, f"{schema}, _sequence int, _present boolean", section
        )
        self.key = key
        self.version = version

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self.log.has(label)

    def read(
        self, before: Transform = lambda df: df, sections: PartitionIds = None
    ) -> DataFrame:
        """Read the current rows. `before` may filter or repartition by key before deduplication."""
        return self._resolve(before(self.log.read(sections))).drop(
            "_sequence", "_present"
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, delete: DataFrame | None = None
    ) -> None:
        """Remove the keys in `delete`, then upsert `df` (one row per key), in a single commit."""
        if delete is not None and self.version:
            raise ValueError("A deletion has no version, so this table cannot order it")
        commits = self.log.commits()
        if not commits:
            self.log.replace(_with_merge_metadata(df, 0), label)
            return
        log_entries = _with_merge_metadata(df, commits[-1].number)
        if delete is not None:
            log_entries = union_records(
                log_entries,
                _with_merge_metadata(delete, commits[-1].number, present=False),
            )
        self.log.append(log_entries, label)
        self.log.fold(self._resolve)

    def _resolve(self, log_entries: DataFrame) -> DataFrame:
        if len(self.log.live_commits()) > 1:
            log_entries = dedup_latest(
                log_entries, self.key, [*self.version, "_sequence", "_present"]
            )
        return log_entries.filter("_present")


def _with_merge_metadata(
    df: DataFrame, sequence: int, present: bool = True
) -> DataFrame:
    return df.withColumns({"_sequence": lit(sequence), "_present": lit(present)})


def publish(
    df: DataFrame, path: str, audit: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the committed data."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df, audit=audit)
    return table.read()
