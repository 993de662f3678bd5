"""File system helpers for operations that Spark's readers and writers do not cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

FILE_LIST_SCHEMA = "path string, length bigint, modificationTime timestamp"


class HadoopPath:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a file. Raises if the path does not exist."""
        return self._system.getFileStatus(self._path).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        matches = self._system.globStatus(self._new_path(self._path, pattern))
        return [status.getPath().toString() for status in matches or ()]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file in this directory. Raises if the file already exists."""
        self._system.create(self._new_path(self._path, name), False).close()


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list each data file's path, size and modification time without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata hash that changes when files in `paths` are added, removed or rewritten."""
    combined_hash = list_files(spark, *paths).agg(bit_xor(xxhash64("*"))).first()[0]
    return f"{(combined_hash or 0) % (1 << 64):016x}"
