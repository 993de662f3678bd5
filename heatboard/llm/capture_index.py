"""A two-level index of archive captures for reading individual pages or sites by byte range.

Captures are sorted and sharded by reversed-host URL key. Each shard is a file of compressed
blocks of lines, followed by a sparse index of each block's first key. Lookups binary-search the
block index and read only the matching blocks.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from heatboard.llm.member_files import MemberWriter, member_reader
from heatboard.llm.urls import domain_key, url_key
from heatboard.llm.warc import LOCATION_TYPE
from heatboard.sources.store import Table

SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
CAPTURE_SCHEMA = f"url string, record {LOCATION_TYPE}, original {LOCATION_TYPE}"
ROWS_PER_BATCH = 4096
MAX_UNICODE_CHAR = "\U0010ffff"

Batches = Iterable[pa.RecordBatch]
ReadMember = Callable[[str, int, int], bytes]


class CaptureIndex:
    """A capture index in a shared directory. A rebuild replaces it only after completing."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self.folder = index_dir
        self._shards = Table(spark, f"{index_dir}/shards", SHARD_SCHEMA)

    def build(self, captures: DataFrame, block_lines: int = 256) -> "CaptureIndex":
        """Index the output of `write_archives`. A frequently captured URL can span shards."""
        index_dir = self.folder

        def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
            writer, block_index = None, []
            for block in _iter_chunks(_iter_rows(batches), block_lines):
                writer = writer or MemberWriter(index_dir)
                block_index.append(
                    (block[0][0], "{} {}".format(*writer.append(_encode_lines(block))))
                )
            if writer:
                offset, length = writer.append(_encode_lines(block_index))
                key_range = {"first_key": block_index[0][0], "last_key": block[-1][0]}
                location = {
                    "file": writer.publish(".cdx.gz"),
                    "offset": offset,
                    "length": length,
                }
                yield pa.RecordBatch.from_pylist([key_range | location])

        entry = to_json(struct("url", "record", "original"))
        lines = captures.select(url_key(col("url")).alias("key"), entry.alias("entry"))
        sorted_lines = lines.repartitionByRange("key", "entry").sortWithinPartitions(
            "key", "entry"
        )
        self._shards.replace(sorted_lines.mapInArrow(write_shard, SHARD_SCHEMA))
        return self

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return each capture matching a `url` key once. Null and unknown URLs have no matches."""
        key = url_key(col("url"))
        return self._find(urls.select(key.alias("low"), key.alias("high")))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures for each distinct `domain`, including its subdomains."""

        def build_prefix_range(separator: str) -> Column:
            low = concat(domain_key(col("domain")), lit(separator))
            return struct(
                low.alias("low"), concat(low, lit(MAX_UNICODE_CHAR)).alias("high")
            )

        return self._find(
            domains.select(inline(array(*map(build_prefix_range, "),:"))))
        )

    def _find(self, ranges: DataFrame) -> DataFrame:
        """Return captures with keys in [`low`, `high`]. There is one shard per sort partition."""
        index_dir = self.folder
        shard_metadata = sorted(map(tuple, self._shards.read().collect()))
        shards = ranges.sparkSession.sparkContext.broadcast(shard_metadata)

        def route_to_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            first_keys, last_keys = (
                [shard[i] for shard in shards.value] for i in (0, 1)
            )
            lookups = (
                {"shard": shard_id, "low": low, "high": high}
                for low, high in _iter_rows(batches)
                for shard_id in range(
                    bisect_left(last_keys, low), bisect_right(first_keys, high)
                )
            )
            yield from map(
                pa.RecordBatch.from_pylist, _iter_chunks(lookups, ROWS_PER_BATCH)
            )

        def search_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            with member_reader(index_dir) as read_member:
                scan_range = make_shard_searcher(read_member)
                entries = chain.from_iterable(
                    scan_range(*shards.value[shard_id][2:], low, high)
                    for shard_id, low, high in _iter_rows(batches)
                )
                for chunk in _iter_chunks(entries, ROWS_PER_BATCH):
                    yield pa.record_batch({"entry": chunk})

        return (
            ranges.dropna()
            .distinct()
            .mapInArrow(route_to_shards, "shard long, low string, high string")
            .repartition("shard")
            .sortWithinPartitions("shard", "low")
            .mapInArrow(search_shards, "entry string")
            .select(inline(array(from_json("entry", CAPTURE_SCHEMA))))
        )


def make_shard_searcher(read_member: ReadMember) -> Callable[..., Iterator[str]]:
    """Return a function that scans a key range, given the location of a shard's block index.

    The block index and the last block read are cached, so sorted lookups read each block once.
    """

    def parse_member(
        file: str, offset: int, length: int
    ) -> tuple[tuple[str, ...], ...]:
        lines = read_member(file, offset, length).decode().split("\n")[:-1]
        return tuple(zip(*(line.split(" ", 1) for line in lines), strict=True))

    load_index = lru_cache(maxsize=1)(parse_member)
    load_block = lru_cache(maxsize=1)(parse_member)

    def scan_range(
        file: str, offset: int, length: int, low: str, high: str
    ) -> Iterator[str]:
        first_keys, locs = load_index(file, offset, length)
        # A block's first key may also appear at the end of the previous block.
        for loc in locs[
            max(bisect_left(first_keys, low) - 1, 0) : bisect_right(first_keys, high)
        ]:
            keys, entries = load_block(file, *map(int, loc.split()))
            yield from entries[bisect_left(keys, low) : bisect_right(keys, high)]

    return scan_range


def _encode_lines(pairs: Iterable[tuple[str, str]]) -> bytes:
    return "".join(f"{key} {value}\n" for key, value in pairs).encode()


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _iter_chunks(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk
