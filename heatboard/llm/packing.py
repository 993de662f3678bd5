"""Pack tokenized documents into training sequences by bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from heatboard.llm.columns import text_or_empty
from heatboard.llm.tokens import tokenize

# Used only to size shards; an inaccurate estimate never makes a sequence exceed its capacity.
BYTES_PER_TOKEN = 3
RUNS_PER_SHARD = 4


class OpenBins:
    """Tracks up to `limit` open bins (sequences), indexed by free space using a bitset."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.n_open = self.n_begun = 0
        self._spaces = 0
        self._with_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin and return the bin id and offset.

        If no bin fits, open a new one, closing the fullest bin if `limit` would be exceeded.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into {self.capacity}"
            )
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take_tightest(0)
            bin_id, free_space = self.n_begun, self.capacity
            self.n_begun += 1
        if free_space > length:
            self._with_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        fit_mask = self._spaces >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._with_space[free_space].pop()
        if not self._with_space[free_space]:
            self._spaces ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 4096,
    open_bins: int = 256,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize `docs` into pieces and assign each piece a `sequence_id` and `offset`.

    Only documents longer than `capacity` are split. Null or empty text yields one token, duplicate
    rows are each packed, and document ids are preserved even if null. Other columns are ignored.
    """
    n_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + BYTES_PER_TOKEN)).first()[0] or 1
    )
    n_runs = math.ceil(n_bytes / (BYTES_PER_TOKEN * capacity * open_bins))
    pieces = tokenize(docs, tokenizer_file, eos_token_id, capacity, by_word)
    return pack_pieces(pieces, n_runs, capacity, open_bins)


def pack_pieces(
    pieces: DataFrame, n_runs: int, capacity: int, open_bins: int
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous, zero-based `offset` in a single shuffle.

    Pieces are hash-partitioned into runs, each sized to roughly fill the open bins. A shard streams
    several runs, each sorted by descending length, through one set of bins, so short pieces fill
    the gaps left by long ones. Ties are broken by id, so the result is independent of the input
    partitioning. Only shard ids and lengths are sent to Python.
    """

    def assign_bins(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_shard, bins = None, None
        for shards, lengths in batches:
            assignments = np.zeros((2, len(shards)), np.int64)
            for i, (shard, length) in enumerate(
                zip(shards.to_pylist(), lengths.to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                assignments[:, i] = shard << 32 | bin_id, offset
            yield pa.StructArray.from_arrays(
                list(assignments), ["sequence_id", "offset"]
            )

    # Assignments depend on earlier rows, so mark the UDF nondeterministic to block filter pushdown.
    assign_bins_udf = arrow_udf(
        assign_bins, "sequence_id long, offset long"
    ).asNondeterministic()
    columns = "doc_id", "piece", "start", "length", "ids"
    shard = floor(col("run") / RUNS_PER_SHARD).cast("int")
    max_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        pieces.select(*columns)
        .withColumn("run", pmod(xxhash64("doc_id", "piece", "ids"), lit(n_runs)))
        .repartitionById(min(max_partitions, math.ceil(n_runs / RUNS_PER_SHARD)), shard)
        .sortWithinPartitions("run", desc("length"), "doc_id", "piece", "ids")
        .select(*columns, assign_bins_udf(shard, "length").alias("place"))
        .select(*columns, "place.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and the `offsets` where attention resets."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )
