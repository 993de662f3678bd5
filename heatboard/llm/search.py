"""Exact top-k inner product search with block-max pruning.

The index partitions vectors into shards, sorts each shard by similarity and splits it into small
blocks. A block stores its vectors (the forward index) and the min and max of each dimension (the
term maxima). A query uses these to compute an upper bound on each block's scores, scans blocks in
descending bound order and stops when a bound falls below its k-th score. Pruning efficiency
depends on how tightly the vectors cluster; the result does not.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    transform,
)

from heatboard.llm.batches import matrix_to_list_array, to_padded_matrix
from heatboard.operators.skew import top_n_per_group
from heatboard.workspace import stage_to_table

# A task holds one shard and one query batch, each with up to roughly this many elements. Shards are
# replicated per batch and batches per shard, so both are large and use narrow integer types.
TASK_CELLS = 1 << 22
SMALL_SHARD_CELLS = 1 << 18
QUERIES_PER_BATCH = 256
BOUNDS_PER_BATCH = 1 << 20
NO_SCORE = np.iinfo(np.int64).min
INTEGER_TYPES = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}


class BlockIndex(NamedTuple):
    """Materialized `blocks` of vectors padded to `width`, with shard ids below `n_shards`."""

    blocks: DataFrame
    n_shards: int
    block_size: int
    width: int


class Blocks(NamedTuple):
    """One shard as arrays with a row per block. Only a block's first `sizes` slots are valid."""

    ids: np.ndarray
    sizes: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * `embedding`), saturating at 64 bits.

    Drops rows with a null id, or whose embedding is null or contains a null, NaN or infinity.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_rows = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid_rows.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_block_index(
    vectors: DataFrame, block_size: int = 16, shard_cells: int = TASK_CELLS
) -> BlockIndex:
    """Build an index over all (`vec_id`, `vector`) rows. Shorter vectors are zero-padded."""
    n_rows, width, dtype = _profile_vectors(vectors)
    n_cells = n_rows * width
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_cells / shard_cells), min(n_cells // SMALL_SHARD_CELLS, n_cores), 1
    )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            shard = pa.concat_batches(shard_batches)
            # Pad the last block by repeating its last vector, so its min and max are unchanged.
            slots = np.arange(0, shard.num_rows, block_size)[:, None] + np.arange(
                block_size
            )
            matrix = to_padded_matrix(shard["vector"], width)
            rows = argsort_by_similarity(matrix, block_size)[
                np.minimum(slots, shard.num_rows - 1)
            ]
            forward = matrix[rows]
            yield pa.record_batch(
                {
                    "ids": matrix_to_list_array(shard["vec_id"].to_numpy()[rows]),
                    "size": (slots < shard.num_rows).sum(axis=1),
                    "forward": matrix_to_list_array(forward.reshape(len(rows), -1)),
                    "maxima": matrix_to_list_array(forward.max(axis=1)),
                    "minima": matrix_to_list_array(forward.min(axis=1)),
                }
            )

    schema = (
        f"ids array<long>, size long, forward {dtype}, maxima {dtype}, minima {dtype}"
    )
    blocks = stage_to_table(
        vectors.select("vec_id", col("vector").cast(dtype))
        .repartitionByRange(n_shards, "vec_id")
        .sortWithinPartitions("vec_id")
        .mapInArrow(build_blocks, schema)
        .withColumn("shard", spark_partition_id())
    )
    return BlockIndex(
        blocks, (blocks.agg(F.max("shard")).first()[0] or 0) + 1, block_size, width
    )


def argsort_by_similarity(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return indices that group similar vectors, by recursive bisection on a high-variance axis."""

    def bisect_rows(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= block_size:
            return rows
        centered = vectors[rows] - vectors[rows].mean(axis=0)
        direction = centered[np.abs(centered).sum(axis=1).argmax()]
        for _ in range(3):
            direction = np.sign(centered @ direction) @ centered
        sorted_rows = rows[np.argsort(centered @ direction, kind="stable")]
        mid = block_size * math.ceil(len(rows) / block_size / 2)
        return np.concatenate(
            [bisect_rows(sorted_rows[:mid]), bisect_rows(sorted_rows[mid:])]
        )

    return bisect_rows(np.arange(len(vectors)))


def search_top_k(
    index: BlockIndex, queries: DataFrame, k: int, batch_cells: int = TASK_CELLS
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own `vec_id`, and ties go to the smaller id. Queries are deduplicated,
    while duplicate indexed vectors each count as a match. Scores are exact and saturate at
    64 bits. Every query batch is cogrouped with every shard, so nothing is broadcast.
    """
    truncated_vector = F.slice("vector", 1, index.width).alias("vector")
    queries = stage_to_table(queries.select("vec_id", truncated_vector).distinct())
    n_queries, _, dtype = _profile_vectors(queries)
    n_batches = max(math.ceil(n_queries * index.width / batch_cells), 1)
    block_size, width = index.block_size, index.width

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        blocks = Blocks(
            to_padded_matrix(shard["ids"], block_size),
            shard["size"].to_numpy(),
            to_padded_matrix(shard["forward"], block_size * width).reshape(
                -1, block_size, width
            ),
            to_padded_matrix(shard["maxima"], width),
            to_padded_matrix(shard["minima"], width),
        )
        query_ids = batch["vec_id"].to_numpy()
        vectors = to_padded_matrix(batch["vector"], width)
        ids, scores = np.zeros((2, len(query_ids), k), np.int64)
        chunk_size = min(
            QUERIES_PER_BATCH, math.ceil(BOUNDS_PER_BATCH / max(shard.num_rows, 1))
        )
        for start in range(0, len(query_ids), chunk_size):
            chunk = slice(start, start + chunk_size)
            ids[chunk], scores[chunk], _ = search_blocks(
                blocks, vectors[chunk], query_ids[chunk], k
            )
        hits = {
            "query_id": query_ids.repeat(k),
            "vec_id": ids.ravel(),
            "score": scores.ravel(),
        }
        return pa.table(hits).filter(scores.ravel() != NO_SCORE)

    query_batches = queries.withColumns(
        {
            "vector": col("vector").cast(dtype),
            "batch": pmod(F.hash("vec_id"), lit(n_batches)),
            "shard": explode(sequence(lit(0), lit(index.n_shards - 1))),
        }
    )
    replicas = index.blocks.withColumn(
        "batch", explode(sequence(lit(0), lit(n_batches - 1)))
    )
    shard_hits = (
        query_batches.groupBy("shard", "batch")
        .cogroup(replicas.groupBy("shard", "batch"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    top_hits = top_n_per_group(
        shard_hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def search_blocks(
    blocks: Blocks, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return per-query top-k ids and scores (padded with `NO_SCORE`) and the scored block count."""
    dtype = _select_exact_dtype(queries, blocks)
    queries = queries.astype(dtype)
    forward = blocks.forward.astype(dtype)
    upper_bounds = _clip_to_int64(
        np.maximum(queries, 0) @ blocks.maxima.T.astype(dtype)
        + np.minimum(queries, 0) @ blocks.minima.T.astype(dtype)
    )
    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), NO_SCORE)
    is_padding = np.arange(forward.shape[1]) >= blocks.sizes[:, None]
    active, n_scored = np.arange(len(queries)), 0
    for next_blocks in np.argsort(-upper_bounds, axis=1).T:
        # A block whose bound equals the k-th score may still contain a tie with a smaller id.
        active = active[
            upper_bounds[active, next_blocks[active]] >= top_scores[active, -1]
        ]
        if not len(active):
            break
        block = next_blocks[active]
        ids = blocks.ids[block]
        scores = _clip_to_int64((forward[block] @ queries[active, :, None])[..., 0])
        scores[is_padding[block] | (ids == query_ids[active, None])] = NO_SCORE
        has_candidate = scores.max(axis=1) >= top_scores[active, -1]
        rows = active[has_candidate]
        ids = np.hstack([top_ids[rows], ids[has_candidate]])
        scores = np.hstack([top_scores[rows], scores[has_candidate]])
        top_indices = np.arange(len(rows))[:, None], np.lexsort((ids, ~scores))[:, :k]
        top_ids[rows], top_scores[rows] = ids[top_indices], scores[top_indices]
        n_scored += len(active)
    return top_ids, top_scores, n_scored


def _select_exact_dtype(queries: np.ndarray, blocks: Blocks) -> type:
    """Return the fastest dtype in which no partial sum of a score is rounded or overflows."""
    max_abs = np.abs(np.vstack([blocks.maxima, blocks.minima]).astype(float)).max(
        axis=0
    )
    score_bound = (np.abs(queries.astype(float)) @ max_abs).max(initial=0)
    return (
        np.float32
        if score_bound < 2**24
        else np.int64 if score_bound < 2**62 else object
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    limit = np.iinfo(np.int64).max
    return (
        np.clip(scores, -limit, limit) if scores.dtype == object else scores
    ).astype(np.int64)


def _profile_vectors(vectors: DataFrame) -> tuple[int, int, str]:
    """Return the row count, maximum vector length and narrowest array type that fits all values."""
    min_max = F.min(array_min("vector")), F.max(array_max("vector"))
    n_rows, width, low, high = vectors.agg(
        count("*"), F.max(size("vector")), *min_max
    ).first()
    required_bits = max(~(low or 0), high or 0).bit_length() + 1
    element_type = next(
        name for bits, name in INTEGER_TYPES.items() if bits >= required_bits
    )
    return n_rows, width or 1, f"array<{element_type}>"
