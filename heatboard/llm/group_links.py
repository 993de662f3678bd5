"""Find connected components within each group without materializing all of its pairs.

Pairs are compared within tiles of bounded size, and each tile emits only a spanning forest. A group
that is too large for one tile is split into blocks, and its anchors are replicated to every block.
This merges a large cluster of similar members under one root in linear time. Only members outside
the largest component are then compared with all other blocks, so no connection is lost. If most
members are unrelated, as in a bucket dominated by boilerplate, the group is split by secondary keys
instead.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from heatboard.llm.batches import byte_offsets, map_texts, find_run_starts
from heatboard.llm.columns import SkewAwareLookup
from heatboard.operators.skew import top_n_per_group
from heatboard.workspace import stage_to_table

# A member occupies one block slot per SLOT_BYTES of payload, with a minimum of one slot.
SLOT_BYTES = 4096
N_ANCHORS = 16
TILE_BATCH_BYTES = 1 << 20
PAIRS_PER_BATCH = 1 << 14

# Takes the payloads and start offsets of complete tiles and returns a predicate on row index pairs.
PairTest = Callable[
    [list[bytes], np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def link_within_groups(
    members: DataFrame,
    pair_test: PairTest,
    block_places: int,
    split_keys: Sequence[Column] = (),
) -> DataFrame:
    """Return `doc_id`-`root` edges that span the within-group pairs passing `pair_test`.

    `members` must have `group`, `doc_id` and binary `payload` columns. If `split_keys` is given, a
    pair may be skipped unless it matches on a key whose value differs from `group`.
    """
    members = stage_to_table(members)
    slots = greatest(octet_length("payload") / SLOT_BYTES, lit(1.0))
    sizes = members.groupBy("group").agg(
        ceil(F.sum(slots) / block_places).alias("n_blocks")
    )
    large_groups = SkewAwareLookup(sizes.filter("n_blocks > 1"), ["group"])
    with_sizes = large_groups.onto(members, "doc_id", "left").withColumn(
        "root", col("doc_id")
    )
    blocks = with_sizes.withColumn("tile", _block_id(coalesce("n_blocks", lit(1))))
    if not large_groups.size:
        return _connect_within_tiles(blocks, lit(0), pair_test).drop("group")

    large_group_members = with_sizes.filter(isnotnull("n_blocks"))
    ranked = top_n_per_group(
        large_group_members, ["group"], ["doc_id"], N_ANCHORS, "anchor_no"
    )
    anchors = ranked.filter((col("anchor_no") - 1) * slots <= block_places / 4).drop(
        "anchor_no"
    )
    anchor_replicas = anchors.withColumn("tile", _explode_range(col("n_blocks")))
    initial_edges = stage_to_table(
        _connect_within_tiles(blocks.unionByName(anchor_replicas), lit(0), pair_test)
    )
    roots = (
        large_groups.onto(initial_edges, "doc_id")
        .groupBy("group", "doc_id")
        .agg(F.min("root").alias("found"))
    )
    with_roots = large_group_members.join(
        roots, ["group", "doc_id"], "left"
    ).withColumns({"root": coalesce("found", "root"), "places": slots})
    return initial_edges.drop("group").union(
        _link_components(
            stage_to_table(with_roots), pair_test, block_places, split_keys
        )
    )


def _link_components(
    with_roots: DataFrame,
    pair_test: PairTest,
    block_places: int,
    split_keys: Sequence[Column],
) -> DataFrame:
    """Link the components left after the anchor pass, tiling or splitting to minimize replication."""
    components = with_roots.groupBy("group", "root").agg(
        F.sum("places").alias("places")
    )
    group_stats = components.groupBy("group").agg(
        F.max(struct("places", "root"))["root"].alias("core"),
        ceil(F.max("places") / block_places).alias("n_inner"),
        ceil((F.sum("places") - F.max("places")) / block_places).alias("n_outer"),
    )
    disconnected = SkewAwareLookup(group_stats.filter("n_outer > 0"), ["group"])
    members = disconnected.onto(with_roots, "doc_id")
    should_split = col("n_outer") > len(split_keys)
    if not split_keys or disconnected.rows.filter(should_split).isEmpty():
        return _link_outside_largest_component(members, pair_test)

    subgroups = (
        members.filter(should_split)
        .withColumn("key", explode(array(*split_keys)))
        .filter(col("key") != col("group"))
        .select(xxhash64("group", "key").alias("group"), "doc_id", "payload")
    )
    tile_edges = _link_outside_largest_component(
        members.filter(~should_split), pair_test
    )
    return tile_edges.union(link_within_groups(subgroups, pair_test, block_places))


def _link_outside_largest_component(
    members: DataFrame, pair_test: PairTest
) -> DataFrame:
    """Compare members outside each group's largest component with it and with each other."""
    in_core = col("root") == col("core")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    block, other = col("block"), col("other")
    block_id = when(in_core, n_outer + _block_id(n_inner)).otherwise(_block_id(n_outer))
    tiles = (
        members.withColumn("block", block_id)
        .withColumn(
            "other", _explode_range(when(in_core, n_outer).otherwise(n_outer + n_inner))
        )
        .withColumn("tile", array(least(block, other), greatest(block, other)))
    )
    return _connect_within_tiles(tiles, signum(block - other), pair_test).drop("group")


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _explode_range(limit: Column) -> Column:
    return explode(sequence(lit(0), limit - 1))


def _connect_within_tiles(
    tiles: DataFrame, side: Column, pair_test: PairTest
) -> DataFrame:
    """Link each `root` in a tile to the smallest root reachable through matching pairs.

    Pairs on the same non-zero `side` are skipped because another tile covers them.
    """

    def emit_spanning_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            roots = batch["root"].to_numpy()
            starts = find_run_starts(batch["tile"].to_numpy())
            is_match = pair_test(batch["payload"].to_pylist(), starts)
            min_roots = roots[
                _label_components(roots, batch["side"].to_numpy(), starts, is_match)
            ]
            edges = {
                "group": batch["group"].to_numpy(),
                "doc_id": roots,
                "root": min_roots,
            }
            yield pa.record_batch(edges).filter(min_roots != roots)

    tile_key = xxhash64("group", "tile").alias("tile")
    by_tile = (
        tiles.select(
            tile_key, "group", "root", side.cast("byte").alias("side"), "payload"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "root")
    )
    return map_texts(by_tile, emit_spanning_edges, "group long, doc_id long, root long")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch tile-sorted rows on tile boundaries so that small tiles are processed together."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        starts = find_run_starts(rows["tile"].to_numpy())
        boundaries = starts[
            find_run_starts(byte_offsets(rows["payload"])[starts] // TILE_BATCH_BYTES)
        ]
        yield from (
            rows.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        remainder = [rows.slice(boundary) for boundary in boundaries[-1:]]
    yield from remainder


def _label_components(
    roots: np.ndarray,
    sides: np.ndarray,
    starts: np.ndarray,
    is_match: Callable[..., np.ndarray],
) -> np.ndarray:
    """Label each row with its component's first index, skipping already connected pairs."""
    run_starts = np.union1d(starts, find_run_starts(roots))
    labels = run_starts.repeat(np.diff(run_starts, append=len(roots)))
    for left, right in _iter_pair_batches(starts, len(roots)):
        is_candidate = (labels[left] != labels[right]) & (
            sides[left] * sides[right] <= 0
        )
        left = left[is_candidate]
        right = right[is_candidate]
        matched = is_match(left, right)
        labels = _union_labels(labels, left[matched], right[matched])
    return labels


def _iter_pair_batches(
    starts: np.ndarray, n_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs within each tile, starting with adjacent rows."""
    ends = np.append(starts[1:], n_rows)
    n_following = ends.repeat(ends - starts) - np.arange(n_rows) - 1
    last_offset = 0
    while len(left := np.flatnonzero(n_following > last_offset)):
        offsets = (
            last_offset
            + 1
            + np.arange(max(min(PAIRS_PER_BATCH // len(left), last_offset), 1))
        )
        left_idx, offset_idx = np.nonzero(offsets <= n_following[left, None])
        yield left[left_idx], left[left_idx] + offsets[offset_idx]
        last_offset = offsets[-1]


def _union_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair into its smaller label using vectorized union-find with path compression."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels
