"""Pairwise correlations, clusters and spanning trees for the instruments in each universe.

A self-join on date would produce one row per pair and date. Instead, each series is packed into
one row and universes are partitioned into tiles, whose correlations take a few matrix products. For
clusters and trees, each tile emits only its local spanning forest rather than all of its pairs.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, struct

from heatboard.operators.graph import maximum_spanning_forest
from heatboard.operators.skew import salted_join
from heatboard.operators.tiles import BLOCK_SIZE, build_block_pairs
from heatboard.schemas import SERIES_KEY
from heatboard.workspace import materialize

MIN_SHARED_DATES = 25

# Round correlations before comparing them, so that floating-point error cannot affect edges or ties.
EDGE_DECIMALS = 6

# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4


class Tile(NamedTuple):
    """Pairwise statistics for one tile, with pairs as indices `a < b` into the sorted `codes`.

    `correlation` is NaN if either series is constant.
    """

    codes: pa.Array
    a: np.ndarray
    b: np.ndarray
    n_dates: np.ndarray
    correlation: np.ndarray
    n_same_sign: np.ndarray


def pack_changes(records: DataFrame) -> DataFrame:
    """Collect each series' dates and daily changes into a `points` array, keeping null changes."""
    points = collect_list(struct("trade_date", "change_pct")).alias("points")
    return records.groupBy(*SERIES_KEY).agg(points)


def correlate_pairs(records: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute the Pearson correlation of daily changes for each code pair over its shared dates."""

    def build_pairs(tile: Tile) -> dict:
        return {
            "code_a": tile.codes.take(tile.a),
            "code_b": tile.codes.take(tile.b),
            "n_dates": tile.n_dates,
            "correlation": pa.array(tile.correlation, from_pandas=True),
            "n_same_sign": tile.n_same_sign,
        }

    schema = "code_a string, code_b string, n_dates bigint, correlation double, n_same_sign bigint"
    return _map_tiles(records, block_size, build_pairs, schema).drop("is_whole")


def spanning_trees(records: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute the maximum spanning forest of each universe's correlation graph.

    An edge excluded from its tile's forest cannot be in the global forest, so only the local forest
    edges of multi-tile universes need to be merged.
    """

    def build_forest(tile: Tile) -> dict:
        edges, _ = _local_forest(tile, -np.inf)
        return {
            "code_a": tile.codes.take(tile.a[edges]),
            "code_b": tile.codes.take(tile.b[edges]),
            "correlation": tile.correlation[edges].round(EDGE_DECIMALS),
        }

    schema = "code_a string, code_b string, correlation double"
    local_edges = materialize(_map_tiles(records, block_size, build_forest, schema))
    single_tile = local_edges.where("is_whole").drop("is_whole")
    multi_tile = local_edges.where("NOT is_whole")
    if multi_tile.isEmpty():
        return single_tile
    return single_tile.unionByName(
        maximum_spanning_forest(multi_tile, "universe_id", "correlation").edges
    )


def cluster_codes(
    records: DataFrame, min_correlation: float = 0.6, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find connected components of strongly correlated codes, labelled by their smallest code."""

    def build_clusters(tile: Tile) -> dict:
        _, labels = _local_forest(tile, min_correlation)
        is_linked = tile.correlation.round(EDGE_DECIMALS) >= min_correlation
        endpoints = np.concatenate([tile.a[is_linked], tile.b[is_linked]])
        return {
            "code": tile.codes,
            "cluster_code": tile.codes.take(labels),
            "cluster_size": np.bincount(labels)[labels],
            "n_links": np.bincount(endpoints, minlength=len(labels)),
        }

    schema = "code string, cluster_code string, cluster_size bigint, n_links bigint"
    local_clusters = materialize(
        _map_tiles(records, block_size, build_clusters, schema)
    )
    single_tile = local_clusters.where("is_whole").drop("is_whole")
    multi_tile = local_clusters.where("NOT is_whole")
    return (
        single_tile
        if multi_tile.isEmpty()
        else single_tile.unionByName(_merge_clusters(multi_tile))
    )


def _merge_clusters(local_clusters: DataFrame) -> DataFrame:
    """Merge per-tile clusters into connected components for each universe."""
    cluster_key = ["universe_id", "part"]
    edges = local_clusters.where("code != cluster_code").selectExpr(
        "universe_id", "cluster_code AS code_a", "code AS code_b", "1 AS weight"
    )
    members = maximum_spanning_forest(edges.distinct(), "universe_id", "weight").members
    codes = materialize(
        local_clusters.groupBy(*SERIES_KEY)
        .agg(F.sum("n_links").alias("n_links"))
        .join(members, list(SERIES_KEY), "left")
        .withColumn("part", coalesce("part", "code"))
    )
    clusters = codes.groupBy(*cluster_key).agg(
        F.min("code").alias("cluster_code"), count("*").alias("cluster_size")
    )
    return salted_join(codes, clusters, cluster_key, ["code"]).drop("part")


def _map_tiles(
    records: DataFrame, block_size: int, summarise: Callable[[Tile], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for universe_id, is_whole, left, right in zip(*batch.columns, strict=True):
                rows = pa.record_batch(
                    summarise(_correlate_tile(left.values, right.values))
                )
                rows = rows.add_column(
                    0, "universe_id", pa.repeat(universe_id, len(rows))
                )
                yield rows.append_column("is_whole", pa.repeat(is_whole, len(rows)))

    tiles = build_block_pairs(pack_changes(records), ["universe_id"], block_size)
    return tiles.mapInArrow(
        process_batches, f"universe_id bigint, {schema}, is_whole boolean"
    )


def _correlate_tile(left: pa.StructArray, right: pa.StructArray) -> Tile:
    """Correlate all pairs across `left` and `right`, or within `left` if `right` is empty."""
    members = pa.concat_arrays([left, right])
    changes = _change_matrix(members.field("points"))
    right_offset = len(left) if len(right) else 0
    x = changes[: len(left)]
    y = changes[right_offset:]

    n_shared = _count_overlaps(~np.isnan(x), ~np.isnan(y))
    a, b = np.nonzero(
        (n_shared if len(right) else np.triu(n_shared, 1)) >= MIN_SHARED_DATES
    )
    n_same_sign = _count_overlaps(x > 0, y > 0) + _count_overlaps(x < 0, y < 0)

    codes = members.field("code")
    ranks = pc.rank(codes).to_numpy().astype(int) - 1
    low, high = np.sort([ranks[a], ranks[right_offset + b]], axis=0)
    return Tile(
        codes.sort(), low, high, n_shared[a, b], _pearson(x, y, a, b), n_same_sign[a, b]
    )


def _change_matrix(series: pa.ListArray) -> np.ndarray:
    """Pivot daily changes into a series-by-date matrix, with NaN for missing values."""
    points = series.flatten()
    dates, col_indices = np.unique(
        points.field("trade_date").cast(pa.int32()), return_inverse=True
    )
    changes = np.full((len(series), len(dates)), np.nan)
    row_indices = series.value_parent_indices().to_numpy()
    changes[row_indices, col_indices] = points.field("change_pct").to_numpy(
        zero_copy_only=False
    )
    return changes


def _count_overlaps(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each pair of rows from `x` and `y`, count the columns in which both are true."""
    return (x.astype(float) @ y.T).astype(int)


def _pearson(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Correlate the rows `x[a]` and `y[b]` using pairwise-complete observations."""
    has_x = 1.0 - np.isnan(x)
    has_y = 1.0 - np.isnan(y)
    xs, ys = np.nan_to_num(x), np.nan_to_num(y)

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left @ right.T)[a, b]

    n = dot(has_x, has_y)
    sum_x = dot(xs, has_y)
    sum_y = dot(has_x, ys)
    sum_sq_x = dot(xs**2, has_y)
    sum_sq_y = dot(has_x, ys**2)
    sq_dev_x = sum_sq_x - sum_x**2 / n
    sq_dev_y = sum_sq_y - sum_y**2 / n
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = (dot(xs, ys) - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)

    # Sums cannot distinguish constant from near-constant series, so recompute those pairs directly.
    is_unstable = (sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for pair in np.flatnonzero(is_unstable):
        values = np.stack([x[a[pair]], y[b[pair]]])
        values = values[:, ~np.isnan(values).any(axis=0)]
        correlation[pair] = (
            np.corrcoef(values)[0, 1] if np.ptp(values, axis=1).all() else np.nan
        )
    return correlation.clip(-1, 1)


def _local_forest(tile: Tile, min_correlation: float) -> tuple[np.ndarray, np.ndarray]:
    """Build a tile's maximum spanning forest with Kruskal's algorithm.

    Returns the indices of the selected pairs and, per code, the smallest index in its component.
    """
    weights = tile.correlation.round(EDGE_DECIMALS)
    pending = np.flatnonzero(weights >= min_correlation)
    pending = pending[np.lexsort((tile.b[pending], tile.a[pending], -weights[pending]))]
    labels, edges = np.arange(len(tile.codes)), []
    while len(pending):
        for pair in pending[: len(labels)]:
            low, high = sorted((labels[tile.a[pair]], labels[tile.b[pair]]))
            if low != high:
                labels[labels == high] = low
                edges.append(pair)
        pending = pending[labels[tile.a[pending]] != labels[tile.b[pending]]]
    return np.array(edges, dtype=int), labels
