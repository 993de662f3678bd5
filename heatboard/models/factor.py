"""First principal component of each universe's daily changes.

The correlation matrix of n codes is Z Z' for their standardised series Z, and has the same non-zero
eigenvalues as Z'Z, whose size depends only on the number of dates. A tall-and-skinny QR (TSQR)
reduces each shard of Z to a triangular factor with the same Z'Z, so the n-by-n matrix is never
formed and no single task processes all of a large universe.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    sqrt,
    xxhash64,
    zip_with,
)

from heatboard.operators.correlation import pack_changes
from heatboard.operators.skew import salted_join
from heatboard.operators.tiles import BLOCK_SIZE
from heatboard.operators.timeline import with_universe_date_axis
from heatboard.schemas import SERIES_KEY
from heatboard.workspace import materialize


def compute_leading_factor(
    records: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each non-constant series' `loading` on its universe's first principal component.

    Missing changes are filled with 0. Loadings have unit norm and a non-negative sum.
    """
    universe_key = ["universe_id"]
    aligned = with_universe_date_axis(pack_changes(records), "points.trade_date")
    series = materialize(
        aligned.select(*SERIES_KEY, _standardise_series("points", "axis").alias("row"))
    )
    series = series.filter(isnotnull("row"))
    sizes = (
        series.groupBy(*universe_key)
        .agg(count("*").alias("n_codes"))
        .filter("n_codes >= 2")
    )

    # The square root balances the load between the per-shard tasks and the final merge.
    shard = pmod(xxhash64("code"), ceil(sqrt(col("n_codes") / block_size)))
    factors = (
        salted_join(series, sizes, universe_key, ["code"])
        .select(
            *universe_key,
            "n_codes",
            shard.alias("shard"),
            "row",
            lit(1.0).alias("weight"),
        )
        .groupBy(*universe_key, "n_codes", "shard")
        .applyInArrow(
            _reduce_block,
            "universe_id bigint, n_codes bigint, row array<double>, weight double",
        )
        .groupBy(*universe_key, "n_codes")
        .applyInArrow(
            _solve_leading_component,
            "universe_id bigint, n_codes bigint, eigenvalue double, direction array<double>",
        )
    )
    products = zip_with("row", "direction", lambda z, v: z * v)
    return salted_join(series, factors, universe_key, ["code"]).select(
        *SERIES_KEY,
        aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("loading"),
        (col("eigenvalue") / col("n_codes")).alias("explained_share"),
        "n_codes",
    )


def _standardise_series(points_col: str, axis_col: str) -> Column:
    """Align a series to its date axis, centre it and scale it to unit norm; null if constant."""

    def standardise(points: pa.StructArray, axis: pa.Array) -> np.ndarray | None:
        values = np.zeros(len(axis))
        indices = np.searchsorted(
            axis.cast(pa.int32()), points.field("trade_date").cast(pa.int32())
        )
        values[indices] = points.field("change_pct").fill_null(0.0)
        centred = values - values.mean()
        return centred / np.linalg.norm(centred) if np.ptp(values) else None

    @arrow_udf("array<double>")
    def standardise_batch(series: pa.Array, axes: pa.Array) -> pa.Array:
        rows = [
            standardise(points.values, axis.values)
            for points, axis in zip(series, axes, strict=True)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return standardise_batch(points_col, axis_col)


def _incremental_qr(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Reduce batches of rows to their QR factor R, which preserves the Gram matrix.

    `weight` is appended as the last column, so that `weight @ rows` remains the sum of all series.
    """
    reduced = None
    for batch in batches:
        rows = batch["row"].flatten().to_numpy().reshape(len(batch), -1)
        rows = np.column_stack([rows, batch["weight"]])
        reduced = rows if reduced is None else np.vstack([reduced, rows])
        if len(reduced) > reduced.shape[1]:
            reduced = np.linalg.qr(reduced, mode="r")
    return reduced[:, :-1], reduced[:, -1]


def _reduce_block(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, weights = _incremental_qr(batches)
    yield _build_keyed_batch(key, len(rows), row=list(rows), weight=weights)


def _solve_leading_component(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, weights = _incremental_qr(batches)
    _, singular_values, vt = np.linalg.svd(rows, full_matrices=False)
    sign = -1.0 if weights @ rows @ vt[0] < 0 else 1.0
    yield _build_keyed_batch(
        key,
        1,
        eigenvalue=[singular_values[0] ** 2],
        direction=[sign * vt[0] / singular_values[0]],
    )


def _build_keyed_batch(
    key: tuple[pa.Scalar, ...], n_rows: int, **columns
) -> pa.RecordBatch:
    universe_id, n_codes = (pa.repeat(value, n_rows) for value in key[:2])
    return pa.record_batch({"universe_id": universe_id, "n_codes": n_codes, **columns})
