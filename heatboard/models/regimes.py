"""Market regimes, identified by k-means clustering on the seven standardised indicators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from heatboard.functions.numeric import finite_or_null
from heatboard.schemas import INDICATORS

MAX_PASSES = 50

# The fit has converged once another iteration would reassign at most this fraction of the points.
SETTLED_SHARE = 0.015

Point = Sequence[float]


@dataclass(frozen=True)
class Regimes:
    """A fitted k-means model, with regimes ordered by mean RSI.

    `centres` are used to assign standardised points to regimes, and `means` holds the mean of the
    points assigned to each regime.
    """

    offsets: Point
    scales: Point
    centres: Sequence[Point]
    means: Sequence[Point]

    def assign(self, records: DataFrame) -> DataFrame:
        """Add the `regime` of each complete record."""
        points = records.withColumn(
            "_point", _standardise_indicators(self.offsets, self.scales)
        )
        return points.withColumn("regime", _nearest_centre(self.centres)).drop("_point")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per indicator, with one array element per regime."""
        rows = [
            (
                name,
                offset,
                scale,
                [c[i] for c in self.centres],
                [m[i] for m in self.means],
            )
            for i, (name, offset, scale) in enumerate(
                zip(INDICATORS, self.offsets, self.scales)
            )
        ]
        schema = (
            "indicator string, offset double, scale double, "
            "centres array<double>, means array<double>"
        )
        return spark.createDataFrame(rows, schema).repartition(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Regimes":
        """Load a model serialised by `to_table`."""
        rows = sorted(table.collect(), key=lambda row: INDICATORS.index(row.indicator))
        return cls(
            [row.offset for row in rows],
            [row.scale for row in rows],
            list(zip(*(row.centres for row in rows))),
            list(zip(*(row.means for row in rows))),
        )


def fit_regimes(records: DataFrame, k: int = 6) -> Regimes:
    """Fit k regimes to complete records, which should be cheap to scan once per iteration.

    Every step uses the full dataset. MLlib's k-means initialises the centres, and Lloyd's algorithm
    runs until convergence, raising `ArithmeticError` if it does not converge. Empty clusters are
    reseeded one at a time with the point farthest from its centre.
    """
    offsets, scales = _fit_scaler(records)
    points = records.select(_standardise_indicators(offsets, scales).alias("_point"))
    centres, means = _run_lloyd(points, _seed_centres(points, k))
    for _ in range(MAX_PASSES):
        farthest_point = (
            _find_farthest_point(points, centres) if len(centres) < k else None
        )
        if farthest_point is None:
            break
        centres, means = _run_lloyd(points, [*means, farthest_point])
    order = sorted(
        range(len(means)), key=lambda regime: means[regime][INDICATORS.index("rsi")]
    )
    return Regimes(
        offsets, scales, [centres[i] for i in order], [means[i] for i in order]
    )


def _run_lloyd(
    points: DataFrame, centres: list[Point]
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm and return the centres and means of the non-empty regimes."""
    regimes = _lloyd_pass(points, centres, [])
    for _ in range(MAX_PASSES):
        previous_centres = [centres[regime.regime] for regime in regimes]
        centres = [regime.mean for regime in regimes]
        regimes = _lloyd_pass(points, centres, previous_centres)
        n_moved, n_total = (
            sum(regime[name] for regime in regimes) for name in ("moved", "size")
        )
        if n_moved <= SETTLED_SHARE * n_total:
            return previous_centres, centres
    raise ArithmeticError(f"The regimes did not settle in {MAX_PASSES} passes")


def _fit_scaler(records: DataFrame) -> tuple[Point, Point]:
    """Return each indicator's mean and unit-variance scale factor (0 for a constant indicator)."""
    means = [avg(name) for name in INDICATORS]
    scales = [
        when(F.min(name) < F.max(name), try_divide(lit(1), stddev_pop(name)))
        for name in INDICATORS
    ]

    def to_finite_array(values: list[Column]) -> Column:
        return array(*(zeroifnull(finite_or_null(value)) for value in values))

    return tuple(records.agg(to_finite_array(means), to_finite_array(scales)).first())


def _standardise_indicators(offsets: Point, scales: Point) -> Column:
    scaler_params = zip(INDICATORS, offsets, scales, strict=True)
    return struct(
        *(
            ((col(name) - offset) * scale).alias(name)
            for name, offset, scale in scaler_params
        )
    )


def _squared_distances(centres: Sequence[Point]) -> Column:
    def squared_distance(centre: Point) -> Column:
        diffs = [
            f"(_point.{name} - {value!r}D)" for name, value in zip(INDICATORS, centre)
        ]
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return array(*map(squared_distance, centres)).cast("array<double>")


def _nearest_centre(centres: Sequence[Point]) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _seed_centres(points: DataFrame, k: int) -> list[Point]:
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector(array("_point.*")).alias("features"))
    model = KMeans(k=k, seed=0, maxIter=40, tol=0.005).fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def _lloyd_pass(
    points: DataFrame, centres: Sequence[Point], previous: Sequence[Point]
) -> list[Row]:
    """Return each non-empty regime's size, mean and count of points reassigned since `previous`."""
    regimes = (
        points.withColumns(
            {"regime": _nearest_centre(centres), "before": _nearest_centre(previous)}
        )
        .groupBy("regime")
        .agg(
            count("*").alias("size"),
            count_if(col("regime") != col("before")).alias("moved"),
            array(*(avg(f"_point.{name}") for name in INDICATORS)).alias("mean"),
        )
    )
    return sorted(regimes.collect())


def _find_farthest_point(points: DataFrame, centres: Sequence[Point]) -> Point | None:
    """Return the point farthest from its centre among regimes with distinct points, or None."""
    farthest = F.max(
        struct(array_min(_squared_distances(centres)).alias("distance"), "_point")
    )
    splittable_regimes = (
        points.groupBy(_nearest_centre(centres))
        .agg(
            farthest.alias("stray"),
            (F.min("_point") != F.max("_point")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    farthest_point = splittable_regimes.agg(F.max("stray")["_point"]).first()[0]
    return farthest_point and list(farthest_point)
