"""Bar revision history (SCD Type 2), for reproducing the inputs of a past run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from heatboard.functions.rolling import unbounded_window
from heatboard.operators.skew import transform_by_skew, with_row_number
from heatboard.operators.versions import clean_bars
from heatboard.schemas import BAR_KEY, BAR_VERSION
from heatboard.workspace import materialize

VALUE_COLUMNS = ("close_price", "volume")


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Collapse a bar's consecutive deliveries with equal values into one row with a validity range.

    Most bars have few deliveries and use a single window. Bars with too many deliveries for one
    task use self-joins on the delivery number instead, which produce the same result.
    """
    return transform_by_skew(
        clean_bars(deliveries),
        BAR_KEY,
        _build_history_by_window,
        _build_history_by_joins,
    )


def _build_history_by_window(deliveries: DataFrame) -> DataFrame:
    bar_window = Window.partitionBy(*BAR_KEY).orderBy(*BAR_VERSION)
    # Duplicate deliveries share a position, and only the first of them can start a version.
    version_starts = (
        deliveries.withColumns(
            {
                "position": dense_rank().over(bar_window),
                "previous": lag(struct(*VALUE_COLUMNS)).over(bar_window),
            }
        )
        .withColumn("end", F.max("position").over(unbounded_window(bar_window)) + 1)
        .filter(~struct(*VALUE_COLUMNS).eqNullSafe(col("previous")))
    )
    return _to_history_schema(
        version_starts.withColumns(
            {
                "version_no": row_number().over(bar_window),
                "valid_to": lead("fetched_at").over(bar_window),
                "next_position": coalesce(lead("position").over(bar_window), "end"),
            }
        )
    )


def _build_history_by_joins(deliveries: DataFrame) -> DataFrame:
    deduped = deliveries.dropDuplicates(["bar_id"])
    numbered = materialize(with_row_number(deduped, BAR_KEY, BAR_VERSION, "position"))
    previous_values = numbered.select(
        *BAR_KEY,
        (col("position") + 1).alias("position"),
        struct(*VALUE_COLUMNS).alias("previous"),
    )
    # The full join adds a sentinel row after the last delivery, which closes the last version.
    version_starts = numbered.join(
        previous_values, [*BAR_KEY, "position"], "full"
    ).filter(isnull("bar_id") | ~struct(*VALUE_COLUMNS).eqNullSafe(col("previous")))
    versions = materialize(
        with_row_number(version_starts, BAR_KEY, ["position"], "version_no")
    )
    next_versions = versions.select(
        *BAR_KEY,
        (col("version_no") - 1).alias("version_no"),
        col("fetched_at").alias("valid_to"),
        col("position").alias("next_position"),
    )
    return _to_history_schema(versions.join(next_versions, [*BAR_KEY, "version_no"]))


def _to_history_schema(versions: DataFrame) -> DataFrame:
    return versions.select(
        *BAR_KEY,
        col("version_no").cast("long"),
        *VALUE_COLUMNS,
        col("fetched_at").alias("valid_from"),
        "valid_to",
        (col("next_position") - col("position")).cast("long").alias("n_deliveries"),
    )
