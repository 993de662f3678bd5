"""Deduplicate deliveries and revisions of bars and records to their latest version."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc_nulls_first,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
)

from heatboard.functions.numeric import finite_or_null
from heatboard.operators.skew import (
    SortOrder,
    transform_by_skew,
    estimate_num_partitions,
    top_n_per_group,
)
from heatboard.schemas import BAR_KEY, BAR_VERSION, MEASURES, RECORD_VERSION, SERIES_KEY


def dedup_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by `version_cols`, ranking nulls above all other values.

    Older versions are dropped before the shuffle, so a hot key shuffles only one row per task.
    """
    return top_n_per_group(
        df, keys, [desc_nulls_first(name) for name in version_cols], 1
    )


def dedup_latest_per_day(
    df: DataFrame,
    series_keys: Sequence[str],
    version_cols: Sequence[str],
    range_order: SortOrder = (),
) -> DataFrame:
    """Keep the latest row per series and `trade_date`, partitioned and sorted for windowing.

    Deduplication and downstream window functions share one shuffle by series. Skewed series are
    first reduced to one row per day, with that work distributed across all tasks.

    `range_order` is a sort order over the series keys and the date. If given, rows are instead
    range-partitioned into bounded partitions, so a sort in that order reuses the shuffle.
    """

    def deduplicate(versions: DataFrame) -> DataFrame:
        return dedup_latest(versions, [*series_keys, "trade_date"], version_cols)

    partially_deduped = transform_by_skew(
        df, series_keys, lambda unskewed_df: unskewed_df, deduplicate
    )
    if range_order:
        return deduplicate(
            partially_deduped.repartitionByRange(
                *estimate_num_partitions(df), *range_order
            )
        )
    return deduplicate(partially_deduped.repartition(*series_keys))


def latest_values(value_cols: Sequence[str], version_cols: Sequence[str]) -> Column:
    """Aggregate to a struct of `value_cols` from the row that `dedup_latest` would keep."""
    sort_keys = [expr for name in version_cols for expr in (isnull(name), col(name))]
    return max_by(struct(*value_cols), struct(*sort_keys))


def dedup_with_version_count(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key and add `n_versions`, the key's count of distinct version IDs.

    The ID is the last of `version_cols`; rows with the same ID are duplicates.
    """
    value_cols = [name for name in df.columns if name not in (*keys, "n_versions")]

    def dedup_by_window(unskewed_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, version_cols))
        window_exprs = {
            "n_versions": dense_rank().over(window).cast("long"),
            "is_latest": lead(version_cols[-1]).over(window).isNull(),
        }
        return (
            unskewed_df.withColumns(window_exprs)
            .filter("is_latest")
            .select(*keys, *value_cols, "n_versions")
        )

    def dedup_by_aggregation(skewed_df: DataFrame) -> DataFrame:
        return (
            skewed_df.dropDuplicates([version_cols[-1], *keys])
            .groupBy(*keys)
            .agg(
                latest_values(value_cols, version_cols).alias("latest"),
                count("*").alias("n_versions"),
            )
            .select(*keys, "latest.*", "n_versions")
        )

    return transform_by_skew(df, keys, dedup_by_window, dedup_by_aggregation)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `ValueError` if any key is duplicated."""
    duplicate = df.groupBy(*keys).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(f"Keys must be unique, but found {duplicate.asDict()}")


def union_records(*dfs: DataFrame) -> DataFrame:
    """Union feeds or batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def clean_bars(deliveries: DataFrame) -> DataFrame:
    """Replace non-finite close prices with nulls."""
    return deliveries.withColumn("close_price", finite_or_null("close_price"))


def current_bars(deliveries: DataFrame, is_by_code: bool = False) -> DataFrame:
    """Return the latest delivery per code and day, even if an older one had better values.

    Set `is_by_code` to skip repartitioning when the input is already partitioned by code.
    """
    if is_by_code:
        return clean_bars(dedup_latest(deliveries, BAR_KEY, BAR_VERSION))
    return clean_bars(dedup_latest_per_day(deliveries, ["code"], BAR_VERSION))


def priced_bars(deliveries: DataFrame) -> DataFrame:
    """Return the current bars with a positive close, as required for ratios and logarithms."""
    return current_bars(deliveries).filter(col("close_price") > 0)


def validate_records(records: DataFrame) -> DataFrame:
    """Drop records without a `trade_date` and replace non-finite measures with nulls.

    A missing `updated_at` column is filled with nulls. If the `trade_date` column is missing, the
    result is empty.
    """
    input_cols = records.columns
    optional_types = {"trade_date": "date", "updated_at": "timestamp_ntz"}
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in input_cols
    }
    clean_measures = {
        name: finite_or_null(name) for name in MEASURES if name in input_cols
    }
    return records.withColumns({**missing_cols, **clean_measures}).filter(
        isnotnull("trade_date")
    )


def current_records(records: DataFrame, range_order: SortOrder = ()) -> DataFrame:
    """Return the latest version per universe, code and day.

    The result is partitioned by series, or range-partitioned by `range_order` if given.
    """
    return dedup_latest_per_day(
        validate_records(records), SERIES_KEY, RECORD_VERSION, range_order
    )


def get_latest_snapshot(
    records: DataFrame,
    group_cols: Sequence[str] = ("universe_id",),
    version_cols: Sequence[str] = RECORD_VERSION,
) -> DataFrame:
    """Return the latest version of each code's most recent record, regardless of its age."""
    return dedup_latest(records, [*group_cols, "code"], ["trade_date", *version_cols])
