"""Skew-aware joins, rankings and medians that stay parallel when one group dominates the data.

A deduplicated series has at most one row per trading day, so its window partition is small. A
universe, a market day or the deliveries of one bar have no such bound, and use these operators
instead of a plain window or join.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from heatboard.functions.rolling import cumulative_window
from heatboard.workspace import materialize, stage_to_table

SKEW_THRESHOLD_SETTING = "spark.heatboard.minHeavyRows"
SKEW_THRESHOLD_ROWS = 50_000
NUM_SALTS = 1024
MAX_BROADCAST_ROWS = 100_000
ROWS_PER_TASK_SETTING = "spark.heatboard.taskRows"
ROWS_PER_TASK = 500_000

# Expected number of rows sampled from a group at the skew threshold.
SKEW_SAMPLE_ROWS = 100

SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def detect_skewed_groups(
    df: DataFrame, keys: Sequence[str], min_rows: int = SKEW_THRESHOLD_ROWS
) -> Column | None:
    """Return a predicate matching the rows of skewed groups, or None if there are none.

    A group is skewed if it has more than `min_rows` rows and would fill half a shuffle partition on
    its own, so there are at most two per partition. Sizes are estimated from a random sample and
    only affect the execution strategy, not the result. A single string or integer key is matched
    by value, so that the predicate and its negation can be pushed down to the scan.
    """
    conf = df.sparkSession.conf
    min_rows = min(min_rows, int(conf.get(SKEW_THRESHOLD_SETTING, str(min_rows))))
    max_skewed_groups = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(SKEW_SAMPLE_ROWS / min_rows, 1.0)
    supports_pushdown = len(keys) == 1 and dict(df.dtypes)[keys[0]] in (
        "string",
        "int",
        "bigint",
    )
    group_key = col(keys[0]) if supports_pushdown else xxhash64(*keys)
    sample = df.select(struct(group_key).alias("group")).sample(fraction, seed=0)
    top_counts = dict(
        sample.rollup("group")
        .count()
        .orderBy(desc("count"))
        .take(max_skewed_groups + 1)
    )
    threshold = max(min_rows * fraction, top_counts.pop(None, 0) / max_skewed_groups)
    skewed_keys = [key for (key,), size in top_counts.items() if size > threshold]
    if not skewed_keys:
        return None
    matches_key = group_key.isin([key for key in skewed_keys if key is not None])
    return (
        matches_key | group_key.isNull()
        if None in skewed_keys
        else matches_key & group_key.isNotNull()
    )


def transform_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    default_transform: Transform,
    skewed_transform: Transform,
) -> DataFrame:
    """Apply `skewed_transform` to skewed groups and the cheaper `default_transform` to the rest."""
    is_skewed = detect_skewed_groups(df, keys)
    if is_skewed is None:
        return default_transform(df)
    return default_transform(df.filter(~is_skewed)).unionByName(
        skewed_transform(df.filter(is_skewed))
    )


def estimate_num_partitions(df: DataFrame, n_rows: int | None = None) -> list[int]:
    """Estimate a partition count that bounds rows per task, counting `df` if `n_rows` is omitted.

    Spark sizes partitions by compressed bytes and never adds any, so narrow rows can exhaust task
    memory. Unpack the list before the keys in `repartition`; it is empty if one partition is enough.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    return (
        [max(n_partitions, spark.sparkContext.defaultParallelism)]
        if n_partitions > 1
        else []
    )


def aggregate_with_single_shuffle(
    df: DataFrame, keys: Sequence[str], aggregate: Transform
) -> DataFrame:
    """Run chained aggregations, each grouped by at least `keys`, with a single shuffle.

    Skewed groups keep the chain's own shuffles so that they are partially aggregated before each.
    """
    return transform_by_skew(
        df, keys, lambda non_skewed: aggregate(non_skewed.repartition(*keys)), aggregate
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, salting skewed keys to spread them over tasks.

    Lookup rows are only replicated for groups with more rows than salts, so the replicas never
    outnumber the group's rows. `df` is scanned twice and should be cheap to read.
    """
    is_skewed = detect_skewed_groups(df, join_keys, NUM_SALTS)
    if is_skewed is None:
        return df.join(lookup, list(join_keys), how)
    n_salts = when(is_skewed, NUM_SALTS).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*salt_columns), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column` if given.

    Spark plans this as a partial group limit: each task keeps n rows per group before the shuffle,
    so a group of any size reaches the window as at most n rows per task.
    """
    column_name = rank_column or "_position"
    numbered = df.withColumn(
        column_name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = numbered.filter(col(column_name) <= n)
    return top_rows if rank_column else top_rows.drop(column_name)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add the running total of `amount` within each group. `order_by` must have no ties.

    Skewed groups are range-partitioned. Each partition computes its own running total and adds
    the group's total from the preceding partitions.
    """

    def sum_by_window(non_skewed: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return non_skewed.withColumn(
            output_column, F.sum(amount).over(cumulative_window(group_window))
        )

    def sum_by_ranges(skewed: DataFrame) -> DataFrame:
        # Range bounds are sampled, so materialize to give both branches the same partitioning.
        partitioned = skewed.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
        with_totals = with_bucketed_running_total(
            materialize(partitioned), keys, ["_range"], order_by, amount, output_column
        )
        return with_totals.drop("_range")

    return transform_by_skew(materialize(df), keys, sum_by_window, sum_by_ranges)


def with_bucketed_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket_columns: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add a running total over groups already split into ordered buckets by `bucket_columns`."""
    cumulative_total = F.sum("_total").over(
        cumulative_window(Window.partitionBy(*keys).orderBy(*bucket_columns))
    )
    offsets = (
        df.groupBy(*keys, *bucket_columns)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *keys, *bucket_columns, (cumulative_total - col("_total")).alias("_offset")
        )
    )
    bucket_running_total = F.sum(amount).over(
        cumulative_window(Window.partitionBy(*keys, *bucket_columns).orderBy(*order_by))
    )
    total = (col("_offset") + bucket_running_total).alias(output_column)
    return df.join(offsets, [*keys, *bucket_columns]).select(*df.columns, total)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_column: str
) -> DataFrame:
    """Number the rows of each group from 1. `order_by` must have no ties."""
    return with_running_total(df, keys, order_by, lit(1), output_column)


def with_ranks(
    df: DataFrame, keys: Sequence[str], scores: Mapping[str, Column]
) -> DataFrame:
    """Add a struct per named score with the row's `rank` in its group and the number of `peers`.

    The lowest score has rank 1 and ties share a rank. Rows with a null score get a null struct and
    are excluded from the peer count. For skewed groups, only the distinct scores are sorted.
    """

    def rank_by_window(non_skewed: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        rank_columns = {}
        for name in scores:
            rank = F.rank().over(group_window.orderBy(asc_nulls_last(name)))
            rank_columns[name] = when(
                isnotnull(name), _rank_struct(rank, count(name).over(group_window))
            )
        return non_skewed.withColumns(rank_columns)

    def rank_by_distinct_scores(skewed: DataFrame) -> DataFrame:
        for name in scores:
            skewed = materialize(_rank_from_counts(skewed, keys, name))
        return skewed

    scored = materialize(df.withColumns(dict(scores)))
    return transform_by_skew(scored, keys, rank_by_window, rank_by_distinct_scores)


def _rank_from_counts(
    df: DataFrame, keys: Sequence[str], score_column: str
) -> DataFrame:
    score_counts = (
        df.filter(isnotnull(score_column))
        .groupBy(*keys, score_column)
        .agg(count("*").alias("_ties"))
    )
    score_counts = materialize(
        with_running_total(score_counts, keys, [score_column], col("_ties"), "_reached")
    )
    peer_counts = score_counts.groupBy(*keys).agg(F.max("_reached").alias("_peers"))
    rank = _rank_struct(col("_reached") - col("_ties") + 1, col("_peers"))
    score_ranks = salted_join(score_counts, peer_counts, keys, [score_column]).select(
        *keys, score_column, rank.alias("_place")
    )
    ranked = salted_join(df, score_ranks, [*keys, score_column], df.columns, "left")
    return ranked.withColumn(score_column, col("_place")).select(*df.columns)


def _rank_struct(rank: Column, peer_count: Column) -> Column:
    return struct(rank.cast("long").alias("rank"), peer_count.alias("peers"))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of non-null values for a few, possibly very large, groups.

    Approximate percentiles bound the median. Clamping values to those bounds preserves the median
    and lets about 99% of them be counted instead of sorted. `df` is scanned twice.
    """
    df = df.filter(isnotnull(value_column))
    bounds = df.groupBy(*keys).agg(
        count("*").alias("_size"),
        percentile_approx(value_column, [0.495, 0.505]).alias("_bracket"),
    )
    clamped = least(greatest(value_column, col("_bracket")[0]), col("_bracket")[1])
    value_counts = (
        df.join(broadcast_if_small(bounds), list(keys))
        .groupBy(*keys, "_size", clamped.alias(value_column))
        .agg(count("*").alias("_ties"))
    )
    midpoint = col("_size") / 2
    cumulative_count = col("_reached")
    return (
        with_running_total(value_counts, keys, [value_column], col("_ties"), "_reached")
        .filter(
            (cumulative_count >= midpoint)
            & (cumulative_count - col("_ties") <= midpoint)
        )
        .groupBy(*keys)
        .agg(avg(value_column).alias(output_column))
    )


def broadcast_if_small(
    narrow_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Stage a join input and mark it for broadcast if it has at most `max_rows` rows."""
    staged = stage_to_table(narrow_df)
    return broadcast(staged) if staged.count() <= max_rows else staged
