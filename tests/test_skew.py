"""Check skew-handling operators against their standard equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    log,
    randn,
    row_number,
    spark_partition_id,
)

from heatboard.models.factor import compute_leading_factor
from heatboard.operators import correlation, skew
from heatboard.operators.graph import maximum_spanning_forest
from heatboard.operators.versions import dedup_latest
from tests.brute_force import group_rows
from tests.compare import assert_same_rows, explain_plan, collect_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build a skewed DataFrame with a third of its rows in group 0 and many tied scores."""
    rng = random.Random(2)
    scores = [None, -0.0, 0.0, *(n / 4 for n in range(40))]
    rows = [
        (n, 0 if n % 3 == 0 else 1 + n % 50, rng.choice(scores)) for n in range(901)
    ]
    return spark.createDataFrame(rows, "id long, team long, score double")


def test_skew_detection_flags_only_large_disproportionate_groups(lopsided):
    assert skew.detect_skewed_groups(lopsided, ["team"]) is None
    skewed_df = lopsided.filter(
        skew.detect_skewed_groups(lopsided, ["team"], min_rows=2)
    )
    assert {row["team"] for row in collect_rows(skewed_df)} == {0}


def test_salted_join_spreads_skewed_key_across_partitions(
    lopsided, configure, split_early
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    counts_df = lopsided.filter("team != 7").groupBy("team").count()
    joined_df = skew.salted_join(lopsided, counts_df, ["team"], ["id"], "left")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(lopsided.join(counts_df, "team", "left"))
    )
    partitions = group_rows(
        collect_rows(joined_df.select(spark_partition_id().alias("task"))), "task"
    )
    assert max(map(len, partitions.values())) < 250


def test_dedup_latest_drops_older_versions_before_shuffle(lopsided):
    pre_shuffle_plan = explain_plan(dedup_latest(lopsided, ["team"], ["id"])).split(
        "Exchange"
    )[1]
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_row_numbers_across_range_partitions_match_window_function(
    lopsided, split_early
):
    order_by = [desc("score"), "id"]
    expected = (
        row_number().over(Window.partitionBy("team").orderBy(*order_by)).cast("long")
    )
    numbered_df = skew.with_row_number(lopsided, ["team"], order_by, "n")
    assert_same_rows(
        collect_rows(numbered_df), collect_rows(lopsided.withColumn("n", expected))
    )


def test_with_ranks_handles_ties_and_nulls(lopsided, split_early):
    rows = collect_rows(
        skew.with_ranks(lopsided, ["team"], {"up": col("score"), "down": -col("id")})
    )
    assert len(rows) == 901
    for team_rows in group_rows(rows, "team").values():
        scores = [row["score"] for row in team_rows if row["score"] is not None]
        for row in team_rows:
            assert row["down"]["rank"] == 1 + sum(
                other["id"] > row["id"] for other in team_rows
            )
            if row["score"] is None:
                assert row["up"] is None
            else:
                rank = 1 + sum(score < row["score"] for score in scores)
                assert row["up"] == {"rank": rank, "peers": len(scores)}


def test_exact_median_for_small_and_large_groups(spark):
    values_df = spark.range(1, 120_000).select(
        floor(log(3.0, "id")).alias("team"), randn(seed=4).alias("value")
    )
    values_df = values_df.union(
        spark.createDataFrame([(-1, 5.0), (-1, None)], values_df.columns)
    )
    expected = [
        {"team": team, "median": statistics.median(row["value"] for row in rows)}
        for (team,), rows in group_rows(
            collect_rows(values_df.dropna()), "team"
        ).items()
    ]
    assert_same_rows(
        collect_rows(skew.exact_median(values_df, ["team"], "value", "median")),
        expected,
    )


def test_spanning_forest_drops_only_min_weight_edge_of_cycle(spark):
    # Weights alternate at every merge level, forcing the maximum number of merge iterations.
    path_edges = [(1, n, n + 1, -((n + 1) & -(n + 1))) for n in range(15)]
    edges_df = spark.createDataFrame(
        [*path_edges, (1, 0, 15, -99)], "team int, code_a int, code_b int, w int"
    )
    forest = maximum_spanning_forest(edges_df, "team", "w")
    assert sorted(map(tuple, forest.edges.collect())) == path_edges
    assert [
        row["count"] for row in collect_rows(forest.members.groupBy("part").count())
    ] == [16]
