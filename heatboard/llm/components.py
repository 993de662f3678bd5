"""Distributed connected components for document ID graphs too large for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from heatboard.operators.skew import salted_join
from heatboard.workspace import stage_to_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`doc_id`, `root`) edges, map each non-root ID to its component's minimum ID, `root`.

    Each node uses its smallest neighbour as its parent. Each iteration redirects parent edges to
    the grandparent (pointer jumping) and all other edges to their endpoints' parents, halving path
    lengths until the graph is a star forest. Each iteration is materialized, and high-degree nodes
    are salted in the join.
    """
    edges = _distinct_edges(edges, col("doc_id"), col("root"))
    while not _is_star_forest(edges):
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        joined = salted_join(
            edges, parents.toDF("low", "above_low"), ["low"], ["high"], "left"
        )
        is_parent_edge = col("low") == col("parent")
        edges = _distinct_edges(
            joined.join(parents, "high"),
            when(is_parent_edge, col("high")).otherwise(col("parent")),
            coalesce("above_low", "low"),
        )
    return edges.toDF("doc_id", "root")


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return stage_to_table(df.filter(src != dst).select(*endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
