"""Distributed spanning forests and connected components for graphs too large for a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, min_by, struct, when

from heatboard.operators.versions import union_records
from heatboard.workspace import stage_to_table


class Forest(NamedTuple):
    """Forest `edges`, plus `members` mapping each non-isolated code to its component (`part`)."""

    edges: DataFrame
    members: DataFrame


def maximum_spanning_forest(
    edges: DataFrame, group_col: str, weight_col: str
) -> Forest:
    """Run Borůvka's algorithm on distinct `code_a`-`code_b` edges within each `group_col` group.

    Edges are ranked by descending weight, with ties broken by code. Each iteration merges every
    component along its best edge, which at least halves the component count for any topology.
    """
    sortable_edge = struct(
        (-col(weight_col)).alias("cost"), "code_a", "code_b", weight_col
    ).alias("edge")
    directions = array(
        struct(col("code_a").alias("part"), col("code_b").alias("other")),
        struct(col("code_b").alias("part"), col("code_a").alias("other")),
    )
    active_edges = stage_to_table(
        edges.select(group_col, sortable_edge, inline(directions))
    )
    members = active_edges.select(
        group_col, col("part").alias("code"), "part"
    ).distinct()
    selected_edges = [active_edges.limit(0)]
    while not active_edges.isEmpty():
        best_edges = stage_to_table(
            active_edges.groupBy(group_col, "part").agg(
                F.min("edge").alias("edge"), min_by("other", "edge").alias("other")
            )
        )
        selected_edges.append(best_edges)
        roots = _find_roots(
            best_edges.select(group_col, "part", col("other").alias("root")), group_col
        )
        members = _follow_pointers(members, roots, group_col, "part")
        active_edges = stage_to_table(
            _follow_pointers(
                _follow_pointers(active_edges, roots, group_col, "part"),
                roots,
                group_col,
                "other",
            )
            .filter(col("part") != col("other"))
            .groupBy(group_col, "part", "other")
            .agg(F.min("edge").alias("edge"))
        )
    forest_edges = union_records(*selected_edges).select(
        group_col, "edge.code_a", "edge.code_b", f"edge.{weight_col}"
    )
    return Forest(forest_edges.distinct(), members)


def _follow_pointers(
    df: DataFrame, pointers: DataFrame, group_col: str, component_col: str
) -> DataFrame:
    """Replace each component ID in `component_col` with its `root` from `pointers`."""
    targets = pointers.select(
        group_col, col("part").alias(component_col), col("root").alias("_target")
    )
    return (
        df.join(targets, [group_col, component_col])
        .withColumn(component_col, col("_target"))
        .drop("_target")
    )


def _find_roots(pointers: DataFrame, group_col: str) -> DataFrame:
    """Resolve each component to the root of its best-edge tree.

    Each tree has exactly one pair of components that point to each other, and the smaller ID
    becomes the root. Pointer jumping then runs until convergence.
    """
    previous = pointers.withColumn("before", col("root"))
    is_root = (col("root") == col("part")) & (col("part") < col("before"))
    root = when(is_root, col("part")).otherwise(col("before"))
    pointers = stage_to_table(
        _follow_pointers(previous, pointers, group_col, "root").withColumn("root", root)
    )
    while True:
        previous = pointers.withColumn("before", col("root"))
        pointers = stage_to_table(
            _follow_pointers(previous, pointers, group_col, "root")
        )
        if pointers.filter(col("root") != col("before")).isEmpty():
            return pointers
