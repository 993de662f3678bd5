"""Pairwise comparison within groups, using blocks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from heatboard.operators.skew import salted_join
from heatboard.workspace import materialize

BLOCK_SIZE = 512


def build_block_pairs(
    members: DataFrame, group_cols: Sequence[str], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build block pairs so that each pair of codes in a group is compared in exactly one row.

    Each group is hashed into blocks of about `block_size` members. An output row holds one block
    as `left` and another as `right`; if `right` is empty, `left` should be compared with itself.
    `is_whole` marks a row that contains its entire group.
    """
    members = materialize(members)
    member_struct = struct(
        *(name for name in members.columns if name not in group_cols)
    )
    group_sizes = members.groupBy(*group_cols).agg(count("*").alias("group_rows"))
    oversized_groups = materialize(group_sizes.filter(col("group_rows") > block_size))
    if oversized_groups.isEmpty():
        with_block_count = members.withColumn("n_blocks", lit(1))
    else:
        n_blocks = coalesce(ceil(col("group_rows") / block_size), lit(1))
        with_block_count = salted_join(
            members, oversized_groups, group_cols, ["code"], "left"
        )
        with_block_count = with_block_count.withColumn("n_blocks", n_blocks)

    block = col("block")
    other_block = col("partner")
    return (
        with_block_count.withColumn("block", pmod(xxhash64("code"), "n_blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("n_blocks") - 1)))
        .groupBy(
            *group_cols,
            "n_blocks",
            least(block, other_block),
            greatest(block, other_block)
        )
        .agg(
            collect_list(when(block <= other_block, member_struct)).alias("left"),
            collect_list(when(block > other_block, member_struct)).alias("right"),
            bool_or(block == other_block).alias("is_diagonal"),
        )
        .filter("is_diagonal OR (size(left) > 0 AND size(right) > 0)")
        .select(*group_cols, (col("n_blocks") == 1).alias("is_whole"), "left", "right")
    )
