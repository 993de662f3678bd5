"""Shared column expressions and join helpers for the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    transform,
)

from heatboard.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small, salted_join
from heatboard.workspace import stage_to_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_IDS = 1_000_000


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def null_safe_key(value: Column | str) -> Column:
    """Wrap a join key in a struct so that nulls match each other."""
    column = col(value) if isinstance(value, str) else value
    return struct(column.alias("value"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates expressions inside a lambda for every array element, and the optimizer may
    inline a column there. Binding the value to a lambda argument avoids both.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def is_sample_candidate(
    sample_key: Column, n_rows: Column | int, sample_size: int
) -> Column:
    """Check whether a uniform 64-bit key may be among the `sample_size` smallest of `n_rows`.

    The cutoff has a generous margin. Prefiltering keeps the rows to rank few at any input size.
    """
    return (sample_key / 2.0**64 + 0.5) * n_rows <= 2 * sample_size + 100


class SkewAwareLookup:
    """A materialized lookup table with one narrow row per key, for joining to skewed data.

    Uses a broadcast join if the row count is small enough. Otherwise, hot keys are salted.
    """

    def __init__(self, lookup_df: DataFrame, by: Sequence[str]):
        self.rows = stage_to_table(lookup_df)
        self.by = list(by)
        self.size = self.rows.count()

    def onto(self, df: DataFrame, salt_by: str, how: str = "inner") -> DataFrame:
        """Join `df` to this lookup table. The `salt_by` column should vary within each key."""
        if self.size <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(self.rows), self.by, how)
        return salted_join(df, self.rows, self.by, [salt_by], how)


def only_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `chosen`."""
    return _filter_by_ids(docs, chosen, "left_semi")


def without_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is null or not in `rejected`."""
    return _filter_by_ids(docs, rejected, "left_anti")


def _filter_by_ids(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    """Filter using a bitmap of 64 IDs per row. No text is shuffled if the bitmap is broadcast."""
    ids = filter_df.select(col("doc_id").cast("long"))
    bitmap_words = ids.groupBy(shiftright("doc_id", 6).alias("word")).agg(
        bit_or(expr("shiftleft(1L, int(doc_id & 63))")).alias("bits")
    )
    bitmap = broadcast_if_small(bitmap_words, MAX_BROADCAST_IDS)
    doc_id = docs["doc_id"].cast("long")
    is_set = bit_get(bitmap["bits"], doc_id.bitwiseAND(63).cast("int")) == 1
    return docs.join(bitmap, (shiftright(doc_id, 6) == bitmap["word"]) & is_set, how)
