"""Resample the sources of a corpus to target weights, with a cap on the epochs per source.

Implemented entirely in Spark SQL. The sampling plan has one row per source, so applying it does not
shuffle text unless the number of sources is very large.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from heatboard.functions.rolling import cumulative_window
from heatboard.llm.columns import (
    WORD_PATTERN,
    SkewAwareLookup,
    null_safe_key,
    text_or_empty,
)
from heatboard.operators.skew import with_running_total
from heatboard.workspace import stage_to_table

# Number of leading bits of the sampling hash (`draw`) that split each source into ordered buckets.
BUCKET_BITS = 12

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using `default` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([*map(float, weights.values())])
    )
    weight = coalesce(weight_map[col("source")], lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = _with_global_running_total(
            sources, [asc_nulls_last("source")], lit(1), "number"
        )
        index = ((col("number") - 1) % len(cycle)).cast("int")
        return numbered.withColumn("weight", lit([*map(float, cycle)])[index]).drop(
            "number"
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. `budget` scales the corpus word count, and `max_epochs` caps each source."""

    weights: Weights
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `copies` for each input row.

    Sizes are in words. Every document is included once per full epoch of its source. The fractional
    epoch is filled in seeded hash order, so each source is within half a document of its `target`
    and the result is deterministic regardless of partitioning.

    Null text has size 0, and a null source forms its own group. A source with no words or no weight
    has target 0. If the budget exceeds the sum of the caps, every source stops at its cap. Duplicate
    rows are counted separately but sampled together. Other columns are ignored.
    """
    doc_sizes = stage_to_table(
        docs.select("doc_id", _word_count(), *_source_key_and_hash(config))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    planned = _with_copies(doc_sizes, _plan_sources(doc_sizes, config))
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of `docs` by its `copies` in `plan_mix`, preserving all columns."""
    plans = _plan_sources(
        stage_to_table(docs.select(_word_count(), *_source_key_and_hash(config))),
        config,
    )
    hashed_docs = docs.select(struct("*").alias("row"), *_source_key_and_hash(config))
    explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _with_copies(hashed_docs, plans).select("row", explode_copies).select("row.*")
    )


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` word count to each source by water-filling.

    Expects one row per `source`, with `source_size` and `weight`. Sources saturate in order of
    cap / weight. Capping them in turn and redistributing the remaining budget by weight raises the
    water level until the remainder fits. The final level is the maximum over all such steps, so it
    can be computed from running totals without iterating.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    sources = stage_to_table(sources)
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    order_by = [cap / weight, "source"]
    running_totals = _with_global_running_total(
        sources.filter(weight > 0), order_by, cap, "caps"
    )
    running_totals = _with_global_running_total(
        running_totals, order_by, weight, "weights"
    )
    remaining_words = budget * (total_words or 0) - (col("caps") - cap)
    remaining_weight = greatest((total_weight or 0) - col("weights"), lit(0.0)) + weight
    water_level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", least(cap, water_level * weight))


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")


def _source_key_and_hash(config: MixConfig) -> list[Column]:
    sampling_hash = xxhash64(lit(config.seed), "doc_id", "text")
    return [null_safe_key("source").alias("key"), sampling_hash.alias("draw")]


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full `epochs` and `last_draw`, the hash cutoff for an extra copy.

    Per-bucket totals locate the bucket where the fractional epoch ends; only that bucket is sorted.
    """
    bucketed = doc_sizes.withColumn("part", shiftright("draw", 64 - BUCKET_BITS))
    buckets = stage_to_table(_cumulative_sizes(bucketed, "part"))
    sources = buckets.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighted_sources = config.weights(sources.withColumn("source", col("key.value")))
    epochs = floor(col("target") / greatest("source_size", lit(1)))
    targets = allocate_targets(
        weighted_sources, config.budget, config.max_epochs
    ).select("key", "source_size", "target", epochs.alias("epochs"))

    preceding_words = col("reached") - col("size")
    deficit = col("target") - col("epochs") * col("source_size") - preceding_words
    cutoff_buckets = buckets.join(targets, "key").filter(
        (deficit > 0) & (deficit <= col("size"))
    )
    cutoff_lookup = SkewAwareLookup(
        cutoff_buckets.select("key", "part", deficit.alias("lack")), ["key", "part"]
    )
    is_closer_to_target = preceding_words + col("size") / 2 <= col("lack")
    hash_cutoffs = (
        _cumulative_sizes(cutoff_lookup.onto(bucketed, "draw"), "draw")
        .join(cutoff_lookup.rows, "key")
        .groupBy("key", col("part").alias("last_part"))
        .agg(F.max(when(is_closer_to_target, col("draw"))).alias("last_draw"))
    )
    return targets.join(hash_cutoffs, "key", "left")


def _cumulative_sizes(df: DataFrame, order_col: str) -> DataFrame:
    """Sum `size` by source and `order_col`, adding each source's running total as `reached`."""
    sizes = df.groupBy("key", order_col).agg(F.sum("size").alias("size"))
    window = cumulative_window(Window.partitionBy("key").orderBy(order_col))
    return sizes.withColumn("reached", F.sum("size").over(window))


def _with_copies(hashed_docs: DataFrame, plans: DataFrame) -> DataFrame:
    in_earlier_bucket = shiftright("draw", 64 - BUCKET_BITS) < col("last_part")
    extra_copy = when(
        in_earlier_bucket | (col("draw") <= col("last_draw")), 1
    ).otherwise(0)
    planned = SkewAwareLookup(plans, ["key"]).onto(hashed_docs, "draw")
    return planned.withColumn("copies", col("epochs") + extra_copy)


def _with_global_running_total(
    df: DataFrame, order_by: Sequence, value: Column, name: str
) -> DataFrame:
    single_group = df.withColumn("corpus", lit(0))
    return with_running_total(single_group, ["corpus"], order_by, value, name).drop(
        "corpus"
    )
