"""Find series with similar daily returns using locality-sensitive hashing (LSH).

Random hyperplanes hash each series to a bit signature, and two series differ in a bit with a
probability proportional to the angle between them (Charikar, 2002). To avoid an all-pairs
comparison, codes are paired only if they match on an entire band. Exact cosine similarity is then
computed only for pairs whose prefilter signatures are also close in Hamming distance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    posexplode_outer,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from heatboard.operators.indicators import bar_series_window
from heatboard.operators.tiles import BLOCK_SIZE, build_block_pairs
from heatboard.workspace import materialize

MIN_RETURNS = 75

# Target probability that a pair at the similarity threshold shares a band; higher for closer pairs.
RECALL = 0.995

# Size, in 64-bit words, of the second, longer signature used to prefilter pairs that share a band.
PREFILTER_WORDS = 8

# Number of series projected per batch, to bound worker memory for long signatures.
PROJECTION_BATCH_SIZE = 256


def find_similar_pairs(
    bars: DataFrame, min_similarity: float = 0.9, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return code pairs and the cosine similarity of their returns, if at least `min_similarity`.

    Reported similarities are exact, but a few pairs near the threshold may be missed.
    """
    vectors = materialize(_normalize_returns(bars))
    mismatch_prob = math.acos(min_similarity) / math.pi
    # Scale band length with the number of codes to keep random collisions per code constant.
    band_bits = min(max(math.ceil(math.log2(vectors.count() + 1)) + 2, 8), 32)
    n_bands = math.ceil(
        math.log(1 - RECALL) / math.log1p(-min((1 - mismatch_prob) ** band_bits, 0.5))
    )

    signatures = {
        "screen": _lsh_signature("points", PREFILTER_WORDS, 64, seed=1),
        "bands": _lsh_signature("points", n_bands, band_bits, seed=2),
    }
    bucket_members = vectors.withColumns(signatures).select(
        "code", "screen", posexplode_outer("bands").alias("band", "bits")
    )
    prefilter_bits = 64 * PREFILTER_WORDS
    max_distance = prefilter_bits * mismatch_prob + 4 * math.sqrt(
        prefilter_bits * mismatch_prob * (1 - mismatch_prob)
    )
    candidates = _find_candidate_pairs(
        build_block_pairs(bucket_members, ["band", "bits"], block_size), max_distance
    )

    join_sides = [vectors.toDF(f"code_{side}", f"points_{side}") for side in "ab"]
    products = map_zip_with(
        map_from_entries("points_a"),
        map_from_entries("points_b"),
        lambda _, a, b: coalesce(a * b, lit(0.0)),
    )
    cosine = aggregate(map_values(products), lit(0.0), lambda acc, x: acc + x)
    return (
        candidates.join(join_sides[0], "code_a")
        .join(join_sides[1], "code_b")
        .select("code_a", "code_b", least(cosine, lit(1.0)).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )


def _normalize_returns(bars: DataFrame) -> DataFrame:
    """Collect dated, L2-normalized returns into `points` for each code with enough returns."""
    daily_return = col("close_price") / lag("close_price").over(bar_series_window()) - 1

    def normalize_point(point: Column) -> Column:
        return point.withField("change", point["change"] / col("length"))

    return (
        bars.withColumn("change", daily_return)
        .filter(isnotnull("change"))
        .groupBy("code")
        .agg(
            collect_list(struct("trade_date", "change")).alias("points"),
            sqrt(F.sum(col("change") * col("change"))).alias("length"),
        )
        .filter((size("points") >= MIN_RETURNS) & (col("length") > 0))
        .select("code", transform("points", normalize_point).alias("points"))
    )


def _lsh_signature(points_col: str, n_words: int, word_bits: int, seed: int) -> Column:
    """Compute a random-hyperplane signature of `n_words * word_bits` bits as an array of words.

    Each date's hyperplane coefficients are seeded by that date, so they are identical across tasks.
    """

    @arrow_udf("array<bigint>")
    def compute_signatures(series: pa.Array) -> pa.Array:
        points = series.flatten()
        days, day_indices = np.unique(
            points.field("trade_date").cast(pa.int32()), return_inverse=True
        )
        vectors = np.zeros((len(series), len(days)), np.float32)
        vectors[series.value_parent_indices().to_numpy(), day_indices] = points.field(
            "change"
        ).to_numpy()
        rngs = [np.random.default_rng([seed, day]) for day in days.astype(np.uint32)]
        hyperplanes = np.stack(
            [rng.standard_normal(n_words * word_bits, np.float32) for rng in rngs]
        )
        bit_values = np.left_shift(1, np.arange(word_bits, dtype=np.int64))
        batches = np.array_split(
            vectors, math.ceil(len(vectors) / PROJECTION_BATCH_SIZE)
        )
        words = np.concatenate(
            [
                (batch @ hyperplanes > 0).reshape(-1, word_bits) @ bit_values
                for batch in batches
            ]
        )
        return pa.ListArray.from_arrays(np.arange(len(series) + 1) * n_words, words)

    return compute_signatures(points_col)


def _find_candidate_pairs(block_pairs: DataFrame, max_distance: float) -> DataFrame:
    """Return distinct code pairs whose prefilter Hamming distance is at most `max_distance`."""
    current = col("one")

    def is_within_distance(other: Column) -> Column:
        xor_words = (
            current["screen"][i].bitwiseXOR(other["screen"][i])
            for i in range(PREFILTER_WORDS)
        )
        return sum(map(bit_count, xor_words)) <= max_distance

    earlier_in_block = F.slice("left", 1, col("at"))
    candidates = when(size("right") > 0, col("right")).otherwise(earlier_in_block)
    return (
        block_pairs.filter(size("left") + size("right") > 1)
        .select("left", "right", posexplode("left").alias("at", "one"))
        .select(
            "one.code",
            explode(F.filter(candidates, is_within_distance)["code"]).alias("other"),
        )
        .select(
            least("code", "other").alias("code_a"),
            greatest("code", "other").alias("code_b"),
        )
        .distinct()
    )
