"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of candidate cutoffs. A cutoff is valid for a stratum if an exact binomial test
on the labelled good documents shows that it rejects no more than the rule's share of the allowed
rate. Each grid is tested in a fixed sequence, from loose to strict, and the significance level is
Bonferroni-corrected across rules and strata. All guarantees therefore hold simultaneously, and any
valid cutoff can be selected.

Implemented entirely in Spark SQL; no text is shuffled.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from heatboard.llm.columns import WORD_PATTERN, let, null_safe_key, text_or_empty
from heatboard.operators.skew import salted_join
from heatboard.workspace import stage_to_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

# Cost of rejecting a good document relative to keeping a bad one, used to rank valid cutoffs.
FALSE_REJECTION_COST = 10


class Rule(NamedTuple):
    """Rejects a document if the ratio of the count columns `part` / `whole` exceeds a cutoff."""

    name: str
    part: str
    whole: str
    cutoffs: Sequence[float] = (
        0.01,
        0.02,
        0.03,
        0.05,
        0.07,
        0.1,
        0.15,
        0.2,
        0.3,
        0.4,
        0.5,
        0.6,
    )

    def share(self) -> Column:
        """Return the ratio that is compared against the cutoffs."""
        return col(self.part) / greatest(col(self.whole), lit(1))


RULES = (
    Rule("symbols", "n_symbols", "word_chars"),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("digits", "n_digits", "word_chars"),
    Rule("duplicate_lines", "n_dup_lines", "n_lines"),
)


def compute_text_counts(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return `keep_cols`, counts over the full `text`, and a `base_failed` flag for each row.

    `n_lines` counts lines containing a word, and `n_dup_lines` counts those that duplicate an
    earlier line. `n_repeat_words` counts the words covered by 8-grams that occur more than once.
    """
    text = text_or_empty()
    tokenized = docs.select(
        struct(*keep_cols).alias("keep"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
    }
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    counts = tokenized.select(
        "keep.*", *(n.cast("long").alias(name) for name, n in metrics.items())
    )
    return counts.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each row's `doc_id`, `compute_text_counts` columns, `kept` flag and failure reasons.

    A document is rejected if it fails a base rule or a calibrated rule; `failed_rules` lists the
    latter. With the given `confidence`, the calibrated rules together reject at most
    `max_false_rejection` of the good documents that pass the base rules, in every stratum whose
    `guarantee` is `stratum`. A stratum with too few labels falls back to the corpus-wide cutoffs
    (`corpus`). If those are unavailable too, only the base rules apply (`none`).

    Null text has no words, a null stratum forms its own group, and a `quality` other than 0 or 1 is
    treated as unlabelled. A ratio equal to its cutoff passes. Duplicate rows each get a result but
    count once in calibration. Other columns are ignored.
    """
    counts = stage_to_table(
        compute_text_counts(docs, "doc_id", null_safe_key(stratum).alias("stratum"))
    )
    cutoffs = stage_to_table(
        calibrate_cutoffs(counts, labels, rules, max_false_rejection, confidence)
    )
    pooled = cutoffs.filter(isnull("stratum")).first()
    fallback_cutoffs = pooled.cutoffs if pooled else {}

    def get_name_if_failed(rule: Rule) -> Column:
        stratum_cutoff = col("cutoffs")[rule.name]
        cutoff = coalesce(
            stratum_cutoff, lit(fallback_cutoffs.get(rule.name, math.inf))
        )
        return when(rule.share() > cutoff, rule.name)

    failed_rules = array_compact(array(*map(get_name_if_failed, rules)))
    guarantee = when(isnotnull("cutoffs"), "stratum").otherwise(
        "corpus" if pooled else "none"
    )
    return salted_join(counts, cutoffs, ["stratum"], ["doc_id"], "left").select(
        *counts.drop("stratum").columns,
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        array_join(failed_rules, ",").alias("failed_rules"),
        guarantee.alias("guarantee"),
    )


def calibrate_cutoffs(
    counts: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return a map of `cutoffs` by rule for each `stratum` with enough labels.

    The row with a null `stratum` holds the corpus-wide cutoffs. Each rule uses the valid cutoff that
    best classifies the labelled documents, with ties going to the loosest. An infinite cutoff
    disables its rule.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    holdout = stage_to_table(
        counts.filter(~col("base_failed")).join(valid_labels, "doc_id").distinct()
    )
    n_families = len(rules) * (holdout.select("stratum").distinct().count() + 1)
    cutoff_grids = [
        struct(
            lit(rule.name).alias("rule"),
            rule.share().alias("share"),
            lit([*map(float, rule.cutoffs), math.inf]).alias("ladder"),
        )
        for rule in rules
    ]
    is_good = col("quality") == 1
    is_rejected = col("share") > col("cutoff")
    cutoff_stats = (
        holdout.select("stratum", "quality", inline(array(*cutoff_grids)))
        .withColumn("stratum", explode(array("stratum", lit(None))))
        .withColumn("cutoff", explode("ladder"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("lost"),
            count_if(~is_good & is_rejected).alias("caught"),
        )
    )
    p_value = binomial_cdf(col("lost"), col("n_good"), max_false_rejection / len(rules))
    ranking_key = struct(col("caught") - FALSE_REJECTION_COST * col("lost"), "cutoff")
    return (
        cutoff_stats.filter(p_value <= (1 - confidence) / n_families)
        .groupBy("stratum", "rule")
        .agg(F.max(ranking_key)["cutoff"].alias("cutoff"))
        .groupBy("stratum")
        .agg(map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs"))
    )


def binomial_cdf(n_successes: Column, n_trials: Column, p: float) -> Column:
    """Return the exact probability of at most `n_successes`, using log space to avoid underflow."""

    def make_state(term: Column, total: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((n_trials - k + 1) / k) + math.log(p / (1 - p))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return make_state(term, total)

    log_p_zero = n_trials * math.log1p(-p)
    k_values = array_remove(sequence(lit(0), n_successes), 0)
    return exp(
        aggregate(k_values, make_state(log_p_zero, log_p_zero), add_term)["total"]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, comparing text only if there are duplicate hashes."""
    n_ngrams = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        text = concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, i - 1)["text"], get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return least(get(dup_starts, i + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(dup_starts, count_until_next), lit(0), lambda acc, n: acc + n
        )

    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
