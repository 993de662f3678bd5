"""Test text counts against a Python reference and cutoffs against their statistical guarantee."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from heatboard.llm import jobs
from heatboard.llm.quality_rules import (
    Rule,
    apply_quality_rules,
    binomial_cdf,
    calibrate_cutoffs,
    compute_text_counts,
)
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm.corpus import index_by_id, make_document, make_df, split_words


def counted(doc: dict) -> dict:
    text = doc["text"] or ""
    words = split_words(doc["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def exact_binomial_cdf(successes: int, trials: int, p: float) -> float:
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(successes + 1)
    )


def test_text_counts_match_python_reference(spark, corpus):
    rng = random.Random(9)
    fragments = ["a ", "a ", "a ", "b\n", "\r\n", " \n", "😀<", "\t"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)] + [
        "go " * 100_000
    ]
    docs = [
        *corpus["documents"],
        *(make_document(-1 - i, text) for i, text in enumerate(texts)),
    ]
    counts_df = compute_text_counts(make_df(spark, docs), "doc_id").select(
        *counted(docs[0])
    )
    assert_same_rows(collect_rows(counts_df), list(map(counted, docs)))


def test_rejects_low_quality_and_uses_corpus_cutoffs_for_small_strata(
    spark, corpus, corpus_dir
):
    verdicts_df = jobs.rule_verdicts(spark, corpus_dir)
    rows = index_by_id(collect_rows(verdicts_df))
    assert len(rows) == len(corpus["documents"]) and "Python" not in explain_plan(
        verdicts_df
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())
    for doc in corpus["documents"][:900]:
        row = rows[doc["doc_id"]]
        assert row["kept"] == (doc["doc_id"] % 7 != 0)
        assert row["guarantee"] == ("stratum" if doc["lang"] == "aa" else "corpus")


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 50), (3, 50), (50, 50), (12, 900)]
    cdf_cols = [
        binomial_cdf(lit(successes), lit(trials), 0.03) for successes, trials in cases
    ]
    large_sample_col = binomial_cdf(lit(30_000), lit(1_000_000), 0.03)
    *actual, cdf_at_mean = spark.range(1).select(*cdf_cols, large_sample_col).first()
    assert actual == pytest.approx([exact_binomial_cdf(*case, 0.03) for case in cases])
    assert cdf_at_mean == pytest.approx(0.5, abs=0.01)


def test_confidence_bound_limits_cutoff_strictness(spark):
    """Good documents have uniform ratios and are far outnumbered, so the strictest certified cutoff is chosen."""
    stratum_sizes = {"large": 1000, "small": 200, "tiny": 10}
    counts_df = spark.sql(
        "SELECT xxhash64(stratum, part, copy) doc_id, stratum, n whole, part, "
        "int(copy = 0) quality, false base_failed "
        f"FROM VALUES {', '.join(map(str, stratum_sizes.items()))} strata(stratum, n) "
        "LATERAL VIEW explode(sequence(1, n)) AS part LATERAL VIEW explode(sequence(0, 20)) AS copy"
    )
    rule = Rule("share", "part", "whole", [percent / 100 for percent in range(80, 101)])
    cutoffs_df = calibrate_cutoffs(
        counts_df.drop("quality"), counts_df, [rule], 0.1, 0.95
    )
    cutoffs = {row.stratum: row.cutoffs["share"] for row in cutoffs_df.collect()}
    assert set(cutoffs) == {"large", "small", None}
    for stratum in ("large", "small"):
        n = stratum_sizes[stratum]
        certified = [
            c
            for c in rule.cutoffs
            if exact_binomial_cdf(round(n * (1 - c)), n, 0.1) <= 0.05 / 4
        ]
        assert cutoffs[stratum] == min(certified) > 0.9


def test_only_base_rules_apply_without_labels(spark):
    symbol_text = " ".join(f"{n}###" for n in range(30))
    docs_df = make_df(
        spark,
        [make_document(1, symbol_text, lang=None)] * 2
        + [make_document(None, symbol_text)],
    )
    rows = collect_rows(
        apply_quality_rules(docs_df, make_df(spark, [], "labels"), "lang")
    )
    assert [(row["kept"], row["guarantee"]) for row in rows] == [(True, "none")] * 3


def test_empty_tables(spark, no_corpus_dir):
    assert jobs.rule_verdicts(spark, no_corpus_dir).count() == 0
