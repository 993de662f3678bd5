"""Tests for source mixing against a water-filling reference that uses iterative clamping."""

import random
from collections import Counter

import pytest

from heatboard.llm import columns, jobs
from heatboard.llm.mixing import (
    MixConfig,
    apply_mix,
    allocate_targets,
    named_weights,
    plan_mix,
)
from tests.compare import explain_plan, collect_rows
from tests.llm.corpus import index_by_id, make_document, make_df, split_words


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    remaining, targets = budget * sum(sizes.values()), {}
    while uncapped := {
        source: weights[source] for source in sizes if source not in targets
    }:
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def plan(spark, corpus_dir):
    plan_df = jobs.source_mix(spark, corpus_dir)
    assert "Python" not in explain_plan(plan_df)
    return index_by_id(collect_rows(plan_df))


def test_sampled_size_per_source_is_within_half_a_document_of_target(corpus, plan):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in corpus["documents"]:
        row, source = plan[doc["doc_id"]], doc["source"]
        assert row["size"] == len(split_words(doc["text"])) and row["copies"] in (
            0,
            1,
            2,
        )
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted_sources)}, 1.5, 2
    )
    for doc in corpus["documents"]:
        row, source = plan[doc["doc_id"]], doc["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_apply_mix_replicates_rows_as_planned_with_broadcast_or_salted_join(
    spark, corpus, plan, monkeypatch, split_early, broadcast_rows
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", broadcast_rows)
    actual = collect_rows(
        apply_mix(make_df(spark, corpus["documents"]).repartition(5), jobs.TRAINING_MIX)
    )
    expected = [
        doc for doc in corpus["documents"] for _ in range(plan[doc["doc_id"]]["copies"])
    ]
    assert sorted(actual, key=lambda doc: doc["doc_id"]) == expected


@pytest.mark.parametrize("budget", [1.9, 3.0])
def test_targets_match_reference_when_many_sources_reach_epoch_cap(
    spark, split_early, budget
):
    rng = random.Random(10)
    sizes = {f"s{n}": rng.choice([0, 10, 10, rng.randrange(10**6)]) for n in range(300)}
    weights = {source: rng.choice([0.5, 1.0, 7.0]) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets_df = allocate_targets(sources_df.coalesce(1), budget, 2).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(
        compute_capped_targets(sizes, weights, budget, 2)
    )


def test_handles_unweighted_sources_empty_sources_and_duplicate_rows(spark):
    docs = [make_document(None, "a b", source="web")] * 2
    docs += [
        make_document(1, "c d e f", source=None),
        make_document(2, None, source="void"),
    ]
    config = MixConfig(named_weights({"web": 1, "void": 9}))
    rows = collect_rows(plan_mix(make_df(spark, docs), config).sort("doc_id"))
    assert [(row["target"], row["taken"]) for row in rows] == [
        (8, 4),
        (8, 4),
        (0, 0),
        (0, 0),
    ]


def test_empty_table(spark, no_corpus_dir):
    assert jobs.source_mix(spark, no_corpus_dir).count() == 0
