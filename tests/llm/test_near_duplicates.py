"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from heatboard.llm import columns, group_links, jobs
from heatboard.llm.components import connected_components
from heatboard.llm.group_links import link_within_groups
from heatboard.llm.minhash import MinHash
from heatboard.llm.near_duplicates import find_near_duplicates
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_df,
    generate_words,
    split_words,
    write_corpus,
)


def brute_force_components(
    docs: list[dict], shingle_size: int, threshold_pct: int
) -> list[dict]:
    shingles = {}
    for doc in docs:
        words = split_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), doc["text"] or "")
        )
        offsets = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc["doc_id"]] = {tuple(words[i : i + shingle_size]) for i in offsets}
    roots = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and roots[id_a] != roots[id_b]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        {
            "doc_id": key,
            "n_shingles": len(shingles[key]),
            "component_id": root,
            "kept": key == root,
        }
        for key, root in roots.items()
    ]


@pytest.fixture(scope="module")
def copies() -> list[dict]:
    """Generate a near-threshold cluster, a long chain, exact duplicates, ties and edge cases."""
    rng = random.Random(6)

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    base_doc = generate_words(rng, 120)
    chain_words = generate_words(rng, 400)
    long_doc = generate_words(rng, 20_000)
    unique_words = [f"w{n}" for n in range(22)]
    word_lists = [
        *(mutate_words(base_doc, rng.randrange(6)) for _ in range(150)),
        *(chain_words[i : i + 100] for i in range(0, 300, 6)),
        *[generate_words(rng, 30)] * 100,
        *(generate_words(rng, 50) for _ in range(30)),
        *(
            long_doc,
            mutate_words(long_doc, 50),
            unique_words,
            unique_words[:19],
            unique_words[4:],
        ),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "two words ",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [make_document(i - 7, text) for i, text in enumerate(texts)]


def test_groups_match_brute_force(spark, copies, tmp_path):
    groups_df = jobs.near_duplicate_groups(
        spark, write_corpus(tmp_path, {"documents": copies})
    )
    assert_same_rows(collect_rows(groups_df), brute_force_components(copies, 3, 85))


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, copies, configure, monkeypatch, split_early
):
    for limit in ("MAX_BROADCAST_ROWS", "MAX_BROADCAST_IDS"):
        monkeypatch.setattr(columns, limit, 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    groups_df = find_near_duplicates(make_df(spark, copies), block_places=12)
    assert_same_rows(collect_rows(groups_df), brute_force_components(copies, 5, 80))


def test_large_group_of_similar_members_scales_linearly(spark):
    n_processed = spark.sparkContext.accumulator(0)

    def make_counting_matcher(payloads, _starts):
        n_processed.add(len(payloads))
        return lambda left, right: np.ones(len(left), bool)

    members_df = spark.range(20_000).selectExpr(
        "0L AS `group`", "id AS doc_id", "X'00' AS payload"
    )
    links_df = link_within_groups(members_df, make_counting_matcher, block_places=100)
    assert (
        links_df.filter("root = 0").distinct().count() == 19_999
        and n_processed.value < 25_000
    )


def test_large_group_of_dissimilar_members_is_split_and_scales_linearly(spark):
    n_processed = spark.sparkContext.accumulator(0)

    def make_equality_matcher(payloads, _starts):
        n_processed.add(len(payloads))
        values = np.array(payloads)
        return lambda left, right: values[left] == values[right]

    member_exprs = (
        "0L AS `group`",
        "id AS doc_id",
        "binary(string(id % 10000)) AS payload",
    )
    split_keys = [lit(0), xxhash64("payload")]
    links_df = link_within_groups(
        spark.range(20_000).selectExpr(*member_exprs),
        make_equality_matcher,
        100,
        split_keys,
    )
    assert dict(links_df.collect()) == {i + 10_000: i for i in range(10_000)}
    assert n_processed.value < 45_000


def test_buckets_skewed_by_boilerplate_are_split_without_losing_links(
    spark, monkeypatch
):
    rng, split_calls = random.Random(9), []
    footer = generate_words(rng, 40)
    bodies = [generate_words(rng, 40) for _ in range(500)]
    bodies += [body[rng.randrange(8, 22) :] for body in bodies[:80]]
    docs = [make_document(i, " ".join(body + footer)) for i, body in enumerate(bodies)]

    def spy_link_within_groups(*args):
        split_calls.append(args)
        return link_within_groups(*args)

    monkeypatch.setattr(group_links, "link_within_groups", spy_link_within_groups)
    minhash = MinHash(n_hashes=96, band_rows=3)
    groups_df = find_near_duplicates(make_df(spark, docs), minhash, block_places=4)
    assert_same_rows(collect_rows(groups_df), brute_force_components(docs, 5, 80))
    assert split_calls


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = [make_document(doc_id, "one and the same") for doc_id in (1, 1, 2, 2, None)]
    rows = collect_rows(find_near_duplicates(make_df(spark, docs)).sort("doc_id"))
    expected = [(None, True), (1, True), (1, True), (1, False), (1, False)]
    assert [(row["component_id"], row["kept"]) for row in rows] == expected


@pytest.mark.parametrize(("common", "least", "most"), [(800, 0.98, 1), (500, 0, 0)])
def test_posterior_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    common, least, most
):
    minhash = MinHash(miss_probability=0.01)
    rng = np.random.default_rng(7)
    n_exclusive = (1000 - common) // 2
    unions = rng.integers(0, 1 << 63, (300, 1000)).astype(np.uint64)
    signatures = [
        minhash.signature(shingles)
        for union in unions
        for shingles in (union[n_exclusive:], union[:-n_exclusive])
    ]
    left = np.arange(0, 600, 2)
    assert (
        least <= minhash.survival_test(signatures, left)(left, left + 1).mean() <= most
    )


def test_rejects_threshold_that_requires_more_bands():
    with pytest.raises(ValueError, match="bands are needed"):
        MinHash(threshold=0.5)


def test_connected_components_on_path_graph_with_random_ids(spark):
    ids = random.Random(8).sample(range(60), 60)
    links_df = spark.createDataFrame(
        [*zip(ids, ids[1:]), (70, 71), (5, 5)], "doc_id long, root long"
    )
    expected = dict.fromkeys(range(1, 60), 0) | {71: 70}
    assert dict(connected_components(links_df.coalesce(1)).collect()) == expected


def test_empty_table(spark, no_corpus_dir):
    assert jobs.near_duplicate_groups(spark, no_corpus_dir).count() == 0
