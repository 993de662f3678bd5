"""Test the quality classifier on unlabelled documents and the shrinkage of its site priors."""

import pytest
from pyspark.sql.functions import col

from heatboard.llm import jobs
from heatboard.llm.site_quality import classify_quality, with_site_posteriors
from heatboard.llm.urls import extract_host, extract_section
from tests.compare import collect_rows
from tests.llm.corpus import FIRST_EDGE_CASE_ID, index_by_id, make_document, make_df

SCORED_SCHEMA = "doc_id long, host string, path string, logit double"


def make_site_rows(host: str, path: str, n_good: int, n_bad: int) -> list[tuple]:
    return [(0, host, path, 20.0)] * n_good + [(0, host, path, -20.0)] * n_bad


def score_neutral_documents(
    spark, rows: list[tuple], host_paths: list[tuple[str, str]]
) -> list[float]:
    """Return the posterior probability of a zero-logit document at each (host, path)."""
    neutral_rows = [
        (i + 1, host, path, 0.0) for i, (host, path) in enumerate(host_paths)
    ]
    posteriors_df = with_site_posteriors(
        spark.createDataFrame([*rows, *neutral_rows], SCORED_SCHEMA).coalesce(1), 0.5
    )
    return [
        row["probability"]
        for row in collect_rows(posteriors_df.filter("doc_id > 0").sort("doc_id"))
    ]


def test_classifies_unlabelled_documents(spark, corpus, corpus_dir):
    rows = index_by_id(collect_rows(jobs.document_quality(spark, corpus_dir)))
    assert len(rows) == len(corpus["documents"])
    for doc_id in range(0, 900, 4):
        assert rows[doc_id]["kept"] == (doc_id % 7 != 0)
    blank_docs = [rows[FIRST_EDGE_CASE_ID + i] for i in range(3)]
    assert [(row["kept"], row["probability"]) for row in blank_docs] == [
        (False, 0.0)
    ] * 3


def test_neutral_documents_follow_site_prior_with_shrinkage_for_sparse_sites(spark):
    rows = (
        make_site_rows("tiny", "p", 0, 1)
        + make_site_rows("both", "news", 40, 0)
        + make_site_rows("both", "ads", 0, 40)
    )
    for n in range(6):
        rows += make_site_rows(f"fine{n}", "p", 38, 2) + make_site_rows(
            f"spam{n}", "p", 2, 38
        )
    hosts = ["spam0", "tiny", "unseen", "fine0"]
    *host_probs, ads_prob, news_prob = score_neutral_documents(
        spark,
        rows,
        [*((host, "p") for host in hosts), ("both", "ads"), ("both", "news")],
    )
    assert (
        host_probs == sorted(host_probs)
        and host_probs[0] < 0.1
        and host_probs[-1] > 0.9
    )
    assert host_probs[2] == pytest.approx(0.5, abs=0.01)
    assert ads_prob < 0.1 and news_prob > 0.9


def test_sites_within_sampling_noise_use_corpus_prior(spark):
    rows = [
        row
        for n in range(20)
        for row in make_site_rows(f"host{n}", "p", 7 + n % 3, 3 - n % 3)
    ]
    worst_prob, best_prob = score_neutral_documents(
        spark, rows, [("host0", "p"), ("host2", "p")]
    )
    assert [worst_prob, best_prob] == pytest.approx([161 / 204] * 2, abs=0.001)


def test_keeps_all_documents_with_single_class_labels(spark):
    crawled_doc = make_document(1, "a b", source="http://www.A.example/x/y")
    docs_df = make_df(spark, [crawled_doc, crawled_doc, make_document(None, "c")])
    labels_df = make_df(spark, [{"doc_id": 1, "quality": 0}], "labels")
    url = col("source")
    rows = collect_rows(
        classify_quality(docs_df, labels_df, extract_host(url), extract_section(url))
    )
    assert [row["kept"] for row in rows] == [True] * 3


def test_empty_tables(spark, no_corpus_dir):
    assert jobs.document_quality(spark, no_corpus_dir).count() == 0
