"""Test the pipeline stages individually and end to end. The injected PII is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from heatboard.llm.jobs import read_corpus_table
from heatboard.workspace import stage_to_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    generate_prose,
    write_corpus,
)

ORIGINAL, EXACT_COPY, NEAR_COPY, PRIVATE = range(5000, 5004)


@pytest.fixture(scope="module")
def outputs(spark, corpus, tmp_path_factory) -> dict[str, list[dict]]:
    rng = random.Random(16)
    text = generate_prose(rng, 150)
    other_text = generate_prose(rng, 150)
    injected_docs = [
        make_document(ORIGINAL, text),
        make_document(EXACT_COPY, text),
        make_document(NEAR_COPY, f"{text} Ende."),
        make_document(PRIVATE, f"{other_text} someone@example.com"),
        make_document(None, generate_prose(rng, 60), lang=None, source=None),
        corpus["documents"][1],
    ]
    tables = corpus | {"documents": [*corpus["documents"], *injected_docs]}
    data_dir = write_corpus(tmp_path_factory.mktemp("pipeline"), tables)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    results = {}
    for name, run_stage in corpus_pipeline.STAGES:
        docs_df = stage_to_table(run_stage(spark, docs_df, data_dir))
        results[name] = collect_rows(docs_df)
    return results


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_before_packing_preserve_columns(outputs):
    for rows in list(outputs.values())[:-1]:
        assert list(rows[0]) == DOCUMENT_SCHEMA.names and rows[0]["kept"] == "extra"


def test_quality_filters_drop_only_low_quality_documents(outputs):
    retained_counts = count_doc_ids(outputs["quality_classifier"])
    assert [doc_id for doc_id in range(900) if doc_id not in retained_counts] == list(
        range(0, 900, 7)
    )
    assert (retained_counts[1], retained_counts[None]) == (2, 1)


def test_deduplication_removes_only_exact_and_near_duplicates(outputs):
    removed_counts = count_doc_ids(outputs["quality_classifier"]) - count_doc_ids(
        outputs["near_dedup"]
    )
    assert removed_counts == {EXACT_COPY: 1, NEAR_COPY: 1}


def test_redaction_changes_only_documents_with_pii(outputs):
    (redacted_row,) = [
        row for row in outputs["pii"] if row not in outputs["near_dedup"]
    ]
    assert redacted_row["doc_id"] == PRIVATE and redacted_row["text"].endswith(
        ". [EMAIL]"
    )
    assert redacted_row["n_chars"] == len(redacted_row["text"])
    assert count_doc_ids(outputs["pii"]) == count_doc_ids(outputs["near_dedup"])


def test_every_mixed_row_is_packed(outputs):
    mixed_counts = count_doc_ids(outputs["mixing"])
    assert {1, 2} <= set(mixed_counts.values()) and set(mixed_counts) <= set(
        count_doc_ids(outputs["pii"])
    )
    assert (
        count_doc_ids([piece for piece in outputs["packing"] if piece["piece"] == 0])
        == mixed_counts
    )


def test_empty_tables(spark, no_corpus_dir):
    assert corpus_pipeline.run(spark, no_corpus_dir).count() == 0
