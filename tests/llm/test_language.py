"""Tests for language identification, covering the n-gram kernel and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from heatboard.llm import jobs
from heatboard.llm.language import (
    fit_language_model,
    identify_languages,
    extract_ngram_features,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    FIRST_EDGE_CASE_ID,
    index_by_id,
    make_document,
    make_df,
    generate_prose,
    write_corpus,
)


@pytest.fixture(scope="module")
def predicted(spark, corpus_dir):
    return index_by_id(collect_rows(jobs.document_languages(spark, corpus_dir)))


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana band", "ananas", "", "日本語の本"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    sparse_features = extract_ngram_features(texts, 3)
    dense_transpose = np.zeros((1 << 20, len(texts)), np.uint8)
    dense_transpose[sparse_features.columns, sparse_features.rows] = 1
    assert (sparse_features @ dense_transpose).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_held_out_accuracy_meets_threshold(corpus, predicted):
    assert len(predicted) == len(corpus["documents"])
    for doc in corpus["documents"]:
        row = predicted[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
    is_correct = [
        predicted[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in corpus["documents"]
        if predicted[doc["doc_id"]]["held_out"]
        and doc["lang"]
        and doc["doc_id"] < FIRST_EDGE_CASE_ID
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.97


def test_only_texts_without_letters_are_undetermined(predicted):
    scores = {
        doc_id: row["score"]
        for doc_id, row in predicted.items()
        if row["lang_pred"] == "und"
    }
    assert scores == dict.fromkeys(
        range(FIRST_EDGE_CASE_ID, FIRST_EDGE_CASE_ID + 4), 0.0
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus, predicted, tmp_path):
    docs = [
        doc | {"lang": "zz"} if predicted[doc["doc_id"]]["held_out"] else doc
        for doc in corpus["documents"]
    ]
    rows = collect_rows(
        jobs.document_languages(spark, write_corpus(tmp_path, {"documents": docs}))
    )
    for row in rows:
        assert row == pytest.approx(predicted[row["doc_id"]])


def test_prediction_uses_full_text_and_preserves_all_rows(spark, corpus):
    rng = random.Random(3)
    model = fit_language_model(
        make_df(spark, corpus["documents"]), texts_per_language=40, n_landmarks=30
    )
    padded_text = "0 " * 200_000 + generate_prose(rng, 300, "bb")
    rows = collect_rows(
        identify_languages(
            make_df(spark, [make_document(None, padded_text)] * 2), model
        )
    )
    assert [(row["doc_id"], row["lang_pred"]) for row in rows] == [(None, "bb")] * 2


def test_language_is_undetermined_without_training_data(spark, no_corpus_dir):
    assert jobs.document_languages(spark, no_corpus_dir).count() == 0
    docs_df = make_df(spark, [make_document(1, "words", lang=None)])
    assert (
        identify_languages(docs_df, fit_language_model(docs_df)).first()["lang_pred"]
        == "und"
    )
