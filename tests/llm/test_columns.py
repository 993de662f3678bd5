"""Tests for filtering documents by a list of IDs."""

import pytest

from heatboard.llm import columns
from heatboard.llm.columns import only_documents, without_documents
from tests.compare import explain_plan

IDS = [-(2**63), *range(-130, 130), 2**63 - 1, 5, 5, None]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_filters_include_or_exclude_exactly_the_listed_ids(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_IDS", broadcast_limit)
    filter_ids = [-(2**63), -65, -64, -1, 0, 5, 5, 63, 64, 127, 2**63 - 1, 999]
    docs_df = spark.createDataFrame(
        [(doc_id, 1, 2) for doc_id in IDS], "doc_id long, word int, bits int"
    )
    ids_df = spark.createDataFrame(zip([*filter_ids, None]), "doc_id long")
    for filter_fn, keep_matches in ((only_documents, True), (without_documents, False)):
        expected = [
            (doc_id, 1, 2) for doc_id in IDS if (doc_id in filter_ids) == keep_matches
        ]
        assert sorted(
            map(tuple, filter_fn(docs_df, ids_df).collect()), key=str
        ) == sorted(expected, key=str)


def test_filtering_by_many_dense_ids_avoids_document_shuffle(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_IDS", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = spark.range(6400).toDF("doc_id")
    filtered_df = without_documents(docs_df, docs_df.filter("doc_id % 2 = 0"))
    assert sorted(doc_id for (doc_id,) in filtered_df.collect()) == list(
        range(1, 6400, 2)
    )
    assert "Exchange hashpartitioning" not in explain_plan(filtered_df)
