"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Within each LSH bucket, compare signatures in batches and prune pairs by posterior probability.
   Buckets with many unrelated documents are first split on a second band. The remaining pairs
   connect documents into candidate clusters. No text is shuffled up to this point.
3. Join each candidate's text to its cluster and verify the remaining pairs on full shingle sets.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, isnotnull, when

from heatboard.llm.batches import map_texts, slice_batches
from heatboard.llm.columns import only_documents, text_or_empty, without_documents
from heatboard.llm.components import connected_components
from heatboard.llm.group_links import link_within_groups
from heatboard.llm.minhash import MinHash
from heatboard.operators.skew import salted_join
from heatboard.workspace import stage_to_table


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_places: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the smallest id in the connected component, and that document is kept. Each
    task compares two blocks of up to about `block_places` documents, fewer if the documents are
    long. The block size does not affect the result.

    Rows with null text, no words or a null id are never matched. A row with a null id has no
    component and is kept. Duplicate rows each get a result, and a pair exactly at the threshold
    counts as a match. Other columns are ignored.
    """
    sketches = stage_to_table(_compute_signatures(docs, minhash))
    is_matchable = isnotnull("doc_id") & (col("n_shingles") > 0)
    distinct_sets = stage_to_table(
        sketches.filter(is_matchable)
        .groupBy("fingerprint", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    buckets = _find_candidate_buckets(distinct_sets, minhash)
    split_keys = _band_keys("payload", minhash)
    candidate_edges = link_within_groups(
        buckets, minhash.survival_test, block_places, split_keys
    )
    clusters = _join_candidate_texts(docs, connected_components(candidate_edges))
    roots = connected_components(
        link_within_groups(clusters, minhash.link_test, block_places)
    )

    components = distinct_sets.join(roots, "doc_id", "left").select(
        "fingerprint", coalesce("root", "doc_id").alias("root")
    )
    component_id = when(is_matchable, col("root")).otherwise(col("doc_id"))
    return salted_join(
        sketches, components, ["fingerprint"], ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, preserving all columns."""
    return without_documents(
        docs, find_near_duplicates(docs, minhash).filter(~col("kept"))
    )


def _select_payloads(docs: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary")
    return docs.select(col("doc_id").cast("long"), text.alias("payload"))


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload"):
            shingle_sets = [
                minhash.shingles(text) for text in batch["payload"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        minhash.signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    return map_texts(_select_payloads(docs), compute_sketches, schema)


def _band_keys(signature_col: str, minhash: MinHash) -> list[Column]:
    band_rows = minhash.band_rows
    return [
        expr(
            f"xxhash64({band}, substring({signature_col}, {band * band_rows + 1}, {band_rows}))"
        )
        for band in range(minhash.all_bands)
    ]


def _find_candidate_buckets(distinct_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return LSH bucket members, dropping singleton buckets before joining the signatures."""
    band_keys = _band_keys("signature", minhash)[: minhash.n_bands]
    members = distinct_sets.select("doc_id", explode(array(*band_keys)).alias("group"))
    candidate_buckets = (
        members.groupBy("group").count().filter("count > 1").select("group")
    )
    signatures = distinct_sets.select("doc_id", col("signature").alias("payload"))
    return salted_join(members, candidate_buckets, ["group"], ["doc_id"]).join(
        signatures, "doc_id"
    )


def _join_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    members = candidates.select(
        explode(array("doc_id", "root")).alias("doc_id"), col("root").alias("group")
    ).distinct()
    return only_documents(_select_payloads(docs), members).join(members, "doc_id")
