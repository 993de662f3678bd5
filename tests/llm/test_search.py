"""Test top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from heatboard.llm import jobs
from heatboard.llm.search import (
    Blocks,
    build_block_index,
    quantize,
    search_blocks,
    search_top_k,
    argsort_by_similarity,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, write_corpus


def brute_force_top_k(rows: list[dict], query_stride: int, k: int) -> list[dict]:
    vectors = [
        (
            row["vec_id"],
            [math.floor(256 * float(np.float32(x))) for x in row["embedding"]],
        )
        for row in rows
        if row["vec_id"] is not None and row["embedding"] is not None
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    matches = []
    for query_id, query in dict(vectors).items():
        scores = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores)[: k * (query_id % query_stride == 0)], 1
        ):
            matches.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            )
    return matches


@pytest.fixture(scope="module")
def embeddings() -> list[dict]:
    """Return random embeddings, a third of them identical to force score ties, plus edge cases."""
    vectors = np.random.default_rng(12).normal(0, 0.3, (600, 6))
    vectors[::3] = vectors[0]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [0.5],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e5] * 6,
        [-1e-9] * 7,
    ]
    rows = [
        {"vec_id": i - 100, "embedding": list(vector)}
        for i, vector in enumerate(vectors)
    ]
    return rows + [
        {"vec_id": 1000 + 50 * i, "embedding": vector}
        for i, vector in enumerate(edge_cases)
    ]


def test_top_k_matches_brute_force(spark, embeddings, tmp_path):
    matches_df = jobs.nearest_embeddings(
        spark, write_corpus(tmp_path, {"embeddings": embeddings})
    )
    assert_same_rows(collect_rows(matches_df), brute_force_top_k(embeddings, 50, 5))


def test_multiple_shards_and_batches_with_duplicate_rows(spark, embeddings):
    rows = [*embeddings, *embeddings[:30], {"vec_id": None, "embedding": [9.0]}]
    vectors_df = quantize(make_df(spark, rows, "embeddings"))
    index = build_block_index(vectors_df, block_size=3, shard_cells=700)
    matches_df = search_top_k(
        index, vectors_df.filter("vec_id % 7 = 0"), 9, batch_cells=200
    )
    assert index.n_shards > 5
    assert_same_rows(collect_rows(matches_df), brute_force_top_k(rows, 7, 9))


def test_fewer_than_k_candidates_and_int64_score_overflow(spark, tmp_path):
    rows = [{"vec_id": i, "embedding": [x]} for i, x in enumerate([1e30, -1e30, 1e30])]
    matches_df = jobs.nearest_embeddings(
        spark, write_corpus(tmp_path, {"embeddings": rows})
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 1 - 2**63),
    ]


@pytest.mark.parametrize(
    ("low", "high", "kind"),
    [(-128, 127, "tinyint"), (-129, 0, "smallint"), (1, 2**15, "int")],
)
def test_index_uses_narrowest_dtype_and_accepts_wider_queries(spark, low, high, kind):
    schema = "vec_id long, vector array<long>"
    index = build_block_index(spark.createDataFrame([(1, [low]), (2, [high])], schema))
    matches_df = search_top_k(
        index, spark.createDataFrame([(0, [-(2**40)])], schema), 2
    )
    assert dict(index.blocks.dtypes)["forward"] == f"array<{kind}>"
    expected = [(0, 1, 1, -(2**40) * low), (0, 2, 2, -(2**40) * high)]
    assert sorted(map(tuple, matches_df.collect())) == expected


def measure_scored_fraction(vectors: np.ndarray, order: np.ndarray) -> float:
    """Run random queries, assert that results are exact and return the fraction of blocks scored."""
    ids = order.reshape(200, 8)
    forward = vectors[order].reshape(200, 8, 16)
    blocks = Blocks(
        ids, np.full(200, 8), forward, forward.max(axis=1), forward.min(axis=1)
    )
    queries = np.random.default_rng(14).integers(-99, 99, (20, 16))
    _, scores, n_scored = search_blocks(blocks, queries, np.full(20, -1), 5)
    assert (scores == -np.sort(-queries @ vectors.T)[:, :5]).all()
    return n_scored / (20 * 200)


def test_prunes_most_blocks_when_vectors_are_clustered():
    rng = np.random.default_rng(13)
    vectors = rng.integers(-99, 99, (200, 1, 16)) + rng.integers(-5, 5, (200, 8, 16))
    assert measure_scored_fraction(vectors.reshape(-1, 16), np.arange(1600)) < 0.05


def test_sorting_by_similarity_improves_block_pruning():
    rng = np.random.default_rng(13)
    centroids = rng.integers(-99, 99, (40, 16))
    vectors = centroids[rng.integers(0, 40, 1600)] + rng.integers(-5, 5, (1600, 16))
    assert measure_scored_fraction(vectors, np.arange(1600)) > 0.9
    assert measure_scored_fraction(vectors, argsort_by_similarity(vectors, 8)) < 0.25


def test_empty_table(spark, no_corpus_dir):
    assert jobs.nearest_embeddings(spark, no_corpus_dir).count() == 0
