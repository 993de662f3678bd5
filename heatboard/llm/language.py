"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalized
so that self-similarity is 1. The Nyström approximation restricts the regression to kernel values
against a small set of landmark texts, and languages are fitted one-vs-rest.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    size,
    xxhash64,
)

from heatboard.llm.batches import (
    SLICE_ROWS,
    Presence,
    matrix_to_list_array,
    map_texts,
    find_run_starts,
    slice_batches,
    softmax,
)
from heatboard.llm.columns import (
    MAX_BROADCAST_IDS,
    WORD_PATTERN,
    SkewAwareLookup,
    is_sample_candidate,
    text_or_empty,
)
from heatboard.operators.skew import broadcast_if_small, top_n_per_group
from heatboard.workspace import stage_to_table

UNDETERMINED = "und"
GRAM_BITS = 20
GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
FITTING_TASKS = 8

# Short and long texts have low kernel similarity, so augment each example with short excerpts.
EXCERPT_WORDS = (2, 8)

# With 0/1 targets, a confident prediction has a margin of about 1. This scales it to a score near 1.
LOGIT_SCALE = 8.0

Batches = Iterable[pa.RecordBatch]


class LanguageModel(NamedTuple):
    """Fitted regression in primal form, with one row of `weights` per landmark n-gram."""

    languages: list[str]
    max_gram: int
    grams: np.ndarray
    weights: np.ndarray


def extract_ngram_features(texts: Sequence[str], max_gram: int) -> Presence:
    """Return binary features for hashed n-grams of 1 to `max_gram` characters, after lowercasing."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_ids = np.arange(len(texts), dtype=np.uint32).repeat(
        [len(text) for text in padded]
    )
    hashes = np.zeros_like(code_points)
    keys_by_length = []
    for offset in range(min(max_gram, len(code_points))):
        n_grams = len(code_points) - offset
        hashes = (hashes[:n_grams] + code_points[offset:] + 1) * GRAM_MULTIPLIER
        keys = (row_ids[:n_grams] << GRAM_BITS) | (hashes >> (32 - GRAM_BITS))
        keys = np.sort(keys[row_ids[:n_grams] == row_ids[offset:]])
        keys_by_length.append(keys[find_run_starts(keys)])
    all_keys = np.sort(np.concatenate(keys_by_length))
    all_keys = all_keys[find_run_starts(all_keys)]
    return Presence(
        all_keys >> GRAM_BITS, all_keys & ((1 << GRAM_BITS) - 1), len(texts)
    )


def fit_language_model(
    labeled_docs: DataFrame,
    texts_per_language: int = 1000,
    n_landmarks: int = 384,
    max_gram: int = 4,
) -> LanguageModel:
    """Fit on `text` and `lang`, using at most `texts_per_language` distinct texts per language.

    Rows with a null language or no letters are ignored. Kernels are computed on the executors. Only
    the landmarks and the normal equations (`n_landmarks` unknowns) are collected to the driver.
    """
    if not 0 < n_landmarks <= SLICE_ROWS:
        raise ValueError(f"n_landmarks must be between 1 and {SLICE_ROWS}")
    examples = stage_to_table(
        _with_excerpts(_sample_per_language(labeled_docs, texts_per_language))
    )
    language_rows = examples.select("lang").distinct().take(n_landmarks + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > n_landmarks:
        raise ValueError("Every language needs a landmark; raise n_landmarks")
    if not languages:
        return LanguageModel([], max_gram, np.zeros(0, np.uint32), np.zeros((0, 0)))

    sample_order = [xxhash64("lang", "text"), "text"]
    sampled = top_n_per_group(
        examples, ["lang"], sample_order, n_landmarks // len(languages)
    )
    landmarks = extract_ngram_features(
        sorted(row.text for row in sampled.collect()), max_gram
    )
    grams, gram_rows = np.unique(landmarks.columns, return_inverse=True)
    by_gram = landmarks._replace(columns=gram_rows).transposed(len(grams))
    scale = 1 / np.sqrt(landmarks.row_sizes())

    def make_landmark_kernel():
        indicators = np.zeros((len(grams), len(scale)), np.uint8)
        indicators[by_gram.rows, by_gram.columns] = 1
        project = _make_projector(grams, indicators)
        return lambda features: project(features) * scale

    def accumulate_normal_equations(batches: Batches) -> Iterator[pa.RecordBatch]:
        kernel_fn = make_landmark_kernel()
        sums = np.zeros((len(scale), len(scale) + len(languages)))
        for batch in slice_batches(batches, "text"):
            kernels = kernel_fn(
                extract_ngram_features(batch["text"].to_pylist(), max_gram)
            )
            targets = np.array(batch["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch({"sums": matrix_to_list_array(sums.reshape(1, -1))})

    partial_sums = examples.repartition(FITTING_TASKS).mapInArrow(
        accumulate_normal_equations, "sums array<double>"
    )
    sums = sum(
        part.values.to_numpy() for part in partial_sums.toArrow()["sums"]
    ).reshape(len(scale), -1)
    dual_coef = _solve_ridge(
        *np.hsplit(sums, [len(scale)]), make_landmark_kernel()(landmarks)
    )
    return LanguageModel(
        languages, max_gram, grams, by_gram @ (dual_coef * scale[:, None])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] for each row, using its full `text`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model had no
    training data. Ties are broken by language sort order. Duplicate rows and null ids are
    preserved, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
        languages, max_gram, grams, weights = broadcast_model.value
        decision_fn = _make_projector(grams, weights)
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if languages:
                has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
                probs = softmax(
                    LOGIT_SCALE * decision_fn(extract_ngram_features(texts, max_gram))
                )[has_letters]
                labels[has_letters] = np.array(languages, object)[probs.argmax(axis=1)]
                scores[has_letters] = probs.max(axis=1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_texts(texts, predict, "doc_id long, lang_pred string, score double")


def _make_projector(grams: np.ndarray, matrix: np.ndarray):
    """Return a function multiplying L2-normalized features by `matrix` (rows indexed by `grams`)."""
    gram_to_row = np.full(1 << GRAM_BITS, -1, np.int32)
    gram_to_row[grams] = np.arange(len(grams))

    def project(features: Presence) -> np.ndarray:
        columns = gram_to_row.take(features.columns)
        in_vocab = Presence(
            features.rows[columns >= 0], columns[columns >= 0], features.n_rows
        )
        return (in_vocab @ matrix) / np.sqrt(features.row_sizes())[:, None]

    return project


def _solve_ridge(
    gram_matrix: np.ndarray,
    moments: np.ndarray,
    landmark_kernels: np.ndarray,
    alpha: float = 0.1,
) -> np.ndarray:
    """Solve for the landmark coefficients. Jitter handles landmarks with identical n-grams."""
    return np.linalg.solve(
        gram_matrix + alpha * landmark_kernels + 1e-6 * np.eye(len(gram_matrix)),
        moments,
    )


def _sample_per_language(labeled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample the texts with the smallest hashes per language, shuffling only hashes to rank them."""
    valid_docs = labeled_docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hashed_docs = valid_docs.select(
        "lang", "text", xxhash64("text", "lang").alias("draw")
    )
    hashes = stage_to_table(hashed_docs.select("lang", "draw").distinct())
    with_counts = SkewAwareLookup(hashes.groupBy("lang").count(), ["lang"]).onto(
        hashes, "draw"
    )
    candidates = with_counts.filter(
        is_sample_candidate(col("draw"), col("count"), sample_size)
    )
    sampled = top_n_per_group(candidates, ["lang"], ["draw"], sample_size)
    sample_keys = broadcast_if_small(sampled.select("draw"), MAX_BROADCAST_IDS)
    return (
        hashed_docs.join(sample_keys, "draw", "left_semi")
        .select("lang", "text")
        .distinct()
    )


def _with_excerpts(examples: DataFrame) -> DataFrame:
    tokenized = examples.withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    starts = {n: pmod(F.hash("text", lit(n)), size("words")) + 1 for n in EXCERPT_WORDS}
    excerpts = [
        array_join(F.slice("words", start, n), " ") for n, start in starts.items()
    ]
    return tokenized.select("lang", explode(array("text", *excerpts)).alias("text"))
