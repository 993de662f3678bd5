"""Scan every paragraph of a corpus for license notices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    xxhash64,
)

from heatboard.llm import license_notices
from heatboard.llm.batches import SLICE_ROWS, map_texts, slice_batches
from heatboard.llm.columns import is_sample_candidate, text_or_empty
from heatboard.llm.license_model import (
    UNKNOWN,
    LicenseModel,
    Templates,
    train_license_model,
    tokenize_words,
)

MAX_EXAMPLE_BYTES = 2000
NOTICE_TYPE = pa.struct(
    {
        "paragraph": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)


def fit_license_model(
    docs: DataFrame,
    templates: Templates = license_notices.TEMPLATES,
    n_negatives: int = 2000,
) -> LicenseModel:
    """Train on the templates, sampling up to `n_negatives` lines of `docs` as the unknown class."""
    sample_hash = xxhash64("doc_id")
    lines = split("text", "\n")
    line = get(lines, pmod(sample_hash, size(lines)).cast("int"))
    sample = (
        docs.filter(is_sample_candidate(sample_hash, docs.count(), n_negatives))
        .select(sample_hash.alias("draw"), line.alias("line"))
        .filter(octet_length("line") <= MAX_EXAMPLE_BYTES)
        .orderBy("draw", "line")
        .take(n_negatives)
    )
    return train_license_model([row.line for row in sample], templates)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    separator: str = "\n",
) -> DataFrame:
    """Return `doc_id`, the predicted `license`, its `probability` and the evidence for each row.

    Text is split into paragraphs on `separator`. `notices` lists the paragraphs assigned to a
    family with at least `min_probability`, along with their `similarity` to that family's
    templates. A notice that reaches `min_similarity` is confirmed, and its family is included in
    `families`. `license` is the most probable of these, with ties broken by the earliest paragraph.

    If no notice is confirmed, e.g. for null or empty text, `license` is `unknown` and `probability`
    is null. Duplicate rows and null ids are preserved, and other columns are ignored.
    """

    def find_notices(texts: list[bytes]) -> list[list[tuple]]:
        paragraphs = [
            (row_idx, paragraph_idx, paragraph)
            for row_idx, text in enumerate(texts)
            for paragraph_idx, paragraph in enumerate(text.split(separator.encode()))
        ]
        notices = [[] for _ in texts]
        for start in range(0, len(paragraphs), SLICE_ROWS):
            chunk = paragraphs[start : start + SLICE_ROWS]
            tokenized = [tokenize_words(paragraph) for _, _, paragraph in chunk]
            probs = model.probabilities(tokenized)
            families = probs.argmax(axis=1)
            max_probs = probs.max(axis=1)
            for i in np.flatnonzero((families > 0) & (max_probs >= min_probability)):
                (row_idx, paragraph_idx, _), family = chunk[i], families[i]
                similarity = model.similarity(tokenized[i], family)
                notices[row_idx].append(
                    (paragraph_idx, model.families[family], max_probs[i], similarity)
                )
        return notices

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            notices = pa.array(
                find_notices(batch["text"].to_pylist()), pa.list_(NOTICE_TYPE)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "notices": notices})

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    notice_schema = "struct<paragraph: int, family: string, probability: double, similarity: double>"
    confirmed = F.filter(
        "notices", lambda notice: notice["similarity"] >= min_similarity
    )
    probability = array_max(confirmed["probability"])
    best_position = array_position(confirmed["probability"], probability).cast("int")
    return map_texts(
        texts, scan, f"doc_id long, notices array<{notice_schema}>"
    ).select(
        "doc_id",
        coalesce(get(confirmed, best_position - 1)["family"], lit(UNKNOWN)).alias(
            "license"
        ),
        probability.alias("probability"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        "notices",
    )
