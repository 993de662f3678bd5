"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including extra ones. Empty input produces
empty output. See the operator docstrings for tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from heatboard.llm import jobs
from heatboard.llm.columns import without_documents
from heatboard.llm.mixing import apply_mix
from heatboard.llm.near_duplicates import drop_near_duplicates
from heatboard.llm.personal_data import find_personal_data, redact
from heatboard.workspace import stage_to_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    Filtering is by ID: rows sharing an ID are kept or dropped together, and null IDs are kept.
    """
    predictions = jobs.document_quality(spark, sf_dir, docs)
    return without_documents(docs, predictions.filter(~col("kept")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% overlap of five-word shingles).

    Rows with no words or a null ID are kept, as are duplicate rows of a retained ID.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null text stays null."""
    redacted = docs.withColumn(
        "text", redact(col("text"), find_personal_data(col("text")))
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, emitting each row zero, one or two times with the same ID.

    A null source is treated as its own source, and null text has zero weight.
    """
    return apply_mix(docs, jobs.TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into training sequences.

    Null or empty text produces only the end token.
    """
    return jobs.pack_training_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_to_table(stage_fn(spark, docs, sf_dir))
    return docs
