"""Jobs that run the corpus operators on full tables with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    conv,
    crc32,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    sha1,
    sha2,
    size,
    transform,
    translate,
)

from heatboard.llm.capture_index import CaptureIndex
from heatboard.llm.language import fit_language_model, identify_languages
from heatboard.llm.licenses import fit_license_model, scan_licenses
from heatboard.llm.minhash import MinHash
from heatboard.llm.mixing import MixConfig, cycled_weights, plan_mix
from heatboard.llm.near_duplicates import find_near_duplicates
from heatboard.llm.packing import pack_documents
from heatboard.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from heatboard.llm.quality_rules import apply_quality_rules
from heatboard.llm.search import build_block_index, quantize, search_top_k
from heatboard.llm.site_quality import classify_quality
from heatboard.llm.warc import read_records, target_urls, write_archives
from heatboard.sources.tables import table_path
from heatboard.workspace import resolve_output_dir

TRAINING_MIX = MixConfig(cycled_weights((3, 1, 2)), budget=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% and holding out the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(
    spark: SparkSession, data_dir: str, docs: DataFrame | None = None
) -> DataFrame:
    """Classify document quality from the text and from source- and section-level statistics.

    Documents have no URL, so source and language serve as proxies for host and path.
    """
    docs = read_corpus_table(spark, data_dir, "documents") if docs is None else docs
    return classify_quality(
        docs, read_corpus_table(spark, data_dir, "labels"), "source", "lang"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license family and the supporting paragraphs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% three-word shingle similarity and keep one per cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=3, threshold=0.85))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, index them, then read each record back by URL."""
    pages = read_corpus_table(spark, data_dir, "pages")
    base_dir = resolve_output_dir(spark, out_dir)
    index = CaptureIndex(spark, f"{base_dir}/index").build(
        write_archives(pages, f"{base_dir}/warc")
    )
    return read_records(index.find_urls(target_urls(pages)), f"{base_dir}/warc").select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        _base32_sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter documents using quality rules with a bounded false rejection rate per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs, labels, "lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix of 150% of the corpus word count, with at most two epochs per source."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, card and phone numbers per document, and list all PII spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("found", lambda span: span.kind == kind)).cast("long")

    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("found", lambda span: span.rank < len(BASE_RECOGNIZERS))
    return docs.select("doc_id", find_personal_data(col("text")).alias("found")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind).alias(f"n_{recognizer.kind}")
            for recognizer in BASE_RECOGNIZERS
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-5 search over all embeddings, using every 50th as a query."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search_top_k(
        build_block_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, with a checksum for each piece."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packed = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, by_word=True)
    piece_cols = "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    return packed.select(*piece_cols, "sequence_id", "offset", "ids")


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_training_documents(docs, tokenizer_dir).drop("ids")


def _base32_sha1(payload_col: str) -> Column:
    """Base32-encode the SHA-1: convert every 10 hex digits to 8, then map to the standard alphabet."""
    hex_chunks = regexp_extract_all(sha1(payload_col), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    return translate(
        array_join(digits, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
