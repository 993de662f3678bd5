"""A small test corpus in three artificial languages. All text and personal data are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en".split(),
    "bb": "sch ung ein ich keit zu ge be ü ä er en".split(),
    "cc": "ción que os ado ll ñ ja mente í ta er en".split(),
}
JUNK_GENERATORS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join([words[0]] * len(words)),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 456",
    "x",
    "a b   c\x85d",
    "😀 é ΟΔΟΣ",
)
FIRST_EDGE_CASE_ID = 10_000

# Extra input columns whose names collide with the operators' internal column names.
COLLIDING_COLUMNS = "kept score size words lines key draw row group payload root ids shape hash keep".split()
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {"n_chars": pa.int64()}
    | dict.fromkeys(COLLIDING_COLUMNS, pa.string())
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "shape": pa.string()}
    ),
    "pages": pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "hash": pa.string(),
        }
    ),
    "embeddings": pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float32()),
            "vector": pa.string(),
        }
    ),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = generate_words(rng, n_words, lang)
    return "\n".join(
        " ".join(words[i : i + 15]).capitalize() + "." for i in range(0, n_words, 15)
    )


def make_document(
    doc_id: int | None, text: str | None, lang="aa", source="web"
) -> dict:
    fields = {"doc_id": doc_id, "text": text, "lang": lang, "source": source}
    return (
        fields
        | {"n_chars": text and len(text) or 0}
        | dict.fromkeys(COLLIDING_COLUMNS, "extra")
    )


def make_corpus(n_docs: int = 900, seed: int = 1) -> dict[str, list[dict]]:
    """Generate documents and labels: 1/7 junk, 1/3 from one source, with edge cases appended."""
    rng, docs, labels = random.Random(seed), [], []
    for doc_id in range(n_docs):
        lang = rng.choice(["aa", "aa", "aa", "bb", "cc"])
        source = (
            "hot"
            if doc_id % 3 == 0
            else rng.choice(["Zed", "a", "b", "é", "😀", "Ａ", None])
        )
        n_words = rng.randint(25, 160)
        is_junk = doc_id % 7 == 0
        if is_junk:
            text = rng.choice(JUNK_GENERATORS)(generate_words(rng, n_words, lang))
        else:
            text = generate_prose(rng, n_words, lang)
        docs.append(make_document(doc_id, text, lang if doc_id % 41 else None, source))
        if doc_id % 4:
            labels.append(
                {"doc_id": doc_id, "quality": int(not is_junk) if doc_id % 53 else None}
            )
    edge_cases = [*EDGE_CASE_TEXTS, generate_prose(rng, 30_000)]
    docs += [
        make_document(FIRST_EDGE_CASE_ID + i, text) for i, text in enumerate(edge_cases)
    ]
    return {"documents": docs, "labels": labels}


def write_corpus(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all four tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_df(
    spark: SparkSession, rows: list[dict], table: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table])).coalesce(2)


def index_by_id(rows: list[dict], key: str = "doc_id") -> dict[int, dict]:
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
