"""Tokenize documents and split the token ids into chunks."""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from heatboard.llm.batches import BATCH_BYTES, map_texts, slice_batches
from heatboard.llm.columns import text_or_empty

ID_BYTES = 4

# Per-worker word cache limit. Frequent words appear early, so they are cached before it fills up.
CACHE_BYTES = 32 << 20

LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
LATIN_WORD = re.compile(f"[{LATIN_LETTERS}]+")
PROBE_TEXTS = [
    b"It's one\tword, (two)  words...\n\n",
    "Three: 3.14 Été!! größer".encode(),
]


class WordEncoder:
    """Caching word encoder for tokenizers that drop whitespace and split letters from punctuation.

    A word of Latin letters is then a single pre-token, so it is normalised with a precomputed
    per-letter table and passed directly to the model. All other words use the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokens_of = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in LATIN_LETTERS
        }
        self._ignores_case = self._prepared("A") == self._prepared("a")
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text."""
        word_lists = pc.ascii_split_whitespace(self._simplified(texts))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _simplified(self, texts: list[bytes]) -> pa.StringArray:
        """Reduce distinct words by lowercasing and splitting off punctuation, preserving token ids."""
        joined = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)], dtype=np.int32)
        lowered = joined.lower()
        if not any(token in lowered for token in self._special):
            after_letter = _character_mask(joined, string.ascii_letters)[:-1]
            split_points = (
                np.flatnonzero(
                    after_letter & _character_mask(joined, string.punctuation)[1:]
                )
                + 1
            )
            text_bytes = np.frombuffer(
                lowered if self._ignores_case else joined, np.uint8
            )
            joined = np.insert(text_bytes, split_points, ord(" "))
            offsets += np.searchsorted(split_points, offsets)
        return pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(joined)
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._known_words, value_set=distinct_words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(distinct_words)) == 0
        )
        new_words = distinct_words.take(cache_misses)
        new_ids = pa.array(
            map(self._encode_word, new_words.to_numpy(False)), pa.binary()
        )
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        if self._known_words.nbytes + self._known_ids.nbytes < CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_word(self, word: bytes) -> bytes:
        if latin_match := LATIN_WORD.fullmatch(word.decode(errors="replace")):
            tokens = self._tokens_of(latin_match[0].translate(self._spelling))
            return _pack_ids([token.id for token in tokens])
        return _encode_full_texts(self._tokenizer, [word])[0]

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))


def make_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[list[bytes]], list[bytes]]:
    """Build a function that encodes UTF-8 texts as little-endian uint32 token ids.

    `by_word` is much faster, but raises if it differs from full encoding on `PROBE_TEXTS`.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        WordEncoder(tokenizer).encode
        if by_word
        else partial(_encode_full_texts, tokenizer)
    )
    if encode(PROBE_TEXTS) != _encode_full_texts(tokenizer, PROBE_TEXTS):
        raise ValueError("This tokenizer does not encode words independently")
    return encode


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id` and split the ids into chunks of up to `max_length`.

    Each chunk has a `doc_id`, an index `piece`, a `start` offset in its document, a `length` and
    its `ids`. Only the last chunk can be shorter, and a null or empty text yields just `eos_id`.
    The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    chunk_bytes = max_length * ID_BYTES

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder and its cache.
        if "encode" not in broadcast.value:
            broadcast.value["encode"] = make_encoder(
                broadcast.value["definition"], by_word
            )
        encode = broadcast.value["encode"]
        eos = _pack_ids([eos_id])
        for batch in slice_batches(batches, "text", BATCH_BYTES):
            encoded = [ids + eos for ids in encode(batch["text"].to_pylist())]
            chunk_starts = [
                (row, pos)
                for row, ids in enumerate(encoded)
                for pos in range(0, len(ids), chunk_bytes)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take([row for row, _ in chunk_starts]),
                    "piece": pa.array(
                        [pos // chunk_bytes for _, pos in chunk_starts], pa.int32()
                    ),
                    "ids": [
                        encoded[row][pos : pos + chunk_bytes]
                        for row, pos in chunk_starts
                    ],
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return map_texts(
        texts, tokenize_partition, "doc_id long, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    decoded = (text.decode(errors="replace") for text in texts)
    return [
        _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in decoded
    ]


def _character_mask(text: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(chr(n) in characters for n in range(256))), bool
    )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
