"""Test sequence packing against the reference tokenizer and a list-based best-fit packer."""

import math
import os
import random
import struct
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from heatboard.llm import jobs
from heatboard.llm.packing import OpenBins, assemble_sequences, pack_documents
from heatboard.llm.tokens import make_encoder
from tests.brute_force import group_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_document, make_df


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def group_and_check_sequences(pieces: list[dict], capacity: int) -> list[list[dict]]:
    """Group pieces by sequence and assert that each sequence is contiguous and within capacity."""
    sequences = group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    ).values()
    for sequence in sequences:
        ends = [piece["offset"] + piece["length"] for piece in sequence]
        assert [piece["offset"] for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return list(sequences)


def test_pieces_match_tokenizer_and_pack_densely(spark, corpus, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc in corpus["documents"]:
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            position = {"doc_id": doc["doc_id"], "piece": piece, "start": start}
            expected.append(
                position
                | {"length": len(chunk), "ids_crc32": zlib.crc32(pack_token_ids(chunk))}
            )
    pieces = collect_rows(jobs.sequence_layout(spark, corpus_dir))
    assert_same_rows(
        [{name: piece[name] for name in expected[0]} for piece in pieces], expected
    )
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 4096)
    assert len(group_and_check_sequences(pieces, 4096)) <= min_sequences + 1


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    rng = random.Random(14)
    encode_by_word = make_encoder(tokenizer_json, True)
    encode_full_text = make_encoder(tokenizer_json, False)
    special_tokens = "<|endoftext|>", "<|EndOfText|>"
    fragments = [
        *"  \n\x0b\x1c\x85 ̸́'.,<>|!aZsÉÿ×Σİß1😀\x00",
        "'LL",
        "word",
        *special_tokens,
    ]
    for n_fragments in (len(fragments), len(fragments) - len(special_tokens)) * 10:
        texts = [
            "".join(rng.choices(fragments[:n_fragments], k=n % 20)).encode()
            for n in range(400)
        ]
        assert encode_by_word(texts) == encode_full_text(texts)
    assert encode_by_word([b""]) == [b""]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    tokenizer_json = Path(tokenizer_file("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    with pytest.raises(ValueError, match="independently"):
        make_encoder(tokenizer_json, by_word=True)


def test_open_bins_match_reference_best_fit():
    rng, bins, free_spaces = random.Random(15), OpenBins(100, 4), []
    for _ in range(3000):
        length = rng.randint(1, 100)
        space = min((space for space in free_spaces if space >= length), default=100)
        if space < 100:
            free_spaces.remove(space)
        elif len(free_spaces) == 4 and length < 100:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - length] * (space > length)
        assert bins.place(length)[1] == 100 - space and bins.n_open == len(free_spaces)


def test_sharded_packing_with_duplicates_is_independent_of_partitioning(spark, corpus):
    docs = [
        *corpus["documents"][:200],
        *[make_document(5, "again")] * 3,
        make_document(None, "no id"),
    ]
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    packed_df, repartitioned_df = (
        pack_documents(
            make_df(spark, docs).repartition(n),
            tokenizer_path,
            50256,
            capacity=256,
            open_bins=16,
        )
        for n in (1, 3)
    )
    pieces = collect_rows(packed_df)
    assert_same_rows(pieces, collect_rows(repartitioned_df))
    assert_same_rows(
        collect_rows(packed_df.filter("doc_id = 5")), group_rows(pieces, "doc_id")[(5,)]
    )
    assert sum(piece["piece"] == 0 for piece in pieces) == len(docs)
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 1
    expected_ids = [
        b"".join(piece["ids"] for piece in sequence)
        for sequence in group_and_check_sequences(pieces, 256)
    ]
    assert sorted(
        row["ids"] for row in collect_rows(assemble_sequences(packed_df))
    ) == sorted(expected_ids)


def test_empty_table(spark, no_corpus_dir):
    assert jobs.sequence_layout(spark, no_corpus_dir).count() == 0
