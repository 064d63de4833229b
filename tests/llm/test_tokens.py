"""Test token counts and packed token IDs against the reference tokenizer libraries."""

import json
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shipgauge.llm.packing import (
    pack_balanced,
    pack_sequences,
    piece_cost,
    explode_sequence_pieces,
)
from shipgauge.llm.queries import sequence_packing, token_counts
from shipgauge.llm.token_counts import count_tokens, whole_tokens
from shipgauge.llm.tokenizing import Encoder, TokenizerFile
from tests.comparison import normalized_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_random_ids,
    generate_prose,
    read_stored_rows,
)

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = sorted(
    {
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        "<|endoftext|>",
        "the",
        "'s",
        "  ",
        "...",
        " ",
    }
)


@cache
def library(name: str):
    content = TokenizerFile.read(name).content
    if name == PIECES:
        return SentencePieceProcessor(model_proto=content).encode
    tokenizer = Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
def test_pretokenized_encoding_matches_full_text_encoding(name):
    rng = random.Random(2)
    weights = [
        12 if fragment.isspace() or fragment in ".,▁" else 2
        for fragment in EDGE_CASE_FRAGMENTS
    ]
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, weights, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    token_ids, counts = Encoder(*TokenizerFile.read(name)).encode(
        [text.encode() for text in texts]
    )
    for text, actual_ids in zip(texts, np.split(token_ids, np.cumsum(counts))):
        assert actual_ids.tolist() == library(name)(text), text


def test_whole_tokens_excludes_vocab_entries_unreachable_by_merges():
    model = {
        "type": "BPE",
        "vocab": {"x": 0, "y": 1, "z": 2, "xy": 3, "yz": 4, "xyz": 5},
    }
    tokenizer_json = json.dumps(
        {"model": {**model, "merges": ["x y", "y z", "x yz"]}}
    ).encode()
    assert whole_tokens(Encoder(".json", tokenizer_json)) == [
        b"x",
        b"xy",
        b"y",
        b"yz",
        b"z",
    ]


def test_rejects_tokenizer_that_merges_across_word_boundaries():
    model = {"type": "BPE", "vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]]}
    with pytest.raises(ValueError, match="independently"):
        whole_tokens(Encoder(".json", json.dumps({"model": model}).encode()))


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
def test_token_counts_match_reference_tokenizer(spark, name):
    docs = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(random.Random(1), 5000),
            "x" * 5000,
            "of the and",
        ]
    )
    rows = count_tokens(create_docs_df(spark, docs), name).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(library(name)(text or "")) for doc_id, text in docs
    }
    assert next(row.n_whole_tokens for row in rows if row.text == "of the and") >= 2


def test_token_counts_query_matches_reference_tokenizer(spark, tiny_dir):
    docs = sorted(read_stored_rows(tiny_dir, "documents"))
    counts = [len(library(PIECES)(text)) for _, text in docs]
    assert normalized_rows(token_counts(spark, tiny_dir)) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(docs, counts)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40)), st.integers(1, 16))
def test_packing_assigns_each_token_once_using_fewest_sequences(lengths, capacity):
    plan = pack_balanced(lengths, capacity, 0.1)
    assert len(plan) == -(-sum(lengths) // capacity)
    assert all(0 < sum(piece.length for piece in pieces) <= capacity for pieces in plan)
    token_positions = [
        (doc_idx, start + offset)
        for pieces in plan
        for doc_idx, start, size in pieces
        for offset in range(size)
    ]
    assert sorted(token_positions) == [
        (doc_idx, offset)
        for doc_idx, length in enumerate(lengths)
        for offset in range(length)
    ]


def test_packing_prefers_lowest_cost_sequence_even_if_fuller():
    def get_doc_assignments(weight: float) -> list[list[int]]:
        return [
            [piece.document for piece in sequence]
            for sequence in pack_balanced([7, 4, 4, 2], 10, weight)
        ]

    assert get_doc_assignments(0.0) == [[0, 3], [1, 2]]
    assert get_doc_assignments(1.0) == [[0], [1, 2, 3]]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(3)
    docs = assign_random_ids(
        [*EDGE_CASE_TEXTS, *(generate_prose(rng, rng.randrange(90)) for _ in range(60))]
    )
    sequences_df = pack_sequences(
        create_docs_df(spark, docs), BYTES, 1, capacity=48, pool_tokens=700
    )
    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        assert len(row.token_ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 48
        )
        assert row.cost == pytest.approx(
            sum(piece_cost(p.length, 1 / 6144) for p in row.pieces)
        )
    restored_tokens = defaultdict(list)
    for piece in explode_sequence_pieces(sequences_df).orderBy("start").collect():
        restored_tokens[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert restored_tokens == {
        doc_id: [*library(BYTES)(text or ""), 1] for doc_id, text in docs
    }


def test_packing_query_assigns_each_token_once_with_minimal_padding(spark, tiny_dir):
    tokens_by_doc = {
        doc_id: [*library(BYTES)(text), 1]
        for doc_id, text in read_stored_rows(tiny_dir, "documents")
    }
    pieces = sequence_packing(spark, tiny_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        checksum = zlib.crc32(token_ids[piece.start : piece.start + piece.length])
        assert piece[1:5] == (
            doc_lengths[piece.doc_id],
            piece.length,
            checksum,
            len(token_ids),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values())
        == 2048
        > 2048 * len(sequence_lengths) - sum(sequence_lengths.values())
    )
