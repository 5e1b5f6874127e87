"""Tests that sequence packing keeps every token exactly once, minimizes padding and balances cost across sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.documents import tokenizer_path
from footfall.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from footfall.llm.tokenizing import TextEncoder
from tests.comparing import collect_sorted
from tests.llm.texts import EDGE_CASE_ROWS

FRAGMENTS = [
    "a",
    "It",
    "'s",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\u00a0",
    "é",
    "7",
    ".",
    "<|",
    "<|endoftext|>",
    "中",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_spans(spans_by_id: dict) -> None:
    for spans in spans_by_id.values():
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    text = "Hello,  World's end."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(pa.array([text]))[0].tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=40), st.sampled_from([1, 4, 99])
)
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, min_cut):
    config = PackingConfig(capacity=20, attention_weight=0.5, min_cut=min_cut)
    sequences = [[] for _ in range(-(-sum(lengths) // 20))]
    placed_lengths = [0] * len(lengths)
    for piece_idx, start, length, sequence_idx, offset in place_pieces(lengths, config):
        remaining = lengths[piece_idx] - start
        assert start == placed_lengths[piece_idx] and remaining == max(
            np.subtract(lengths, placed_lengths)
        )
        candidates = [
            (sum(map(config.cost, sequence)), i)
            for i, sequence in enumerate(sequences)
            if sum(sequence) + remaining <= 20
        ]
        max_free_space = 20 - min(map(sum, sequences))
        if candidates:
            assert (sequence_idx, length) == (min(candidates)[1], remaining)
        elif max_free_space < min_cut:
            assert (sequence_idx, length) == (len(sequences), remaining)
            sequences.append([])
        else:
            assert length == max_free_space
        assert offset == sum(sequences[sequence_idx]) <= 20 - length
        sequences[sequence_idx].append(length)
        placed_lengths[piece_idx] += length
    assert placed_lengths == lengths


def test_packs_stored_documents(spark, tables, stored_texts, ids_of):
    token_ids = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in stored_texts.items()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for row in queries.packed_pieces(spark, tables).collect():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length].tobytes()
        )
        assert (
            row.doc_tokens == len(token_ids[row.doc_id])
            and 0 < row.length <= 1024 - row.offset
        )
        spans_by_doc[row.doc_id].append((row.start, row.length))
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert_contiguous_spans(spans_by_doc)
    assert_contiguous_spans(spans_by_sequence)
    assert {doc_id: sum(max(spans)) for doc_id, spans in spans_by_doc.items()} == {
        i: len(x) for i, x in token_ids.items()
    }
    assert sum(map(len, token_ids.values())) > 0.99 * 1024 * len(spans_by_sequence)


def test_packs_edge_case_rows_regardless_of_partitioning(documents, encoder, ids_of):
    encoder.encode(pa.array(["An encoder that has been used can still travel."]))
    docs_df = documents(EDGE_CASE_ROWS)
    config = PackingConfig(capacity=256, end_id=50256, shard_bytes=50_000)
    pieces_df = pack_documents(docs_df, encoder, config)
    rows = pieces_df.collect()
    assert collect_sorted(
        pack_documents(docs_df.repartition(5), encoder, config)
    ) == collect_sorted(pieces_df)
    actual = [
        (row.doc_id, *entry)
        for row in rows
        for entry in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    ]
    expected = [
        (doc_id, *entry)
        for doc_id, text in EDGE_CASE_ROWS
        for entry in enumerate([*ids_of(text), 50256])
    ]
    assert Counter(actual) == Counter(expected)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 256, pad_id=7).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [7] * (
            256 - sum(row.lengths)
        )
    assert pack_documents(documents([]), encoder).collect() == []


def test_duplicate_rows_do_not_skew_shards(documents, encoder, ids_of):
    text = "The same row, over and over again."
    n_rows = 2000
    n_shards = 10
    config = PackingConfig(shard_bytes=(len(text) + 1) * n_rows // n_shards)
    tokens_per_shard = Counter()
    for row in pack_documents(
        documents([(None, text)] * n_rows), encoder, config
    ).collect():
        tokens_per_shard[row.sequence_id % n_shards] += row.length
    assert tokens_per_shard.total() == n_rows * (len(ids_of(text)) + 1)
    assert max(tokens_per_shard.values()) < 1.5 * tokens_per_shard.total() / n_shards
