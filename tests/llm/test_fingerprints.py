"""Tests for weighted SimHash against a pure-Python reference, and for block-table lookup against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from footfall.llm import fingerprints
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    hamming_distance,
    replace_random_words,
    get_executed_plan,
    prose,
)


def simhash(text: str | None) -> int:
    bit_sums, parts = [0] * 64, regex.split(r"(\p{Han}+)", (text or "").lower())
    han_bigrams = [
        run[i : i + 2] for run in parts[1::2] for i in range(max(len(run) - 1, 1))
    ]
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", " ".join(parts[::2])) + han_bigrams
    ).items():
        weight, term_hash = min(
            len(term), 12
        ) * count.bit_length(), xxhash.xxh64_intdigest(term.encode(), seed=42)
        bit_sums = [
            bit_sum + (weight if term_hash >> bit & 1 else -weight)
            for bit, bit_sum in enumerate(bit_sums)
        ]
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def test_fingerprints_match_reference_on_edge_case_rows(documents):
    fingerprints_df = fingerprints.fingerprint_documents(documents(EDGE_CASE_ROWS))
    expected = {(doc_id, f"{simhash(text):016x}") for doc_id, text in EDGE_CASE_ROWS}
    assert_same_rows(
        fingerprints_df.select("doc_id", fingerprints.to_hex("fingerprint")), expected
    )
    assert "Python" not in get_executed_plan(fingerprints_df)
    assert (
        fingerprints.count_close_documents(
            fingerprints.fingerprint_documents(documents([]))
        ).collect()
        == []
    )


def test_edited_texts_are_closer_than_unrelated_ones(documents):
    texts = [
        text
        for seed in range(40)
        for text in (
            prose(seed, 200),
            replace_random_words(prose(seed, 200), seed + 99, 20),
        )
    ]
    fingerprint_by_id = dict(
        fingerprints.fingerprint_documents(documents(enumerate(texts))).collect()
    )
    distances = np.array(
        [
            hamming_distance(fingerprint_by_id[doc_id], fingerprint_by_id[doc_id + 1])
            for doc_id in range(79)
        ]
    )
    assert distances[::2].max() < distances[1::2].min()


def test_single_character_edit_in_han_text_flips_few_bits(documents):
    # Synthetic data: random Han characters.
    line, unrelated = (
        "".join(map(chr, random.Random(seed).sample(range(0x4E00, 0x9000), 24)))
        for seed in (0, 1)
    )
    texts = [line, f"{line[:11]}中{line[12:]}", unrelated, "a中b"]
    hashes = [
        value
        for _, value in sorted(
            fingerprints.fingerprint_documents(documents(enumerate(texts))).collect()
        )
    ]
    assert [value % 2**64 for value in hashes] == list(map(simhash, texts))
    assert hamming_distance(*hashes[:2]) < 16 < hamming_distance(*hashes[1:3])


@pytest.mark.parametrize(("radius", "key_blocks"), [(3, 3), (6, 1)])
def test_block_tables_find_each_close_pair_exactly_once(frame, radius, key_blocks):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(20)] + [2**64 - 1] * 20
    values = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(400)
    ]
    values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(
        "n_close bigint, fingerprint bigint", enumerate([*values, None])
    )
    counts = Counter(values)

    close_df = fingerprints.find_close_fingerprints(
        fingerprints_df, radius, key_blocks, chunk_rows=16
    )
    expected_pairs = [
        (a, b, counts[b])
        for a in counts
        for b in counts
        if 0 < hamming_distance(a, b) <= radius
    ]
    assert_same_rows(
        [
            (row.fingerprint, *neighbor)
            for row in close_df.collect()
            for neighbor in row.close
        ],
        expected_pairs,
    )
    expected_counts = [
        (left, sum(hamming_distance(left, right) <= radius for right in values) - 1)
        for left in values
    ]
    assert_same_rows(
        fingerprints.count_close_documents(fingerprints_df, radius, key_blocks),
        [*expected_counts, (None, None)],
    )
