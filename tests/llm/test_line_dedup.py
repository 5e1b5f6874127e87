"""Tests for line deduplication: agreement with a brute-force reference and recall on near-duplicate lines."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import edit_bands, edits, line_dedup, queries
from footfall.llm.edit_filters import EditFilters
from footfall.llm.edits import are_similar, edit_distance
from footfall.llm.line_dedup import dedup_lines, drop_repeated_lines
from footfall.llm.line_prints import (
    compute_simhash_blocks,
    compute_blocking_keys,
    normalize_lines,
)
from footfall.llm.words import TokenizedTexts
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    levenshtein,
    prose,
    brute_force_components,
)


def key_sets(lines) -> list[set[int]]:
    keys, offsets = compute_blocking_keys(normalize_lines("\n".join(lines)), 0.8)
    return [set(line_keys.tolist()) for line_keys in np.split(keys, offsets[1:-1])]


def recall(lines, variants) -> float:
    return np.mean(
        [
            bool(line_keys & variant_keys)
            for line_keys, variant_keys in zip(key_sets(lines), key_sets(variants))
        ]
    )


def add_typos(line: str, interval: int) -> str:
    """Return `line` with a synthetic typo in the first letter of every `interval`-th word."""
    return " ".join(
        word if i % interval else f"x{word[1:]}" for i, word in enumerate(line.split())
    )


def brute_force_dedup(rows, exhaustive: bool) -> dict[int, str]:
    lines = {
        (doc_id, line_number): line
        for doc_id, text in rows
        for line_number, line in enumerate(text.split("\n"))
    }
    normalized_lines = {
        line_id: normalized
        for line_id, line in lines.items()
        if (normalized := normalize_lines(line)[0])
    }
    keys = dict(
        zip(normalized_lines, key_sets(lines[line_id] for line_id in normalized_lines))
    )

    def is_duplicate(*line_ids) -> bool:
        left, right = (normalized_lines[line_id].decode() for line_id in line_ids)
        is_candidate = exhaustive or keys[line_ids[0]] & keys[line_ids[1]]
        return is_candidate and 5 * levenshtein(left, right) <= max(
            len(left), len(right)
        )

    roots = brute_force_components(normalized_lines, is_duplicate)
    retained_ids = [
        line_id for line_id in lines if roots.get(line_id, line_id) == line_id
    ]
    return {
        doc_id: "\n".join(
            lines[line_id] for line_id in retained_ids if line_id[0] == doc_id
        )
        for doc_id, _ in rows
    }


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.text("ab é", max_size=90),
    st.text("ab é", max_size=90),
    st.sampled_from([0, 0.5, 0.75, 1]),
)
def test_edit_distance(left, right, min_similarity):
    distance = levenshtein(left, right)
    assert (
        edit_distance(left, right)
        == distance
        <= edits._word_alignment_upper_bound(left, right)
    )
    by_length = sorted((left, right), key=len)
    assert edits._is_within_distance(
        *by_length, distance
    ) and not edits._is_within_distance(*by_length, distance - 1)
    assert are_similar(left, right, min_similarity) == (
        distance <= (1 - min_similarity) * max(len(left), len(right))
    )


def test_striping_and_fast_paths_match_reference(monkeypatch):
    monkeypatch.setattr(edits, "_STRIPE_CHARS", 37)
    for seed in range(60):
        left = prose(seed, 40)
        right = replace_random_words(f"x {prose(seed, 40)} y", seed + 99, seed // 4)
        distance = levenshtein(left, right)
        assert (
            edit_distance(left, right)
            == distance
            <= edits._anchor_upper_bound(left, right)
        )
        assert are_similar(left, right, 0.8) == (
            5 * distance <= max(len(left), len(right))
        )


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 1])
def test_banded_similarity_matches_edit_distance_around_threshold(
    monkeypatch, min_similarity
):
    monkeypatch.setattr(edit_bands, "FEW_PAIRS", 0)
    rng, lines = random.Random(0), []
    for seed in range(400):
        chars = list(
            line := prose(seed, 200)[
                : rng.choice([rng.randint(1, 30), rng.randint(1, 900)])
            ]
        )
        n_edits = round((1.02 - min_similarity) * len(line) * rng.uniform(0.8, 1.6))
        for pos in rng.choices(range(len(line)), k=n_edits):
            chars[pos : pos + 1] = rng.choice(["", "中", f"x{line[pos]}"])
        shifted = [
            line[n_edits // 2 :] + "x" * (n_edits // 3),
            "x" * (n_edits // 2) + line[: -n_edits // 2],
        ]
        lines += sorted([line, rng.choice(["".join(chars), *shifted])], key=len)
    pairs = zip(lines[::2], lines[1::2])
    expected = [
        edit_distance(a, b) <= edits.max_edit_distance(len(b), min_similarity)
        for a, b in pairs
    ]
    actual = edit_bands.are_similar_batch(
        lines, np.arange(800).reshape(-1, 2).T, min_similarity
    )
    assert actual.tolist() == expected and 20 < sum(expected) < 380


def test_very_long_similar_lines_skip_full_edit_distance(monkeypatch):
    monkeypatch.delattr(edits, "edit_distance")
    line = prose(1, 200_000)
    assert are_similar(
        line,
        f"Shifted by a few words {replace_random_words(line, 2, 5000)} to the end",
        0.8,
    )


def test_normalize_lines():
    text = "  ＨＥＬＬＯ, Straße — 2021!\r\n---\n12.5 13.7 kg\n中文。"
    assert [line.decode() for line in normalize_lines(text)] == [
        "hello strasse 0",
        "",
        "12 5 13 7 kg",
        "中 文",
    ]


@pytest.mark.parametrize(
    ("n_words", "n_edits", "least_recall"),
    [
        (10, 1, 0.7),
        (15, 1, 0.95),
        (50, 1, 0.99),
        (200, 1, 0.99),
        (50, 5, 0.95),
        (200, 20, 0.9),
        (200, 30, 0.75),
    ],
)
def test_simhash_block_recall_with_replaced_words(n_words, n_edits, least_recall):
    lines = [prose(seed, n_words) for seed in range(1000)]
    variants = [
        replace_random_words(line, seed + 5000, n_edits)
        for seed, line in enumerate(lines)
    ]
    line_blocks, variant_blocks = (
        compute_simhash_blocks(normalize_lines("\n".join(batch)))
        for batch in (lines, variants)
    )
    shares_block = (line_blocks == variant_blocks).any(axis=1)
    assert shares_block.mean() >= least_recall and all(
        len(set(block)) == len(lines) for block in line_blocks.T
    )


def test_blocking_recall_with_scattered_typos():
    lines = [prose(seed, 40 + seed % 210) for seed in range(1000)]
    assert recall(lines, [add_typos(line, 5) for line in lines]) >= 0.9


@pytest.mark.parametrize(
    ("lengths", "most_edits", "least_recall"), [((5, 12), 2, 1), ((15, 32), 2, 0.9)]
)
def test_blocking_recall_on_short_lines_with_typos(lengths, most_edits, least_recall):
    rng, pairs = random.Random(0), []
    for seed in range(1500):
        chars = list(line := prose(seed, 20).lower()[: rng.randint(*lengths)].strip())
        for pos in rng.choices(range(len(line)), k=rng.randint(1, most_edits)):
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x"])
        if (
            are_similar(line, variant := " ".join("".join(chars).split()), 0.8)
            and variant != line
        ):
            pairs.append((line, variant))
    assert len(pairs) > 500 and recall(*zip(*pairs)) >= least_recall


def test_word_hash_depends_on_every_byte():
    words = [b"a" * size for size in range(1, 40)]
    words += [
        word[:pos] + b"b" + word[pos + 1 :]
        for word in words
        for pos in range(len(word))
    ]
    assert len(np.unique(TokenizedTexts(pa.array(words)).hashes())) == len(words)


def test_very_long_lines_with_shared_vocabulary_do_not_collide():
    blocks = compute_simhash_blocks(
        normalize_lines("\n".join(prose(seed, 60_000) for seed in range(10)))
    )
    assert len(np.unique(blocks)) == blocks.size


def test_fingerprint_is_independent_of_other_lines_in_batch():
    lines = normalize_lines(
        "\n".join(
            [
                "a a",
                "a",
                "b a a b",
                *(prose(seed, 1 + seed % 90) for seed in range(5000)),
            ]
        )
    )
    batch_blocks = compute_simhash_blocks(lines)
    assert all(
        (compute_simhash_blocks([lines[i]]) == batch_blocks[i]).all()
        for i in [*range(20), *range(4090, 4100)]
    )


@pytest.mark.parametrize("exhaustive", [False, True])
def test_clusters_chains_and_reordered_lines_match_brute_force(
    documents, as_if_large, exhaustive
):
    chain = [prose(2, 20)]
    for seed in range(30):
        chain.append(replace_random_words(chain[-1], seed))
    cluster = [
        replace_random_words(prose(1, 25), seed, 1 + seed % 7) for seed in range(150)
    ]
    reordered = [
        " ".join(np.random.default_rng(seed).permutation(prose(3, 12).split()))
        for seed in range(25)
    ]
    lines = np.random.default_rng(0).permutation(
        [*chain, *cluster, *reordered, *["Share this!", "", "* * *"] * 40]
    )
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    expected = brute_force_dedup(rows, exhaustive)
    assert all(line in "\n".join(expected.values()) for line in reordered)
    assert (
        dict(
            dedup_lines(documents(rows), 0.8, exhaustive, 8)
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_removes_only_exact_duplicates_without_shared_blocks(documents, monkeypatch):
    original_sharers = line_dedup.sharers
    docs_df = documents(
        [
            (1, prose(1, 50)),
            (2, replace_random_words(prose(1, 50), 2)),
            (3, prose(1, 50)),
        ]
    )
    assert collect_sorted(drop_repeated_lines(docs_df).select("doc_id")) == [(1,)]
    monkeypatch.setattr(
        line_dedup, "sharers", lambda *args: original_sharers(*args).limit(0)
    )
    assert collect_sorted(drop_repeated_lines(docs_df).select("doc_id")) == [(1,), (2,)]


def test_exhaustive_join_matches_lines_with_dense_typos(documents):
    # Synthetic data: variants with a typo in every nth word, for n from 1 to 5.
    lines = [prose(seed, 40 + 2 * seed) for seed in range(100)]
    variants = [add_typos(line, 1 + seed % 5) for seed, line in enumerate(lines)]
    deduped_df = dedup_lines(
        documents([(1, "\n".join(lines)), (2, "\n".join(variants))]), exhaustive=True
    )
    assert collect_sorted(deduped_df.select("doc_id", "n_removed_lines")) == [
        (1, 0),
        (2, 100),
    ]


def test_short_lines_match_down_to_similarity_threshold(documents):
    # Synthetic data: menu lines, variants within an edit distance of 20% of their length, and variants just beyond it.
    menu = "Share this article\nLogin\nNext page\nMenu\nÜber uns\n返回首页"
    similar = "Share this articles\nLogon\nNextpage\nMenus\nUber uns\n返回主页"
    dissimilar = "Mend\nNext game"
    deduped_df = dedup_lines(documents([(1, menu), (2, similar), (3, dissimilar)]))
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        (1, menu),
        (2, ""),
        (3, dissimilar),
    ]


def test_keeps_first_occurrence_and_drops_emptied_documents(documents):
    notice = "Copyright 2020 Example Press. All rights reserved."
    variant = notice.replace("2020", "2024").upper()
    rows = [
        (2, f"own line\n{variant}\n\nown line"),
        (1, notice),
        (3, f"{notice}\n"),
        (4, ""),
    ]
    deduped_df = drop_repeated_lines(documents(rows))
    assert deduped_df.columns == documents(rows).columns
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        (1, notice),
        (2, "own line\n"),
        (4, ""),
    ]


def test_handles_edge_case_rows(documents):
    long_line = dict(EDGE_CASE_ROWS)[9007]
    unrelated = [(9050 + seed, prose(seed, 300_000)) for seed in range(2)]
    rows = [
        *EDGE_CASE_ROWS,
        *unrelated,
        (9008, "another text under the same id"),
        (9100, replace_random_words(long_line, 0, 5)),
    ]
    deduped_df = dedup_lines(documents(rows)).select(
        "doc_id", "text", "n_lines", "n_removed_lines", "row", "`a.b`"
    )
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in rows[:-1]
    ]
    assert_same_rows(
        deduped_df, [(*row, "row", "a.b") for row in [*expected, (9100, "", 1, 1)]]
    )
    assert dedup_lines(documents([])).collect() == []
    assert (
        collect_sorted(
            dedup_lines(documents(EDGE_CASE_ROWS[:3])).select("doc_id", "text")
        )
        == EDGE_CASE_ROWS[:3]
    )


def test_removes_duplicate_lines_from_stored_documents(spark, tables, stored_texts):
    rows = queries.deduplicated_lines(spark, tables).collect()
    remaining = [line for row in rows for line in normalize_lines(row.text) if line]
    distinct = {
        line for text in stored_texts.values() for line in normalize_lines(text)
    }
    assert len(rows) == len(stored_texts) and 0.9 * len(distinct) < len(
        remaining
    ) == len(set(remaining)) < len(distinct)


def test_blocking_recall_on_stored_documents(stored_texts):
    lines = sorted(
        {
            line.decode()
            for text in stored_texts.values()
            for line in normalize_lines(text)
            if line
        },
        key=len,
    )
    filters = EditFilters(lines, 0.8)
    indices = np.arange(len(lines))
    keys = key_sets(lines)
    chunk_results = (
        filters.sharing_segments(chunk, indices[: chunk[-1] + 1])
        for chunk in np.array_split(indices, 8)
    )
    candidate_pairs = (
        pair
        for batches in chunk_results
        for pairs in batches
        for pair in filters.sharing_subsequence(pairs).T
    )
    shares_key = [
        bool(keys[i] & keys[j])
        for i, j in candidate_pairs
        if are_similar(lines[i], lines[j], 0.8)
    ]
    assert len(shares_key) > 100 and np.mean(shares_key) >= 0.9
