"""Test collocation mining against a brute-force Python implementation and reference SQL."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import phrase_counts, queries, sieve
from footfall.llm.collocations import mine_collocations, score_phrases, top_collocations
from footfall.llm.count_streams import add_prefix_and_extension_counts
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_ROWS

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def brute_force_collocations(rows, min_count: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            totals[lang] += len(words)
            counts.update(
                (lang, *words[start : start + n])
                for n in range(1, 5)
                for start in range(len(words) - n + 1)
            )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    fragments = {
        subphrase
        for (lang, *words), count in candidates.items()
        for n in range(2, len(words))
        for start in range(len(words) - n + 1)
        if 100 * count >= 80 * counts[subphrase := (lang, *words[start : start + n])]
    }
    collocations = []
    for lang, *words in candidates.keys() - fragments:
        count = counts[lang, *words]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, _, split_counts = min(
            (2_000_000 * count // sum(split_counts), k, split_counts)
            for k, split_counts in enumerate(splits)
        )
        collocations.append(
            (
                lang,
                " ".join(words),
                len(words),
                count,
                *split_counts,
                totals[lang],
                score,
            )
        )
    return collocations


def test_small_vocabulary_matches_brute_force_across_batches_and_partitions(
    frame, monkeypatch, configure, as_if_large
):
    monkeypatch.setattr(phrase_counts, "_COMBINED_BYTES", 700)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    # Synthetic vocabulary: words that are prefixes of others, control bytes, and phrases that contain shorter ones.
    words = [
        "a",
        "A",
        "a",
        "ab",
        "a\x01",
        "É",
        "é",
        "\x00",
        "new york",
        "New York city",
        "by and by",
        "x y z w v",
    ]
    separators = [*" " * 12, "\t", "  ", ". ", ",", "\n", "\x0b", " "]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(400)
    )
    rows = [(rng.choice(["en", "en", "e", "", None, "und"]), text) for text in texts]
    expected = brute_force_collocations(rows, 3)
    assert len(expected) > 300 and not any(row[1] == "y z" for row in expected)
    assert_same_rows(
        mine_collocations(frame("lang string, text string", rows), min_count=3),
        expected,
    )


def test_handles_edge_case_rows_with_saturated_hash_filter(documents, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_SLOT_BITS", 1)
    docs_df = documents(EDGE_CASE_ROWS).selectExpr(
        "*", "'x' AS phrase", "1 AS count", "2 AS salt"
    )
    assert_same_rows(
        mine_collocations(docs_df, min_count=2),
        brute_force_collocations([(None, text) for _, text in EDGE_CASE_ROWS], 2),
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_input_without_phrases_returns_no_rows(documents, rows):
    assert (
        top_collocations(mine_collocations(documents(rows), min_count=1), 5).collect()
        == []
    )


def test_hot_prefix_gets_extension_count_across_all_partitions(frame):
    rows = [
        ("en", "the", 1, 10**6),
        *(("en", f"the {i}", 2, 1 + i * 7 % 500) for i in range(500)),
    ]
    result_df = add_prefix_and_extension_counts(
        frame(COUNTS_SCHEMA, rows), 4, False, "lefts", "followed"
    )
    assert_same_rows(
        result_df, [(*rows[0], [], 500), *((*row, [10**6], 0) for row in rows[1:])]
    )
    assert len(result_df.inputFiles()) >= 3


def test_scoring_handles_large_counts_ties_and_fragment_threshold(frame):
    large_count = 9 * 10**18
    counts = {
        "a": large_count,
        "b": large_count,
        "c": large_count,
        "a b": large_count - 1,
        "b c": 100,
        "c a": 100,
        "b c a": 80,
        "c b": 100,
        "c c": 100,
    }
    counts["c c b"] = 79
    scored_df = score_phrases(
        frame(
            COUNTS_SCHEMA,
            [("en", phrase, len(phrase.split()), n) for phrase, n in counts.items()],
        )
    )
    assert collect_sorted(
        top_collocations(scored_df, 4).select(
            "rank", "phrase", "left_count", "right_count", "score"
        )
    ) == [
        (1, "a b", large_count, large_count, 999_999),
        (2, "c b", large_count, large_count, 0),
        (3, "c c", large_count, large_count, 0),
        (4, "b c a", large_count, 100, 0),
    ]


def test_hash_filter_has_no_false_negatives_and_few_false_positives(frame):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    members_df = frame("hash bigint", zip(hashes[:4000].tolist()))
    matched_indices = sieve.HashFilter(members_df, 4000).passing(hashes.view(np.uint64))
    assert (
        matched_indices[:4000].tolist() == list(range(4000))
        and len(matched_indices) < 4400
    )


def test_ranked_collocations_match_reference_sql(spark, tables):
    assert_matches_sql(
        queries.ranked_collocations(spark, tables).toArrow(),
        queries.RANKED_COLLOCATIONS_SQL,
        tables,
    )
