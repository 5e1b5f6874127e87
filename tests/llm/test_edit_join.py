"""Tests that the exact edit-distance join misses no similar pair during filtering or across chunks."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import edit_filters
from footfall.llm.edit_filters import EditFilters
from footfall.llm.edit_join import find_similar_components
from footfall.llm.edits import max_edit_distance, are_similar
from tests.llm.texts import levenshtein, prose, brute_force_components


def make_edit_variants(line: str, n_edits: int, rng: random.Random) -> list[str]:
    """Return `line` and synthetic variants that use the edit budget on shifts, evenly spaced typos or random edits."""
    half = n_edits // 2
    evenly_edited = list(line)
    randomly_edited = list(line)
    for i in range(n_edits):
        evenly_edited[i * len(line) // n_edits] = "中"
        pos = rng.randrange(len(randomly_edited) + 1)
        randomly_edited[pos : pos + rng.randrange(2)] = rng.choice(["", "x"])
    shifted = [
        line[n_edits:],
        line[: len(line) - n_edits],
        line[half:] + "x" * half,
        ("x" * half + line)[: len(line)],
    ]
    return [line, *shifted, "".join(evenly_edited), "".join(randomly_edited)]


@pytest.mark.parametrize("min_similarity", [0, 0.5, 0.8, 0.95, 1])
@pytest.mark.parametrize("length", [1, 5, 12, 30, 63, 130, 450, 950])
def test_filters_have_no_false_negatives(monkeypatch, length, min_similarity):
    for name, value in {"_FEW_PAIRS": 0, "_STRIP_ROWS": 9, "_SLAB_ROWS": 65}.items():
        monkeypatch.setattr(edit_filters, name, value)
    rng = random.Random(length)
    originals = [
        prose(seed, 300)[: length + rng.randrange(length // 4 + 2)]
        for seed in range(10)
    ]
    variants = (
        variant
        for line in originals
        for variant in make_edit_variants(
            line, max_edit_distance(len(line), min_similarity), rng
        )
    )
    lines = sorted(filter(None, variants), key=len)
    filters = EditFilters(lines, min_similarity)
    indices = np.arange(len(lines))
    candidate_pairs = np.hstack(
        [
            filters.sharing_subsequence(pairs)
            for pairs in filters.sharing_segments(indices, indices)
        ]
    )
    pruned_pairs = set(combinations(indices, 2)) - set(zip(*candidate_pairs[::-1]))
    assert not any(
        are_similar(lines[i], lines[j], min_similarity) for i, j in pruned_pairs
    )
    assert min_similarity < 0.8 or len(pruned_pairs) > 2 * candidate_pairs.shape[1]


def test_connected_components_span_chunks(frame):
    rng = random.Random(0)
    lines = sorted(
        {"".join(rng.choices("abé", k=rng.randint(7, 12))) for _ in range(150)}
    )
    expected_roots = brute_force_components(
        lines, lambda *pair: 5 * levenshtein(*pair) <= max(map(len, pair))
    )
    nodes_df = frame("node string, line string", [(line, line) for line in lines])
    roots = dict(
        find_similar_components(
            nodes_df, frame("node string, root string", []), 0.8, chunk_rows=16
        ).collect()
    )
    assert (
        brute_force_components(
            lines, lambda left, right: roots.get(left, left) == roots.get(right, right)
        )
        == expected_roots
    )
