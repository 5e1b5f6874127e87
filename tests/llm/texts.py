"""Synthetic test data and reference implementations shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "node",
    "bucket",
    "words",
    "lines",
    "removed",
    "start",
    "score",
    "n_lines",
    "a.b",
)
WORDS = [
    "".join(random.Random(seed).choices("etaoinshrdlucé", k=2 + seed % 7))
    for seed in range(4000)
]


def prose(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words)).capitalize() + "."


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return `text` with up to `n_edits` words replaced at random."""
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "One"),
    (9005, "two WORDS"),
    (
        9006,
        "Ünïcödé İ ß \u2581 \u00a0 \u2028 中文字符 \U0001f600 \x00 cafe\u0301 <|endoftext|> </s>  it's\n\n x ",
    ),
    (9007, prose(9007, 60_000)),
    (9008, prose(9008, 30)),
    (9008, prose(9008, 30)),
    (9009, "a" * 3000 + " " * 500),
    (-5, prose(5, 25)),
    (None, prose(9010, 20)),
]


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(left: str, right: str) -> int:
    row = np.arange(len(right) + 1)
    code_points = np.array([ord(char) for char in right])
    insertion_costs = row.copy()
    for i, char in enumerate(left, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    return int(row[-1])


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
