"""Brute-force reference implementations for small inputs. A graph maps each (src, dst) edge to its weight."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np

from tests.shop import GAP


def next_item_graph(interactions, max_gap=GAP) -> Counter:
    """Build the item transition graph from (uid, iid, ts) rows."""
    events = sorted((uid, ts, iid) for uid, iid, ts in interactions)
    return Counter(
        (a[2], b[2])
        for a, b in pairwise(events)
        if a[0] == b[0] and b[1] - a[1] < max_gap
    )


def likes(ratings) -> list[tuple]:
    return [
        (uid, iid, ts)
        for uid, iid, rating, ts in ratings
        if None not in (uid, iid, rating, ts) and rating >= 4
    ]


def edge_rows(graph) -> list[tuple]:
    return [(*edge, weight) for edge, weight in graph.items()]


def items_of(graph) -> set[str]:
    return {item for edge in graph for item in edge}


def weighted_degrees(graph, endpoint: int) -> Counter:
    """Return each item's weighted out-degree (`endpoint` 0) or in-degree (`endpoint` 1)."""
    degrees = Counter()
    for edge, weight in graph.items():
        degrees[edge[endpoint]] += weight
    return degrees


def frequent_items(graph, threshold=3) -> dict[str, int]:
    return {
        item: weight
        for item, weight in weighted_degrees(graph, 1).items()
        if weight > threshold
    }


def induced_subgraph(graph, items) -> dict:
    return {
        (src, dst): weight
        for (src, dst), weight in graph.items()
        if src in items and dst in items
    }


def iterate_to_fixed_point(step, value):
    while (next_value := step(value)) != value:
        value = next_value
    return value


def components(items, graph) -> dict[str, str]:
    def propagate_labels(labels):
        labels = dict(labels)
        for src, dst in graph:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
        return labels

    return iterate_to_fixed_point(propagate_labels, {item: item for item in items})


def start_probabilities(graph) -> dict[str, float]:
    weights = frequent_items(graph)
    non_sinks = weights.keys() & weighted_degrees(graph, 0).keys()
    return {
        item: 0.95 * weights[item] / sum(weights.values())
        + 0.05 * (item in non_sinks) / len(non_sinks)
        for item in weights
    }


def auc(labelled_scores) -> float:
    positives, negatives = (
        [score for label, score in labelled_scores if label == target]
        for target in (1, 0)
    )
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def cosine(left, right) -> float:
    return float(np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right))


def link_auc(pairs, vectors) -> float:
    scorable_pairs = [
        (a, b, label) for a, b, label in pairs if a in vectors and b in vectors
    ]
    return auc(
        [
            (label, round(cosine(vectors[a], vectors[b]), 9))
            for a, b, label in scorable_pairs
        ]
    )


def rank_by_cosine(query, vectors) -> list[str]:
    """Return all ids by descending cosine similarity to the `query` vector, breaking ties by id."""
    return sorted(
        vectors, key=lambda iid: (-round(cosine(query, vectors[iid]), 9), iid)
    )


def assert_binomial_count(count: int, trials: int, probability: float) -> None:
    """Assert that a count is within five standard deviations (plus a small margin) of its binomial expectation."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 3
    ), (count, trials, probability)


def assert_walks_match_graph(graph, walks, stop_prob=0.05) -> None:
    """Assert that every transition is an edge, and that stop and transition counts match their probabilities."""
    visits = Counter(item for walk in walks for item in walk)
    stops = Counter(walk[-1] for walk in walks)
    transitions = Counter(transition for walk in walks for transition in pairwise(walk))
    out_degrees = weighted_degrees(graph, 0)
    assert transitions.keys() <= graph.keys()
    for item, n_visits in visits.items():
        assert_binomial_count(
            stops[item], n_visits, stop_prob if item in out_degrees else 1
        )
    for (src, dst), weight in graph.items():
        assert_binomial_count(
            transitions[src, dst],
            visits[src],
            (1 - stop_prob) * weight / out_degrees[src],
        )


def assert_valid_neighbor_lists(neighbor_lists, vectors, min_recall=0.9) -> None:
    """Assert that each list has distinct other items by descending cosine, and that top-10 recall meets `min_recall`."""
    assert neighbor_lists.keys() == vectors.keys()
    hits = []
    for iid, recs in neighbor_lists.items():
        exact_neighbors = [
            other for other in rank_by_cosine(vectors[iid], vectors) if other != iid
        ]
        assert (
            recs == [other for other in exact_neighbors if other in set(recs)]
            and len(recs) <= 100
        )
        hits += [other in recs for other in exact_neighbors[:10]]
    assert np.mean(hits) >= min_recall
