"""Tests for graph pruning, adjacency lists and iterative graph algorithms."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from footfall.operators import connectivity, graph, visits
from footfall.operators.visits import expected_visits
from footfall.queries import graphs, walks
from tests import brute_force, shop
from tests.comparing import assert_same_rows, collect_sorted

EDGE_SCHEMA = "src string, dst string, weight bigint"
SMALL_EDGES = [
    ("A", "B", 4),
    ("A", "C", 1),
    ("B", "A", 5),
    ("B", "C", 1),
    ("B", "D", 4),
]
SMALL_EDGES += [("C", "A", 1), ("C", "E", 4), ("E", "C", 1), ("S", "A", 2)]

EDGE_WEIGHTS = shop.edge_weights()
FREQUENT_ITEMS = brute_force.frequent_items(EDGE_WEIGHTS)
PRUNED_EDGE_WEIGHTS = brute_force.induced_subgraph(EDGE_WEIGHTS, FREQUENT_ITEMS)


def test_pruning_is_single_pass_with_strict_threshold(frame):
    edges_df = frame(EDGE_SCHEMA, SMALL_EDGES)
    popularity_df = graph.popularity(graph.frequent_items(edges_df)).select(
        "iid", "in_weight", "prob"
    )
    assert_same_rows(
        popularity_df, [("A", 8, 0.4), ("B", 4, 0.2), ("D", 4, 0.2), ("E", 4, 0.2)]
    )
    transitions_df = graph.transition_probabilities(graph.prune_graph(edges_df))
    assert_same_rows(
        transitions_df, [("A", "B", 4, 1.0), ("B", "A", 5, 5 / 9), ("B", "D", 4, 4 / 9)]
    )
    assert collect_sorted(graph.find_dead_ends(edges_df)) == [
        ("D", "no_edges", 4, 1),
        ("E", "targets_pruned", 4, 0),
    ]


def test_adjacency_merges_split_hub_into_one_sorted_row(frame, as_if_large):
    rows = SMALL_EDGES + [("hub", str(i), i + 1) for i in range(1000)]
    adjacency_df = graph.to_adjacency(frame(EDGE_SCHEMA, rows))
    targets = adjacency_df.selectExpr("iid", "map_keys(counter)").collect()
    assert len(targets) == 6 and dict(targets)["hub"] == sorted(map(str, range(1000)))
    assert_same_rows(graph.to_edges(adjacency_df), rows)


def expected_core(weights, threshold):
    def prune(items):
        return brute_force.frequent_items(
            brute_force.induced_subgraph(weights, items), threshold
        )

    core = brute_force.iterate_to_fixed_point(
        prune, brute_force.frequent_items(weights, threshold)
    )
    return [
        (item, weight, brute_force.weighted_degrees(weights, 1)[item])
        for item, weight in core.items()
    ]


def make_sparse_graph(seed: int, n_items: int, n_edges: int) -> dict:
    randrange = random.Random(seed).randrange
    return {
        (str(randrange(n_items)), str(randrange(n_items))): randrange(1, 9)
        for _ in range(n_edges)
    }


def test_k_core_matches_brute_force_on_shop_data(spark, shop_dir):
    assert_same_rows(
        graphs.prune_to_stable_core(spark, shop_dir), expected_core(EDGE_WEIGHTS, 3)
    )


def test_k_core_matches_brute_force_when_most_nodes_are_pruned(frame, as_if_large):
    weights = make_sparse_graph(3, 1500, 2700)
    expected = expected_core(weights, 3)
    assert 0 < len(expected) < 750
    assert_same_rows(
        connectivity.weighted_k_core(
            frame(EDGE_SCHEMA, brute_force.edge_rows(weights))
        ),
        expected,
    )


@pytest.mark.parametrize("width", [1, 2, 20])
def test_long_chain_is_trimmed_in_few_iterations(frame, monkeypatch, width):
    calls = []
    peel_once = connectivity._peel_once
    monkeypatch.setattr(
        connectivity, "_peel_once", lambda *dfs: calls.append(1) or peel_once(*dfs)
    )
    chain = [
        (str(i), str(i + 1 + offset), 1) for i in range(1000) for offset in range(width)
    ]
    assert collect_sorted(
        connectivity.trim_dead_ends(frame(EDGE_SCHEMA, [("0", "0", 1), *chain]))
    ) == [("0", "0", 1)]
    assert len(calls) <= 12


def test_trim_dead_ends_keeps_nodes_that_reach_a_cycle(spark, shop_dir):
    remaining_edges = brute_force.iterate_to_fixed_point(
        lambda edges: brute_force.induced_subgraph(edges, {src for src, _ in edges}),
        PRUNED_EDGE_WEIGHTS,
    )
    out_weights = brute_force.weighted_degrees(remaining_edges, 0)
    expected = [
        (src, dst, weight, weight / out_weights[src])
        for (src, dst), weight in remaining_edges.items()
    ]
    assert_same_rows(graphs.trim_dead_ends(spark, shop_dir), expected)


def expected_components(items, weights):
    component_ids = brute_force.components(items, weights)
    sizes = Counter(component_ids.values())
    return [
        (item, component_id, sizes[component_id])
        for item, component_id in component_ids.items()
    ]


def test_connected_components_match_brute_force_on_shop_data(spark, shop_dir):
    assert_same_rows(
        graphs.graph_components(spark, shop_dir),
        expected_components(FREQUENT_ITEMS, PRUNED_EDGE_WEIGHTS),
    )


def test_connected_components_match_brute_force_on_sparse_graph(frame):
    items = [str(i) for i in range(600)]
    weights = make_sparse_graph(5, 600, 400)
    result_df = connectivity.connected_components(
        frame("iid string", zip(items)),
        frame(EDGE_SCHEMA, brute_force.edge_rows(weights)),
    )
    assert_same_rows(result_df, expected_components(items, weights))


def test_expected_visits_match_linear_system_solution(spark, shop_dir):
    start_probs = brute_force.start_probabilities(EDGE_WEIGHTS)
    item_index = {item: i for i, item in enumerate(start_probs)}
    out_weights = brute_force.weighted_degrees(PRUNED_EDGE_WEIGHTS, 0)
    matrix = np.eye(len(start_probs))
    for (src, dst), weight in PRUNED_EDGE_WEIGHTS.items():
        matrix[item_index[dst], item_index[src]] -= 0.95 * weight / out_weights[src]
    expected = dict(
        zip(start_probs, np.linalg.solve(matrix, list(start_probs.values())))
    )
    rows = walks.expected_walk_visits(spark, shop_dir).collect()
    assert {row.iid: row.start_prob for row in rows} == pytest.approx(start_probs)
    assert {row.iid: row.visits for row in rows} == pytest.approx(expected, rel=0.01)


def test_expected_visits_with_salted_hub(frame, as_if_large):
    edges = [("hub", str(i), 1) for i in range(100)] + [("0", "hub", 1)]
    start_probs = [("hub", 1.0)] + [(str(i), 0.0) for i in range(100)]
    rows = expected_visits(
        frame(EDGE_SCHEMA, edges),
        frame("iid string, start_prob double", start_probs),
        stop_prob=0.5,
    ).collect()
    hub_visits = 1 / (1 - 0.25 / 100)
    expected = {
        iid: hub_visits if iid == "hub" else hub_visits / 200 for iid, _ in start_probs
    }
    assert {row.iid: row.visits for row in rows} == pytest.approx(expected)


def ring(n_items: int) -> dict:
    nodes = [f"ring{n_items}-{i}" for i in range(n_items)]
    return {(nodes[i - 1], nodes[i]): 4 if i else 100 for i in range(n_items)}


@pytest.mark.parametrize(
    ("weights", "only_start"),
    [
        (ring(8), "ring8-0"),
        (ring(13), None),
        (ring(20), None),
        (ring(8) | ring(13) | ring(20) | EDGE_WEIGHTS, None),
    ],
)
def test_expected_visits_converge_on_cycles(frame, monkeypatch, weights, only_start):
    remaining_calls = iter(range(25))
    add_leg = visits._add_leg

    def add_leg_with_call_limit(*args):
        assert next(remaining_calls, None) is not None, "the sum does not end"
        return add_leg(*args)

    monkeypatch.setattr(visits, "_add_leg", add_leg_with_call_limit)
    start_probs = brute_force.start_probabilities(weights)
    start_probs = (
        {item: float(item == only_start) for item in start_probs}
        if only_start
        else start_probs
    )
    weights = brute_force.induced_subgraph(weights, start_probs)
    item_index = {item: i for i, item in enumerate(start_probs)}
    matrix = np.eye(len(start_probs))
    out_weights = brute_force.weighted_degrees(weights, 0)
    for (src, dst), weight in weights.items():
        matrix[item_index[dst], item_index[src]] -= 0.95 * weight / out_weights[src]
    edges_df = frame(EDGE_SCHEMA, brute_force.edge_rows(weights))
    rows = expected_visits(
        edges_df, frame("iid string, start_prob double", start_probs.items())
    ).collect()
    expected = dict(
        zip(start_probs, np.linalg.solve(matrix, list(start_probs.values())))
    )
    assert {row.iid: row.visits for row in rows} == pytest.approx(expected, rel=0.01)
