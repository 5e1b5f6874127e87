"""Boundary-case tests for the report queries, using small synthetic tables with hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from footfall.functions.text import json_field
from footfall.queries import evaluation, graphs, logs, serving, validation, walks
from tests import shop
from tests.comparing import assert_same_rows, collect_sorted
from tests.shop import GAP, Y2K


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Pass `*_lines` tables as lists of strings."""

    def run_query(query, **tables):
        rows_by_name = {
            name: list(enumerate(rows)) if name.endswith("_lines") else rows
            for name, rows in tables.items()
        }
        return collect_sorted(query(spark, shop.write_tables(tmp_path, rows_by_name)))

    return run_query


def vector(*leading_values: float) -> list[float]:
    return [*map(float, leading_values), *[0.0] * (128 - len(leading_values))]


def liked(uid: str, items: str, start_ts: int, gap: int = 1) -> list[tuple]:
    return [(uid, iid, 5, start_ts + i * gap) for i, iid in enumerate(items)]


def test_masking_preserves_reverse_edges_and_self_loops(run):
    edges = [("a", "b", 2), ("a", "b", 3), ("b", "a", 1), ("a", "a", 4), ("a", "c", 1)]
    result = run(
        validation.mask_validation_edges,
        graph_edges=edges,
        pair_lines=["a, b, 1", "a, b, 1", "a, c, 0"],
    )
    assert result == [("a", "a", 4), ("a", "c", 1), ("b", "a", 1)]


def test_leak_audit_counts_duplicates_in_each_category(run):
    lines = ["a, b, 1", "a, b, 1", "b, a, 1", "a, b, 0", "a, z, 0"]
    result = run(
        validation.validation_leak_audit,
        graph_edges=[("a", "b", 1), ("a", "z", 0)],
        pair_lines=lines,
    )
    assert result == [(0, 2, 2, 1, 0, 1, 1), (1, 3, 2, 2, 1, 2, 0)]


def test_self_loops_are_removed_after_top_k_limit(run):
    edges = [("s", f"{i:03}", 1) for i in range(100)] + [
        ("s", "s", 2),
        ("only", "only", 1),
    ]
    assert run(graphs.top_next_items, graph_edges=edges) == [
        ("s", n + 1, f"{n:03}", 1) for n in range(99)
    ]


def test_pruning_threshold_is_exclusive(run):
    result = run(
        graphs.prune_threshold_sweep,
        graph_edges=[("a", "b", 3), ("b", "c", 5), ("c", "c", 1), ("a", "d", 11)],
    )
    assert result[:3] == [(0, 3, 2, 6, 1), (1, 3, 2, 6, 1), (3, 2, 1, 1, 1)]
    assert result[3:] == [(5, 2, 1, 1, 1), (10, 1, 0, 0, 1), (30, 0, 0, 0, 0)]


def test_vocabulary_breaks_ties_by_byte_order(run):
    result = run(walks.walk_vocabulary, walk_lines=["2 10  x x", " ", "x\t10 2\r"])
    assert result == [("10", 2, 2, 1), ("2", 2, 2, 2), ("x", 3, 2, 0)]


def test_context_window_spans_seven_positions_within_one_walk(run):
    result = run(walks.walk_context_pairs, walk_lines=["a x x x x x x b c", "a"])
    expected = [
        ("a", "b", 1),
        ("a", "x", 6),
        ("b", "c", 1),
        ("b", "x", 6),
        ("c", "x", 6),
    ]
    assert_same_rows(
        result, [*expected, *((b, a, n) for a, b, n in expected), ("x", "x", 30)]
    )


def test_valid_walk_requires_start_item_and_edges_in_pruned_graph(run):
    edges = [("a", "b", 4), ("b", "a", 4), ("a", "rare", 3)]
    lines = ["a", "rare", "a b", "a rare", "b b a"]
    result = run(walks.walk_corpus_audit, graph_edges=edges, walk_lines=lines)
    assert result == [(1, 2, 0, 1), (2, 2, 1, 1), (3, 1, 1, 0)]


def test_gap_equal_to_max_gap_is_not_a_transition(run):
    result = run(
        logs.gap_sweep,
        ratings=liked("u", "aaaaa", Y2K, 60)
        + liked("v", "bc", Y2K, GAP)
        + liked("w", "de", 0),
    )
    mid_range_rows = [(max_gap, 4, 1, 1, 1) for max_gap in (3600, 86_400, 604_800, GAP)]
    assert result == [(60, 0, 0, 0, 0), *mid_range_rows, (2_592_000, 5, 2, 3, 1)]


def test_graph_drift_measures_distribution_overlap(run):
    ratings = liked("u", "abacab", Y2K) + liked("u", "abadx", Y2K - 5)
    expected = [
        ("a", 3, 2, 1, 1, 0.5),
        ("b", 1, 1, 1, 0, 1.0),
        ("c", 1, 0, 0, 0, None),
        ("d", 0, 1, 0, 1, None),
    ]
    assert_same_rows(run(logs.graph_drift, ratings=ratings), expected)


def test_coverage_funnel_reports_first_filter_that_drops_item(run):
    ratings = (
        liked("u", "ppppkkkk", Y2K)
        + liked("u", "o", Y2K - 1)
        + [("u", "n", 3, Y2K), (None, "n", 5, Y2K)]
    )
    assert run(
        logs.item_coverage_funnel,
        ratings=ratings,
        served_lists=[("k", []), ("n", ["k"])],
    ) == [
        ("k", 4, 4, 4, 4, "kept", False),
        ("n", 2, 0, 0, 0, "never_liked", True),
        ("o", 1, 1, 0, 0, "outside_year", False),
        ("p", 4, 4, 4, 3, "pruned", False),
    ]


def test_json_field_requires_single_object_and_preserves_literal_format(frame):
    expected = {
        '{"k":1.50}': "1.50",
        '{"k": 1e2 }': "1e2",
        '{"k":"a\\"1,"}': 'a"1,',
        '{"x":{"k":2},"k":true}': "true",
    }
    expected |= {
        '{"k":[1,{"a":2}]}': '[1,{"a":2}]',
        '{"k":"[x"}': "[x",
        '{"k":-0}': "-0",
    }
    malformed = [
        '{"k":1},{}] junk',
        '{"k":NaN}',
        '{"k":1} 2',
        '{"k":1},{"k":2}',
        "{1:2,'k':3}",
        '{"k":01}',
    ]
    expected |= dict.fromkeys(
        [*malformed, '[{"k":1}]', '{"k":null}', '{"k":1', "", None]
    )
    result_df = frame("props string", zip(expected)).select(
        "props", json_field(F.col("props"), "k")
    )
    assert dict(result_df.collect()) == expected


def test_clicks_in_same_second_are_ordered_by_event_id(run):
    noon = datetime(2001, 1, 1, 12)
    clicks = [
        (3, 0.1, '{"k":"c"}'),
        (1, 0.9, '{"k":7}'),
        (2, 0.5, '{"k":7}'),
        (4, 0.7, '{"k":"x"} junk'),
    ]
    events = [
        (event_id, noon + timedelta(seconds=offset), 1, props)
        for event_id, offset, props in clicks
    ]
    assert run(logs.click_next_item_probabilities, events=events) == [
        ("7", "7", 1, 0.5),
        ("7", "c", 1, 0.5),
    ]


def test_purchase_ties_are_broken_by_order_key_line_number_and_item_string(run):
    ship_date = datetime(1995, 1, 1)
    line_items = [
        (1, 2, 1, ship_date),
        (1, 10, 1, ship_date),
        (1, 7, None, ship_date),
        (2, 5, 1, ship_date),
        (9, 8, 1, ship_date),
    ]
    line_items += [(2, 6, 2, ship_date + timedelta(days=14))]
    result = run(
        logs.purchase_next_item_graph, lineitem=line_items, orders=[(1, 42), (2, 42)]
    )
    assert result == [("10", "2", 1), ("2", "5", 1), ("7", "10", 1)]


def test_index_audit_counts_multiple_violations_per_entry(run):
    result = run(
        serving.index_audit,
        served_lists=[("a", ["a", "a", None, None, "z", "z", "b"]), ("b", [])],
    )
    assert result == [("a", 7, 2, 2, 2, 2, False), ("b", 0, 0, 0, 0, 0, True)]


def test_index_repair_preserves_full_valid_lists_and_counts_truncation_separately(run):
    item_ids = [str(i) for i in range(102)]
    recs_by_item = {
        "99": item_ids[:99],
        "101": item_ids[:100],
        "long": [None, *item_ids],
        "short": ["short", "3", "3", "unlisted"],
    }
    served_lists = list((dict.fromkeys(item_ids, []) | recs_by_item).items())
    edges = [(iid, "100", 5) for iid in recs_by_item] + [("short", "3", 9)]
    assert [
        row
        for row in run(
            serving.index_repair, served_lists=served_lists, graph_edges=edges
        )
        if row[1]
    ] == [
        ("101", item_ids[:100], 0, 0, 0),
        ("99", item_ids[:99], 0, 0, 0),
        ("long", item_ids[:100], 1, 2, 0),
        ("short", ["3", "100"], 3, 0, 1),
    ]


def test_item_exposure_counts_each_list_and_request_once(run):
    requests = [
        (request_id, "a", k, None) for request_id, k in enumerate([None, 0, 2, -1, -3])
    ] + [(9, "unknown", 5, None)]
    result = run(
        serving.item_exposure,
        served_lists=[("a", [None, "b", "b", "c"])],
        lookup_requests=requests,
    )
    assert result == [("a", 0, None, 0), ("b", 1, 2, 3), ("c", 1, 4, 1)]


def test_hit_rate_counts_null_entries_toward_rank(run):
    ratings = liked("u", "aabca", 0) + liked("u", "ab", Y2K)
    result = run(
        serving.next_item_hit_rate,
        ratings=ratings,
        served_lists=[("a", [None, "b", "b"]), ("b", [])],
    )
    assert_same_rows(
        result,
        [
            (1, 3, 1, 0, 0.0, 0.0),
            *((k, 3, 1, 1, 1 / 3, 1 / 6) for k in (5, 10, 20, 100)),
        ],
    )


def test_successor_baseline_is_fit_on_training_year_only(run):
    result = run(
        serving.successor_hit_rate,
        ratings=liked("u", "ababac", Y2K) + liked("v", "acd", 0),
    )
    assert_same_rows(
        result,
        [(1, 2, 1, 0, 0.0, 0.0), *((k, 2, 1, 1, 0.5, 0.25) for k in (5, 10, 20, 100))],
    )


def test_user_recommendations_exclude_rated_items_and_score_only_top_ten_entries(run):
    ratings = liked("u", "aab", 0) + [("u", "seen", None, None), ("u", "meh", 3, 5)]
    served_lists = [
        ("a", ["x", "x", "seen", *[None] * 7, "eleventh"]),
        ("b", ["w", "x"]),
        ("meh", ["y"]),
    ]
    result = run(
        serving.user_recommendations, ratings=ratings, served_lists=served_lists
    )
    assert result == [("u", 1, "x", 2), ("u", 2, "w", 1)]


def test_common_neighbor_count_excludes_validation_edges(run):
    edges = [("a", "b", 1), ("a", "x", 1), ("x", "b", 1), ("b", "x", 1), ("a", "a", 1)]
    lines = ["a, b, 1", "a, x, 0", "x, x, 0", "a, a, 0", "a, unknown, 0"]
    assert run(evaluation.common_neighbor_auc, graph_edges=edges, pair_lines=lines) == [
        (5, 1, 3, 0.625)
    ]


def test_popularity_bucket_is_based_on_less_popular_endpoint(run):
    edges = [
        ("s", "three", 3),
        ("s", "thirty", 30),
        ("s", "hot", 31),
        ("s", "hotter", 99),
    ]
    vectors = [("thirty", vector(1, 1)), ("hot", vector(1)), ("hotter", vector(0, 1))]
    lines = [
        "three, hot, 1",
        "thirty, hot, 1",
        "hotter, thirty, 0",
        "hot, hot, 1",
        "hot, hotter, 0",
    ]
    result = run(
        evaluation.link_auc_by_popularity,
        graph_edges=edges,
        item_vectors=vectors,
        pair_lines=lines,
    )
    assert result == [("head", 2, 2, 1.0), ("rare", 1, 0, None), ("tail", 2, 2, 0.5)]
