"""Tests for weighted sampling, walk start selection, holdout sets and negative sampling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from footfall.operators.sampling import (
    mixed_starts,
    generate_draw_ids,
    assign_round_robin,
    weighted_sample,
)
from footfall.queries import validation, walks
from footfall.settings import WalkSettings
from tests import brute_force, shop
from tests.brute_force import assert_binomial_count
from tests.comparing import collect_sorted

EDGE_SCHEMA = "src string, dst string, weight bigint"
EDGE_WEIGHTS = shop.edge_weights()


def test_weighted_sample_is_proportional_to_weights(frame):
    weights = {"hub": 10**12, "none": 0, **{str(i): 10**10 * i for i in range(1, 20)}}
    rows = weighted_sample(
        frame("iid string, weight bigint", weights.items()), 50_000
    ).collect()
    assert sorted(row.draw_no for row in rows) == list(range(50_000))
    counts = Counter(row.iid for row in rows)
    assert "none" not in counts
    for iid, weight in weights.items():
        assert_binomial_count(counts[iid], 50_000, weight / sum(weights.values()))


def test_round_robin_cycles_through_items(spark, frame):
    order = [
        iid
        for _, iid in collect_sorted(
            assign_round_robin(
                generate_draw_ids(spark, 10), frame("iid string", zip("abcd"))
            )
        )
    ]
    assert sorted(order[:4]) == list("abcd") and order[4:] == order[:6]


def test_mixed_starts_combine_popularity_and_round_robin_sampling(spark, shop_dir):
    starts_pdf = walks.mixed_starts(spark, shop_dir).toPandas().sort_values("walk_id")
    assert starts_pdf.walk_id.tolist() == list(range(1_000_000))
    frequent_items = brute_force.frequent_items(EDGE_WEIGHTS)
    pool = frequent_items.keys() & brute_force.weighted_degrees(EDGE_WEIGHTS, 0).keys()
    cycle_starts = starts_pdf.iid[starts_pdf.sampler == "cycle"].tolist()
    assert_binomial_count(len(cycle_starts), len(starts_pdf), 0.05)
    assert (
        set(cycle_starts[: len(pool)]) == pool
        and cycle_starts[len(pool) :] == cycle_starts[: -len(pool)]
    )
    popularity_counts = Counter(starts_pdf.iid[starts_pdf.sampler == "popularity"])
    assert popularity_counts.keys() == frequent_items.keys()
    for iid, weight in frequent_items.items():
        assert_binomial_count(
            popularity_counts[iid],
            popularity_counts.total(),
            weight / sum(frequent_items.values()),
        )


def test_mixed_starts_fall_back_to_popularity_when_pool_is_empty(frame):
    frequent_df = frame(
        "iid string, in_weight bigint, out_edges bigint", [("end", 9, 0)]
    )
    starts_df = mixed_starts(frequent_df, WalkSettings(n_walks=200))
    assert collect_sorted(starts_df) == [
        (walk_id, "popularity", "end") for walk_id in range(200)
    ]


def test_negative_pair_count_equals_edge_count(spark, shop_dir):
    rows = collect_sorted(validation.negative_pairs(spark, shop_dir))
    assert [row[0] for row in rows] == list(range(len(EDGE_WEIGHTS)))
    assert {row[1:] for row in rows} <= set(
        product(brute_force.items_of(EDGE_WEIGHTS), repeat=2)
    ) - EDGE_WEIGHTS.keys()


def test_negatives_are_sampled_by_in_weight_when_source_links_to_all_positive_targets(
    spark, tmp_path
):
    edges = [("x", "hub", 60), ("x", "mid", 30), ("x", "linked", 10), ("0", "hub", 1)]
    edges += [("x", None, 99), ("x", "void", 0)]
    lines = [f"{i}, linked, 1" for i in range(3000)] + [
        "0, linked, 1",
        "y, z, 0",
        "a made-up bad line",
    ]
    input_dir = shop.write_tables(
        tmp_path, {"graph_edges": edges, "pair_lines": list(enumerate(lines))}
    )
    rows = validation.popular_negative_pairs(spark, input_dir).collect()
    assert (
        len({row.in_item for row in rows} - {"y"}) == len(rows) == 3000
        and ("0", "hub", "linked") not in rows
    )
    target_counts = Counter(row.out_item for row in rows)
    assert target_counts.keys() == {"hub", "mid"}
    assert_binomial_count(target_counts["hub"], 3000, 61 / 91)
    assert_binomial_count(target_counts["mid"], 3000, 30 / 91)
