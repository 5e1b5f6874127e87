"""Tests for random walks over broadcast and partitioned graphs."""

from __future__ import annotations

import random
from itertools import product

import pytest
from footfall.operators.sampling import starts_per_item
from footfall.plans.pinning import PrepartitionedTable
from footfall.queries import walks
from tests import brute_force, shop
from tests.comparing import collect_sorted

EDGE_SCHEMA = "src string, dst string, weight bigint"
EDGE_WEIGHTS = shop.edge_weights()


def test_generates_ten_walks_per_item(spark, shop_dir):
    rows = collect_sorted(walks.walks_from_every_item(spark, shop_dir))
    assert [row[:2] for row in rows] == sorted(
        product(brute_force.items_of(EDGE_WEIGHTS), range(10))
    )
    assert all(walk[0] == start for start, _, walk in rows)
    brute_force.assert_walks_match_graph(EDGE_WEIGHTS, [walk for _, _, walk in rows])


def test_prepartitioned_table_is_not_reshuffled(spark, capsys):
    table = PrepartitionedTable(
        spark.range(50).selectExpr("id", "id % 5 AS part"), "part", 5
    )
    cogrouped = table.visited_by(spark.range(2, 4).toDF("part"), only=[2, 3])
    result_df = cogrouped.applyInArrow(lambda left, _: left.select(["id"]), "id bigint")
    result_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 1
        and len(table.rows.inputFiles()) == 5
    )
    assert collect_sorted(result_df) == [(n,) for n in range(50) if n % 5 in (2, 3)]
    assert not spark.catalog.listTables(pattern="footfall*")
