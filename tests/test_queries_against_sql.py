"""Check that each query with a DuckDB reference statement matches its columns, types and rows."""

from __future__ import annotations

import inspect

import pytest

from footfall import queries
from tests.comparing import assert_matches_sql


def _queries_with_sql():
    for name, query in queries.get_query_registry().items():
        if statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, statement, id=name)


pytestmark = pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))


def test_matches_sql_on_sample_data(spark, data_dir, query, statement):
    input_dir = str(data_dir / "sf0.001")
    assert_matches_sql(query(spark, input_dir).toArrow(), statement, input_dir)


def test_matches_sql_on_edge_cases_and_skewed_keys(
    spark, shop_dir, as_if_large, capsys, query, statement
):
    result_df = query(spark, shop_dir)
    assert_matches_sql(result_df.toArrow(), statement, shop_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "BroadcastExchange",
    ):
        assert operator not in plan
