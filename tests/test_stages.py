"""Tests for the three pipeline stages, the resumable end-to-end run and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from footfall import cli
from footfall.queries.tables import Tables
from footfall.settings import Settings
from tests import brute_force, shop
from tests.comparing import connect_duckdb, read_output_lines


def run_sql(statement: str, input_dir: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def rating_files(spark, shop_dir):
    return Tables(spark, shop_dir).as_files("rating_lines")


def assert_valid_index(rows) -> dict:
    vectors = {row.iid: row.vector for row in rows}
    assert len(vectors) == len(rows)
    brute_force.assert_valid_neighbor_lists(
        {row.iid: row.recs for row in rows}, vectors
    )
    return vectors


def test_cli_run_answer_and_export_commands(spark, shop_dir, rating_files, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output_dir = tmp_path / "out"
    settings_path.write_text(
        "[walks]\nn_walks = 3000\n[embedding]\nsize = 16\nepochs = 2\n[index]\ntopn = 6\n"
    )
    cli.main(
        [
            "run",
            rating_files,
            str(output_dir),
            "--settings",
            str(settings_path),
            "--format",
            "parquet",
        ]
    )
    assert json.loads(read_output_lines(output_dir / "metrics")[0])["auc"] > 0.85

    cli.main(
        [
            "answer",
            str(output_dir / "index"),
            f"{shop_dir}/lookup_requests.parquet",
            str(tmp_path / "answers"),
        ]
    )
    responses = spark.read.parquet(str(tmp_path / "answers")).collect()
    assert (
        len(responses) == len(shop.TABLES["lookup_requests"])
        and max(len(row.recs or []) for row in responses) == 5
    )

    cli.main(["export", str(output_dir / "index"), str(tmp_path / "commands")])
    assert len(read_output_lines(tmp_path / "commands")) == len(
        read_output_lines(output_dir / "index")
    )


@pytest.mark.parametrize(
    ("sections", "complaint"),
    [
        ({"walk": {}}, "unknown settings section"),
        ({"walks": {"length": 3}}, "unknown walks settings: length"),
        ({"walks": {"stop_prob": 0}}, "need a max_length"),
        ({"holdout": {"ratio": 2}}, "between 0 and 1"),
    ],
)
def test_rejects_invalid_settings(sections, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings().updated(sections)
