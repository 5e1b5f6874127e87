"""Shared fixtures: the Spark session, the external test tables, and a small synthetic shop dataset."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from footfall.plans import skew
from footfall.session import get_or_create_session
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "footfall-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with a half-hour offset and daylight saving exposes logic that does not use UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(spark, tmp_path_factory) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("shop"), shop.TABLES)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""
    return lambda schema, rows: spark.createDataFrame(
        shop.arrow_table(schema, rows), schema
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Force large-table code paths on small data by lowering the hot-key threshold and disabling auto-broadcast."""
    monkeypatch.setattr(skew, "ROWS_PER_SAMPLE", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
