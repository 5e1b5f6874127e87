"""Predefined jobs and reports over a directory of Parquet tables, each a function of (spark, sf_dir).

`tables.Tables` lists the tables. Queries write any output to a new directory under `spark.checkpoint.dir`.
Where a result is expressible in SQL, a `*_SQL` constant next to the query holds the DuckDB equivalent,
and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by function name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
