"""Helpers for validating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ValueError if `df` is missing any of the given columns."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(
            f"missing columns: {', '.join(missing)} (found: {', '.join(df.columns)})"
        )


def require_rows(df: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Return `df` with a lazy check that raises `error_message` when a row violating `condition` is read.

    The check runs in a generator expression. A filter could be reordered after a later one that drops the invalid row.
    """
    return df.select(
        F.inline(
            F.when(condition, F.array(F.struct("*"))).otherwise(
                F.raise_error(error_message)
            )
        )
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sweep_parameter(
    df: DataFrame,
    values: Sequence[int],
    build_aggregates: Callable[[int], Sequence[Column]],
) -> DataFrame:
    """Compute one row of aggregates per parameter value in a single pass, even if `df` is empty."""
    reports = F.array(*(F.struct(*build_aggregates(value)) for value in values))
    return df.agg(reports.alias("reports")).select(F.inline("reports"))
