"""Materialize intermediate results as tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives the optimizer
accurate size statistics. Only directories that this module created in the current process are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.session import options
from footfall.sources.files import get_fs_and_path, create_writer

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_intermediates: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/footfall-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to the checkpoint directory and return a scan of the result.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs disk space for its largest step.
    """
    path = new_checkpoint_path(df.sparkSession, "step")
    with options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        create_writer(df).parquet(path, mode="errorifexists", partitionBy=partition_by)
    return _register_materialized(
        df.sparkSession.read.schema(df.schema).parquet(path), path
    )


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize `df` as a bucketed table, so that grouping the result by `key` needs no shuffle.

    Spark only tracks bucketing through its catalog. The catalog entry is dropped as soon as the scan is created,
    which leaves the data files in place.
    """
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "buckets")
    table_name = f"footfall_{uuid.uuid4().hex}"
    with options(spark, _SHUFFLE_CLEANUP_CONF):
        df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=path
        )
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _register_materialized(materialized_df, path)


def _register_materialized(df: DataFrame, path: str) -> DataFrame:
    _materialized_paths[df] = path
    _scoped_intermediates.get([]).append(df)
    return df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and also return its row count."""
    materialized_df, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def release_materialized(df: DataFrame) -> None:
    """Delete the files of a `materialize` result that will not be read again. No-op for any other DataFrame."""
    if path := _materialized_paths.pop(df, None):
        fs, hadoop_path = get_fs_and_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)


@contextmanager
def materialization_scope() -> Iterator[None]:
    """On exit, release everything that this thread materialized inside the block or decorated function."""
    intermediates: list[DataFrame] = []
    token = _scoped_intermediates.set(intermediates)
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for df in intermediates:
            release_materialized(df)
