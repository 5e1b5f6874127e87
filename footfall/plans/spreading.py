"""Parallelism helpers for stages where Spark's size estimates understate the amount of work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SEQUENCE_LENGTH = 65_536


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: the larger of the shuffle partition count and the core count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def threads_per_task(spark: SparkSession, n_tasks: int) -> int:
    """Return the cores available to each task in a stage of `n_tasks` tasks, capped at one executor's cores."""
    cores_per_task = spark.sparkContext.defaultParallelism // max(n_tasks, 1)
    return max(
        1,
        min(
            cores_per_task,
            int(
                spark.sparkContext.getConf().get(
                    "spark.executor.cores", str(cores_per_task)
                )
            ),
        ),
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` only if it is read from fewer files than the cluster has cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 0 < len(df.inputFiles()) < n_cores else df


def explode_range(
    df: DataFrame,
    output_col: str,
    first: Column,
    last: Column,
    longest: int | None = None,
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive. Requires `first <= last`.

    Unless `longest` guarantees that every range is short, ranges are split into chunks and repartitioned before
    they are exploded, so a very large range neither builds a huge array nor runs in a single task.
    """
    if longest is not None and longest <= MAX_SEQUENCE_LENGTH:
        return df.withColumn(output_col, F.explode(F.sequence(first, last)))
    chunk_start = F.col("_piece")
    return (
        df.withColumn(
            "_piece", F.explode(F.sequence(first, last, F.lit(MAX_SEQUENCE_LENGTH)))
        )
        .repartition(get_parallelism(df.sparkSession))
        .withColumn(
            output_col,
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (MAX_SEQUENCE_LENGTH - 1), last)
                )
            ),
        )
        .drop("_piece")
    )
