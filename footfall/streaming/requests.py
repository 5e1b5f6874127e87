"""Serve and monitor a stream of lookup requests against a static index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.serving import hourly_misses, recommend
from footfall.sources.files import list_committed_dirs, is_committed
from footfall.sources.keyed_table import KeyedTable
from footfall.sources.lines import write_table
from footfall.streaming.running import start

_RESPONSES_SCHEMA = "request_id bigint, recs array<string>"
_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, n_requests bigint, n_unknown bigint, n_short bigint"
)


def serve_request_stream(
    requests: DataFrame,
    index: DataFrame,
    base_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one (request_id, recs) row per request, with exactly-once semantics.

    Each micro-batch is processed as a static DataFrame, so hot keys are detected and salted per batch.
    """

    def write_responses(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{base_dir}/responses/batch-{batch_id}"
        if not is_committed(requests.sparkSession, path):
            write_table(recommend(batch_df, index).select("request_id", "recs"), path)

    return start(
        requests.writeStream.foreachBatch(write_responses), base_dir, trigger_interval
    )


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the responses of all committed micro-batches."""
    paths = [
        f"{base_dir}/responses/{name}"
        for name in list_committed_dirs(spark, f"{base_dir}/responses")
    ]
    return spark.read.schema(_RESPONSES_SCHEMA).parquet(*paths)


def _hourly_counts_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{base_dir}/hours", _HOURLY_COUNTS_SCHEMA, ["hour_start"])


def monitor_misses(
    requests: DataFrame,
    index: DataFrame,
    base_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the hourly counts of requests, unknown items and short responses with each micro-batch."""
    counts_table = _hourly_counts_table(requests.sparkSession, base_dir)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.add(f"batch-{batch_id}", hourly_misses(batch_df, index))

    return start(
        requests.writeStream.foreachBatch(update_counts), base_dir, trigger_interval
    )


def read_miss_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the current hourly counts, adding the fraction of requests for unknown items as `miss_rate`."""
    return (
        _hourly_counts_table(spark, base_dir)
        .read()
        .withColumn("miss_rate", F.col("n_unknown") / F.col("n_requests"))
    )
