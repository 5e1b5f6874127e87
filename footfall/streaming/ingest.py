"""Route incoming rating lines to the train, test or quarantine partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.interactions import is_positive_rating, train_test_label
from footfall.settings import GraphSettings
from footfall.sources.lines import VALID
from footfall.sources.ratings import parse_ratings
from footfall.streaming.running import start

_ROUTED_SCHEMA = (
    "line_no bigint, uid string, iid string, ts bigint, raw_line string, route string"
)


def route_ratings(
    lines: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Assign each (line_no, raw_line) a `route`: 'rejected' (keeps the raw line), 'not_liked', 'train' or 'test'."""
    is_valid = F.col("verdict") == VALID
    route = (
        F.when(~is_valid, "rejected")
        .when(~is_positive_rating(settings.min_rating), "not_liked")
        .otherwise(train_test_label(settings.train_year))
    )
    return parse_ratings(lines).select(
        "line_no",
        *(F.when(is_valid, F.col(name)).alias(name) for name in ("uid", "iid", "ts")),
        F.when(~is_valid, F.col("raw_line")).alias("raw_line"),
        route.alias("route"),
    )


def ingest_ratings(
    lines: DataFrame,
    base_dir: str,
    settings: GraphSettings = GraphSettings(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each line to its `route` partition; `route=rejected` is the quarantine.

    All routes share one file sink, so each micro-batch commits atomically across them.
    """
    writer = route_ratings(lines, settings).writeStream.partitionBy("route")
    return start(
        writer.format("parquet").option("path", f"{base_dir}/routed"),
        base_dir,
        trigger_interval,
    )


def read_routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the rows of all committed micro-batches. Filtering on `route` prunes the other partitions."""
    return spark.read.schema(_ROUTED_SCHEMA).parquet(f"{base_dir}/routed")
