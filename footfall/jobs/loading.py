"""Ingestion jobs that load input data into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.workspace import Workspace
from footfall.operators.interactions import (
    event_time,
    positive_feedback,
    train_test_label,
)
from footfall.settings import GraphSettings
from footfall.sources.adjacency import read_graph
from footfall.sources.files import create_overwrite_writer
from footfall.sources.lines import write_table
from footfall.sources.ratings import read_ratings


def ingest_ratings(
    spark: SparkSession, ratings_path: str, output_path: str
) -> DataFrame:
    """Load rating files into the `ratings` table under `output_path`, quarantining malformed lines."""
    workspace = Workspace(output_path)
    ratings = read_ratings(
        spark, ratings_path, quarantine=workspace.quarantine("ratings")
    )
    return write_table(ratings, f"{workspace.root}/ratings")


def import_graph(spark: SparkSession, graph_path: str, output_path: str) -> DataFrame:
    """Load a graph file into the `edges` table under `output_path`, quarantining malformed lines."""
    workspace = Workspace(output_path)
    return write_table(
        read_graph(spark, graph_path, "text", workspace.quarantine("graph")),
        f"{workspace.root}/edges",
    )


def split_likes(
    ratings: DataFrame, output_path: str, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Write positive ratings to the `split=train` and `split=test` partitions in one pass, and return both."""
    positives = event_time(positive_feedback(ratings, settings.min_rating))
    positives = positives.withColumn("split", train_test_label(settings.train_year))
    create_overwrite_writer(positives, output_path).parquet(
        output_path, partitionBy="split"
    )
    return ratings.sparkSession.read.schema(positives.schema).parquet(output_path)
