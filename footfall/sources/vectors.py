"""Save and load item vectors and full models (for resuming training) as Parquet tables."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.embedding import MODEL_SCHEMA, as_model
from footfall.plans.shapes import require_columns
from footfall.settings import EmbeddingSettings
from footfall.sources.files import read_text_file, write_text_file
from footfall.sources.lines import write_table

VECTORS_SCHEMA = "iid string, vector array<float>"


def save_vectors(vectors: DataFrame, path: str) -> DataFrame:
    """Save vectors as 32-bit floats along with any other columns, and return the saved table."""
    require_columns(vectors, "iid", "vector")
    return write_table(
        vectors.withColumn("vector", F.col("vector").cast("array<float>")), path
    )


def load_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Load the (iid, vector) rows of a saved table, exactly as stored."""
    return spark.read.schema(VECTORS_SCHEMA).parquet(path)


def save_model(model: DataFrame, settings: EmbeddingSettings, path: str) -> DataFrame:
    """Save a model with its training settings and return the saved table, which `load_vectors` can also read."""
    saved_df = write_table(as_model(model), path)
    write_text_file(
        model.sparkSession, f"{path}/_settings.json", json.dumps(asdict(settings))
    )
    return saved_df


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, EmbeddingSettings]:
    """Load a saved model and its settings. Raises FileNotFoundError if the model is missing or incomplete."""
    if not (settings_json := read_text_file(spark, f"{path}/_settings.json")):
        raise FileNotFoundError(f"{path} holds no completely saved model")
    return spark.read.schema(MODEL_SCHEMA).parquet(path), EmbeddingSettings(
        **json.loads(settings_json)
    )
