"""Shared helpers for operators that process document tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a key that sorts by `doc_id` and distinguishes documents even if an ID is null or shared by two texts."""
    return F.struct("doc_id", F.hash("text").alias("variant"))


def sample_documents(docs: DataFrame, eligible: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows of `eligible` by `doc_id` hash and join in their `text` from `docs`."""
    sampled = eligible.orderBy(F.xxhash64("doc_id"), *eligible.columns).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
