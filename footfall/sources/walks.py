"""Corpus files: one walk per line, such as `10 20 20 30`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.lists import evaluate_once
from footfall.functions.text import split_tokens
from footfall.sources.lines import (
    require_serializable,
    is_parquet,
    read_lines,
    write_lines,
    write_table,
)


def parse_walks(lines: DataFrame) -> DataFrame:
    """Replace `raw_line` with a `walk` array of its tokens, skipping blank lines."""
    line = F.col("raw_line")
    return (
        lines.filter(line.rlike(r"\S"))
        .withColumn("walk", evaluate_once(split_tokens(line)))
        .drop("raw_line")
    )


def write_walks(walks: DataFrame, path: str, format: str = "parquet") -> None:
    """Write a corpus. The text format keeps only `walk`, and fails on an id that is empty or contains whitespace."""
    if is_parquet(format):
        write_table(walks, path)
        return
    is_serializable = ~F.array_contains("walk", "") & ~F.concat_ws("", "walk").rlike(
        r"\s"
    )
    write_lines(
        walks,
        F.concat_ws(" ", require_serializable(F.col("walk"), is_serializable)),
        path,
    )


def read_walks(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read the walks of a corpus without truncating them."""
    if is_parquet(format):
        return spark.read.parquet(path)
    return parse_walks(read_lines(spark, path))
