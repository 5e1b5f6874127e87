"""Validation files: headerless lines such as `10, 20, 1`, where 1 marks a link and 0 a non-link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.lists import evaluate_once
from footfall.functions.text import fully_matches, strip
from footfall.sources.files import require_not_stale
from footfall.sources.lines import (
    VALID,
    validate_and_quarantine,
    require_serializable,
    is_parquet,
    read_lines,
    write_lines,
    write_table,
)

PAIRS_SCHEMA = "in_item string, out_item string, label int"


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Add a `verdict` and (in_item, out_item, label), which mean something only on valid lines."""
    in_item, out_item, label = (
        strip(F.get("fields", position)) for position in range(3)
    )
    verdict = (
        F.when(F.size("fields") != 3, "field_count")
        .when((in_item == "") | (out_item == ""), "bad_id")
        .when(~label.isin("0", "1"), "bad_label")
        .otherwise(VALID)
    )
    return (
        lines.withColumn("fields", evaluate_once(F.split("raw_line", ",")))
        .withColumn("verdict", evaluate_once(verdict))
        .withColumns(
            {"in_item": in_item, "out_item": out_item, "label": label.try_cast("int")}
        )
        .drop("fields")
    )


def _serializable_field(col_name: str) -> Column:
    value = F.col(col_name)
    return require_serializable(
        value, fully_matches(value, r"[^,\n]+") & (strip(value) == value)
    )


def write_pairs(pairs: DataFrame, path: str, format: str = "parquet") -> None:
    """Write labelled pairs, including duplicates. The text format fails on an id that it cannot serialize."""
    if is_parquet(format):
        write_table(
            pairs.select("in_item", "out_item", F.col("label").cast("int")), path
        )
    else:
        write_lines(
            pairs,
            F.concat_ws(
                ", ",
                _serializable_field("in_item"),
                _serializable_field("out_item"),
                "label",
            ),
            path,
        )


def read_pairs(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    quarantine: str | None = None,
) -> DataFrame:
    """Read labelled pairs from a validation file. Raises ValueError if a later run has marked them stale."""
    require_not_stale(spark, path)
    if is_parquet(format):
        return spark.read.schema(PAIRS_SCHEMA).parquet(path)
    return validate_and_quarantine(parse_pairs(read_lines(spark, path)), quarantine)
