"""Read text files as `raw_line` rows, and validate or quarantine the parsed lines.

Every `parse_*` function preserves its input rows and adds typed columns and a `verdict`, which is either 'valid' or
the type of validation error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.lineage import materialize
from footfall.plans.ordering import with_row_index
from footfall.plans.shapes import require_rows
from footfall.sources.files import create_overwrite_writer

LINES_SCHEMA = "line_no bigint, raw_line string"
VALID = "valid"
FORMATS = ("parquet", "text")


def is_parquet(format: str) -> bool:
    """Return whether `format` is Parquet rather than text. Raises ValueError for an unsupported format."""
    if format not in FORMATS:
        raise ValueError(f"format must be one of {', '.join(FORMATS)}, not {format!r}")
    return format == "parquet"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads from it."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read text files, splitting on line feeds only. `numbered` adds a 1-based `line_no`, in file name order."""
    text_df = spark.read.text(path, lineSep="\n")
    if not numbered:
        return text_df.selectExpr("value AS raw_line")
    with_position = text_df.selectExpr(
        "value AS raw_line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS row_in_task",
    )
    return with_row_index(
        with_position, with_position.columns[1:], "before"
    ).selectExpr("before + 1 AS line_no", "raw_line")


def write_lines(df: DataFrame, line_col: Column | str, path: str) -> None:
    """Write one UTF-8 line for each row."""
    create_overwrite_writer(df.select(line_col), path).text(path)


def require_serializable(value: Column, is_serializable: Column) -> Column:
    """Return `value`, failing the write if it cannot round-trip through the text format."""
    error_message = F.format_string(
        "the text format cannot carry the id: %s", value.cast("string")
    )
    return F.when(is_serializable, value).otherwise(F.raise_error(error_message))


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines, dropping invalid lines."""
    return parsed_df.filter(F.col("verdict") == VALID).drop("verdict", "raw_line")


def validate_and_quarantine(
    parsed_df: DataFrame, quarantine: str | None, predicate: Column | None = None
) -> DataFrame:
    """Write invalid lines unchanged to the `quarantine` path and return the valid records that match `predicate`.

    Without a quarantine path, an invalid line fails the read.
    """
    is_valid = F.col("verdict") == VALID
    predicate = F.lit(True) if predicate is None else predicate
    if quarantine is None:
        error_message = F.format_string(
            "malformed line (%s): %s", "verdict", "raw_line"
        )
        return (
            require_rows(parsed_df, is_valid, error_message)
            .filter(predicate)
            .drop("verdict", "raw_line")
        )
    filtered_df = parsed_df.filter(~is_valid | predicate)
    materialized_df = materialize(
        filtered_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    )
    write_lines(materialized_df.filter(~is_valid), "raw_line", quarantine)
    return select_valid_records(materialized_df)


def validation_report(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the line count and first `line_no` per verdict. With `strict`, any invalid line raises ValueError."""
    report = parsed_df.groupBy("verdict").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
    if strict and (
        errors := report.filter(F.col("verdict") != VALID)
        .orderBy("first_line_no")
        .collect()
    ):
        summary = "; ".join(
            f"{row.n_lines} x {row.verdict} from line {row.first_line_no}"
            for row in errors
        )
        raise ValueError(f"malformed lines: {summary}")
    return report
