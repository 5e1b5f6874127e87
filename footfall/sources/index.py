"""I/O for the published index: JSON lines such as `{"iid":"10","items":["20","30"]}`, and key-value bulk-load files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import quote_and_escape
from footfall.sources.files import create_overwrite_writer, require_not_stale
from footfall.sources.index_object import read_index_object
from footfall.sources.lines import is_parquet, write_lines, write_table

INDEX_SCHEMA = "iid string, recs array<string>"

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def write_index(index: DataFrame, path: str, format: str = "text") -> None:
    """Write each item's recommendations as JSON lines or Parquet, preserving their order."""
    if is_parquet(format):
        write_table(index.select("iid", "recs"), path)
    else:
        create_overwrite_writer(index.selectExpr("iid", "recs AS items"), path).json(
            path
        )


def read_index(
    spark: SparkSession, path: str, format: str = "text", multiline: bool = False
) -> DataFrame:
    """Read a published index as (iid, recs). Malformed JSON fails the read rather than silently dropping items.

    Each line is either one record or an item-to-list map, such as `{"10": ["20"], "20": []}`. With `multiline`,
    each file is a single map that may span several lines, and is split across tasks according to its size.
    """
    require_not_stale(spark, path)
    if is_parquet(format):
        return spark.read.schema(INDEX_SCHEMA).parquet(path)
    if multiline:
        return read_index_object(spark, path).drop("member")
    line = F.col("value")
    record = F.array(
        F.from_json(line, "iid string, items array<string>", _FAILFAST_OPTIONS)
    )
    map_entries = F.map_entries(
        F.from_json(line, "map<string, array<string>>", _FAILFAST_OPTIONS)
    )
    # All values in an item-to-list map are arrays, so only a record has a string value for "iid".
    is_record = line.rlike(r'"iid"\s*:\s*"')
    array_type = f"array<struct<{INDEX_SCHEMA}>>"
    lines_df = spark.read.text(path).filter(line.rlike(r"\S"))
    return lines_df.select(
        F.inline(
            F.when(is_record, record.cast(array_type)).otherwise(
                map_entries.cast(array_type)
            )
        )
    )


def key_value_commands(index: DataFrame, key_prefix: str = "") -> DataFrame:
    """Return (iid, command) with one `RPUSH "key" "id" ...` command for each list that has a non-null entry."""
    non_null_recs = F.array_compact("recs")
    quoted_args = F.transform(
        F.concat(F.array(F.concat(F.lit(key_prefix), "iid")), non_null_recs),
        quote_and_escape,
    )
    return index.filter(F.size(non_null_recs) > 0).select(
        "iid", F.concat_ws(" ", F.lit("RPUSH"), quoted_args).alias("command")
    )


def export_key_values(index: DataFrame, path: str, key_prefix: str = "") -> DataFrame:
    """Write the commands that bulk-load the index into a key-value store, one per line, and return them."""
    commands = key_value_commands(index, key_prefix)
    write_lines(commands, "command", path)
    return commands
