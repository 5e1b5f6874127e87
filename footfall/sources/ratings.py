"""Rating files: headerless lines such as `12::340::5::962937877` for user, item, rating and epoch seconds."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.lists import evaluate_once
from footfall.functions.text import is_integer, is_plain_id, strip
from footfall.sources.lines import VALID, validate_and_quarantine, read_lines

RATINGS_SCHEMA = "uid string, iid string, rating int, ts bigint"


def parse_ratings(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Add a `verdict` and the parsed (uid, iid, rating, ts) columns, which are only meaningful for valid lines."""
    fields = F.col("fields")
    uid, iid, rating, ts = (F.get(fields, position) for position in range(4))
    verdict = (
        F.when(fields == F.array(F.lit("")), "blank")
        .when(F.size(fields) != 4, "field_count")
        .when(~(is_plain_id(uid) & is_plain_id(iid)), "bad_id")
        .when(~is_integer(rating, 9), "bad_rating")
        .when(~is_integer(ts, 18), "bad_time")
        .otherwise(VALID)
    )
    return (
        lines.withColumn(
            "fields", evaluate_once(F.split(strip(F.col("raw_line")), re.escape(sep)))
        )
        .withColumn("verdict", evaluate_once(verdict))
        .withColumns(
            {
                "uid": uid,
                "iid": iid,
                "rating": rating.try_cast("int"),
                "ts": ts.try_cast("bigint"),
            }
        )
        .drop("fields")
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    sep: str = "::",
    quarantine: str | None = None,
    predicate: Column | None = None,
) -> DataFrame:
    """Read the ratings that match `predicate` from text files. Ids are preserved verbatim and duplicates are kept."""
    return validate_and_quarantine(
        parse_ratings(read_lines(spark, path), sep), quarantine, predicate
    )
