"""Helpers for epoch seconds and UTC years, all independent of the session time zone."""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

_SECONDS_PER_DAY = 86_400
_END_OF_YEAR_9999 = 253_402_300_799


def epoch_seconds(time: Column, data_type: DataType) -> Column:
    """Convert a timestamp to whole epoch seconds. Bigints and finite doubles pass through unchanged.

    Timestamps without a time zone are interpreted as UTC. NaN and infinite values become null.
    """
    if isinstance(data_type, TimestampType):
        return F.unix_seconds(time)
    if isinstance(data_type, TimestampNTZType):
        days = F.unix_date(time.cast("date")).cast("bigint")
        return (
            days * _SECONDS_PER_DAY
            + F.hour(time) * 3600
            + F.minute(time) * 60
            + F.second(time)
        )
    if isinstance(data_type, LongType):
        return time
    if isinstance(data_type, DoubleType):
        return F.when(F.abs(time) < float("inf"), time)
    raise ValueError(
        f"a time column must be a timestamp, bigint or double, not {data_type.simpleString()}"
    )


def _null_if_out_of_range(seconds: Column) -> Column:
    return F.when(seconds.between(0, _END_OF_YEAR_9999), seconds)


def utc_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Returns null outside the years 1970 to 9999."""
    return F.timestamp_seconds(_null_if_out_of_range(seconds))


def utc_year(seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds. Returns null outside the years 1970 to 9999."""
    return F.year(
        F.date_from_unix_date(
            F.floor(_null_if_out_of_range(seconds) / _SECONDS_PER_DAY).cast("int")
        )
    )


def in_year(seconds: Column, year: int) -> Column:
    """Check whether epoch seconds fall in a UTC year, using a range filter that allows predicate pushdown."""
    return seconds.between(
        calendar.timegm((year, 1, 1, 0, 0, 0)),
        calendar.timegm((year, 12, 31, 23, 59, 59)),
    )


def within_gap(prev_ts: Column, ts: Column, max_gap: float) -> Column:
    """Check whether `ts - prev_ts` is strictly less than `max_gap`. Returns null if `prev_ts` is null."""
    return F.when(
        prev_ts.isNotNull(),
        F.coalesce(F.try_subtract(ts, prev_ts) < max_gap, F.lit(False)),
    )
