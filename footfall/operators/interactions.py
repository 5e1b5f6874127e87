"""Build item-to-item transition counts from a log of timestamped user-item interactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import (
    epoch_seconds,
    in_year,
    utc_timestamp,
    utc_year,
    within_gap,
)
from footfall.plans.ordering import RangePartitionedOrder
from footfall.plans.shapes import require_columns
from footfall.settings import MAX_GAP, MIN_RATING, TRAIN_YEAR

_TIEBREAK_PREFIX = "tiebreak_"


def _quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_positive_rating(min_rating: float = MIN_RATING) -> Column:
    """Return whether a ratings row has no null fields and a rating of at least `min_rating`."""
    is_complete = (
        F.col("uid").isNotNull() & F.col("iid").isNotNull() & F.col("ts").isNotNull()
    )
    return is_complete & F.col("rating").isNotNull() & (F.col("rating") >= min_rating)


def positive_feedback(ratings: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """Return the positive ratings as interactions. Items on either side of a dropped rating become adjacent."""
    return ratings.filter(is_positive_rating(min_rating)).select("uid", "iid", "ts")


def normalize_time(log: DataFrame, ts: str = "ts") -> DataFrame:
    """Convert the time column to epoch seconds. Raises ValueError unless it is a timestamp, bigint or double."""
    return log.withColumn(ts, epoch_seconds(_quoted_col(ts), log.schema[ts].dataType))


def as_interactions(
    log: DataFrame, uid: str, iid: str, ts: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Convert a log to the interactions schema, given the names of its user, item and time columns.

    Rows with a null in any of the three are dropped. `tiebreak` names the columns that order a user's rows with
    equal timestamps. All other columns are dropped, so none can collide with an internal column name.
    """
    require_columns(log, uid, iid, ts, *tiebreak)
    projected = log.select(
        _quoted_col(uid).alias("uid"),
        _quoted_col(iid).cast("string").alias("iid"),
        _quoted_col(ts).alias("ts"),
        *(
            _quoted_col(name).alias(f"{_TIEBREAK_PREFIX}{position}")
            for position, name in enumerate(tiebreak)
        ),
    )
    return normalize_time(projected).filter(
        "uid IS NOT NULL AND iid IS NOT NULL AND ts IS NOT NULL"
    )


def event_time(interactions: DataFrame, ts: str = "ts") -> DataFrame:
    """Add `event_time` and `event_year` in UTC; both are null for epoch seconds outside the valid timestamp range."""
    return interactions.withColumns(
        {
            "event_time": utc_timestamp(_quoted_col(ts)),
            "event_year": utc_year(_quoted_col(ts)),
        }
    )


def train_test_label(train_year: int | None = TRAIN_YEAR) -> Column:
    """Return 'train' for a `ts` in the training year (in any year if None), otherwise 'test'."""
    if train_year is None:
        return F.lit("train")
    return F.when(in_year(F.col("ts"), train_year), "train").otherwise("test")


def split_by_year(
    interactions: DataFrame, train_year: int | None = TRAIN_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split interactions into (train, test): the training year and all other years, including earlier ones."""
    is_train = F.lit(True) if train_year is None else in_year(F.col("ts"), train_year)
    return interactions.filter(is_train), interactions.filter(~is_train)


def with_previous_interaction(
    interactions: DataFrame, within: Sequence[str] = (), numbered: bool = False
) -> DataFrame:
    """Add each user's previous item and time as `prev_iid` and `prev_ts`, and a 1-based `position` if `numbered`.

    A user's rows are ordered by time, tie-break columns and item. The `within` columns are additional partition
    keys that split a user's rows into separate timelines. A very active user's rows are sorted across multiple tasks.
    """
    order_cols = [
        "ts",
        *(name for name in interactions.columns if name.startswith(_TIEBREAK_PREFIX)),
        "iid",
    ]
    timeline = RangePartitionedOrder(
        interactions.select(*within, "uid", *order_cols), [*within, "uid"], order_cols
    )
    new_cols = {
        "prev_iid": timeline.previous("iid"),
        "prev_ts": timeline.previous("ts"),
    }
    if numbered:
        new_cols["position"] = timeline.total_before(F.lit(1)) + 1
    return timeline.rows.withColumns(new_cols).select(
        *within, "uid", *order_cols, *new_cols
    )


def flag_time_gap(lagged: DataFrame, max_gap: float = MAX_GAP) -> DataFrame:
    """Add `gap_seconds` and `is_step` (gap strictly below `max_gap`); both are null on a user's first row."""
    is_step = within_gap(F.col("prev_ts"), F.col("ts"), max_gap)
    return lagged.withColumns(
        {"gap_seconds": F.try_subtract("ts", "prev_ts"), "is_step": is_step}
    )


def session_transitions(flagged: DataFrame) -> DataFrame:
    """Return the rows that continue a session as transitions from `src` to `dst`. A repeated item is a self-loop."""
    return flagged.filter("is_step").withColumnsRenamed(
        {"prev_iid": "src", "iid": "dst"}
    )


def build_transitions(
    interactions: DataFrame, max_gap: float = MAX_GAP, within: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of a user's consecutive interactions that are less than `max_gap` apart."""
    return session_transitions(
        flag_time_gap(with_previous_interaction(interactions, within), max_gap)
    )


def aggregate_edges(transitions: DataFrame, with_users: bool = False) -> DataFrame:
    """Aggregate transitions into edges weighted by count. `with_users` adds the distinct user count as `n_users`."""
    user_aggs = [F.count_distinct("uid").alias("n_users")] if with_users else []
    return transitions.groupBy("src", "dst").agg(
        F.count("*").alias("weight"), *user_aggs
    )


def next_item_graph(
    log: DataFrame,
    uid: str = "uid",
    iid: str = "iid",
    ts: str = "ts",
    max_gap: float = MAX_GAP,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Build edges from a log, weighted by how often `dst` directly followed `src` within `max_gap`."""
    return aggregate_edges(
        build_transitions(as_interactions(log, uid, iid, ts, tiebreak), max_gap)
    )
