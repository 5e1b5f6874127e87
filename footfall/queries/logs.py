"""Queries that derive likes, transitions, sessions and next-item graphs from the interaction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import json_field
from footfall.jobs.loading import split_likes
from footfall.operators import interactions, log_reports
from footfall.operators.graph import transition_probabilities
from footfall.operators.sessions import sessions
from footfall.plans.lineage import new_checkpoint_path, materialize
from footfall.plans.skew import HotKeys
from footfall.queries.sql_parts import (
    TRAIN_YEAR_PREDICATE,
    LIKES_CTE,
    VIEWS_CTE,
    lag_sql,
    transition_counts_sql,
)
from footfall.queries.tables import Tables

# In seconds: 1 minute, 1 hour, 1 day, 7 days, 14 days and 30 days.
SWEEP_MAX_GAPS = [60, 3_600, 86_400, 604_800, 1_209_600, 2_592_000]
GAP_PERCENTILES = [10, 25, 50, 75, 90, 95, 99]


def liked_year_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each like with its UTC timestamp, year and train/test split."""
    return split_likes(
        Tables(spark, sf_dir).read("ratings"), new_checkpoint_path(spark, "likes")
    )


LIKED_YEAR_SPLIT_SQL = f"""
WITH {LIKES_CTE}
SELECT uid, iid, ts, CASE WHEN ts BETWEEN 0 AND 253402300799 THEN make_timestamp(ts * 1000000) END AS event_time,
    year(event_time)::INT AS event_year, split
FROM likes
"""


def previous_item_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each like with its position in the user's history, previous item, time gap and transition flag."""
    flagged = interactions.flag_time_gap(
        interactions.with_previous_interaction(
            Tables(spark, sf_dir).likes(), numbered=True
        )
    )
    return flagged.select(
        "uid", "position", "iid", "ts", "prev_iid", "gap_seconds", "is_step"
    )


PREVIOUS_ITEM_GAPS_SQL = f"""
WITH {LIKES_CTE}
SELECT uid, place AS position, iid, ts, src AS prev_iid, gap AS gap_seconds, gap < 1209600 AS is_step
FROM {lag_sql("likes")}
"""


def next_item_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the next-item graph from the full rating history, with a distinct user count per edge."""
    return interactions.aggregate_edges(
        interactions.build_transitions(Tables(spark, sf_dir).likes()), with_users=True
    )


NEXT_ITEM_GRAPH_SQL = f"""
WITH {LIKES_CTE}
SELECT src, dst, count(*) AS weight, count(DISTINCT uid) AS n_users
FROM {lag_sql("likes")} WHERE gap < 1209600 GROUP BY src, dst
"""


def view_next_item_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the next-item graph from the view log, with timestamps truncated to whole seconds."""
    views = Tables(spark, sf_dir).read("view_events")
    return interactions.next_item_graph(
        views, "visitor_id", "product_code", "viewed_at", tiebreak=["view_id"]
    )


VIEW_NEXT_ITEM_GRAPH_SQL = (
    f"WITH {VIEWS_CTE} {transition_counts_sql('views', 'ts, view_id')}"
)


def view_graph_fractional_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the next-item graph from the view log, using client-side timestamps with sub-second precision."""
    views = Tables(spark, sf_dir).read("view_events")
    return interactions.next_item_graph(
        views, "visitor_id", "product_code", "client_clock", tiebreak=["view_id"]
    )


VIEW_GRAPH_FRACTIONAL_TIME_SQL = f"""
WITH views AS (
    SELECT view_id, visitor_id AS uid, product_code AS iid, client_clock AS ts FROM view_events
    WHERE visitor_id IS NOT NULL AND product_code IS NOT NULL AND isfinite(client_clock))
{transition_counts_sql("views", "ts, view_id")}
"""


def click_next_item_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute transition probabilities between clicked items, reading the item ID from JSON payload key `k`."""
    clicks = (
        Tables(spark, sf_dir)
        .read("events")
        .withColumn("item", json_field(F.col("props"), "k"))
    )
    parsed = materialize(clicks.select("user_id", "item", "ts", "event_id"))
    return transition_probabilities(
        interactions.next_item_graph(parsed, "user_id", "item", tiebreak=["event_id"])
    )


CLICK_NEXT_ITEM_PROBABILITIES_SQL = f"""
WITH clicks AS (
    SELECT event_id, user_id AS uid, CASE WHEN json_valid(props) THEN props ->> '$.k' END AS iid,
        floor(epoch(events.ts))::BIGINT AS ts
    FROM events WHERE user_id IS NOT NULL AND events.ts IS NOT NULL AND iid IS NOT NULL)
SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS prob FROM ({transition_counts_sql("clicks", "ts, event_id, iid")})
"""


def purchase_next_item_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the next-item graph of parts shipped to each customer, within and across orders."""
    tables = Tables(spark, sf_dir)
    line_item_key = ["l_orderkey", "l_linenumber"]
    line_items = tables.read("lineitem").select(
        *line_item_key, "l_partkey", "l_shipdate"
    )
    order_customers = tables.read("orders").selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey"
    )
    purchases = materialize(
        HotKeys(line_items, "l_orderkey").join(
            line_items, order_customers, "l_orderkey"
        )
    )
    return interactions.next_item_graph(
        purchases, "o_custkey", "l_partkey", "l_shipdate", tiebreak=line_item_key
    )


PURCHASE_NEXT_ITEM_GRAPH_SQL = f"""
WITH purchases AS (
    SELECT o_custkey AS uid, l_partkey::VARCHAR AS iid, floor(epoch(l_shipdate))::BIGINT AS ts, l_orderkey, l_linenumber
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_shipdate IS NOT NULL)
{transition_counts_sql("purchases", "ts, l_orderkey, l_linenumber NULLS FIRST, iid")}
"""


def user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's likes with a 14-day inactivity timeout."""
    return sessions(Tables(spark, sf_dir).likes()).withColumnRenamed(
        "n_events", "n_likes"
    )


USER_SESSIONS_SQL = f"""
WITH {LIKES_CTE},
numbered AS (
    SELECT *, sum(if(gap < 1209600, 0, 1)) OVER (PARTITION BY uid ORDER BY place)::BIGINT AS session_no
    FROM {lag_sql("likes")})
SELECT uid, session_no, min(ts) AS start_ts, max(ts) AS end_ts, arg_min(iid, place) AS first_iid,
    arg_max(iid, place) AS last_iid, count(*) AS n_likes, count(DISTINCT iid) AS n_items
FROM numbered GROUP BY uid, session_no
"""


def gap_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of the training graph for each maximum gap in `SWEEP_MAX_GAPS`."""
    train, _ = interactions.split_by_year(Tables(spark, sf_dir).likes())
    return log_reports.gap_sweep(train, SWEEP_MAX_GAPS)


GAP_SWEEP_SQL = f"""
WITH {LIKES_CTE},
gaps AS (SELECT unnest({SWEEP_MAX_GAPS})::BIGINT AS max_gap),
steps AS (SELECT max_gap, src, dst FROM gaps JOIN {lag_sql(f"likes WHERE {TRAIN_YEAR_PREDICATE}")} ON gap < max_gap),
edges AS (SELECT max_gap, src, dst, count(*) AS weight FROM steps GROUP BY ALL),
items AS (
    SELECT max_gap, iid, sum(weight) AS in_weight
    FROM (SELECT max_gap, dst AS iid, weight FROM edges UNION ALL SELECT max_gap, src, 0 FROM edges) GROUP BY ALL)
SELECT max_gap,
    (SELECT count(*) FROM steps s WHERE s.max_gap = g.max_gap) AS n_steps,
    (SELECT count(*) FROM edges e WHERE e.max_gap = g.max_gap) AS n_edges,
    (SELECT count(*) FROM items i WHERE i.max_gap = g.max_gap) AS n_items,
    (SELECT count(*) FROM items i WHERE i.max_gap = g.max_gap AND in_weight > 3) AS n_kept_items
FROM gaps g
"""


def graph_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each item's successor distribution in the training year with that in all other years."""
    return log_reports.graph_drift(Tables(spark, sf_dir).likes())


GRAPH_DRIFT_SQL = f"""
WITH {LIKES_CTE},
edges AS (
    SELECT src, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
    FROM {lag_sql("likes", by="uid, split")} WHERE gap < 1209600 GROUP BY src, dst),
totals AS (
    SELECT *, sum(a) OVER (PARTITION BY src)::BIGINT AS train_steps,
        sum(b) OVER (PARTITION BY src)::BIGINT AS test_steps
    FROM edges)
SELECT src, train_steps, test_steps, count(*) FILTER (a > 0 AND b > 0) AS shared_targets,
    count(*) FILTER (a = 0) AS new_targets,
    CASE WHEN train_steps > 0 AND test_steps > 0 THEN sum(least(a / train_steps, b / test_steps)) END AS overlap
FROM totals GROUP BY src, train_steps, test_steps
"""


def item_coverage_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which filter, if any, excludes each rated item from training, and whether it is currently served."""
    tables = Tables(spark, sf_dir)
    return log_reports.coverage_funnel(
        tables.read("ratings"), tables.read("served_lists")
    )


ITEM_COVERAGE_FUNNEL_SQL = f"""
WITH {LIKES_CTE},
steps AS (SELECT dst FROM {lag_sql(f"likes WHERE {TRAIN_YEAR_PREDICATE}")} WHERE gap < 1209600),
counts AS (
    SELECT *, (SELECT count(*) FROM likes l WHERE l.iid = r.iid) AS n_likes,
        (SELECT count(*) FROM likes l WHERE l.iid = r.iid AND split = 'train') AS n_train_likes,
        (SELECT count(*) FROM steps WHERE dst = r.iid) AS in_weight
    FROM (SELECT iid, count(*) AS n_ratings FROM ratings WHERE iid IS NOT NULL GROUP BY iid) r)
SELECT *,
    CASE WHEN n_likes = 0 THEN 'never_liked' WHEN n_train_likes = 0 THEN 'outside_year'
        WHEN in_weight <= 3 THEN 'pruned' ELSE 'kept' END AS outcome,
    iid IN (SELECT iid FROM served_lists WHERE len(recs) > 0) AS is_served
FROM counts
"""


def approx_graph_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return like and transition counts, and approximate user, item and edge counts, per train/test split."""
    return log_reports.approx_graph_size(Tables(spark, sf_dir).likes())


def approx_gap_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quantiles of the time between a user's consecutive likes."""
    return log_reports.approx_gap_quantiles(
        Tables(spark, sf_dir).likes(), GAP_PERCENTILES
    )
