"""Queries that merge a new ratings batch or recomputed recommendation lists into stored copies of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import maintenance
from footfall.jobs.workspace import Workspace
from footfall.operators.interactions import next_item_graph
from footfall.plans.lineage import new_checkpoint_path
from footfall.queries.search import cell_search
from footfall.queries.sql_parts import (
    IVF_NEIGHBORS_CTE,
    RATINGS_BATCH_CTE,
    EDGES_CTE,
    LIKES_CTE,
    transition_counts_sql,
)
from footfall.queries.tables import Tables
from footfall.sources.lines import select_valid_records
from footfall.sources.ratings import parse_ratings


def ratings_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the ratings batch into the history and return each event with its final rating and merge action."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace(new_checkpoint_path(spark, "merge"))
    history = maintenance.history_table(spark, f"{workspace.root}/history")
    maintenance.load_history(
        history, tables.read("ratings"), workspace.quarantine("history")
    )
    return maintenance.upsert_rating_batch(
        history,
        "delivery",
        tables.read("rating_lines"),
        workspace.quarantine("ratings"),
    )


RATINGS_MERGE_SQL = f"""
WITH {RATINGS_BATCH_CTE},
history AS (
    SELECT uid, iid, ts, max(rating) AS stored, true AS is_stored FROM ratings
    WHERE uid IS NOT NULL AND iid IS NOT NULL AND ts IS NOT NULL GROUP BY uid, iid, ts),
latest AS (SELECT uid, iid, ts, arg_max(rating, line_no) AS delivered FROM delivery GROUP BY uid, iid, ts)
SELECT uid, iid, ts, coalesce(delivered, stored) AS rating,
    CASE WHEN is_stored IS NULL THEN 'inserted' WHEN delivered IS NULL OR delivered = stored THEN 'unchanged'
        ELSE 'updated' END AS action
FROM history FULL JOIN latest USING (uid, iid, ts)
"""


def graph_add_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the transitions within the ratings batch to the stored graph and return each edge's old and new weight."""
    tables = Tables(spark, sf_dir)
    workspace = Workspace(new_checkpoint_path(spark, "delivery"))
    graph = maintenance.graph_table(spark, workspace.graph).create(tables.edges())
    return maintenance.add_batch_to_graph(
        graph, "delivery", tables.read("rating_lines"), workspace.quarantine("ratings")
    )


GRAPH_ADD_DELIVERY_SQL = f"""
WITH {EDGES_CTE}, {RATINGS_BATCH_CTE}, added AS ({transition_counts_sql("delivery WHERE rating >= 4")})
SELECT src, dst, coalesce(edges.weight, 0) AS old_weight, coalesce(added.weight, 0) AS added_weight,
    old_weight + added_weight AS weight
FROM edges FULL JOIN added USING (src, dst)
"""


def graph_late_ratings_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges whose weight changes when late-arriving ratings are merged into the rating history."""
    tables = Tables(spark, sf_dir)
    graph = maintenance.graph_table(spark, new_checkpoint_path(spark, "graph")).create(
        next_item_graph(tables.likes())
    )
    late_ratings = select_valid_records(parse_ratings(tables.read("rating_lines")))
    return maintenance.apply_late_ratings(
        graph, "delivery", tables.read("ratings"), late_ratings
    )


GRAPH_LATE_RATINGS_DELTA_SQL = f"""
WITH {LIKES_CTE}, {RATINGS_BATCH_CTE},
late AS (SELECT uid, iid, rating, ts FROM delivery WHERE rating >= 4 EXCEPT SELECT uid, iid, rating, ts FROM ratings),
all_likes AS (SELECT uid, iid, ts FROM likes UNION ALL SELECT uid, iid, ts FROM late)
SELECT src, dst, coalesce(a.weight, 0) AS old_weight, coalesce(b.weight, 0) AS new_weight
FROM ({transition_counts_sql("likes")}) a FULL JOIN ({transition_counts_sql("all_likes")}) b USING (src, dst)
WHERE a.weight IS DISTINCT FROM b.weight
"""


def index_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert IVF neighbor lists for the stored vectors into the serving index; return each list and its merge action."""
    served_lists = Tables(spark, sf_dir).read("served_lists")
    index = maintenance.index_table(spark, new_checkpoint_path(spark, "index")).create(
        served_lists
    )
    return maintenance.upsert_index(index, "fresh", cell_search(spark, sf_dir))


INDEX_UPSERT_SQL = f"""
WITH {IVF_NEIGHBORS_CTE}
SELECT iid, coalesce(f.recs, s.recs) AS recs,
    CASE WHEN s.recs IS NULL THEN 'inserted' WHEN f.recs IS NULL THEN 'retained'
        WHEN f.recs IS NOT DISTINCT FROM s.recs THEN 'unchanged' ELSE 'updated' END AS action,
    CASE WHEN s.recs IS NOT NULL THEN len([x FOR x IN f.recs IF list_contains(s.recs, x)])::INT END AS n_shared
FROM cell_lists f FULL JOIN served_lists s USING (iid)
"""
