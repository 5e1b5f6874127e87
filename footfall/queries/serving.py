"""Lookups and quality reports for the serving index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import indexing
from footfall.operators import serving
from footfall.operators.interactions import next_item_graph, split_by_year
from footfall.plans.lineage import new_checkpoint_path, materialize
from footfall.queries.sql_parts import (
    RESPONSES_CTE,
    EDGES_CTE,
    INDEX_ENTRIES_CTE,
    LIKES_CTE,
    SUCCESSORS_CTE,
    lag_sql,
    transition_counts_sql,
)
from footfall.queries.tables import Tables
from footfall.sources.index import write_index

HIT_CUTOFFS = [1, 5, 10, 20, 100]


def answer_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored lookup request with its response from the published index."""
    tables = Tables(spark, sf_dir)
    index_path = new_checkpoint_path(spark, "index")
    write_index(tables.read("served_lists"), index_path)
    requests = tables.read("lookup_requests").select("request_id", "item", "k")
    return indexing.answer_requests(
        requests, index_path, new_checkpoint_path(spark, "responses")
    )


ANSWER_REQUESTS_SQL = f"WITH {RESPONSES_CTE} SELECT * FROM answers"


def index_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each served list for excess length and for null, self-referencing, duplicate or unindexed entries."""
    return serving.index_audit(Tables(spark, sf_dir).read("served_lists"))


INDEX_AUDIT_SQL = f"""
WITH {INDEX_ENTRIES_CTE},
faults AS (
    SELECT s.iid, count(position)::INT AS n_entries, (count(position) - count(rec))::INT AS n_null,
        count(*) FILTER (rec = s.iid)::INT AS n_self, (count(rec) - count(DISTINCT rec))::INT AS n_repeats,
        (count(rec) - count(listed.iid))::INT AS n_unlisted
    FROM served_lists s LEFT JOIN entries e ON e.iid = s.iid LEFT JOIN served_lists listed ON listed.iid = rec
    GROUP BY s.iid)
SELECT *, n_entries <= 100 AND n_null + n_self + n_repeats + n_unlisted = 0 AS is_sound FROM faults
"""


def index_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop invalid entries from each served list, then truncate it to 100 or pad it to 99 with graph successors."""
    tables = Tables(spark, sf_dir)
    return serving.repair_index(
        tables.read("served_lists"), serving.successor_lists(tables.edges())
    )


INDEX_REPAIR_SQL = f"""
WITH {INDEX_ENTRIES_CTE}, {EDGES_CTE}, {SUCCESSORS_CTE},
offered AS (
    SELECT *, false AS is_spare FROM entries
    UNION ALL SELECT iid, unnest(recs), generate_subscripts(recs, 1), true FROM successors),
sound AS (
    FROM offered WHERE rec <> iid AND rec IN (SELECT iid FROM served_lists)
    QUALIFY row_number() OVER (PARTITION BY iid, rec ORDER BY is_spare, position) = 1),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY iid ORDER BY is_spare, position) <= if(is_spare, 99, 100) AS kept
    FROM sound)
SELECT iid, coalesce(list(rec ORDER BY is_spare, position) FILTER (kept), []) AS recs,
    (max(len(s.recs)) - count(*) FILTER (NOT is_spare))::INT AS n_dropped,
    count(*) FILTER (NOT is_spare AND NOT kept)::INT AS n_cut, count(*) FILTER (is_spare AND kept)::INT AS n_added
FROM served_lists s LEFT JOIN placed USING (iid) GROUP BY iid
"""


def item_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the served lists and lookup responses that recommend each item."""
    tables = Tables(spark, sf_dir)
    return serving.item_exposure(
        tables.read("served_lists"), tables.read("lookup_requests")
    )


ITEM_EXPOSURE_SQL = f"""
WITH {INDEX_ENTRIES_CTE}, {RESPONSES_CTE},
ids AS (SELECT iid FROM served_lists UNION SELECT rec FROM entries WHERE rec IS NOT NULL),
listed AS (SELECT rec, count(DISTINCT iid) AS n, min(position) AS best_position FROM entries GROUP BY rec),
served AS (
    SELECT rec, count(DISTINCT request_id) AS n FROM (SELECT request_id, unnest(recs) AS rec FROM answers) GROUP BY rec)
SELECT iid, coalesce(listed.n, 0) AS n_lists, best_position, coalesce(served.n, 0) AS n_served
FROM ids LEFT JOIN listed ON listed.rec = iid LEFT JOIN served ON served.rec = iid
"""


def next_item_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute next-item hit rate and MRR at k for the served lists, on likes outside the training year."""
    tables = Tables(spark, sf_dir)
    _, test = split_by_year(tables.likes())
    return serving.hit_rate(
        next_item_graph(test), tables.read("served_lists"), HIT_CUTOFFS
    )


def _hit_rate_sql(index_table: str) -> str:
    return f"""placed AS (
    SELECT src, len(recs) > 0 AS covered, list_position(recs, dst) AS position
    FROM {lag_sql("likes WHERE split = 'test'")} AS steps LEFT JOIN {index_table} AS lists ON lists.iid = src
    WHERE gap < 1209600 AND src <> dst)
SELECT k, count(src) AS n_steps, count(*) FILTER (covered) AS n_covered, count(*) FILTER (position <= k) AS n_hits,
    n_hits / nullif(n_steps, 0) AS hit_rate, sum(if(position <= k, 1 / position, 0)) / nullif(n_steps, 0) AS mrr
FROM (SELECT unnest({HIT_CUTOFFS}) AS k) LEFT JOIN placed ON true GROUP BY k
"""


NEXT_ITEM_HIT_RATE_SQL = f"WITH {LIKES_CTE}, {_hit_rate_sql('served_lists')}"


def successor_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a baseline for `next_item_hit_rate` from each item's most frequent successors in the training year."""
    train, test = split_by_year(Tables(spark, sf_dir).likes())
    baseline_index = materialize(serving.successor_lists(next_item_graph(train)))
    return serving.hit_rate(next_item_graph(test), baseline_index, HIT_CUTOFFS)


SUCCESSOR_HIT_RATE_SQL = f"""
WITH {LIKES_CTE}, edges AS ({transition_counts_sql("likes WHERE split = 'train'")}), {SUCCESSORS_CTE}, {_hit_rate_sql("successors")}
"""


def user_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 unrated items per user, ranked by how many of the user's liked items recommend them."""
    tables = Tables(spark, sf_dir)
    return serving.user_recommendations(
        tables.read("ratings"), tables.read("served_lists")
    )


USER_RECOMMENDATIONS_SQL = f"""
WITH {LIKES_CTE}, {INDEX_ENTRIES_CTE},
tally AS (
    SELECT uid, rec, count(DISTINCT iid) AS votes FROM likes JOIN entries USING (iid)
    WHERE position <= 10 AND rec IS NOT NULL GROUP BY uid, rec)
SELECT t.uid, row_number() OVER (PARTITION BY t.uid ORDER BY votes DESC, rec)::INT AS rank, rec AS iid, votes
FROM tally t ANTI JOIN ratings r ON r.uid = t.uid AND r.iid = rec QUALIFY rank <= 10
"""
