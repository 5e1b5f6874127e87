"""Common table expressions and SQL fragments shared by the DuckDB queries."""

from __future__ import annotations

WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
PLAIN_ID_PATTERN = r"""[^[:space:],''"\\]+"""
TRAIN_YEAR_PREDICATE = "ts BETWEEN 946684800 AND 978307199"

LIKES_CTE = f"""likes AS (
    SELECT uid, iid, ts, if({TRAIN_YEAR_PREDICATE}, 'train', 'test') AS split FROM ratings
    WHERE rating >= 4 AND uid IS NOT NULL AND iid IS NOT NULL AND ts IS NOT NULL)"""

RATINGS_BATCH_CTE = f"""checked_lines AS (
    SELECT line_no, f[1] AS uid, f[2] AS iid, try_cast(f[3] AS INT) AS rating, try_cast(f[4] AS BIGINT) AS ts,
        CASE WHEN f = [''] THEN 'blank'
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN NOT (regexp_full_match(f[1], '{PLAIN_ID_PATTERN}') AND regexp_full_match(f[2], '{PLAIN_ID_PATTERN}')) THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]{{1,9}}') THEN 'bad_rating'
            WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]{{1,18}}') THEN 'bad_time'
            ELSE 'valid' END AS verdict
    FROM (SELECT line_no, string_split(trim(raw_line, {WHITESPACE_CHARS}), '::') AS f FROM rating_lines)),
delivery AS (SELECT line_no, uid, iid, rating, ts FROM checked_lines WHERE verdict = 'valid')"""

VIEWS_CTE = """views AS (
    SELECT view_id, visitor_id AS uid, product_code AS iid, floor(epoch(viewed_at))::BIGINT AS ts FROM view_events
    WHERE visitor_id IS NOT NULL AND product_code IS NOT NULL AND viewed_at IS NOT NULL)"""

EDGES_CTE = """edges AS (
    SELECT src, dst, sum(weight)::BIGINT AS weight FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND weight > 0 GROUP BY src, dst),
incoming AS (SELECT dst AS iid, sum(weight)::BIGINT AS in_weight FROM edges GROUP BY dst)"""

PRUNED_GRAPH_CTE = f"""{EDGES_CTE},
kept AS (SELECT * FROM incoming WHERE in_weight > 3),
kept_edges AS (SELECT * FROM edges WHERE src IN (SELECT iid FROM kept) AND dst IN (SELECT iid FROM kept))"""

SUCCESSORS_CTE = """successors AS (
    SELECT src AS iid, list(dst ORDER BY weight DESC, dst) AS recs
    FROM (SELECT * FROM edges QUALIFY row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) <= 100)
    WHERE src <> dst GROUP BY src)"""

PAIRS_CTE = f"""pairs AS (
    SELECT line_no, f[1] AS in_item, f[2] AS out_item, try_cast(f[3] AS INT) AS label
    FROM (SELECT line_no, [trim(x, {WHITESPACE_CHARS}) FOR x IN string_split(raw_line, ',')] AS f FROM pair_lines)
    WHERE len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND f[3] IN ('0', '1'))"""

WALKS_CTE = """walks AS (
    SELECT * FROM (SELECT line_no, regexp_extract_all(raw_line, '[^[:space:]]+') AS walk FROM walk_lines)
    WHERE len(walk) > 0),
tokens AS (SELECT line_no, unnest(walk) AS iid, generate_subscripts(walk, 1) AS place FROM walks)"""

INDEX_ENTRIES_CTE = """entries AS (
    SELECT iid, unnest(recs) AS rec, generate_subscripts(recs, 1)::INT AS position FROM served_lists)"""

RESPONSES_CTE = """answers AS (
    SELECT request_id, item, k, iid IS NOT NULL AS known,
        recs[1:CASE WHEN k IS NULL THEN len(recs) WHEN k >= 0 THEN k ELSE greatest(len(recs) + k, 0) END] AS recs
    FROM lookup_requests LEFT JOIN served_lists ON item = iid)"""


def _valid_vector_sql(column: str) -> str:
    finite_count, nonzero_count = (
        f"len([x FOR x IN {column} IF {predicate}])"
        for predicate in ("isfinite(x)", "x <> 0")
    )
    return f"len({column}) = 128 AND {finite_count} = 128 AND {nonzero_count} > 0"


VECTORS_CTE = f"vectors AS MATERIALIZED (SELECT iid, vector::DOUBLE[] AS v FROM item_vectors WHERE {_valid_vector_sql('vector')})"

SCORED_PAIRS_CTE = f"""{PAIRS_CTE}, {VECTORS_CTE},
scored AS (
    SELECT pairs.*, list_dot_product(a.v, b.v) AS dot, list_cosine_similarity(a.v, b.v) AS cosine,
        round(cosine, 9) AS score
    FROM pairs LEFT JOIN vectors a ON a.iid = in_item LEFT JOIN vectors b ON b.iid = out_item)"""

IVF_CELLS_CTE = f"""{VECTORS_CTE},
centroids AS MATERIALIZED (SELECT * FROM cell_centroids WHERE {_valid_vector_sql('centroid')}),
cell_ranks AS (
    SELECT iid, cell, list_cosine_similarity(v, centroid) AS score,
        row_number() OVER (PARTITION BY iid ORDER BY round(score, 9) DESC, cell) AS depth
    FROM vectors, centroids),
members AS (SELECT iid, cell, score FROM cell_ranks WHERE depth = 1)"""

IVF_NEIGHBORS_CTE = f"""{IVF_CELLS_CTE},
candidates AS (
    SELECT iid, neighbor, row_number() OVER (PARTITION BY iid ORDER BY round(score, 9) DESC, neighbor) AS rank
    FROM (
        SELECT r.iid, m.iid AS neighbor, list_cosine_similarity(a.v, b.v) AS score
        FROM cell_ranks r JOIN members m USING (cell) JOIN vectors a ON a.iid = r.iid JOIN vectors b ON b.iid = m.iid
        WHERE depth <= 20)),
cell_lists AS (
    SELECT iid, count(neighbor) AS n_candidates,
        coalesce(list(neighbor ORDER BY rank) FILTER (rank <= 100 AND neighbor <> iid), []) AS recs
    FROM vectors LEFT JOIN candidates USING (iid) GROUP BY iid)"""


def lag_sql(source: str, order_by: str = "ts, iid", by: str = "uid") -> str:
    """Build a subquery that adds the previous item (`src`), current item (`dst`), time `gap` and row number (`place`)."""
    return f"""(SELECT *, lag(iid) OVER w AS src, iid AS dst, ts - lag(ts) OVER w AS gap, row_number() OVER w AS place
    FROM {source} WINDOW w AS (PARTITION BY {by} ORDER BY {order_by}))"""


def transition_counts_sql(source: str, order_by: str = "ts, iid") -> str:
    """Build a query that aggregates the transitions in `source` into a weighted next-item graph."""
    return f"SELECT src, dst, count(*) AS weight FROM {lag_sql(source, order_by)} WHERE gap < 1209600 GROUP BY src, dst"


def auc_sql(source: str) -> str:
    """Build a scalar subquery that computes the AUC of (label, score) rows with the rank-sum formula."""
    return f"""(
    SELECT (sum(label * midrank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
    FROM (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS midrank
        FROM {source} WHERE score IS NOT NULL))"""
