"""Queries for start-node sampling, random walks and statistics on the stored walk corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sampling
from footfall.operators.corpus import context_pairs, corpus_audit, vocabulary
from footfall.operators.graph import frequent_items, induced_subgraph, distinct_items
from footfall.operators.visits import expected_visits
from footfall.operators.walks import random_walks
from footfall.plans.lineage import materialize
from footfall.queries.sql_parts import PRUNED_GRAPH_CTE, WALKS_CTE
from footfall.queries.tables import Tables
from footfall.settings import WalkSettings


def mixed_starts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample start nodes for a full corpus over the stored graph: most by popularity, the rest round-robin."""
    return sampling.mixed_starts(
        materialize(frequent_items(Tables(spark, sf_dir).edges()))
    )


def walks_from_every_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate 10 random walks from each item in the unpruned graph."""
    edges = Tables(spark, sf_dir).edges()
    start_nodes = sampling.starts_per_item(
        distinct_items(edges), WalkSettings().walks_per_item
    )
    return random_walks(edges, start_nodes).withColumnRenamed("iid", "start_iid")


def expected_walk_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each frequent item's start probability and expected number of visits per walk."""
    edges = Tables(spark, sf_dir).edges()
    settings = WalkSettings()
    frequent = materialize(frequent_items(edges))
    start_probs = sampling.start_probabilities(frequent, settings.uniform_ratio)
    return expected_visits(
        induced_subgraph(edges, frequent), start_probs, settings.stop_prob
    )


def walk_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the corpus vocabulary with token and walk counts, indexed by descending frequency."""
    return vocabulary(Tables(spark, sf_dir).walks())


WALK_VOCABULARY_SQL = f"""
WITH {WALKS_CTE}
SELECT iid, count(*) AS n_tokens, count(DISTINCT line_no) AS n_walks,
    row_number() OVER (ORDER BY count(*) DESC, iid) - 1 AS position
FROM tokens GROUP BY iid
"""


def walk_context_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the co-occurrences of each (center, context) item pair within the skip-gram window."""
    return context_pairs(Tables(spark, sf_dir).walks())


WALK_CONTEXT_PAIRS_SQL = f"""
WITH {WALKS_CTE}
SELECT a.iid AS center, b.iid AS context, count(*) AS n_pairs
FROM tokens a JOIN tokens b USING (line_no) WHERE abs(a.place - b.place) BETWEEN 1 AND 7 GROUP BY ALL
"""


def walk_corpus_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the walk length distribution and validate the corpus's transitions against the current pruned graph."""
    tables = Tables(spark, sf_dir)
    edges = tables.edges()
    frequent = frequent_items(edges)
    return corpus_audit(tables.walks(), frequent, induced_subgraph(edges, frequent))


WALK_CORPUS_AUDIT_SQL = f"""
WITH {PRUNED_GRAPH_CTE}, {WALKS_CTE},
off_steps AS (
    SELECT a.line_no, count(*) AS n
    FROM tokens a JOIN tokens b ON a.line_no = b.line_no AND a.place + 1 = b.place
    ANTI JOIN kept_edges ON src = a.iid AND dst = b.iid GROUP BY ALL)
SELECT len(walk)::INT AS walk_length, count(*) AS n_walks, coalesce(sum(n), 0)::BIGINT AS n_off_steps,
    count(iid) FILTER (n IS NULL) AS n_fitting_walks
FROM walks LEFT JOIN off_steps USING (line_no) LEFT JOIN kept ON iid = walk[1] GROUP BY ALL
"""
