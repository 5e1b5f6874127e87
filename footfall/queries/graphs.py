"""Degree, pruning and connectivity queries on the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import connectivity, graph
from footfall.plans.lineage import materialize
from footfall.queries.sql_parts import EDGES_CTE, PRUNED_GRAPH_CTE
from footfall.queries.tables import Tables

SWEEP_THRESHOLDS = [0, 1, 3, 5, 10, 30]


def item_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weighted and unweighted in-degree and out-degree of each item."""
    return graph.item_degrees(Tables(spark, sf_dir).edges())


ITEM_DEGREES_SQL = f"""
WITH {EDGES_CTE}
SELECT iid, coalesce(i.weight, 0) AS in_weight, coalesce(o.weight, 0) AS out_weight,
    coalesce(i.n, 0) AS in_edges, coalesce(o.n, 0) AS out_edges
FROM (SELECT dst AS iid, sum(weight)::BIGINT AS weight, count(*) AS n FROM edges GROUP BY dst) i
FULL JOIN (SELECT src AS iid, sum(weight)::BIGINT AS weight, count(*) AS n FROM edges GROUP BY src) o USING (iid)
"""


def item_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items that pass pruning, with their popularity-weighted probability of starting a walk."""
    return graph.popularity(graph.frequent_items(Tables(spark, sf_dir).edges())).select(
        "iid", "in_weight", "prob"
    )


ITEM_POPULARITY_SQL = f"WITH {PRUNED_GRAPH_CTE} SELECT *, in_weight / sum(in_weight) OVER () AS prob FROM kept"


def pruned_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges between frequent items with their transition probabilities."""
    return graph.transition_probabilities(
        graph.prune_graph(Tables(spark, sf_dir).edges())
    )


PRUNED_TRANSITIONS_SQL = f"WITH {PRUNED_GRAPH_CTE} SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS prob FROM kept_edges"


def prune_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of the pruned graph at each threshold in `SWEEP_THRESHOLDS`."""
    return graph.prune_threshold_sweep(Tables(spark, sf_dir).edges(), SWEEP_THRESHOLDS)


PRUNE_THRESHOLD_SWEEP_SQL = f"""
WITH {EDGES_CTE},
thresholds AS (SELECT unnest({SWEEP_THRESHOLDS}) AS threshold),
kept AS (SELECT threshold, iid FROM thresholds JOIN incoming ON in_weight > threshold),
leaving AS (
    SELECT threshold, src AS iid, count(*) AS n, sum(weight) AS weight FROM edges JOIN kept ON dst = iid GROUP BY ALL)
SELECT threshold, count(iid) AS n_items, coalesce(sum(n), 0)::BIGINT AS n_edges,
    coalesce(sum(weight), 0)::BIGINT AS total_weight, count(iid) - count(n) AS n_dead_ends
FROM thresholds LEFT JOIN kept USING (threshold) LEFT JOIN leaving USING (threshold, iid) GROUP BY threshold
"""


def dead_end_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequent items that have no outgoing edges after pruning, with the reason for each."""
    return graph.find_dead_ends(Tables(spark, sf_dir).edges())


DEAD_END_ITEMS_SQL = f"""
WITH {PRUNED_GRAPH_CTE}
SELECT iid, if(iid IN (SELECT src FROM edges), 'targets_pruned', 'no_edges') AS reason, in_weight,
    (SELECT count(*) FROM kept_edges WHERE dst = iid) AS n_feeders
FROM kept WHERE iid NOT IN (SELECT src FROM kept_edges)
"""


def top_next_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's most frequent successors, as a baseline that requires no training."""
    return graph.top_next_items(Tables(spark, sf_dir).edges())


TOP_NEXT_ITEMS_SQL = f"""
WITH {EDGES_CTE},
best AS (SELECT * FROM edges QUALIFY row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) <= 100)
SELECT src, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst)::INT AS rank, dst, weight
FROM best WHERE src <> dst
"""


def prune_to_stable_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weighted k-core: the items that remain when pruning is repeated until convergence."""
    return connectivity.weighted_k_core(Tables(spark, sf_dir).edges())


def trim_dead_ends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Iteratively remove dead ends from the pruned graph and return its transition probabilities."""
    return graph.transition_probabilities(
        connectivity.trim_dead_ends(graph.prune_graph(Tables(spark, sf_dir).edges()))
    )


def graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the pruned graph.

    Walks never cross components, so similarities between items in different components are meaningless.
    """
    edges = Tables(spark, sf_dir).edges()
    frequent = materialize(graph.frequent_items(edges))
    return connectivity.connected_components(
        frequent, graph.induced_subgraph(edges, frequent)
    )
