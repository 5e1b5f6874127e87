"""Queries that build and audit validation sets for link prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.experiments import split_graph
from footfall.operators.graph import distinct_items
from footfall.operators.holdout import (
    leak_audit,
    links_of,
    mask_edges,
    popular_negatives,
    sample_negatives,
)
from footfall.plans.lineage import new_checkpoint_path, materialize_with_count
from footfall.queries.sql_parts import EDGES_CTE, PAIRS_CTE
from footfall.queries.tables import Tables
from footfall.sources.lines import write_table


def link_prediction_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build validation pairs from 20% of the stored graph's edges and an equal number of negative samples."""
    _, pairs = split_graph(
        Tables(spark, sf_dir).edges(), new_checkpoint_path(spark, "split")
    )
    return pairs


def negative_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniformly sample one negative pair (non-edge) per edge in the stored graph."""
    edges, n_edges = materialize_with_count(Tables(spark, sf_dir).edges())
    return sample_negatives(distinct_items(edges), edges, n_edges)


def popular_negative_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample hard negatives for the positive validation pairs, with targets weighted by popularity."""
    tables = Tables(spark, sf_dir)
    return popular_negatives(tables.pairs(), tables.edges())


def mask_validation_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored graph without the positive validation pairs, to prevent leakage into training."""
    tables = Tables(spark, sf_dir)
    return write_table(
        mask_edges(tables.edges(), links_of(tables.pairs())),
        new_checkpoint_path(spark, "masked"),
    )


MASK_VALIDATION_EDGES_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE}
SELECT * FROM edges ANTI JOIN pairs ON label = 1 AND src = in_item AND dst = out_item
"""


def validation_leak_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the validation pairs against the stored graph for leakage, false negatives and conflicting labels."""
    tables = Tables(spark, sf_dir)
    return leak_audit(tables.pairs(), tables.edges())


VALIDATION_LEAK_AUDIT_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE},
items AS (SELECT src FROM edges UNION SELECT dst FROM edges),
checked AS (
    SELECT *, EXISTS (FROM edges WHERE src = in_item AND dst = out_item) AS is_edge,
        EXISTS (FROM edges WHERE dst = in_item AND src = out_item) AS is_reversed,
        EXISTS (FROM pairs q WHERE q.in_item = p.in_item AND q.out_item = p.out_item AND q.label <> p.label) AS is_torn,
        in_item IN (FROM items) AND out_item IN (FROM items) AS is_known
    FROM pairs p)
SELECT label, count(*) AS n_pairs, count(DISTINCT (in_item, out_item)) AS n_distinct,
    count(*) FILTER (is_edge) AS n_in_graph, count(*) FILTER (is_reversed AND NOT is_edge) AS n_reverse_only,
    count(*) FILTER (is_torn) AS n_both_labels, count(*) FILTER (NOT is_known) AS n_unknown_item
FROM checked GROUP BY label
"""
