"""Queries that score the stored validation pairs using the stored vectors and a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import evaluation
from footfall.operators.roc import approx_roc_auc, roc_curve
from footfall.queries.sql_parts import (
    EDGES_CTE,
    PAIRS_CTE,
    SCORED_PAIRS_CTE,
    VECTORS_CTE,
    auc_sql,
)
from footfall.queries.tables import Tables


def _scored_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = Tables(spark, sf_dir)
    return evaluation.score_pairs(tables.pairs(), tables.vectors())


def pair_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pair with the dot product and cosine similarity of its vectors, or nulls if it cannot be scored."""
    return _scored_pairs(spark, sf_dir).select(
        "line_no", "in_item", "out_item", "label", "dot", "cosine"
    )


PAIR_SCORES_SQL = f"WITH {SCORED_PAIRS_CTE} SELECT line_no, in_item, out_item, label, dot, cosine FROM scored"


def link_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact AUC over the scored pairs, and the fraction of pairs that cannot be scored."""
    tables = Tables(spark, sf_dir)
    return evaluation.evaluate_links(tables.pairs(), tables.vectors())


LINK_AUC_SQL = f"""
WITH {SCORED_PAIRS_CTE}
SELECT count(*) AS n_pairs, count(score) AS n_scored, {auc_sql("scored")} AS auc, avg((score IS NULL)::INT) AS null_rate
FROM scored
"""


def link_auc_mean_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the AUC over all pairs, imputing missing vectors with the mean vector."""
    tables = Tables(spark, sf_dir)
    return evaluation.evaluate_links(
        tables.pairs(), tables.vectors(), oov="use_avg"
    ).drop("n_scored")


LINK_AUC_MEAN_FALLBACK_SQL = f"""
WITH {PAIRS_CTE}, {VECTORS_CTE},
means AS (SELECT i, avg(x) AS x FROM (SELECT unnest(v) AS x, generate_subscripts(v, 1) AS i FROM vectors) GROUP BY i),
fallback AS (SELECT CASE WHEN bool_or(x <> 0) THEN list(x ORDER BY i) END AS v FROM means),
scored AS (
    SELECT label, a.v IS NULL OR b.v IS NULL AS needs_mean,
        round(list_cosine_similarity(coalesce(a.v, (FROM fallback)), coalesce(b.v, (FROM fallback))), 9) AS score
    FROM pairs LEFT JOIN vectors a ON a.iid = in_item LEFT JOIN vectors b ON b.iid = out_item)
SELECT count(*) AS n_pairs, {auc_sql("scored")} AS auc, avg(needs_mean::INT) AS null_rate FROM scored
"""


def link_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute true and false positive rates per cosine similarity threshold, for choosing a cut-off."""
    return roc_curve(_scored_pairs(spark, sf_dir))


LINK_ROC_CURVE_SQL = f"""
WITH {SCORED_PAIRS_CTE}
SELECT pct::INT AS threshold_pct, count(*) FILTER (label = 1) AS true_pos, count(*) FILTER (label = 0) AS false_pos,
    true_pos / (SELECT nullif(count(score), 0) FROM scored WHERE label = 1) AS tpr,
    false_pos / (SELECT nullif(count(score), 0) FROM scored WHERE label = 0) AS fpr
FROM range(-100, 101) AS thresholds(pct) LEFT JOIN scored ON score >= pct / 100 GROUP BY pct
"""


def approx_link_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the AUC from a score histogram, with bounds guaranteed to contain the exact value."""
    return approx_roc_auc(_scored_pairs(spark, sf_dir))


def missing_vector_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation items without a usable vector, with the number of pairs each one affects."""
    tables = Tables(spark, sf_dir)
    return evaluation.missing_vectors(
        tables.pairs(), tables.read("item_vectors"), strict=False
    )


MISSING_VECTOR_ITEMS_SQL = f"""
WITH {PAIRS_CTE}, {VECTORS_CTE},
named AS (SELECT line_no, label, in_item AS iid FROM pairs UNION SELECT line_no, label, out_item FROM pairs)
SELECT iid, if(iid IN (SELECT iid FROM item_vectors), 'unusable', 'absent') AS reason,
    count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
FROM named WHERE iid NOT IN (SELECT iid FROM vectors) GROUP BY iid
"""


def link_auc_by_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the AUC per item popularity band: rare, tail and head."""
    tables = Tables(spark, sf_dir)
    return evaluation.auc_by_popularity(
        tables.pairs(), tables.vectors(), tables.edges()
    )


LINK_AUC_BY_POPULARITY_SQL = f"""
WITH {SCORED_PAIRS_CTE}, {EDGES_CTE},
banded AS (
    SELECT label, score, least(coalesce(a.in_weight, 0), coalesce(b.in_weight, 0)) AS weight,
        CASE WHEN weight <= 3 THEN 'rare' WHEN weight <= 30 THEN 'tail' ELSE 'head' END AS band
    FROM scored LEFT JOIN incoming a ON a.iid = in_item LEFT JOIN incoming b ON b.iid = out_item)
SELECT *, {auc_sql("(FROM banded WHERE banded.band = bands.band)")} AS auc
FROM (SELECT band, count(*) AS n_pairs, count(score) AS n_scored FROM banded GROUP BY band) AS bands
"""


def common_neighbor_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the AUC of the common-neighbours baseline, which the vectors should outperform."""
    tables = Tables(spark, sf_dir)
    return evaluation.common_neighbor_auc(tables.pairs(), tables.edges())


COMMON_NEIGHBOR_AUC_SQL = f"""
WITH {EDGES_CTE}, {PAIRS_CTE},
remaining AS (FROM edges ANTI JOIN pairs ON label = 1 AND src = in_item AND dst = out_item WHERE src <> dst),
neighbors AS (
    SELECT src, list(dst) AS ids
    FROM (SELECT src, dst FROM remaining UNION SELECT dst, src FROM remaining) GROUP BY src),
scored AS (
    SELECT label, coalesce(len(list_intersect(a.ids, b.ids)), 0) AS score
    FROM pairs LEFT JOIN neighbors a ON a.src = in_item LEFT JOIN neighbors b ON b.src = out_item)
SELECT count(*) AS n_pairs, coalesce(sum(score * label), 0)::BIGINT AS positive_total,
    coalesce(sum(score * (1 - label)), 0)::BIGINT AS negative_total, {auc_sql("scored")} AS auc
FROM scored
"""
