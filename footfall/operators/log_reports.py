"""Reports on an interaction log for choosing the session gap and the training year, and for sizing a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import total
from footfall.operators.interactions import (
    flag_time_gap,
    is_positive_rating,
    positive_feedback,
    split_by_year,
    train_test_label,
    build_transitions,
    with_previous_interaction,
)
from footfall.plans.shapes import union_by_name, sweep_parameter
from footfall.plans.skew import join_aggregate
from footfall.settings import MAX_GAP, MIN_IN_DEGREE, TRAIN_YEAR, GraphSettings

# 2 ** 14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def gap_sweep(
    interactions: DataFrame, max_gaps: Sequence[int], min_in_degree: int = MIN_IN_DEGREE
) -> DataFrame:
    """Count the transitions, edges, items and items surviving pruning for each of `max_gaps`, sorting only once."""
    edges = (
        build_transitions(interactions, max(max_gaps))
        .groupBy("src", "dst")
        .agg(
            *(
                F.count_if(F.col("gap_seconds") < gap).alias(f"weight_{gap}")
                for gap in max_gaps
            )
        )
    )
    endpoints = edges.select(
        "*", F.posexplode(F.array("src", "dst")).alias("end", "iid")
    )
    is_target = F.col("end") == 1
    item_aggs = []
    for gap in max_gaps:
        weight = F.col(f"weight_{gap}")
        item_aggs += [
            total(weight, is_target).alias(f"in_weight_{gap}"),
            F.count_if(is_target & (weight > 0)).alias(f"in_edges_{gap}"),
            F.bool_or(weight > 0).alias(f"present_{gap}"),
        ]
    return sweep_parameter(
        endpoints.groupBy("iid").agg(*item_aggs),
        max_gaps,
        lambda gap: [
            F.lit(gap).cast("bigint").alias("max_gap"),
            total(f"in_weight_{gap}").alias("n_steps"),
            total(f"in_edges_{gap}").alias("n_edges"),
            F.count_if(f"present_{gap}").alias("n_items"),
            F.count_if(F.col(f"in_weight_{gap}") > min_in_degree).alias("n_kept_items"),
        ],
    )


def graph_drift(
    interactions: DataFrame, train_year: int = TRAIN_YEAR, max_gap: int = MAX_GAP
) -> DataFrame:
    """Compare each item's successor distribution in the training year with that in the other years.

    `overlap` is the probability mass that the two distributions share, and null if one of them is empty.
    """
    edges = (
        build_transitions(
            interactions.withColumn("split", train_test_label(train_year)),
            max_gap,
            within=["split"],
        )
        .groupBy("src", "dst")
        .agg(
            *(
                F.count_if(F.col("split") == split).alias(split)
                for split in ("train", "test")
            )
        )
    )
    source_totals = edges.groupBy("src").agg(
        F.sum("train").alias("train_steps"), F.sum("test").alias("test_steps")
    )
    in_both_splits = (F.col("train_steps") > 0) & (F.col("test_steps") > 0)
    shared_mass = F.least(
        F.try_divide("train", "train_steps"), F.try_divide("test", "test_steps")
    )
    return (
        join_aggregate(edges, source_totals, "src")
        .groupBy("src", "train_steps", "test_steps")
        .agg(
            F.count_if((F.col("train") > 0) & (F.col("test") > 0)).alias(
                "shared_targets"
            ),
            F.count_if(F.col("train") == 0).alias("new_targets"),
            F.when(in_both_splits, F.sum(shared_mass)).alias("overlap"),
        )
    )


def _approx_distinct(*columns: str, where: Column | None = None) -> Column:
    key = F.xxhash64(*columns)
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(key if where is None else F.when(where, key), _HLL_LG_CONFIG_K)
    )


def approx_graph_size(
    interactions: DataFrame, train_year: int = TRAIN_YEAR, max_gap: int = MAX_GAP
) -> DataFrame:
    """Count each split's likes and transitions exactly, and estimate its users, items and edges with HyperLogLog."""
    lagged = with_previous_interaction(
        interactions.withColumn("split", train_test_label(train_year)), within=["split"]
    )
    return (
        flag_time_gap(lagged, max_gap)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_likes"),
            F.count_if("is_step").alias("n_steps"),
            _approx_distinct("uid").alias("approx_users"),
            _approx_distinct("iid").alias("approx_items"),
            _approx_distinct("prev_iid", "iid", where=F.col("is_step")).alias(
                "approx_edges"
            ),
        )
    )


def approx_gap_quantiles(
    interactions: DataFrame, percentiles: Sequence[int], rank_error: float = 1e-4
) -> DataFrame:
    """Estimate quantiles of the time between a user's consecutive interactions, each within `rank_error` of its rank."""
    gap_stats = flag_time_gap(with_previous_interaction(interactions)).agg(
        F.count("prev_ts").alias("n_gaps"),
        F.percentile_approx(
            "gap_seconds", [pct / 100 for pct in percentiles], int(1 / rank_error)
        ).alias("quantiles"),
    )
    return gap_stats.select(
        "n_gaps", F.posexplode("quantiles").alias("nth", "gap_seconds")
    ).select(
        F.get(F.lit(list(percentiles)), "nth").alias("pct"), "n_gaps", "gap_seconds"
    )


def coverage_funnel(
    ratings: DataFrame,
    index: DataFrame,
    settings: GraphSettings = GraphSettings(),
    min_in_degree: int = MIN_IN_DEGREE,
) -> DataFrame:
    """Report which filter, if any, drops each rated item from training and whether it has recommendations in `index`."""
    is_liked = is_positive_rating(settings.min_rating)
    train, _ = split_by_year(
        positive_feedback(ratings, settings.min_rating), settings.train_year
    )
    stage_flags = [
        ratings.filter(F.col("iid").isNotNull()).select(
            "iid",
            is_liked.alias("liked"),
            (is_liked & (train_test_label(settings.train_year) == "train")).alias(
                "trained"
            ),
        ),
        build_transitions(train, settings.max_gap).select(
            F.col("dst").alias("iid"), F.lit(True).alias("stepped")
        ),
        index.select("iid", (F.size("recs") > 0).alias("served")),
    ]
    outcome = (
        F.when(F.count_if("liked") == 0, "never_liked")
        .when(F.count_if("trained") == 0, "outside_year")
        .when(F.count("stepped") <= min_in_degree, "pruned")
        .otherwise("kept")
    )
    return (
        union_by_name(stage_flags)
        .groupBy("iid")
        .agg(
            F.count("liked").alias("n_ratings"),
            F.count_if("liked").alias("n_likes"),
            F.count_if("trained").alias("n_train_likes"),
            F.count("stepped").alias("in_weight"),
            outcome.alias("outcome"),
            (F.count_if("served") > 0).alias("is_served"),
        )
        .filter(F.col("n_ratings") > 0)
    )
