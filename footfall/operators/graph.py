"""Degrees, pruning and transition probabilities of a weighted directed graph.

Per-item statistics are aggregated and joined back instead of windowed, so a hub's edges never all land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import total
from footfall.plans.ordering import RangePartitionedOrder
from footfall.plans.shapes import union_by_name, sweep_parameter
from footfall.plans.skew import join_aggregate, top_n_per_group
from footfall.settings import MIN_IN_DEGREE


def clean_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop rows with nulls or a non-positive weight, and sum the weights of duplicate edges."""
    valid_edges = raw_edges.filter("src IS NOT NULL AND dst IS NOT NULL AND weight > 0")
    return valid_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def distinct_items(edges: DataFrame) -> DataFrame:
    """Return every item that is the source or the target of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("iid")).distinct()


def weighted_in_degree(edges: DataFrame) -> DataFrame:
    """Return the total `in_weight` of every target, including self-loops."""
    return edges.groupBy(F.col("dst").alias("iid")).agg(
        F.sum("weight").alias("in_weight")
    )


def item_degrees(edges: DataFrame) -> DataFrame:
    """Return each item's incoming and outgoing weight and edge count. A self-loop counts in both directions."""
    is_target = F.col("end") == 1
    return (
        edges.select("weight", F.posexplode(F.array("src", "dst")).alias("end", "iid"))
        .groupBy("iid")
        .agg(
            total("weight", is_target).alias("in_weight"),
            total("weight", ~is_target).alias("out_weight"),
            F.count_if(is_target).alias("in_edges"),
            F.count_if(~is_target).alias("out_edges"),
        )
    )


def frequent_items(edges: DataFrame, min_in_degree: int = MIN_IN_DEGREE) -> DataFrame:
    """Return the items whose `in_weight` is strictly above `min_in_degree`, with their `out_edges` count."""
    return (
        item_degrees(edges)
        .filter(F.col("in_weight") > min_in_degree)
        .select("iid", "in_weight", "out_edges")
    )


def popularity(frequent: DataFrame) -> DataFrame:
    """Add `prob`: each item's share of the total `in_weight` of the given items."""
    total_in_weight = frequent.agg(F.sum(F.col("in_weight").cast("double"))).scalar()
    return frequent.withColumn("prob", F.col("in_weight") / total_in_weight)


def induced_subgraph(edges: DataFrame, items: DataFrame) -> DataFrame:
    """Return the edges that have both endpoints in `items`."""
    subgraph = edges
    for endpoint in ("src", "dst"):
        subgraph = join_aggregate(
            subgraph, items.select(F.col("iid").alias(endpoint)), endpoint, "left_semi"
        )
    return subgraph.select(*edges.columns)


def prune_graph(edges: DataFrame, min_in_degree: int = MIN_IN_DEGREE) -> DataFrame:
    """Keep only the edges between frequent items. In-weights are computed once, before anything is removed."""
    return induced_subgraph(edges, frequent_items(edges, min_in_degree))


def transition_probabilities(edges: DataFrame) -> DataFrame:
    """Add `prob`: each edge's share of its source's outgoing weight."""
    out_weights = edges.groupBy("src").agg(
        F.sum(F.col("weight").cast("double")).alias("out_weight")
    )
    prob = F.col("weight") / F.col("out_weight")
    return join_aggregate(edges, out_weights, "src").select(
        "src", "dst", "weight", prob.alias("prob")
    )


def to_adjacency(edges: DataFrame) -> DataFrame:
    """Aggregate edges into one (iid, counter) row per source. `counter` maps target to weight, sorted by target."""
    adjacency = partition_by_source(edges).fold(
        "counter", lambda part: part, lambda parts: F.map_from_entries(F.flatten(parts))
    )
    return adjacency.withColumnRenamed("src", "iid")


def partition_by_source(edges: DataFrame) -> RangePartitionedOrder:
    """Order each source's edges by (dst, weight), range-partitioning the edges of hubs by target."""
    return RangePartitionedOrder(
        edges.select("src", "dst", "weight"), ["src"], ["dst", "weight"]
    )


def to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode (iid, counter) rows into edges, summing the weights when a source has several rows."""
    return clean_edges(
        adjacency.select(
            F.col("iid").alias("src"), F.explode("counter").alias("dst", "weight")
        )
    )


def top_next_items(edges: DataFrame, topn: int = 100) -> DataFrame:
    """Take each item's `topn` successors by weight, then drop self-loops and rank the rest from 1."""
    top_edges = top_n_per_group(
        edges, "src", [F.desc("weight"), F.asc("dst")], topn
    ).filter(F.col("src") != F.col("dst"))
    return top_n_per_group(top_edges, "src", [F.asc("rank")], topn).select(
        "src", "rank", "dst", "weight"
    )


def find_dead_ends(edges: DataFrame, min_in_degree: int = MIN_IN_DEGREE) -> DataFrame:
    """Return frequent items with no outgoing edges after pruning, with the `reason` and frequent in-neighbor count."""
    frequent = frequent_items(edges, min_in_degree)
    pruned_degrees = item_degrees(induced_subgraph(edges, frequent)).selectExpr(
        "iid", "in_edges", "out_edges AS kept_edges"
    )
    reason = F.when(F.col("out_edges") == 0, "no_edges").otherwise("targets_pruned")
    return (
        frequent.join(pruned_degrees, "iid", "left")
        .fillna(0, ["in_edges", "kept_edges"])
        .filter(F.col("kept_edges") == 0)
        .select(
            "iid",
            reason.alias("reason"),
            "in_weight",
            F.col("in_edges").alias("n_feeders"),
        )
    )


def prune_threshold_sweep(edges: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Report the items, edges, weight and dead ends remaining at each non-negative pruning threshold, in one pass."""
    degrees = weighted_in_degree(edges)
    edges_with_dst_weight = join_aggregate(
        edges, degrees.selectExpr("iid AS dst", "in_weight AS dst_weight"), "dst"
    )
    item_aggs = [F.max("in_weight").alias("in_weight")]
    for threshold in thresholds:
        is_target_frequent = F.col("dst_weight") > threshold
        item_aggs += [
            F.count_if(is_target_frequent).alias(f"edges_{threshold}"),
            total("weight", is_target_frequent).alias(f"weight_{threshold}"),
        ]
    item_stats = (
        union_by_name([degrees, edges_with_dst_weight.withColumnRenamed("src", "iid")])
        .groupBy("iid")
        .agg(*item_aggs)
    )

    def build_report_columns(threshold: int) -> list[Column]:
        is_frequent = F.col("in_weight") > threshold
        return [
            F.lit(threshold).alias("threshold"),
            F.count_if(is_frequent).alias("n_items"),
            total(f"edges_{threshold}", is_frequent).alias("n_edges"),
            total(f"weight_{threshold}", is_frequent).alias("total_weight"),
            F.count_if(is_frequent & (F.col(f"edges_{threshold}") == 0)).alias(
                "n_dead_ends"
            ),
        ]

    return sweep_parameter(item_stats, thresholds, build_report_columns)
