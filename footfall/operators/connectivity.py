"""Iterative graph algorithms: weighted k-core, dead-end trimming and connected components.

Each runs to convergence, materializes its state in the shared directory after every iteration, and merges
nearby items as it goes, so that a chain of n items takes about log n iterations instead of n.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import total
from footfall.kernels.peeling import propagate_removals
from footfall.operators.graph import induced_subgraph, item_degrees
from footfall.plans.lineage import (
    release_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from footfall.plans.skew import join_aggregate
from footfall.plans.spreading import get_parallelism
from footfall.settings import MIN_IN_DEGREE

# Maximum size of a region, counting its items and the entries of their in-neighbor lists.
REGION_SIZE = 1_000_000
# Long removal cascades mostly run through items with few in-neighbors, so initially only those get in-neighbor lists
# and form regions. The limit is multiplied by the same factor every few iterations while a cascade continues.
_FEW_SOURCES = 8
_PASSES_PER_LIMIT = 3


def weighted_k_core(edges: DataFrame, min_in_degree: int = MIN_IN_DEGREE) -> DataFrame:
    """Find the largest set of items whose weighted in-degrees within the set all exceed `min_in_degree`.

    Returns each member's `core_in_weight` from members and its `in_weight` in the whole graph.
    """
    return _peel_to_core(materialize(edges), min_in_degree)


def trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep only the edges between items that can reach a cycle, so that no walk hits a dead end."""
    edges = materialize(edges)
    return induced_subgraph(
        edges,
        _peel_to_core(edges.selectExpr("dst AS src", "src AS dst", "1L AS weight"), 0),
    )


def _peel_to_core(edges: DataFrame, threshold: int) -> DataFrame:
    """Remove items until all that remain have positive `slack`: in-weight from remaining items minus `threshold`.

    Items are grouped into connected regions of bounded size that grow with every iteration. Each region is processed
    by a single task, which propagates cascading removals within it to completion.
    """
    items = item_degrees(edges).selectExpr(
        "iid",
        "in_weight",
        "in_edges",
        f"in_weight - {threshold} AS slack",
        "iid AS region",
        "slack <= 0 AS falling",
    )
    metric_exprs = {
        "n_falling": F.count_if("falling"),
        "most_sources": F.max("in_edges"),
    }
    items, metrics = materialize_with_metrics(items, **metric_exprs)
    max_in_edges, n_iterations = 1, 0
    while metrics["n_falling"]:
        can_raise_limit = max_in_edges < min(
            metrics["most_sources"], REGION_SIZE // _FEW_SOURCES**2
        )
        if n_iterations == 0 or (
            can_raise_limit and n_iterations % _PASSES_PER_LIMIT == 0
        ):
            max_in_edges *= _FEW_SOURCES
            prev_items = items
            items = materialize(_with_in_neighbors(items, edges, max_in_edges))
            release_materialized(prev_items)
        prev_items, n_iterations = items, n_iterations + 1
        items, metrics = materialize_with_metrics(
            _peel_once(edges, prev_items), **metric_exprs
        )
        release_materialized(prev_items)
    return items.select(
        "iid", (F.col("slack") + threshold).alias("core_in_weight"), "in_weight"
    )


def _with_in_neighbors(
    items: DataFrame, edges: DataFrame, max_in_edges: int
) -> DataFrame:
    """Add `sources`: the in-neighbors within the subgraph of items with at most `max_in_edges` incoming edges."""
    low_degree_subgraph = induced_subgraph(
        edges.filter("src != dst"), items.filter(F.col("in_edges") <= max_in_edges)
    )
    in_neighbors = low_degree_subgraph.groupBy(F.col("dst").alias("iid")).agg(
        F.collect_list(F.struct("src", "weight")).alias("sources")
    )
    return items.drop("sources").join(in_neighbors, "iid", "left")


def _total_region_size() -> Column:
    return F.count("*") + total(F.array_size("sources"))


def _peel_once(edges: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the items flagged `falling`, subtract their edge weights from their targets, and flag the next removals."""
    removed = items.filter("falling").selectExpr("iid AS src")
    weight_losses = (
        edges.join(removed, "src")
        .groupBy(F.col("dst").alias("iid"))
        .agg(F.sum("weight").alias("loss"))
    )
    remaining = items.filter("NOT falling").drop("falling")
    n_tasks = max(
        get_parallelism(items.sparkSession),
        math.ceil(items.agg(_total_region_size()).first()[0] / REGION_SIZE),
    )
    updated = (
        _merge_regions(remaining)
        .join(weight_losses, "iid", "left")
        .withColumn("slack", F.col("slack") - F.coalesce("loss", F.lit(0)))
        .select(
            *remaining.columns, F.pmod(F.hash("region"), F.lit(n_tasks)).alias("task")
        )
    )
    return (
        updated.groupBy("task")
        .applyInArrow(propagate_removals, f"{updated.schema.toDDL()}, falling boolean")
        .drop("task")
    )


def _merge_regions(items: DataFrame) -> DataFrame:
    """Merge regions connected through `sources`, unless the merged region would exceed `REGION_SIZE`."""
    edges_to_regions = items.select(
        F.explode("sources.src").alias("iid"), F.col("region").alias("dst")
    )
    merge_map = _find_merge_targets(
        _distinct_undirected_edges(
            edges_to_regions.join(items.selectExpr("iid", "region AS src"), "iid")
        )
    )
    merged = _replace_with_root(
        items.withColumn("merged", F.col("region")),
        "merged",
        merge_map.hint("rebalance"),
    )
    oversized = (
        merged.groupBy("merged")
        .agg(_total_region_size().alias("size"))
        .filter(F.col("size") > REGION_SIZE)
    )
    region = F.when(F.col("size").isNull(), F.col("merged")).otherwise(F.col("region"))
    return (
        join_aggregate(merged, oversized, "merged", "left")
        .withColumn("region", region)
        .select(*items.columns)
    )


def connected_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each item's weakly connected `component`, labelled by its smallest id, and the `component_size`.

    Both endpoints of every edge must be in `items`.
    """
    labelled = materialize(
        _replace_with_root(
            items.select("iid", F.col("iid").alias("root")),
            "root",
            find_component_roots(edges),
        )
    )
    components = labelled.groupBy("root").agg(
        F.min("iid").alias("component"), F.count("*").alias("component_size")
    )
    return join_aggregate(labelled, components, "root").drop("root")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node that has a (src, dst) link to another node.

    All nodes of a connected component share one of them as their root. Each iteration contracts nodes into nearby
    ones and keeps only the links between different contracted nodes. A star collapses in one iteration and a chain
    shrinks to a third of its length. Nodes may be of any orderable Spark type.
    """
    merge_maps = []
    links, n_links = materialize_with_count(_distinct_undirected_edges(links))
    if not n_links:
        return links.selectExpr("src AS node", "dst AS root")
    while n_links:
        merge_maps.append(materialize(_find_merge_targets(links)))
        prev_links = links
        contracted = _replace_with_root(
            _replace_with_root(prev_links, "src", merge_maps[-1]), "dst", merge_maps[-1]
        )
        links, n_links = materialize_with_count(_distinct_undirected_edges(contracted))
        release_materialized(prev_links)
    if len(merge_maps) == 1:
        return merge_maps[0]
    roots = materialize(
        reduce(
            lambda acc, prev_map: _replace_with_root(prev_map, "root", acc),
            reversed(merge_maps),
        )
    )
    for merge_map in merge_maps:
        release_materialized(merge_map)
    return roots


def _distinct_undirected_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _find_merge_targets(links: DataFrame) -> DataFrame:
    """Return (node, root), where root has the lowest hash within two hops. Hashing avoids worst-case id orderings."""
    symmetric_edges = links.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbor)"
    )
    node_key, neighbor_key = (
        F.struct(F.xxhash64(endpoint).alias("height"), F.col(endpoint).alias("id"))
        for endpoint in ("node", "neighbor")
    )
    one_hop_min = symmetric_edges.groupBy(F.col("node").alias("neighbor")).agg(
        F.min(F.least(node_key, neighbor_key)).alias("lowest")
    )
    return (
        join_aggregate(symmetric_edges, one_hop_min, "neighbor")
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("root"))
    )


def _replace_with_root(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each value of `column` with its root in `merge_map`, leaving unmatched values unchanged."""
    joined = df.join(
        merge_map.selectExpr(f"node AS {column}", "root AS _label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
