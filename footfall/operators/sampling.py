"""Weighted and round-robin item sampling. Results are deterministic for a given seed, regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.draws import ticket, uniform
from footfall.functions.numbers import floor_div
from footfall.operators.graph import popularity
from footfall.plans.ordering import (
    NUM_RANGE_BUCKETS,
    WeightedRanges,
    assign_weighted_ranges,
)
from footfall.plans.spreading import explode_range
from footfall.settings import SEED, WalkSettings

_DRAWS_PER_TASK = 250_000
_MAX_TASKS = 100_000


def generate_draw_ids(spark: SparkSession, n: int, name: str = "draw_no") -> DataFrame:
    """Generate the ids 0 to `n - 1`, in enough partitions for the downstream stages."""
    n_partitions = min(
        max(spark.sparkContext.defaultParallelism, n // _DRAWS_PER_TASK), _MAX_TASKS
    )
    return spark.range(0, n, 1, n_partitions).toDF(name)


def join_draws_to_ranges(
    draws: DataFrame, uniform_value: Column, ranges: WeightedRanges
) -> DataFrame:
    """Scale each draw's `uniform_value` to an integer `ticket` and join it to the range that contains it.

    A plain range join would be planned as a nested loop join. Instead, the ticket space is split into as many
    equal-width buckets as there are ranges, and each range is replicated to the buckets it overlaps. This at most
    doubles the rows, each draw is compared with two ranges on average, and the draws of a heavily weighted range
    are spread over all its buckets, which avoids skew.
    """
    bucket_size = max(1, -(-ranges.length // max(1, ranges.n_rows)))
    range_end = F.col("start") + F.col("width") - 1
    bucketed_ranges = explode_range(
        ranges.rows.filter(F.col("width") > 0),
        "bucket",
        floor_div(F.col("start"), bucket_size),
        floor_div(range_end, bucket_size),
        longest=ranges.n_rows,
    )
    scaled_draws = draws.withColumn("ticket", ticket(uniform_value, ranges.length))
    candidates = scaled_draws.withColumn(
        "bucket", floor_div(F.col("ticket"), bucket_size)
    ).join(bucketed_ranges, "bucket")
    return candidates.filter(F.col("ticket").between(F.col("start"), range_end))


def assign_weighted_items(
    draws: DataFrame, weights: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign each distinct row of `draws` an `iid` sampled from (iid, weight) in proportion to the integer weight."""
    ranges = assign_weighted_ranges(
        weights.select("iid", "weight"), ["iid"], F.col("weight")
    )
    return join_draws_to_ranges(
        draws, uniform(seed, "weighted", *draws.columns), ranges
    ).select(*draws.columns, "iid")


def weighted_sample(weights: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample `n` rows (draw_no, iid) with replacement from (iid, weight); empty if the total weight is zero."""
    return assign_weighted_items(
        generate_draw_ids(weights.sparkSession, n), weights, seed
    )


def assign_round_robin(
    draws: DataFrame, items: DataFrame, turn: str = "draw_no"
) -> DataFrame:
    """Assign each draw an `iid` round-robin by its `turn` column, so any n consecutive values cover all n items."""
    indexed_items = assign_weighted_ranges(items.select("iid"), ["iid"])
    indexed_draws = draws.withColumn(
        "_seat", F.pmod(turn, F.lit(max(1, indexed_items.n_rows)))
    )
    return indexed_draws.join(
        indexed_items.rows.selectExpr("start AS _seat", "iid"), "_seat"
    ).drop("_seat")


def mixed_starts(
    frequent: DataFrame, settings: WalkSettings = WalkSettings()
) -> DataFrame:
    """Sample start items (walk_id, sampler, iid) for `n_walks` walks from the result of `frequent_items`.

    Most walks use the 'popularity' sampler. A `uniform_ratio` fraction use the 'cycle' sampler, which goes
    round-robin over the items that have outgoing edges, so that rare items also start some walks.
    """
    eligible_items = frequent.filter(F.col("out_edges") > 0)
    walk_ids = generate_draw_ids(frequent.sparkSession, settings.n_walks, "walk_id")
    is_round_robin = uniform(settings.seed, "sampler", "walk_id") < (
        0 if eligible_items.isEmpty() else settings.uniform_ratio
    )

    walk_bucket = floor_div(F.col("walk_id"), settings.n_walks // NUM_RANGE_BUCKETS + 1)
    indexed_walks = assign_weighted_ranges(
        walk_ids.filter(is_round_robin), ["walk_id"], shelf=walk_bucket
    ).rows
    round_robin_starts = assign_round_robin(
        indexed_walks, eligible_items, turn="start"
    ).selectExpr("walk_id", "'cycle' AS sampler", "iid")

    weights = frequent.withColumnRenamed("in_weight", "weight")
    weighted_starts = assign_weighted_items(
        walk_ids.filter(~is_round_robin), weights, settings.seed
    )
    return weighted_starts.selectExpr(
        "walk_id", "'popularity' AS sampler", "iid"
    ).unionByName(round_robin_starts)


def start_probabilities(frequent: DataFrame, uniform_ratio: float) -> DataFrame:
    """Return (iid, start_prob): the probability that `mixed_starts` starts a walk at each item."""
    is_eligible = F.col("out_edges") > 0
    n_eligible = frequent.filter(is_eligible).count()
    start_prob = F.col("prob")
    if n_eligible:
        start_prob = start_prob * (1 - uniform_ratio) + F.when(
            is_eligible, uniform_ratio / n_eligible
        ).otherwise(0)
    return popularity(frequent).select("iid", start_prob.alias("start_prob"))


def starts_per_item(items: DataFrame, n: int) -> DataFrame:
    """Return `n` walk starts (iid, walk_no) per item, so that the corpus size scales with the catalogue."""
    return items.select(
        "iid", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("walk_no")
    )
