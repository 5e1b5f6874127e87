"""Expected random walk visit counts per item, computed by power iteration instead of simulation."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import transition_probabilities
from footfall.plans.lineage import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from footfall.plans.skew import HotKeys

_STEPS_PER_LEG = 12


def expected_visits(
    edges: DataFrame,
    starts: DataFrame,
    stop_prob: float = 0.05,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `visits` to (iid, start_prob), with a relative error guaranteed to be within `tolerance`.

    Probability mass is propagated along the edges and accumulated in batches of several steps, called legs.
    Every leg applies the same non-negative matrix to the previous one. So once each item's visits in a leg lie
    between `low` and `high` times those in the previous leg, the same holds for all later legs, and two
    geometric series bound the remaining visits. Iteration stops when the bounds are tight enough for every item.

    On a cycle the mass circulates and those ratios never converge, so a second bound guarantees termination.
    If the residual mass is at most e times the start probabilities, all later visits are at most e times the
    true visits. If it is at most e times the visits of the first t steps, the factor is at most e * (t + 1).

    Both endpoints of every edge must be present in `starts`.
    """
    if not 0 < stop_prob <= 1:
        raise ValueError("visits are finite only for a stop_prob above 0 and at most 1")
    # Every item also gets a self-loop row that transfers no mass and carries its running total to the next step.
    flows = transition_probabilities(edges).select(
        "src", "dst", F.col("prob") * (1 - stop_prob), F.lit(0.0)
    )
    flows = materialize(
        flows.union(starts.selectExpr("iid", "iid", "0D", "1D")).toDF(
            "iid", "dst", "share", "carry"
        )
    )
    hubs = HotKeys(flows, "iid")

    state = starts.selectExpr(
        "iid", "start_prob", "start_prob AS mass", "start_prob AS visits", "0D AS leg"
    )
    for n_steps in count(_STEPS_PER_LEG, _STEPS_PER_LEG):
        previous_state = state
        state, metrics = materialize_with_metrics(
            _add_leg(previous_state, flows, hubs),
            low=F.min("ratio"),
            high=F.max("ratio"),
            weight=F.max(F.try_divide("leg", "visits")),
            tail=F.least(
                _max_mass_ratio("start_prob"), _max_mass_ratio("visits") * (n_steps + 1)
            ),
        )
        release_materialized(previous_state)
        low, high, weight = (metrics[name] or 0.0 for name in ("low", "high", "weight"))
        if high < 1:
            lower_bound = low / (1 - low)
            upper_bound = high / (1 - high)
            if weight * (upper_bound - lower_bound) / 2 < tolerance:
                visits = F.col("visits") + F.col("leg") * (
                    (lower_bound + upper_bound) / 2
                )
                return state.select("iid", "start_prob", visits.alias("visits"))
        if (metrics["tail"] or 0.0) < tolerance:
            return state.select("iid", "start_prob", "visits")


def _max_mass_ratio(name: str) -> Column:
    return F.max(
        F.when(
            F.col("mass") > 0,
            F.coalesce(F.try_divide("mass", name), F.lit(float("inf"))),
        )
    )


def _add_leg(state: DataFrame, flows: DataFrame, hubs: HotKeys) -> DataFrame:
    """Advance the state by one leg, adding the `ratio` of each item's visits in this leg to those in the previous one.

    All steps of a leg form a single query plan, so they reuse the same shuffle of the edges.
    """
    flows = hubs.scatter(flows, "iid")
    group_key = F.expr("dst AS iid")
    aggregates = F.expr("sum(mass * share) AS mass"), F.expr(
        "sum(mass * share + so_far * carry) AS so_far"
    )
    step_state = state.selectExpr("iid", "mass", "0D AS so_far")
    for _ in range(_STEPS_PER_LEG):
        replicated_state = hubs.replicate(step_state, "iid").hint("shuffle_hash")
        step_state = (
            flows.join(replicated_state, hubs.join_columns("iid"))
            .groupBy(group_key)
            .agg(*aggregates)
        )
    return (
        state.drop("mass")
        .join(step_state, "iid")
        .selectExpr(
            "iid",
            "start_prob",
            "mass",
            "visits + so_far AS visits",
            "so_far AS leg",
            "CASE WHEN leg > 0 THEN so_far / leg WHEN so_far > 0 THEN double('inf') END AS ratio",
        )
    )
