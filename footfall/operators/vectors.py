"""Operations on item vector DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.vectors import l2_norm, l2_normalize, vector_status
from footfall.operators.graph import distinct_items
from footfall.plans.lineage import materialize
from footfall.plans.skew import HotKeys
from footfall.settings import VECTOR_SIZE

# A mean of unit vectors with a norm below this threshold is rounding error and has no meaningful direction.
_MIN_MEAN_NORM = 1e-6


def filter_valid_vectors(
    vectors: DataFrame, size: int = VECTOR_SIZE, column: str = "vector"
) -> DataFrame:
    """Return the rows whose vector has exactly `size` finite elements, not all zero.

    Search, clustering and evaluation expect stored vectors to have passed this filter.
    """
    return vectors.filter(vector_status(F.col(column), size) == "usable")


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Replace `vector` with its L2 norm (`norm`) and its unit vector (`unit`)."""
    vector = F.col("vector")
    return vectors.withColumns(
        {"norm": l2_norm(vector), "unit": l2_normalize(vector)}
    ).drop("vector")


def mean_vector(vectors: DataFrame) -> list[float]:
    """Return the element-wise mean of the vectors as stored, or an empty list if there are none."""
    means = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.avg("col"))
        .collect()
    )
    return [mean for _, mean in sorted(means)]


def cold_start_vectors(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """Estimate a vector for every graph item that lacks one, so that it can be searched.

    Returns (iid, status, support, vector). The vector is the L2-normalized mean of the neighbours' unit vectors,
    weighted by incoming and outgoing edge weights, and `support` is the sum of those weights. `status` is
    'estimated', or explains a null vector: 'no_neighbor' if no neighbour has a vector, 'cancelled' if the
    neighbours' vectors cancel out.
    """
    cold_items = materialize(distinct_items(edges).join(vectors, "iid", "left_anti"))
    neighbors = edges.selectExpr("src AS iid", "dst AS neighbor", "weight").union(
        edges.select("dst", "src", "weight")
    )
    neighbors = materialize(neighbors.join(cold_items, "iid", "left_semi"))
    means = (
        HotKeys(neighbors, "neighbor")
        .join(neighbors, vectors.selectExpr("iid AS neighbor", "vector"), "neighbor")
        .select(
            "iid",
            "weight",
            F.posexplode(l2_normalize(F.col("vector"))).alias("element", "value"),
        )
        .groupBy("iid", "element")
        .agg(
            F.sum("weight").alias("support"),
            F.expr("sum(weight * value) / sum(weight) AS value"),
        )
        .groupBy("iid", "support")
        .agg(
            F.sort_array(F.collect_list(F.struct("element", "value")))["value"].alias(
                "mean"
            )
        )
    )
    mean = F.col("mean")
    has_direction = l2_norm(mean) >= _MIN_MEAN_NORM
    return cold_items.join(means, "iid", "left").select(
        "iid",
        F.when(has_direction, "estimated")
        .when(mean.isNull(), "no_neighbor")
        .otherwise("cancelled")
        .alias("status"),
        F.coalesce("support", F.lit(0)).alias("support"),
        F.when(has_direction, l2_normalize(mean)).alias("vector"),
    )
