"""Skew-resistant joins and rankings, for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from footfall.plans.spreading import get_parallelism

# Hot key detection samples one in ROWS_PER_SAMPLE rows. A key sampled at least HOT_HITS times is hot.
ROWS_PER_SAMPLE = 10_000
HOT_HITS = 4
_SAMPLES_PER_TASK = 32
_MAX_SAMPLES = 100_000


def bounded_sample(df: DataFrame, rows_per_sample: float | None = None) -> DataFrame:
    """Return a uniform sample whose size is capped by cluster parallelism, regardless of data size.

    The sample is only used to decide how work is partitioned. No result depends on which rows it contains.
    """
    limit = min(_SAMPLES_PER_TASK * get_parallelism(df.sparkSession), _MAX_SAMPLES)
    return (
        df.withColumn("_lot", F.rand(seed=1))
        .filter(F.col("_lot") * (rows_per_sample or ROWS_PER_SAMPLE) < 1)
        .hint("rebalance")
        .orderBy("_lot")
        .limit(limit)
        .drop("_lot")
    )


def join_aggregate(
    fact_df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `fact_df` to an aggregate so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is already
    partitioned by its key and would skip that shuffle, leaving the hot key in a single task. Rebalancing
    it restores the shuffle and exposes its actual size, so it is broadcast only if it really is small.
    """
    return fact_df.join(aggregate_df.hint("rebalance"), on, how)


class HotKeys:
    """Detects hot keys in the given columns of a table and salts them in joins.

    Intended for joins whose skew AQE cannot detect or fix: narrow rows joined to a wide payload, and
    chains of joins to aggregates. Falls back to a regular join if there are no hot keys.
    """

    def __init__(self, fact_df: DataFrame, *columns: str):
        key_hashes = fact_df.select(
            F.explode(F.array(*(F.xxhash64(column) for column in columns))).alias("key")
        )
        sample_counts = Counter(row.key for row in bounded_sample(key_hashes).collect())
        self._hashes_by_salts = defaultdict(list)
        for key_hash, n_samples in sample_counts.items():
            if n_samples >= HOT_HITS:
                self._hashes_by_salts[1 << (n_samples.bit_length() - 1)].append(
                    key_hash
                )

    def join_columns(self, on: str) -> list[str]:
        """Return the join keys for the outputs of `scatter` and `replicate`."""
        return [on, "_salt"] if self._hashes_by_salts else [on]

    def scatter(self, fact_df: DataFrame, on: str) -> DataFrame:
        """Distribute each hot key's rows across its salts. The hash includes the partition ID to spread duplicate rows."""
        if not self._hashes_by_salts:
            return fact_df
        scalar_cols = [
            fact_df[f"`{field.name}`"]
            for field in fact_df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        return fact_df.withColumn(
            "_salt",
            F.pmod(F.hash(*scalar_cols, F.spark_partition_id()), self._n_salts(on)),
        )

    def replicate(self, lookup_df: DataFrame, on: str) -> DataFrame:
        """Replicate each hot key's rows once per salt."""
        if not self._hashes_by_salts:
            return lookup_df
        return lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._n_salts(on) - 1))
        )

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join of `fact_df` to `lookup_df`."""
        return (
            self.scatter(fact_df, on)
            .join(self.replicate(lookup_df, on), self.join_columns(on), how)
            .drop("_salt")
        )

    def _n_salts(self, on: str) -> Column:
        """Return the key's salt count: its sample count rounded down to a power of two, or 1 if it is not hot."""
        when_clauses = (
            f"WHEN xxhash64(`{on}`) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)}) THEN {n_salts}"
            for n_salts, hashes in self._hashes_by_salts.items()
        )
        return F.expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")


def top_n_per_group(
    df: DataFrame, by: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based `rank` column.

    Spark applies the limit in every task before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot group is truncated before it is shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
