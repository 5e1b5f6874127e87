"""Pre-partitioned large tables that can be cogroup inputs repeatedly while only the other side is shuffled."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from footfall.functions.lists import constant_array
from footfall.plans.lineage import release_materialized, materialize_bucketed

_BUCKET_KEY_COL = "_label"
_MAX_BUCKETS = 100_000
# Above this many partitions, there are enough task waves to even out the imbalance from hash collisions.
_MAX_MAPPED_PARTITIONS = 4096
_TRIES_PER_BUCKET = 64


class PrepartitionedTable:
    """A table that is shuffled once by `key`, a zero-based partition ID, and then read by partition without a shuffle."""

    def __init__(self, df: DataFrame, key: str, n_partitions: int):
        self._key = key
        self._n_buckets = min(max(n_partitions, 1), _MAX_BUCKETS)
        self._labels = (
            _find_bucket_keys(df.sparkSession, self._n_buckets)
            if n_partitions <= _MAX_MAPPED_PARTITIONS
            else []
        )
        self.rows = materialize_bucketed(
            df.withColumn(_BUCKET_KEY_COL, self._label()),
            _BUCKET_KEY_COL,
            self._n_buckets,
        )

    def parts(self) -> GroupedData:
        """Return the rows grouped by partition."""
        return self.rows.groupBy(_BUCKET_KEY_COL)

    def visited_by(
        self, other_df: DataFrame, only: list[int] | None = None
    ) -> PandasCogroupedOps:
        """Cogroup each partition with the rows of `other_df` that share its key. `only` limits the partitions read."""
        table_df = (
            self.rows.filter(
                f"{_BUCKET_KEY_COL} IN ({', '.join(map(str, self._labels_of(only)))})"
            )
            if only
            else self.rows
        )
        copartitioned_df = other_df.withColumn(
            _BUCKET_KEY_COL, self._label()
        ).repartition(self._n_buckets, _BUCKET_KEY_COL)
        return table_df.groupBy(_BUCKET_KEY_COL).cogroup(
            copartitioned_df.groupBy(_BUCKET_KEY_COL)
        )

    def discard(self) -> None:
        """Delete the materialized table."""
        release_materialized(self.rows)

    def _label(self) -> Column:
        partition_id = F.col(self._key).cast("bigint")
        return (
            F.get(constant_array(self._labels, "bigint"), partition_id.cast("int"))
            if self._labels
            else partition_id
        )

    def _labels_of(self, partition_ids: list[int]) -> list[int]:
        return (
            [self._labels[partition_id] for partition_id in partition_ids]
            if self._labels
            else partition_ids
        )


@lru_cache(maxsize=16)
def _find_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Find a key that Spark hashes to each bucket. Hashing raw partition IDs would leave a third of the buckets empty."""
    candidates = spark.range(_TRIES_PER_BUCKET * n_buckets, numPartitions=1)
    bucket_keys = candidates.groupBy(F.pmod(F.hash("id"), F.lit(n_buckets))).agg(
        F.min("id")
    )
    return [bucket_key for _, bucket_key in sorted(bucket_keys.collect())]
