"""Lag, running totals and row numbers over groups too large for one task.

A window function processes each group, or the whole table if unpartitioned, in a single task. Here a large group is
range-partitioned into consecutive slices, the window runs within each slice, and results are adjusted across boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.functions.lists import constant_array, evaluate_once
from footfall.functions.numbers import floor_div
from footfall.plans import skew
from footfall.plans.lineage import materialize_with_count
from footfall.plans.spreading import explode_range, get_parallelism

SLICE_COL = "_slice"
NUM_RANGE_BUCKETS = 1024

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RangePartitionedOrder:
    """Orders each `by` group by `order_by`, range-partitioning hot groups at sampled boundary rows.

    A slice holds the rows after one boundary, up to and including the next. Each boundary is an actual row,
    so it is the predecessor of the first row in the next slice, and `previous` needs no second pass.

    Select the expressions that the methods return from the `rows` attribute. The input is read more than once
    and must not change between reads. Rows that tie on `by` and `order_by` must be equal in every column.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ):
        self._by, self._order = list(by), list(order_by)
        self._row = F.struct(*by, *order_by)
        self._row_type = df.select(self._row).schema[0].dataType
        self._cuts = self._sample_cuts(df, n_rows)
        self._window = Window.partitionBy(
            *by, *([SLICE_COL] if self._cuts else [])
        ).orderBy(*order_by)
        self.rows = self._deal_copies(self._with_slice(df)) if self._cuts else df

    def previous(self, column: str) -> Column:
        """Return the previous row's value of a non-null ordering column, or null for the first row of a group."""
        local_lag = F.lag(column).over(self._window)
        if not self._cuts:
            return local_lag
        lower_boundary = self._cut(F.col(SLICE_COL) - 1)
        return F.coalesce(
            local_lag, F.when(self._in_group_of(lower_boundary), lower_boundary[column])
        )

    def total_before(self, value: Column) -> Column:
        """Return the exclusive prefix sum of a non-null integer `value` within the group."""
        local_sum = (
            F.sum(value).over(
                self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )
        if not self._cuts:
            return local_sum
        boundary_group_df = self.rows.filter(
            self._in_group_of(self._cut(F.col(SLICE_COL)))
        )
        slice_totals = dict(
            boundary_group_df.groupBy(SLICE_COL).agg(F.sum(value)).collect()
        )
        offsets, running_totals = [0], Counter()
        for index, boundary in enumerate(self._cuts):
            running_totals[boundary.group] += slice_totals.get(index, 0)
            offsets.append(running_totals[boundary.group])
        offset = F.get(constant_array(offsets, "bigint"), F.col(SLICE_COL))
        return local_sum + F.when(
            self._in_group_of(self._cut(F.col(SLICE_COL) - 1)), offset
        ).otherwise(0)

    def fold(
        self,
        output_col: str,
        render: Callable[[Column], Column],
        merge: Callable[[Column], Column],
    ) -> DataFrame:
        """Aggregate each group to one row: `render` gets a slice's sorted rows, and `merge` the results in slice order.

        A hot group is sorted and rendered across many tasks, and only the rendered fragments are merged in one.
        """
        fragment = render(F.sort_array(F.collect_list(F.struct(*self._order))))
        if not self._cuts:
            return self.rows.groupBy(*self._by).agg(
                merge(F.array(fragment)).alias(output_col)
            )
        fragments = self.rows.groupBy(*self._by, SLICE_COL).agg(
            fragment.alias("fragment")
        )
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct(SLICE_COL, "fragment"))
        )["fragment"]
        return fragments.groupBy(*self._by).agg(
            merge(sorted_fragments).alias(output_col)
        )

    def _sample_cuts(self, df: DataFrame, n_rows: int | None) -> list[Row]:
        """Return every `HOT_HITS`-th sampled row of each group as a JSON boundary, in sort order.

        Groups with fewer samples get no boundaries. A known row count raises the sampling rate for small tables,
        so that they also use all cores.
        """
        rows_per_sample = (
            min(skew.ROWS_PER_SAMPLE, n_rows / (8 * get_parallelism(df.sparkSession)))
            if n_rows
            else None
        )
        row_json = F.to_json(self._row, _LOSSLESS_JSON_OPTIONS)
        samples = (
            skew.bounded_sample(df, rows_per_sample)
            .filter(
                F.from_json(
                    row_json, self._row_type, _LOSSLESS_JSON_OPTIONS
                ).eqNullSafe(self._row)
            )
            .orderBy(self._row)
            .select(
                row_json.alias("text"),
                F.to_json(F.struct(*self._by), _LOSSLESS_JSON_OPTIONS).alias("group"),
            )
            .collect()
        )
        groups = (
            list(group_rows) for _, group_rows in groupby(samples, attrgetter("group"))
        )
        return [
            boundary
            for group in groups
            for boundary in group[skew.HOT_HITS - 1 :: skew.HOT_HITS]
        ]

    def _as_array(self, boundaries: Sequence[Row]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(row.text for row in boundaries)}]"),
            ArrayType(self._row_type),
            _LOSSLESS_JSON_OPTIONS,
        )

    def _cut(self, index: Column) -> Column:
        return F.get(self._as_array(self._cuts), index)

    def _in_group_of(self, boundary: Column) -> Column:
        is_same_group = boundary.isNotNull()
        for column in self._by:
            is_same_group &= boundary[column].eqNullSafe(F.col(column))
        return is_same_group

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, the number of boundaries below it, using a binary search unrolled for codegen.

        Each level determines one bit of the index and embeds only the boundaries that it can compare against.
        """
        bits = F.col("_bits")
        df = df.withColumns({"_row": self._row, "_bits": F.lit(0)})
        for stride in (
            1 << level for level in reversed(range(len(self._cuts).bit_length()))
        ):
            pivot = F.get(self._as_array(self._cuts[stride - 1 :: 2 * stride]), bits)
            df = df.withColumn(
                "_bits", bits * 2 + F.when(pivot < F.col("_row"), 1).otherwise(0)
            )
        return df.withColumn(SLICE_COL, evaluate_once(bits)).drop("_row", "_bits")

    def _deal_copies(self, df: DataFrame) -> DataFrame:
        """Distribute the duplicates of a row that occurs as several boundaries across that many slices.

        Comparisons cannot separate identical rows, so they are counted and then regenerated in each slice.
        """
        boundary_counts = Counter(boundary.text for boundary in self._cuts)
        if max(boundary_counts.values()) == 1:
            return df
        n_slices = F.get(
            constant_array(
                [boundary_counts[row.text] for row in self._cuts] + [0], "int"
            ),
            F.col(SLICE_COL),
        )
        is_repeated_boundary = (n_slices > 1) & self._cut(F.col(SLICE_COL)).eqNullSafe(
            self._row
        )
        slice_offset = F.col("_share")
        slice_counts_df = (
            df.filter(is_repeated_boundary)
            .groupBy(*df.columns)
            .agg(F.count("*").alias("_copies"))
            .withColumn("_share", F.explode(F.sequence(F.lit(0), n_slices - 1)))
            .withColumns(
                {
                    SLICE_COL: F.col(SLICE_COL) + slice_offset,
                    "_copies": floor_div(F.col("_copies") + slice_offset, n_slices),
                }
            )
        )
        redistributed_df = explode_range(
            slice_counts_df, "_copy", F.lit(1), F.col("_copies")
        ).select(*df.columns)
        return df.filter(~is_repeated_boundary).unionByName(redistributed_df)


def prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` within each `by` group, ordered by `order_by`."""
    materialized_df, n_rows = materialize_with_count(df)
    ordered = RangePartitionedOrder(materialized_df, by, order_by, n_rows)
    return ordered.rows.select(
        *df.columns, ordered.total_before(value).alias(output_col)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row index ordered by `order_by`."""
    return prefix_sum(df, order_by, F.lit(1), output_col)


class WeightedRanges(NamedTuple):
    """Rows assigned the integer ranges `start` to `start + width - 1`, which together cover 0 to `length - 1`."""

    rows: DataFrame
    n_rows: int
    length: int


def assign_weighted_ranges(
    df: DataFrame,
    key_cols: Sequence[str],
    width: Column | None = None,
    shelf: Column | None = None,
) -> WeightedRanges:
    """Assign each row a contiguous range of `width` integers, in a deterministic order. `key_cols` must be a unique key.

    Rows are ordered by `shelf`, a bucket ID below `NUM_RANGE_BUCKETS` that defaults to a hash of the key, and then
    by key. Buckets need no sampling, which makes this cheaper than `prefix_sum`.
    """
    shelf = (
        F.pmod(F.xxhash64(*key_cols), F.lit(NUM_RANGE_BUCKETS))
        if shelf is None
        else shelf
    )
    bucketed_df = df.withColumns(
        {SLICE_COL: shelf.cast("int"), "width": F.lit(1) if width is None else width}
    )
    bucket_stats = (
        bucketed_df.groupBy(SLICE_COL)
        .agg(F.count("*").alias("n_rows"), F.sum("width").alias("length"))
        .collect()
    )
    lengths = {row[SLICE_COL]: row.length for row in bucket_stats}
    offsets = list(
        accumulate(
            (lengths.get(bucket, 0) for bucket in range(NUM_RANGE_BUCKETS)), initial=0
        )
    )
    window = (
        Window.partitionBy(SLICE_COL)
        .orderBy(*key_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (
        F.get(constant_array(offsets, "bigint"), F.col(SLICE_COL))
        + F.sum("width").over(window)
        - F.col("width")
    )
    return WeightedRanges(
        bucketed_df.withColumn("start", start).drop(SLICE_COL),
        sum(row.n_rows for row in bucket_stats),
        offsets[-1],
    )
