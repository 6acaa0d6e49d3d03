"""Skew-resistant ordered window operations per key.

A window processes each key in one task, and adaptive query execution cannot split it. A hot key is
therefore range-partitioned along its sort order into *slices* of about equal size. Windows run per
slice, and the offset carried over from earlier slices comes from a small table of slice totals.

Slice boundaries (*cuts*) are sampled over the full sort order, tie-breakers included, so skew
within a month or a single timestamp is spread evenly too. The sample only affects how balanced the
slices are; any boundaries give the same result. Other keys are not sliced and cost one hash lookup.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealcast.operators.columns import quoted, with_pushdown_barrier
from dealcast.schema import SEED

SLICE_COLUMN = "_slice"

# Overrides the rows per slice, which is otherwise derived from table size and cluster parallelism.
SLICE_ROWS_SETTING = "spark.dealcast.sliceRows"
MIN_SLICE_ROWS = 100_000
MAX_SLICE_ROWS = 2_000_000

# The slice size grows to stay within this limit. It bounds the sample, the boundaries and the
# slice totals, which are the only data this module collects or broadcasts.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16
MAX_BROADCAST_BYTES = 256 * 1024**2

_GROUP = "_group"
_CUTS = "_cuts"
_ON_CUT = "_on_cut"


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for the groups of ``basis``. Created by :func:`plan_slices`.

    The methods accept ``basis`` with or without additional columns. Slice totals are always
    computed from ``basis``, so chained operators do not evaluate one another twice.
    """

    basis: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    cuts_are_small: bool = True

    @property
    def partitioning(self) -> list[str]:
        """The partition columns that keep each group small enough for one task."""
        return [*self.keys, SLICE_COLUMN] if self.cuts is not None else list(self.keys)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based slice index within its group. Upper bounds are inclusive."""
        df = drop_slice_columns(df)
        if self.cuts is None:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        return self._bisect(df, "left").drop(_GROUP)

    def running_totals(
        self,
        df: DataFrame,
        before: Mapping[str, Column],
        overall: Mapping[str, Column] | None = None,
        keep: Column | None = None,
    ) -> DataFrame:
        """Add running and overall sums per group, shuffling the rows once.

        Args:
            before: output name to expression, summed over the group's preceding rows; 0 if none.
            overall: output name to expression, summed over the whole group.
            keep: filter for the output rows. Excluded rows still contribute to the sums.
        """
        overall = overall or {}
        df = self.assign(df)
        if keep is not None and self.cuts is not None:
            # Rows on a boundary sort last in their slice, so they only affect the slice total.
            # Large runs of equal rows always become a boundary, so they are dropped pre-shuffle.
            df = df.filter(keep | ~F.col(_ON_CUT))
        df = df.withColumns(
            _window_sums(self.partitioning, self.order, before, overall)
        )
        if keep is not None:
            df = df.filter(keep)
        if self.cuts is None:
            return df

        measures = {**before, **overall}
        totals_df = self._per_slice(
            {_carried_column_name(name): F.sum(measures[name]) for name in measures}
        )
        offsets_df = totals_df.withColumns(
            _window_sums(
                [_GROUP],
                [SLICE_COLUMN],
                {
                    _carried_column_name(name): F.col(_carried_column_name(name))
                    for name in before
                },
                {
                    _carried_column_name(name): F.col(_carried_column_name(name))
                    for name in overall
                },
            )
        )
        combined = {
            name: F.col(name) + F.coalesce(_carried_column_name(name), F.lit(0))
            for name in before
        }
        combined |= {
            name: F.coalesce(_carried_column_name(name), name) for name in overall
        }
        return (
            self._join_slices(df, offsets_df)
            .withColumns(combined)
            .drop(*map(_carried_column_name, measures))
        )

    def with_successor(self, sliced_df: DataFrame, name: str) -> DataFrame:
        """Add the group's next value of the first sort column. Slices must already be assigned."""
        sort_col = self.order[0]
        slice_window = Window.partitionBy(*self.partitioning).orderBy(*self.order)
        sliced_df = sliced_df.withColumn(name, F.lead(sort_col).over(slice_window))
        if self.cuts is None:
            return sliced_df
        start_col = _carried_column_name(name)
        next_starts_df = self._per_slice({start_col: F.min(sort_col)}).withColumn(
            start_col,
            F.lead(start_col).over(Window.partitionBy(_GROUP).orderBy(SLICE_COLUMN)),
        )
        joined_df = self._join_slices(sliced_df, next_starts_df)
        return joined_df.withColumn(name, F.coalesce(name, start_col)).drop(start_col)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each key's single row once per slice, for joining on :attr:`partitioning`."""
        if self.cuts is None:
            return lookup_df
        last_slices_df = self.cuts.select(_GROUP, F.size(_CUTS).alias(SLICE_COLUMN))
        return (
            self._with_group(lookup_df)
            .join(self._shared(last_slices_df), _GROUP, "left")
            .withColumn(
                SLICE_COLUMN,
                F.explode(F.sequence(F.lit(0), F.coalesce(SLICE_COLUMN, F.lit(0)))),
            )
            .drop(_GROUP)
        )

    def lookup(self, sliced_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a lookup table with one row per key to rows with assigned slices.

        The slice index salts the join, and rows already partitioned by a preceding window are not
        shuffled again.
        """
        return sliced_df.join(self.replicate(lookup_df), self.partitioning, "left")

    def _shared(self, df: DataFrame) -> DataFrame:
        """Broadcast if small in bytes. Keys can be free text, so a low row count is not enough."""
        return F.broadcast(df) if self.cuts_are_small else df

    def _with_group(self, df: DataFrame) -> DataFrame:
        """Add the keys as a struct. Struct equality is null-safe, so null keys are sliced too."""
        return df.withColumn(_GROUP, F.struct(*self.keys))

    def _bisect(self, df: DataFrame, how: str) -> DataFrame:
        """Find each row's slice by a binary search of its group's boundaries in generated code."""
        sort_key = f"struct({', '.join(map(quoted, self.order))})"
        df = self._with_group(df).join(self._shared(self.cuts), _GROUP, how)
        df = df.withColumn("_passed", F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            is_past_boundary = f"get({_CUTS}, _passed + {2**bit - 1}) < {sort_key}"
            df = df.withColumn(
                "_passed", F.expr(f"_passed + IF({is_past_boundary}, {2**bit}, 0)")
            )
        slice_cols = {
            SLICE_COLUMN: F.col("_passed"),
            _ON_CUT: F.expr(f"get({_CUTS}, _passed) <=> {sort_key}"),
        }
        return with_pushdown_barrier(df, slice_cols).drop("_passed", _CUTS)

    def _per_slice(self, aggregates: Mapping[str, Column]) -> DataFrame:
        """Aggregate each slice of the sliced groups, returning at most two rows per boundary."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return (
            self._bisect(drop_slice_columns(self.basis), "inner")
            .groupBy(_GROUP, SLICE_COLUMN)
            .agg(*agg_exprs)
        )

    def _join_slices(self, sliced_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        joined_df = self._with_group(sliced_df).join(
            self._shared(per_slice_df), [_GROUP, SLICE_COLUMN], "left"
        )
        return joined_df.drop(_GROUP)


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_rows: int | None = None,
    largest_group: int | None = None,
) -> SlicePlan:
    """Detect the hot keys of ``df`` and compute their slice boundaries in ascending ``order_by``.

    This counts and then samples ``df``, so it should be materialized. Passing an upper bound on
    the row count (``n_rows``) or group size (``largest_group``) can avoid these scans.
    """
    spark = df.sparkSession
    unsliced_plan = SlicePlan(df, tuple(keys), tuple(order_by))
    if largest_group is not None and largest_group <= _target_slice_rows(
        spark, largest_group
    ):
        return unsliced_plan
    n_rows = df.count() if n_rows is None else n_rows
    slice_size = _target_slice_rows(spark, n_rows)
    if n_rows <= slice_size:
        return unsliced_plan

    stride = min(SAMPLES_PER_SLICE, slice_size)
    row_number = F.row_number().over(Window.partitionBy(_GROUP).orderBy("position"))
    cuts_df = (
        df.select(F.struct(*keys).alias(_GROUP), F.struct(*order_by).alias("position"))
        .sample(fraction=stride / slice_size, seed=SEED)
        .withColumn("place", row_number)
        .filter(F.col("place") % stride == 0)
        .groupBy(_GROUP)
        .agg(F.sort_array(F.collect_set("position")).alias(_CUTS))
    )
    # Collect once so that every later pass and retried task sees the same boundaries.
    cuts_table = cuts_df.toArrow()
    if cuts_table.num_rows == 0:
        return unsliced_plan
    max_cuts = pc.max(pc.list_value_length(cuts_table[_CUTS])).as_py()
    # A table of slice totals repeats a group's key once for each of its slices.
    max_bytes = cuts_table[_CUTS].nbytes + cuts_table[_GROUP].nbytes * (max_cuts + 1)
    return replace(
        unsliced_plan,
        cuts=spark.createDataFrame(cuts_table, cuts_df.schema),
        most_cuts=max_cuts,
        cuts_are_small=max_bytes <= MAX_BROADCAST_BYTES,
    )


def drop_slice_columns(df: DataFrame) -> DataFrame:
    """Drop the helper columns that :class:`SlicePlan` adds to its results."""
    return df.drop(SLICE_COLUMN, _ON_CUT)


def _target_slice_rows(spark: SparkSession, n_rows: int) -> int:
    configured_size = spark.conf.get(SLICE_ROWS_SETTING, None)
    rows_per_task = n_rows // (4 * spark.sparkContext.defaultParallelism)
    size = (
        int(configured_size)
        if configured_size
        else min(max(rows_per_task, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    )
    return max(size, math.ceil(n_rows / MAX_SLICES), 1)


def _carried_column_name(name: str) -> str:
    return f"_carried_{name}"


def _window_sums(
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Column],
    overall: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        name: F.coalesce(F.sum(measure).over(frame), F.lit(0))
        for measures, frame in ((before, preceding_frame), (overall, full_frame))
        for name, measure in measures.items()
    }
