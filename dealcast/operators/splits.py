"""Chronological train, validation and test splits.

Models are evaluated on the latest rows, to match production use. The exact split is defined by two
boundary rows, so each subset is a plain filter and the table itself is never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from dealcast.functions.literals import typed_literal
from dealcast.operators.slices import (
    SLICE_COLUMN,
    SlicePlan,
    plan_slices,
    drop_slice_columns,
)

# Cumulative fractions of rows before the validation period and before the test period.
SPLIT_FRACTIONS = (0.6, 0.8)

# The approximate split's boundaries have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_UNDATED = "_undated"


@dataclass(frozen=True)
class Split:
    """A train/validation/test split of a table. Created by :func:`split_chronologically`."""

    rows: DataFrame
    order: tuple[str, ...]
    n_train: int
    n_validation: int
    n_test: int
    in_train: Column
    in_refit: Column

    @property
    def n_refit(self) -> int:
        return self.n_train + self.n_validation

    @property
    def keys(self) -> tuple[str, ...]:
        """The tie-breaker columns of the sort order, which uniquely identify a row."""
        return self.order[1:]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.in_train)

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(self.in_refit & ~self.in_train)

    @property
    def refit(self) -> DataFrame:
        """Train plus validation: all rows before the test period."""
        return self.rows.filter(self.in_refit)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~self.in_refit)

    @property
    def name(self) -> Column:
        return _split_name(self.in_train, self.in_refit)


def split_chronologically(
    df: DataFrame,
    order_by: Sequence[str],
    fractions: tuple[float, float] = SPLIT_FRACTIONS,
) -> Split:
    """Split the rows exactly at ``floor(fraction * n)`` for each fraction.

    ``order_by`` is the time column followed by tie-breakers that uniquely identify a row. Null
    timestamps sort last.
    """
    sort_keys_df = df.select(F.col(order_by[0]).isNull().alias(_UNDATED), *order_by)
    slice_plan = SlicePlan(sort_keys_df, (_UNDATED,), tuple(order_by))
    slice_sizes = _collect_slice_sizes(slice_plan)
    n_rows = sum(size for _, _, size in slice_sizes)
    slice_plan = plan_slices(sort_keys_df, [_UNDATED], order_by, n_rows)
    if slice_plan.cuts is not None:
        slice_sizes = _collect_slice_sizes(slice_plan)

    n_train, n_refit = _boundary_indexes(n_rows, fractions)
    boundary_rows = _collect_rows_at(slice_plan, slice_sizes, {n_train, n_refit})
    in_train, in_refit = (
        (
            _precedes(df, order_by, boundary_rows[index])
            if index in boundary_rows
            else F.lit(True)
        )
        for index in (n_train, n_refit)
    )
    n_validation = n_refit - n_train
    n_test = n_rows - n_refit
    return Split(df, tuple(order_by), n_train, n_validation, n_test, in_train, in_refit)


def with_chronological_index(
    df: DataFrame,
    order_by: Sequence[str],
    fractions: tuple[float, float] = SPLIT_FRACTIONS,
) -> DataFrame:
    """Add a consecutive zero-based ``row_index`` and the ``split_name`` derived from it."""
    n_rows, n_dated = df.agg(F.count("*"), F.count(order_by[0])).first()
    df = df.withColumn(_UNDATED, F.col(order_by[0]).isNull())
    slice_plan = plan_slices(df, [_UNDATED], order_by, n_rows)
    index = F.col("row_index")
    indexed_df = slice_plan.running_totals(df, {"row_index": F.lit(1)}).withColumn(
        "row_index", index + F.when(F.col(_UNDATED), n_dated).otherwise(0)
    )
    n_train, n_refit = _boundary_indexes(n_rows, fractions)
    split_df = indexed_df.withColumn(
        "split_name", _split_name(index < n_train, index < n_refit)
    )
    return drop_slice_columns(split_df).drop(_UNDATED)


def split_by_time_sketch(
    df: DataFrame, time_col: str, fractions: tuple[float, float] = SPLIT_FRACTIONS
) -> DataFrame:
    """Add ``split_name``, ``validation_from`` and ``test_from`` using a one-pass quantile sketch.

    The boundaries are timestamps, so rows with the same timestamp fall in the same split.
    """
    start_times = df.agg(
        F.percentile_approx(time_col, list(fractions), SKETCH_ACCURACY)
    ).first()[0]
    validation_from, test_from = (
        typed_literal(start, df.schema[time_col].dataType)
        for start in start_times or (None, None)
    )
    return df.withColumns(
        {
            "split_name": _split_name(
                F.col(time_col) < validation_from, F.col(time_col) < test_from
            ),
            "validation_from": validation_from,
            "test_from": test_from,
        }
    )


def _split_name(in_train: Column, in_refit: Column) -> Column:
    return F.when(in_train, "train").when(in_refit, "validation").otherwise("test")


def _boundary_indexes(n_rows: int, fractions: tuple[float, float]) -> list[int]:
    if not 0 <= fractions[0] <= fractions[1] <= 1:
        raise ValueError(f"Split shares must ascend from 0 to 1, not {fractions}")
    return [math.floor(Fraction(str(fraction)) * n_rows) for fraction in fractions]


def _collect_slice_sizes(slice_plan: SlicePlan) -> list[Row]:
    """Return ``(undated, slice, size)`` for every slice, in chronological order."""
    return sorted(
        slice_plan.assign(slice_plan.basis)
        .groupBy(_UNDATED, SLICE_COLUMN)
        .count()
        .collect()
    )


def _collect_rows_at(
    slice_plan: SlicePlan, slice_sizes: list[Row], indexes: set[int]
) -> dict[int, Row]:
    """Collect the rows at the given indexes of the sort order, sorting only their slices."""
    lookups, offset = [], 0
    for is_undated, slice_index, size in slice_sizes:
        in_slice = (F.col(_UNDATED) == is_undated) & (
            F.col(SLICE_COLUMN) == slice_index
        )
        for index in indexes:
            if offset <= index < offset + size:
                lookup = F.struct(
                    F.lit(index).cast("bigint").alias("index"),
                    F.lit(index - offset + 1).alias("place"),
                )
                lookups.append(F.when(in_slice, lookup))
        offset += size
    if not lookups:
        return {}
    row_number = F.row_number().over(
        Window.partitionBy("_search").orderBy(*slice_plan.order)
    )
    matched_df = (
        slice_plan.assign(slice_plan.basis)
        .select(*slice_plan.order, F.explode(F.array(*lookups)).alias("_search"))
        .filter(F.col("_search").isNotNull())
        .withColumn("_place", row_number)
        .filter(F.col("_place") == F.col("_search.place"))
    )
    return {row["_search"]["index"]: row for row in matched_df.collect()}


def _precedes(df: DataFrame, order_by: Sequence[str], boundary: Row) -> Column:
    """Build a predicate for rows before the boundary row. It is never null and allows pushdown."""
    literals = {
        name: typed_literal(boundary[name], df.schema[name].dataType)
        for name in order_by
    }
    time_col, *tie_breakers = order_by
    precedes_on_tie = F.struct(*tie_breakers) < F.struct(
        *(literals[name].alias(name) for name in tie_breakers)
    )
    is_dated = F.col(time_col).isNotNull()
    if boundary[time_col] is None:
        return is_dated | precedes_on_tie
    return (
        is_dated
        & (F.col(time_col) <= literals[time_col])
        & ((F.col(time_col) < literals[time_col]) | precedes_on_tie)
    )
