"""Helpers for quoting, adding and reordering DataFrame columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces in it literally."""
    return "`" + name.replace("`", "``") + "`"


def as_double_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into a single ``array<double>`` column."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS double)" for name in columns)
    return F.expr(f"CAST(array({cast_exprs}) AS array<double>)")


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expressions into it.
    It does not do so through a generator, and a single-row generator has no other effect.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def move_columns_to_front(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Move ``leading_columns`` to the front in the given order, ignoring any that are missing."""
    positions = {name: index for index, name in enumerate(leading_columns)}
    ordered_columns = sorted(
        df.columns, key=lambda name: positions.get(name, len(positions))
    )
    return df.select(*map(quoted, ordered_columns))
