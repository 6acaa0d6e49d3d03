"""Point-in-time totals: per-key sums over everything that precedes each row.

This is a strict backward as-of join onto running totals. An inequality join would pair every row
with every earlier event for its key. Instead, rows and events are unioned into one timeline per
key and summed by a single window, which needs only one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.slices import SlicePlan, plan_slices, drop_slice_columns

_IS_EVENT = "_is_event"
_PAYLOAD = "_payload"


@dataclass(frozen=True)
class HistoryPlan:
    """A plan for point-in-time totals over one key column. Created by :func:`plan_history`."""

    slices: SlicePlan
    own: Mapping[str, Column]
    events: DataFrame | None

    def attach(self, rows: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
        """Add the totals to the rows the plan was built for, which may have gained columns since.

        ``profiles``, a table with one row per key, is left-joined while the rows are already
        partitioned by that key.
        """
        if self.events is None:
            with_totals = self.slices.running_totals(rows, self.own)
        else:
            with_totals = self._with_event_totals(rows)
        if profiles is not None:
            with_totals = self.slices.lookup(with_totals, profiles)
        return drop_slice_columns(with_totals)

    def _with_event_totals(self, rows: DataFrame) -> DataFrame:
        window_cols = [
            name
            for name in (*self.slices.keys, *self.slices.order)
            if name != _IS_EVENT
        ]
        payload_cols = [name for name in rows.columns if name not in window_cols]
        # Pack the remaining columns into one struct so each event row carries only a single null.
        payload = {_PAYLOAD: F.struct(*payload_cols)} if payload_cols else {}
        timeline = _build_timeline(
            rows, window_cols, {**self.own, **payload}, self.events
        )
        sum_cols = [
            *self.own,
            *(name for name in self.events.columns if name not in window_cols),
        ]
        with_totals = self.slices.running_totals(
            timeline, {name: F.col(name) for name in sum_cols}, keep=~F.col(_IS_EVENT)
        )
        return with_totals.select("*", *(f"{name}.*" for name in payload)).drop(
            _IS_EVENT, _PAYLOAD
        )


def plan_history(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    own: Mapping[str, Column] | None = None,
    events: DataFrame | None = None,
    n_rows: int | None = None,
) -> HistoryPlan:
    """Plan per-key totals over everything preceding each row. Totals are 0 without any history.

    Args:
        order: the time column, followed by tie-breakers that make the row order unique.
        own: maps output names to expressions on ``rows``, each summed over the rows that come
            earlier in ``order``. Rows with a null key form one group.
        events: the key, the time and any number of value columns. Each value column is summed,
            keeping its name, over events strictly before the row's time. Events with a null key
            or time are ignored.
        n_rows: an upper bound on the combined number of rows and events, if known.
    """
    own = dict(own or {})
    if events is None:
        return HistoryPlan(plan_slices(rows, [key], order, n_rows), own, None)
    time_col, *tie_breakers = order
    events = events.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    timeline = _build_timeline(rows, [key, *order], own, events)
    # A row sorts before events with the same timestamp, which excludes them from its totals.
    return HistoryPlan(
        plan_slices(timeline, [key], [time_col, _IS_EVENT, *tie_breakers], n_rows),
        own,
        events,
    )


def with_totals_as_of(
    rows: DataFrame, events: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add to each row the sums of the event values for its key, strictly before its time."""
    return plan_history(rows, key, order, events=events).attach(rows)


def _build_timeline(
    rows: DataFrame,
    window_cols: Sequence[str],
    columns: Mapping[str, Column],
    events: DataFrame,
) -> DataFrame:
    base_rows = rows.select(
        *window_cols,
        *(column.alias(name) for name, column in columns.items()),
        F.lit(False).alias(_IS_EVENT),
    )
    return base_rows.unionByName(
        events.withColumn(_IS_EVENT, F.lit(True)), allowMissingColumns=True
    )
