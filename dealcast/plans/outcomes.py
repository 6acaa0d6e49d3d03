"""Smoothed historical win rates by account, owner and lead source.

Two modes are supported. By default, a deal enters the history when it is created, and the prior is
the win rate of all deals; both leak future outcomes. In *point-in-time* mode (``known``), a deal
enters the history only after it closes, and the prior is computed from the training split alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.scalars import flag, smoothed_rate
from dealcast.operators.history import HistoryPlan, plan_history
from dealcast.operators.splits import split_chronologically
from dealcast.plans.deals import DEAL_ORDER
from dealcast.schema import TARGET
from dealcast.session import run_concurrently


@dataclass(frozen=True)
class WinHistory:
    """Win history grouped by ``key`` and smoothed with ``prior_weight`` as the pseudo-count."""

    kind: str
    key: str
    prior_weight: int

    @property
    def opps(self) -> str:
        return f"prior_{self.kind}_opps"

    @property
    def wins(self) -> str:
        return f"prior_{self.kind}_wins"

    @property
    def rate(self) -> str:
        return f"prior_{self.kind}_win_rate"

    def amounts(self) -> dict[str, Column]:
        """Return each deal's contribution to the running totals. Open deals contribute nothing."""
        return {self.opps: flag(F.col(TARGET).isNotNull()), self.wins: F.col(TARGET)}

    def plan(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        known: DataFrame | None = None,
        events: DataFrame | None = None,
        n_rows: int | None = None,
    ) -> HistoryPlan:
        """Plan the running totals of :meth:`amounts` and any extra ``events`` with the same key.

        Args:
            known: closed deals to aggregate instead of ``df``, each counted from the time its
                outcome was known. Each must have at least one matching row in ``df``.
            n_rows: the row count of ``df``, if available and there are no extra events.
        """
        if known is None:
            return plan_history(df, self.key, order_by, self.amounts(), events, n_rows)
        events_df = known_outcome_events(known, self.key, self.opps, self.wins)
        if events is not None:
            events_df = events_df.unionByName(events, allowMissingColumns=True)
        max_rows = None if n_rows is None else 2 * n_rows
        return plan_history(df, self.key, order_by, events=events_df, n_rows=max_rows)

    def counts(self) -> dict[str, Column]:
        """Return the deal and win count columns, which are null when the key is null."""
        has_key = F.col(self.key).isNotNull()
        return {name: F.when(has_key, F.col(name)) for name in (self.opps, self.wins)}

    def features(self, prior: float | None) -> dict[str, Column]:
        """Return the count columns and the smoothed win rate."""
        counts = self.counts()
        rate = smoothed_rate(
            counts[self.wins],
            counts[self.opps],
            F.lit(prior).cast("double"),
            self.prior_weight,
        )
        return {**counts, self.rate: rate}


ACCOUNT_HISTORY = WinHistory("account", "account_id", 5)
OWNER_HISTORY = WinHistory("owner", "owner_id", 10)
SOURCE_HISTORY = WinHistory("source", "lead_source", 10)
WIN_HISTORIES = (ACCOUNT_HISTORY, OWNER_HISTORY, SOURCE_HISTORY)
OUTCOME_FEATURES = tuple(
    name for history in WIN_HISTORIES for name in (history.opps, history.rate)
)


def count_and_win_rate(df: DataFrame) -> tuple[int, float | None]:
    """Return the row count and the mean of the non-null targets."""
    return tuple(df.agg(F.count("*"), F.avg(TARGET)).first())


def count_and_prior(df: DataFrame, known: DataFrame | None) -> tuple[int, float | None]:
    """Return the row count and the win rate of ``df``, or of ``known``'s train split if given."""
    if known is None:
        return count_and_win_rate(df)
    n_rows, (_, prior) = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: count_and_win_rate(split_chronologically(known, DEAL_ORDER).train),
    )
    return n_rows, prior


def with_win_history(
    df: DataFrame,
    order_by: Sequence[str] = DEAL_ORDER,
    histories: Sequence[WinHistory] = WIN_HISTORIES,
    known: DataFrame | None = None,
) -> DataFrame:
    """Add counts and win rates computed over previously created rows.

    If ``known`` is given, use only those of its closed deals whose outcome was known at the time.
    """
    n_rows, prior = count_and_prior(df, known)
    tasks = (
        partial(history.plan, df, order_by, known, n_rows=n_rows)
        for history in histories
    )
    plans = run_concurrently(df.sparkSession, *tasks)
    counts_df = reduce(lambda acc, plan: plan.attach(acc), plans, df)
    return with_win_rates(counts_df, prior, histories)


def with_win_rates(
    counts_df: DataFrame,
    prior: float | None,
    histories: Sequence[WinHistory] = WIN_HISTORIES,
) -> DataFrame:
    """Derive each history's feature columns from its running totals."""
    return counts_df.withColumns(
        {
            name: column
            for history in histories
            for name, column in history.features(prior).items()
        }
    )


def known_outcome_events(
    deals: DataFrame, key: str, closed_col: str, won_col: str
) -> DataFrame:
    """Convert closed deals to outcome events with the counters ``closed_col`` and ``won_col``.

    The event time is when the outcome became known: the later of the close and creation dates.
    Deals without a close date are excluded.
    """
    return deals.filter(F.col("close_date").isNotNull()).select(
        key,
        F.greatest("close_date", "created_date").alias("created_date"),
        F.lit(1).alias(closed_col),
        F.col(TARGET).alias(won_col),
    )
