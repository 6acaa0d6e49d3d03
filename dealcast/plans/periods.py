"""Incremental account history, computed per period from each account's opening totals.

Totals have ``account_id`` and one column per history feature, with order value in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.operators.history import plan_history
from dealcast.plans.activity import (
    EVENT_KEYS,
    add_prior_prefix,
    convert_cents_to_currency,
    order_events,
    sum_aggregates,
)
from dealcast.plans.deals import DEAL_ORDER
from dealcast.plans.outcomes import ACCOUNT_HISTORY
from dealcast.schema import TARGET

TOTAL_COLUMNS = (
    ACCOUNT_HISTORY.opps,
    ACCOUNT_HISTORY.wins,
    "prior_order_count",
    "prior_order_value",
)


def build_period_history(
    deals: DataFrame, orders: DataFrame, opening_totals: DataFrame | None, load_no: int
) -> DataFrame:
    """Return the period's closed deals with their account's prior deal, win and order totals."""
    df = deals.select("account_id", *DEAL_ORDER, TARGET)
    history_plan = plan_history(
        df,
        "account_id",
        DEAL_ORDER,
        ACCOUNT_HISTORY.amounts(),
        add_prior_prefix(order_events(orders)),
    )
    if opening_totals is None:
        totals_df = history_plan.attach(df)
    else:
        opening_df = opening_totals.withColumnsRenamed(
            {name: f"opening_{name}" for name in TOTAL_COLUMNS}
        )
        totals_df = history_plan.attach(df, opening_df).withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"opening_{name}")
                for name in TOTAL_COLUMNS
            }
        )
    return convert_cents_to_currency(
        totals_df.withColumns(ACCOUNT_HISTORY.counts())
    ).select(
        "id", "account_id", F.lit(load_no).alias("load_no"), TARGET, *TOTAL_COLUMNS
    )


def compute_closing_totals(
    deals: DataFrame, orders: DataFrame, opening_totals: DataFrame | None
) -> DataFrame:
    """Return each account's totals at the end of the period."""
    amounts = ACCOUNT_HISTORY.amounts()
    events_df = deals.withColumns(amounts).select(*EVENT_KEYS, *amounts)
    for other_df in (add_prior_prefix(order_events(orders)), opening_totals):
        if other_df is not None:
            events_df = events_df.unionByName(other_df, allowMissingColumns=True)
    account_events_df = events_df.filter(F.col("account_id").isNotNull())
    return account_events_df.groupBy("account_id").agg(*sum_aggregates(events_df))
