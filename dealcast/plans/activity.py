"""Contact and order activity per account over time.

*Events* are rows of ``account_id``, ``created_date`` and amount columns, each named after the total
it contributes to. ``order_value`` is summed in cents and converted back to currency in every result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.functions.scalars import flag, from_cents, to_cents
from dealcast.operators.history import with_totals_as_of
from dealcast.operators.slices import plan_slices
from dealcast.plans.deals import DEAL_ORDER

EVENT_KEYS = ("account_id", "created_date")


def contact_events(contacts: DataFrame) -> DataFrame:
    return _drop_null_accounts(contacts).select(
        *EVENT_KEYS,
        F.lit(1).alias("contact_count"),
        flag(F.col("is_primary")).alias("primary_contact_count"),
    )


def order_events(orders: DataFrame) -> DataFrame:
    return _drop_null_accounts(orders).select(
        *EVENT_KEYS,
        F.lit(1).alias("order_count"),
        to_cents(F.col("total_amount")).alias("order_value"),
    )


def account_events(
    contacts: DataFrame, orders: DataFrame, *extra_events: DataFrame
) -> DataFrame:
    """Union contact events, order events and any extra events."""
    return reduce(
        lambda acc, events: acc.unionByName(events, allowMissingColumns=True),
        (contact_events(contacts), order_events(orders), *extra_events),
    )


def amount_columns(events: DataFrame) -> list[str]:
    return [name for name in events.columns if name not in EVENT_KEYS]


def sum_aggregates(events: DataFrame) -> list[Column]:
    """Return a sum expression for each amount column, defaulting to 0 instead of null."""
    return [F.zeroifnull(F.sum(name)).alias(name) for name in amount_columns(events)]


def add_prior_prefix(events: DataFrame) -> DataFrame:
    """Prefix the amount columns with ``prior_`` to match their feature names."""
    return events.withColumnsRenamed(
        {name: f"prior_{name}" for name in amount_columns(events)}
    )


def convert_cents_to_currency(totals: DataFrame) -> DataFrame:
    """Convert summed order values from cents to currency units."""
    value_cols = (
        name for name in ("order_value", "prior_order_value") if name in totals.columns
    )
    return totals.withColumns({name: from_cents(F.col(name)) for name in value_cols})


def with_prior_activity(
    deals: DataFrame, events: DataFrame, order_by: Sequence[str] = DEAL_ORDER
) -> DataFrame:
    """Add ``prior_`` totals of the account's events strictly before each deal's creation."""
    return convert_cents_to_currency(
        with_totals_as_of(deals, add_prior_prefix(events), "account_id", order_by)
    )


def build_running_totals(events: DataFrame) -> DataFrame:
    """Build running totals per account and timestamp, valid from ``valid_from`` until ``valid_to``."""
    amount_cols = amount_columns(events)
    timestamp_totals = events.groupBy(*EVENT_KEYS).agg(*sum_aggregates(events))
    slice_plan = plan_slices(events, ["account_id"], ["created_date"])
    prior_totals = slice_plan.running_totals(
        timestamp_totals, {f"earlier_{name}": F.col(name) for name in amount_cols}
    )
    return convert_cents_to_currency(
        slice_plan.with_successor(prior_totals, "valid_to").select(
            "account_id",
            F.col("created_date").alias("valid_from"),
            "valid_to",
            *(
                (F.col(f"earlier_{name}") + F.col(name)).alias(name)
                for name in amount_cols
            ),
        )
    )


def build_quarterly_snapshots(
    accounts: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Snapshot account totals just before each quarter start from ``start_date`` to ``end_date``.

    Events are pre-aggregated per account and quarter before the shuffle, so even a hot account has
    at most one row per snapshot in its window. Quarters without events are forward-filled.
    """
    start_quarter = _quarter_number(start_date)
    end_quarter = _quarter_number(end_date)
    event_time = F.col("created_date")
    quarter = F.col("quarter")
    amount_cols = amount_columns(events)
    first_snapshot_quarter = F.greatest(
        F.year(event_time) * 4 + F.quarter(event_time), F.lit(start_quarter)
    )
    seed_rows = accounts.select(
        F.col("id").alias("account_id"),
        F.lit(start_quarter).alias("quarter"),
        F.lit(True).alias("known"),
    )
    quarterly_deltas = (
        events.filter(event_time < F.lit(end_date).cast("timestamp_ntz"))
        .withColumn("quarter", first_snapshot_quarter)
        .unionByName(seed_rows, allowMissingColumns=True)
        .groupBy("account_id", "quarter")
        .agg(*sum_aggregates(events), F.bool_or("known").alias("known"))
    )
    account_window = Window.partitionBy("account_id").orderBy("quarter")
    cumulative_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = quarterly_deltas.withColumns(
        {
            **{name: F.sum(name).over(cumulative_window) for name in amount_cols},
            "known": F.bool_or("known").over(cumulative_window),
            "next_change": F.lead(quarter, default=end_quarter + 1).over(
                account_window
            ),
        }
    )
    filled_quarters = F.explode(F.sequence(quarter, F.col("next_change") - 1))
    snapshot_date = F.make_date(F.floor(quarter / 4), quarter % 4 * 3 + 1, F.lit(1))
    return (
        convert_cents_to_currency(totals.filter("known"))
        .withColumn("quarter", filled_quarters)
        .select(
            "account_id",
            snapshot_date.cast("timestamp_ntz").alias("snapshot_date"),
            *amount_cols,
        )
    )


def _drop_null_accounts(df: DataFrame) -> DataFrame:
    return df.filter(F.col("account_id").isNotNull())


def _quarter_number(day: date) -> int:
    """Return the number of quarters since year 0."""
    if day.day != 1 or day.month % 3 != 1:
        raise ValueError(f"{day} is not the first day of a quarter")
    return day.year * 4 + day.month // 3
