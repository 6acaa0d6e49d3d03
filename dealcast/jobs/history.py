"""Point-in-time history of accounts, owners and lead sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealcast.jobs.inputs import read_closed_deals
from dealcast.plans import activity, outcomes
from dealcast.plans.deals import DEAL_ORDER
from dealcast.schema import TARGET
from dealcast.sources.crm import read_crm_table
from dealcast.sources.scratch import resolve_output_folder
from dealcast.sources.tables import read_table

FIRST_SNAPSHOT = date(2020, 4, 1)
LAST_SNAPSHOT = date(2025, 1, 1)


def prior_contacts_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the contacts and primary contacts that an account had before each closed deal."""
    contacts = read_crm_table(spark, source_dir, "crm_contacts")
    return _compute_prior_activity(
        read_closed_deals(spark, source_dir), activity.contact_events(contacts)
    )


def prior_orders_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the account's order count and total order value before each closed deal."""
    orders = read_crm_table(spark, source_dir, "crm_orders")
    return _compute_prior_activity(
        read_closed_deals(spark, source_dir), activity.order_events(orders)
    )


def running_account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build running contact and order totals per account for point-in-time lookups."""
    return activity.build_running_totals(_read_events(spark, source_dir))


def account_quarter_snapshots(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Backfill every account's contacts, orders and closed deals as of each quarter start.

    Writes ``account_snapshots``, partitioned by date, and returns the full table. A rerun
    overwrites only the partitions from ``first`` to ``last``.
    """
    outcome_events = outcomes.known_outcome_events(
        read_closed_deals(spark, source_dir), "account_id", "closed_deals", "won_deals"
    )
    snapshots = activity.build_quarterly_snapshots(
        read_table(spark, source_dir, "crm_accounts", "id"),
        _read_events(spark, source_dir, outcome_events),
        first,
        last,
    )
    path = f"{resolve_output_folder(spark, output_dir, 'snapshots')}/account_snapshots"
    writer = snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("snapshot_date").parquet(path)
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)


def account_win_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each closed deal, compute the account's smoothed win rate over prior deals."""
    return _compute_win_rate_history(
        read_closed_deals(spark, source_dir), outcomes.ACCOUNT_HISTORY
    )


def owner_win_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each closed deal, compute the owner's smoothed win rate over prior deals."""
    return _compute_win_rate_history(
        read_closed_deals(spark, source_dir), outcomes.OWNER_HISTORY
    )


def source_win_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each closed deal, compute the lead source's smoothed win rate over prior deals."""
    return _compute_win_rate_history(
        read_closed_deals(spark, source_dir), outcomes.SOURCE_HISTORY
    )


def leak_free_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute account, owner and lead source win rates from outcomes known at deal creation."""
    deals = read_closed_deals(spark, source_dir)
    base_df = deals.select(
        *DEAL_ORDER, TARGET, *(history.key for history in outcomes.WIN_HISTORIES)
    )
    return outcomes.with_win_history(base_df, known=deals).select(
        "id", TARGET, *outcomes.OUTCOME_FEATURES
    )


def _read_events(
    spark: SparkSession, source_dir: str, *extra_events: DataFrame
) -> DataFrame:
    contacts = read_crm_table(spark, source_dir, "crm_contacts")
    return activity.account_events(
        contacts, read_crm_table(spark, source_dir, "crm_orders"), *extra_events
    )


def _compute_prior_activity(deals: DataFrame, events: DataFrame) -> DataFrame:
    base_df = deals.select("id", "account_id", "created_date", TARGET)
    prior_cols = activity.amount_columns(activity.add_prior_prefix(events))
    return activity.with_prior_activity(base_df, events).select(
        *base_df.columns, *prior_cols
    )


def _compute_win_rate_history(
    deals: DataFrame, history: outcomes.WinHistory
) -> DataFrame:
    return outcomes.with_win_history(deals, histories=[history]).select(
        "id", history.key, TARGET, history.opps, history.wins, history.rate
    )
