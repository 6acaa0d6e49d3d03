"""Streaming aggregations over contacts, orders and deals."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.scalars import to_cents
from dealcast.operators.history import with_totals_as_of
from dealcast.operators.joins import filter_by_changed_keys
from dealcast.plans import activity
from dealcast.plans.deals import DEAL_ORDER
from dealcast.session import cached, run_concurrently
from dealcast.sources.crm import REQUIRED_COLUMNS
from dealcast.sources.scratch import resolve_output_folder
from dealcast.sources.stored import StoredTable
from dealcast.streaming.batches import (
    FIRST_BATCH_VERSION,
    process_available_batches,
    upsert_available_batches,
    read_stream,
)

_DEAL_COLUMNS = ("id", "account_id", "created_date")
_TOTAL_COLUMNS = ("order_count", "order_value")


def stream_account_activity(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-account contact and order totals in ``account_activity``.

    Totals are held in Spark's state store, and each batch upserts only the accounts it changed.
    """
    contacts, orders = (
        read_stream(spark, source_dir, table, *REQUIRED_COLUMNS[table])
        for table in ("crm_contacts", "crm_orders")
    )
    events = activity.account_events(contacts, orders)
    totals = events.groupBy("account_id").agg(
        *activity.sum_aggregates(events), F.max("created_date").alias("last_activity")
    )
    folder = resolve_output_folder(spark, output_dir, "account-activity")
    table = StoredTable(spark, f"{folder}/account_activity", keys=("account_id",))
    return upsert_available_batches(
        activity.convert_cents_to_currency(totals), folder, table
    )


def stream_prior_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute prior order totals for new deals, and update them when backdated orders arrive.

    ``prior_orders`` has one row per deal, and ``order_events`` retains orders for future deals.
    An account's history is unbounded, so it is kept in these tables rather than in per-key state.
    """
    deals = read_stream(spark, source_dir, "crm_opportunities", *_DEAL_COLUMNS)
    events = activity.order_events(
        read_stream(spark, source_dir, "crm_orders", *REQUIRED_COLUMNS["crm_orders"])
    )
    folder = resolve_output_folder(spark, output_dir, "prior-orders")
    table = StoredTable(
        spark, f"{folder}/prior_orders", keys=("id",), lookup="account_id"
    )
    event_log = StoredTable(spark, f"{folder}/order_events", lookup="account_id")

    def write_batch(batch: DataFrame, version: int) -> None:
        with ExitStack() as caches:
            caches.enter_context(cached(batch))
            new_deals = batch.filter(F.col("id").isNotNull()).select(*_DEAL_COLUMNS)
            new_events = batch.filter(F.col("id").isNull()).select(*events.columns)

            def read_matching_accounts(
                incoming: DataFrame, stored_table: StoredTable
            ) -> DataFrame:
                matched = filter_by_changed_keys(
                    stored_table.read(version, near=incoming), incoming, "account_id"
                )
                return caches.enter_context(cached(matched))

            if version == FIRST_BATCH_VERSION:
                upserts = _compute_initial_totals(new_deals, new_events)
            else:
                known_events = new_events.unionByName(
                    read_matching_accounts(new_deals, event_log)
                )
                updated_totals = _compute_updated_totals(
                    read_matching_accounts(new_events, table), new_events
                )
                upserts = _compute_initial_totals(new_deals, known_events).union(
                    updated_totals
                )
            run_concurrently(
                spark,
                lambda: table.add(upserts, version),
                lambda: event_log.add(new_events, version),
            )

    process_available_batches(
        deals.unionByName(events, allowMissingColumns=True), folder, write_batch
    )
    schema_template = deals.selectExpr(
        "*", "0L AS prior_order_count", "0D AS prior_order_value"
    )
    return table.read_or_empty(schema_template.schema)


def _compute_initial_totals(deals: DataFrame, events: DataFrame) -> DataFrame:
    """Compute prior order totals for new deals from the orders received so far."""
    return _to_stored_schema(with_totals_as_of(deals, events, "account_id", DEAL_ORDER))


def _compute_updated_totals(stored_deals: DataFrame, events: DataFrame) -> DataFrame:
    """Add new orders to the totals of stored deals they predate, returning only changed deals."""
    with_deltas = with_totals_as_of(stored_deals, events, "account_id", DEAL_ORDER)
    return _to_stored_schema(
        with_deltas.filter(F.col("order_count") > 0).withColumns(
            {
                "order_count": F.col("order_count") + F.col("prior_order_count"),
                "order_value": F.col("order_value")
                + to_cents(F.col("prior_order_value")),
            }
        )
    )


def _to_stored_schema(totals: DataFrame) -> DataFrame:
    prior_columns = (F.col(name).alias(f"prior_{name}") for name in _TOTAL_COLUMNS)
    return activity.convert_cents_to_currency(
        totals.select(*_DEAL_COLUMNS, *prior_columns)
    )
