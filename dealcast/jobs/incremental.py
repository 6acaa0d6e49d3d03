"""Jobs that update stored tables incrementally instead of rebuilding them.

Each job stores its tables in the output folder and can be rerun against that folder: committed
work is skipped, and an interrupted run leaves the previous table versions readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.jobs.inputs import read_closed_deals
from dealcast.plans import periods
from dealcast.plans.features import build_closed_deal_features, refresh_features
from dealcast.plans.updates import PREVIOUS, as_first_versions, superseding_versions
from dealcast.schema import DEAL_ATTRIBUTES
from dealcast.session import run_concurrently
from dealcast.sources.crm import read_crm, read_crm_table
from dealcast.sources.scratch import materialize, materialized, resolve_output_folder
from dealcast.sources.stored import StoredTable
from dealcast.sources.tables import read_table

PERIOD_STARTS = (date(2024, 1, 1),)


def merge_opportunity_updates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late, duplicate and out-of-order deal updates into the ``opportunities`` table.

    ``change_kind`` and ``previous_stage`` are relative to the table's initial snapshot. Only
    changed deals are written.
    """
    folder = resolve_output_folder(spark, output_dir, "merge")
    table = StoredTable(spark, f"{folder}/opportunities", keys=("id",), lookup="id")
    if not table.versions():
        snapshot = as_first_versions(
            read_crm_table(spark, source_dir, "crm_opportunities")
        )
        audit_cols = {
            "change_kind": F.lit("untouched"),
            "previous_stage": F.col("stage_name"),
        }
        table.replace(snapshot.withColumns(audit_cols), version=0)

    updates = read_table(spark, source_dir, "crm_opportunity_updates")
    current = table.read(near=updates)
    in_snapshot = F.col(f"{PREVIOUS}.change_kind") != "inserted"
    changes = superseding_versions(updates, current.drop(*DEAL_ATTRIBUTES)).withColumns(
        {
            "change_kind": F.when(in_snapshot, "updated").otherwise("inserted"),
            "previous_stage": F.col(f"{PREVIOUS}.previous_stage"),
        }
    )
    with materialized(changes.select(*current.columns)) as changes:
        if not changes.isEmpty():
            table.add(changes, table.next_version())
    return table.read().drop("update_id")


def refresh_deal_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored feature table after deals are closed, reopened, updated or inserted.

    Builds ``deal_features`` first if it does not exist. ``is_new`` flags deals absent from that
    initial build. ``applied_updates`` tracks each deal's version so that stale updates arriving in
    a later run are ignored. Changes to the other five CRM tables require a full rebuild.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    table = StoredTable(spark, f"{folder}/deal_features")
    applied_updates = StoredTable(spark, f"{folder}/applied_updates", keys=("id",))
    crm = read_crm(spark, source_dir)
    updates = read_table(spark, source_dir, "crm_opportunity_updates")

    def build_if_missing() -> None:
        if not table.versions():
            table.replace(
                build_closed_deal_features(crm).withColumn("is_new", F.lit(False)),
                version=0,
            )

    def find_changes() -> DataFrame:
        applied_versions = applied_updates.read_or_empty(updates.schema).drop(
            *DEAL_ATTRIBUTES
        )
        return materialize(
            superseding_versions(updates, applied_versions).drop(PREVIOUS)
        )

    _, changes = run_concurrently(spark, build_if_missing, find_changes)
    if not changes.isEmpty():
        initial_deals = table.read(before=1).select("id", "is_new").distinct()
        refreshed = refresh_features(table.read(), changes, crm, initial_deals)
        table.replace(refreshed, table.next_version())
        applied_updates.add(changes, applied_updates.next_version())
    return table.read()


def append_new_period_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    period_starts: Sequence[date] = PERIOD_STARTS,
) -> DataFrame:
    """Build account history incrementally, starting each period from the previous closing totals.

    Each load reads only its own period's deals and orders, but the result matches a full
    recompute. See :func:`load_period`.
    """
    folder = resolve_output_folder(spark, output_dir, "periods")
    deals = read_closed_deals(spark, source_dir)
    orders = read_crm_table(spark, source_dir, "crm_orders")
    for load_no, (start, end) in enumerate(
        pairwise([None, *sorted(period_starts), None]), 1
    ):
        in_period = _created_in_period(start, end)
        history = load_period(
            deals.filter(in_period), orders.filter(in_period), folder, load_no
        )
    return history


def load_period(
    deals: DataFrame, orders: DataFrame, folder: str, load_no: int
) -> DataFrame:
    """Append one period's closed deals to ``deal_history`` and store the new ``account_totals``.

    Periods must be in chronological order by ``load_no``. Each load is idempotent.
    """
    spark = deals.sparkSession
    history = StoredTable(spark, f"{folder}/deal_history")
    totals = StoredTable(spark, f"{folder}/account_totals")
    opening_totals = totals.read(before=load_no)
    run_concurrently(
        spark,
        lambda: history.add(
            periods.build_period_history(deals, orders, opening_totals, load_no),
            load_no,
        ),
        lambda: totals.replace(
            periods.compute_closing_totals(deals, orders, opening_totals), load_no
        ),
    )
    return history.read()


def _created_in_period(start: date | None, end: date | None) -> Column:
    condition = F.lit(True)
    if start:
        condition &= F.col("created_date") >= F.lit(start).cast("timestamp_ntz")
    if end:
        condition &= F.col("created_date") < F.lit(end).cast("timestamp_ntz")
    return condition
