"""Streaming jobs over deal updates, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.scalars import outcome, smoothed_rate
from dealcast.plans.outcomes import SOURCE_HISTORY
from dealcast.plans.updates import (
    PREVIOUS,
    VERSION_ORDER,
    as_first_versions,
    counted_versions,
    superseding_versions,
    unseen_versions,
)
from dealcast.schema import DEAL_ATTRIBUTES, TARGET
from dealcast.session import cached, run_concurrently
from dealcast.sources.scratch import resolve_output_folder
from dealcast.sources.stored import StoredTable
from dealcast.sources.tables import read_table
from dealcast.streaming.batches import process_available_batches, read_stream

_UPDATES_TABLE = "crm_opportunity_updates"
_OUTCOME_COLUMNS = ("id", "lead_source", "stage_name")
_CURRENT_DEALS_COLUMN_TYPES = {
    "id": "bigint",
    **DEAL_ATTRIBUTES,
    "update_id": "bigint",
    "modified_at": "timestamp_ntz",
    TARGET: "int",
    "n_versions": "bigint",
}
_CURRENT_DEALS_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _CURRENT_DEALS_COLUMN_TYPES.items()
)


def stream_opportunity_upserts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each deal's latest version, label and version count into ``current_deals``.

    Duplicates can arrive at any time, so every ``update_id`` is retained for deduplication. The IDs
    are kept in the ``seen_updates`` table rather than in Spark's state store, which would shuffle
    all duplicates of an update to a single task.
    """
    folder = resolve_output_folder(spark, output_dir, "current-deals")
    deals = StoredTable(spark, f"{folder}/current_deals", keys=("id",), lookup="id")
    seen_updates = StoredTable(spark, f"{folder}/seen_updates", lookup="update_id")

    def write_batch(batch: DataFrame, version: int) -> None:
        with cached(
            unseen_versions(batch, seen_updates.read(version, near=batch))
        ) as new_updates:
            upserts = _to_current_deals(
                counted_versions(new_updates, deals.read(version, near=new_updates))
            )
            run_concurrently(
                spark,
                lambda: deals.add(upserts, version),
                lambda: seen_updates.add(new_updates.select("update_id"), version),
            )

    process_available_batches(
        read_stream(spark, source_dir, _UPDATES_TABLE), folder, write_batch
    )
    return deals.read_or_empty(_CURRENT_DEALS_SCHEMA)


def stream_source_win_rates(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain smoothed win rates per lead source as deals close, reopen or change source.

    ``deal_outcomes`` stores each deal's current lead source and outcome. When a newer version
    arrives, the previous outcome is retracted from ``source_win_rates`` and the new one is added.
    """
    folder = resolve_output_folder(spark, output_dir, "source-win-rates")
    deals = StoredTable(spark, f"{folder}/deal_outcomes", keys=("id",), lookup="id")
    rates = StoredTable(spark, f"{folder}/source_win_rates")
    if not rates.versions():
        opportunities = read_table(
            spark, source_dir, "crm_opportunities", *_OUTCOME_COLUMNS
        )
        snapshot = as_first_versions(_with_outcome(opportunities))
        deals.replace(snapshot, version=0)
        _write_win_rates(
            rates, snapshot.select(F.inline(F.array(_win_rate_delta("", 1)))), version=0
        )

    def write_batch(batch: DataFrame, version: int) -> None:
        with cached(
            superseding_versions(batch, deals.read(version, near=batch))
        ) as changes:
            deltas = changes.select(
                F.inline(
                    F.array(_win_rate_delta(f"{PREVIOUS}.", -1), _win_rate_delta("", 1))
                )
            )
            partial_counts = deltas.unionByName(
                rates.read(before=version).drop("win_rate")
            )
            run_concurrently(
                spark,
                lambda: deals.add(changes.drop(PREVIOUS), version),
                lambda: _write_win_rates(rates, partial_counts, version),
            )

    updates = read_stream(
        spark, source_dir, _UPDATES_TABLE, *_OUTCOME_COLUMNS, *VERSION_ORDER
    )
    process_available_batches(_with_outcome(updates), folder, write_batch)
    return rates.read().filter(F.col("lead_source").isNotNull())


def _to_current_deals(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.withColumn(TARGET, outcome(F.col("stage_name"))).select(
        *_CURRENT_DEALS_COLUMN_TYPES
    )


def _with_outcome(versions: DataFrame) -> DataFrame:
    return versions.withColumn(TARGET, outcome(F.col("stage_name"))).drop("stage_name")


def _win_rate_delta(prefix: str, sign: int) -> Column:
    """Build the signed closed and won counts that a deal version contributes to its lead source.

    ``prefix`` selects the version's columns, and ``sign`` is 1 to add it or -1 to retract it.
    """
    won = F.col(f"{prefix}{TARGET}")
    return F.struct(
        F.col(f"{prefix}lead_source").alias("lead_source"),
        F.when(won.isNotNull(), sign).alias("n_closed"),
        (won * sign).alias("n_won"),
    )


def _write_win_rates(
    rates: StoredTable, partial_counts: DataFrame, version: int
) -> None:
    """Sum the counts by lead source and write the smoothed win rates.

    The null lead source group is kept in the table because it counts towards the overall rate.
    """
    totals = partial_counts.groupBy("lead_source").agg(
        F.sum("n_closed").alias("n_closed"), F.sum("n_won").alias("n_won")
    )
    with cached(totals.filter(F.col("n_closed") > 0)) as closed_totals:
        overall_rate = closed_totals.agg(
            F.try_divide(F.sum("n_won"), F.sum("n_closed"))
        ).first()[0]
        prior = F.lit(overall_rate).cast("double")
        rate = smoothed_rate(
            F.col("n_won"), F.col("n_closed"), prior, SOURCE_HISTORY.prior_weight
        )
        rates.replace(closed_totals.withColumn("win_rate", rate), version)
