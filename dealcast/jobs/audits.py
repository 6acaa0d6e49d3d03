"""Audit reports on the CRM source data used to build features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.jobs.inputs import read_closed_deals
from dealcast.operators.joins import profile_foreign_key
from dealcast.plans.audits import audit_leakage, compute_segment_win_rates
from dealcast.session import map_concurrently
from dealcast.sources.crm import read_crm_table
from dealcast.sources.tables import read_table

# Relationships that the feature job joins on: (child table, foreign key column, parent table).
FOREIGN_KEYS = {
    "opportunity_account": ("crm_opportunities", "account_id", "crm_accounts"),
    "opportunity_owner": ("crm_opportunities", "owner_id", "crm_users"),
    "lead_opportunity": ("crm_leads", "converted_opportunity_id", "crm_opportunities"),
    "contact_account": ("crm_contacts", "account_id", "crm_accounts"),
    "order_account": ("crm_orders", "account_id", "crm_accounts"),
}


def audit_crm_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, orphans and fan-out for the five foreign keys used by the feature job."""

    def audit_foreign_key(fk_name: str) -> DataFrame:
        child_table, fk_column, parent_table = FOREIGN_KEYS[fk_name]
        child_df = read_table(spark, source_dir, child_table, fk_column)
        profile_df = profile_foreign_key(
            child_df, fk_column, read_table(spark, source_dir, parent_table, "id")
        )
        return profile_df.select(F.lit(fk_name).alias("link_name"), "*")

    return reduce(
        DataFrame.union, map_concurrently(spark, audit_foreign_key, FOREIGN_KEYS)
    )


def segment_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare win rates and won amounts across lead sources, account segments and owner groups."""
    return compute_segment_win_rates(
        read_closed_deals(spark, source_dir),
        read_crm_table(spark, source_dir, "crm_accounts"),
        read_crm_table(spark, source_dir, "crm_users"),
    )


def label_leakage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure label leakage in historical win rates from outcomes unknown at deal creation."""
    return audit_leakage(read_closed_deals(spark, source_dir))
