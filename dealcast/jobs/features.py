"""Feature engineering jobs, including standalone jobs for the row-level transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealcast.jobs.inputs import read_closed_deals
from dealcast.plans import deals
from dealcast.plans.features import (
    FeatureOptions,
    build_all_deal_features,
    build_closed_deal_features,
    filter_open_deals,
)
from dealcast.schema import DEAL_ROLES, FEATURES, TARGET
from dealcast.sources import files
from dealcast.sources.crm import read_crm, read_crm_table
from dealcast.sources.csv_folder import PLAIN_LINES, ExportFormat, read_export_folder
from dealcast.sources.scratch import resolve_output_folder
from dealcast.sources.tables import write_table


def build_deal_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Build the labelled table of 34 features for closed deals from the six CRM tables.

    The grain is one row per deal and converted lead, and every feature is computed as of the
    deal's creation time. Writes ``deal_features`` and ``deal_features.json``.
    """
    features_df = build_closed_deal_features(read_crm(spark, source_dir), options)
    return _write_features(
        features_df,
        resolve_output_folder(spark, output_dir, "features"),
        "deal_features",
    )


def strict_deal_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a leakage-free feature table with one row per deal and point-in-time win rates.

    Test metrics on this table are a realistic estimate of performance on new deals. Writes
    ``strict_deal_features``.
    """
    options = FeatureOptions(earliest_lead_only=True, leak_free=True)
    features_df = build_closed_deal_features(read_crm(spark, source_dir), options)
    output_path = resolve_output_folder(spark, output_dir, "features")
    return _write_features(features_df, output_path, "strict_deal_features")


def build_features_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: FeatureOptions = FeatureOptions(),
    export_format: ExportFormat = PLAIN_LINES,
    strict: bool = False,
) -> DataFrame:
    """Build the ``deal_features`` table directly from a directory of the six CRM CSV exports.

    Malformed lines and invalid records are written to ``quarantine`` with their file and reason.
    With ``strict``, a closed deal, contact or order with a missing date fails the job instead.
    """
    exports = read_export_folder(spark, data_dir, export_format, strict)
    output_path = resolve_output_folder(spark, output_dir, "features")
    exports.write_quarantine(output_path)
    return _write_features(
        build_closed_deal_features(exports.crm, options), output_path, "deal_features"
    )


def open_deal_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 34 features for open deals so that saved models can score them.

    Win rates are computed from closed deals only. Writes ``open_deal_features``.
    """
    features_df = filter_open_deals(
        build_all_deal_features(read_crm(spark, source_dir))
    )
    output_path = resolve_output_folder(spark, output_dir, "features")
    return _write_features(features_df, output_path, "open_deal_features")


def enrich_closed_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label closed deals and enrich them with account and owner attributes."""
    closed_df = read_closed_deals(spark, source_dir)
    with_owner_df = deals.with_owner_profile(
        closed_df, read_crm_table(spark, source_dir, "crm_users")
    )
    enriched_df = deals.with_account_profile(
        with_owner_df, read_crm_table(spark, source_dir, "crm_accounts"), closed_df
    )
    return enriched_df.withColumns(deals.profile_features()).select(
        "id",
        TARGET,
        "account_type",
        "industry",
        "annual_revenue",
        "employee_count",
        "billing_state",
        "billing_country",
        "account_active",
        "owner_role",
        "owner_department",
        "owner_active",
        "owner_tenure_days",
    )


def deal_size_and_calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive date parts, log-transformed sizes and size ratios for all open and closed deals."""
    deals_df = deals.labelled_deals(
        read_crm_table(spark, source_dir, "crm_opportunities")
    )
    enriched_df = deals.with_account_profile(
        deals_df, read_crm_table(spark, source_dir, "crm_accounts")
    )
    feature_columns = deals.size_and_calendar_features()
    return enriched_df.withColumns(feature_columns).select("id", *feature_columns)


def earliest_lead_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each closed deal to its earliest lead to avoid duplicate rows from join fan-out."""
    attributed_df = deals.with_earliest_lead(
        read_closed_deals(spark, source_dir),
        read_crm_table(spark, source_dir, "crm_leads"),
    )
    return attributed_df.withColumns(deals.lead_features()).select(
        "id", TARGET, "n_leads", "lead_id", "lead_source_from_lead", "lead_age_days"
    )


def _write_features(
    features_df: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    written_df = write_table(features_df, f"{output_dir}/{table_name}")
    metadata = {
        "features": FEATURES,
        "categorical_features": DEAL_ROLES.categorical,
        "numeric_features": DEAL_ROLES.numeric,
    }
    files.write_json(
        features_df.sparkSession, f"{output_dir}/{table_name}.json", metadata
    )
    return written_df
