"""Deal labels, account, owner and lead joins, and the features that need no history.

The joins have no broadcast hint, because accounts, users and leads grow with the deals. Spark
broadcasts them automatically while they are small enough, and hot keys are joined in slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.scalars import (
    calendar_parts,
    clipped_log,
    elapsed_days,
    finite_or_null,
    flag,
    offset_ratio,
    outcome,
)
from dealcast.operators.joins import join_children, join_parent
from dealcast.schema import LOST, TARGET, WON

DEAL_ORDER = ("created_date", "id")


def labelled_deals(opportunities: DataFrame) -> DataFrame:
    """Return every opportunity with its ``target``, which is null while the deal is open."""
    return opportunities.withColumns(
        {
            TARGET: outcome(F.col("stage_name")),
            "amount": finite_or_null(F.col("amount")),
        }
    )


def closed_deals(opportunities: DataFrame) -> DataFrame:
    """Return won and lost deals, with ``target`` 1 and 0 respectively."""
    return labelled_deals(opportunities.filter(F.col("stage_name").isin(WON, LOST)))


def account_profiles(accounts: DataFrame) -> DataFrame:
    """Select the account attributes to join to deals, keyed by ``account_id``."""
    return accounts.select(
        F.col("id").alias("account_id"),
        F.col("type").alias("account_type"),
        "industry",
        finite_or_null(F.col("annual_revenue")).alias("annual_revenue"),
        "employee_count",
        "billing_state",
        "billing_country",
        F.col("is_active").alias("account_active"),
    )


def owner_profiles(users: DataFrame) -> DataFrame:
    """Select the owner attributes to join to deals, keyed by ``owner_id``."""
    return users.select(
        F.col("id").alias("owner_id"),
        F.col("role").alias("owner_role"),
        F.col("department").alias("owner_department"),
        F.col("is_active").alias("owner_active"),
        "hire_date",
    )


def with_account_profile(
    deals: DataFrame, accounts: DataFrame, basis: DataFrame | None = None
) -> DataFrame:
    return join_parent(deals, account_profiles(accounts), "account_id", "id", basis)


def with_owner_profile(deals: DataFrame, users: DataFrame) -> DataFrame:
    return join_parent(deals, owner_profiles(users), "owner_id", "id")


def with_every_lead(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Left-join converted leads: one row per deal and lead, or one row for a deal without leads."""
    return join_children(deals, _converted_leads(leads), "id", "lead_id")


def with_earliest_lead(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Add ``n_leads`` and the earliest lead, keeping one row per deal. Null lead dates sort last."""
    lead_sort_key = F.struct(
        F.col("lead_created_date").isNull().alias("undated"),
        "lead_created_date",
        "lead_id",
        "lead_source_from_lead",
    )
    earliest_leads = (
        _converted_leads(leads)
        .groupBy("id")
        .agg(F.count("*").alias("n_leads"), F.min(lead_sort_key).alias("lead"))
        .select("id", "n_leads", "lead.*")
        .drop("undated")
    )
    return deals.join(earliest_leads, "id", "left").withColumn(
        "n_leads", F.zeroifnull("n_leads")
    )


def profile_features() -> dict[str, Column]:
    """Return feature expressions for deals joined to their account and owner profiles."""
    return {
        "account_active": flag(F.col("account_active")),
        "owner_active": flag(F.col("owner_active")),
        "owner_tenure_days": elapsed_days(F.col("hire_date"), F.col("created_date")),
    }


def size_and_calendar_features() -> dict[str, Column]:
    """Return size and calendar feature expressions for deals joined to their account profile."""
    amount = F.col("amount")
    revenue = F.col("annual_revenue")
    employee_count = F.col("employee_count")
    return {
        **calendar_parts(F.col("created_date"), "created"),
        "amount_log": clipped_log(amount),
        "revenue_log": clipped_log(revenue),
        "emp_log": clipped_log(employee_count),
        "amount_revenue_ratio": offset_ratio(amount, revenue),
        "amount_per_employee": offset_ratio(amount, employee_count),
    }


def lead_features() -> dict[str, Column]:
    """Return feature expressions for deals joined to their lead."""
    return {
        "lead_age_days": elapsed_days(F.col("lead_created_date"), F.col("created_date"))
    }


def _converted_leads(leads: DataFrame) -> DataFrame:
    return leads.filter(F.col("converted_opportunity_id").isNotNull()).select(
        F.col("converted_opportunity_id").alias("id"),
        F.col("id").alias("lead_id"),
        F.col("lead_source").alias("lead_source_from_lead"),
        F.col("created_date").alias("lead_created_date"),
    )
