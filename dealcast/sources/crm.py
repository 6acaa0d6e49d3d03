"""Readers for the six CRM source tables used to build features."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.errors import InputError
from dealcast.functions.scalars import outcome
from dealcast.schema import DEAL_ATTRIBUTES
from dealcast.session import map_concurrently
from dealcast.sources.tables import read_table

# Columns required by the feature plans. Table order must match the fields of CrmTables.
REQUIRED_COLUMNS = {
    "crm_opportunities": ("id", *DEAL_ATTRIBUTES),
    "crm_accounts": (
        "id",
        "type",
        "industry",
        "annual_revenue",
        "employee_count",
        "billing_state",
        "billing_country",
        "is_active",
    ),
    "crm_users": ("id", "role", "department", "is_active", "hire_date"),
    "crm_leads": ("id", "converted_opportunity_id", "lead_source", "created_date"),
    "crm_contacts": ("account_id", "created_date", "is_primary"),
    "crm_orders": ("account_id", "created_date", "total_amount"),
}


class CrmTables(NamedTuple):
    opportunities: DataFrame
    accounts: DataFrame
    users: DataFrame
    leads: DataFrame
    contacts: DataFrame
    orders: DataFrame


def read_crm_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one CRM table, selecting only the columns required for features."""
    return read_table(spark, source_dir, table, *REQUIRED_COLUMNS[table])


def read_crm(spark: SparkSession, source_dir: str) -> CrmTables:
    """Read all six tables, failing on missing tables, columns or history timestamps."""
    read = partial(read_crm_table, spark, source_dir)
    crm = CrmTables(*map_concurrently(spark, read, REQUIRED_COLUMNS))
    require_dated_history(crm)
    return crm


def require_dated_history(crm: CrmTables) -> None:
    """Raise ``InputError`` listing the tables where a closed deal, contact or order is undated.

    A null ``created_date`` would sort first and count toward every later row's history. On Parquet
    the check uses the null counts in the file footers, so clean data is not scanned.
    """
    history_tables = {
        "crm_opportunities": crm.opportunities.filter(
            outcome(F.col("stage_name")).isNotNull()
        ),
        "crm_contacts": crm.contacts,
        "crm_orders": crm.orders,
    }
    null_date_dfs = (
        df.filter(F.col("created_date").isNull()).select(F.lit(table).alias("table"))
        for table, df in history_tables.items()
    )
    null_counts = sorted(
        reduce(DataFrame.union, null_date_dfs).groupBy("table").count().collect()
    )
    if null_counts:
        details = ", ".join(f"{count} in {table}" for table, count in null_counts)
        raise InputError(
            f"Rows without created_date cannot be placed in history: {details}"
        )
