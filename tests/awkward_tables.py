"""Copy the source tables, injecting synthetic edge cases that respect their key constraints."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

from dealcast.schema import TABLES
from tests.helpers import read_source, write_source

# Falls in the daylight saving gap, so it does not exist in the test session's time zone.
HOT_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

SPECIAL_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0]
UNINFORMATIVE_FEATURES = {"lead_age_days": None, "owner_role": None, "emp_log": 0.1}

NON_NULL_COLUMNS = {
    "crm_opportunities": ("id", "created_date"),
    "crm_accounts": ("id",),
    "crm_users": ("id",),
    "crm_leads": ("id",),
    "crm_contacts": ("id", "created_date"),
    "crm_orders": ("id", "created_date"),
    "crm_opportunity_updates": ("update_id", "id", "created_date", "modified_at"),
    "crm_csv_lines": ("line_id", "file_name", "header_text", "line_text"),
    "deal_uploads": ("row_id", "upload_id"),
    "score_log": (
        "score_id",
        "run_id",
        "model_name",
        "deal_id",
        "split_name",
        "created_date",
    ),
    "run_manifests": ("run_id",),
}

# Tables with at-least-once delivery. Rows that share this key are exact duplicates.
NON_UNIQUE_KEYS = {
    "crm_contacts": "id",
    "crm_orders": "id",
    "crm_opportunity_updates": "update_id",
}


def write_edge_case_tables(source_dir: str, folder: Path) -> str:
    """Write the source tables with skew, many duplicates, nulls, NaN and infinities added.

    Each hot value is assigned to about a third of its table's rows.
    """
    rng = random.Random(7)
    deals = read_source(source_dir, "crm_opportunities").to_pylist()
    hot_deal = next(
        row for row in deals if row["stage_name"] == "Closed Won" and row["account_id"]
    )
    hot_account = {"account_id": hot_deal["account_id"], "created_date": HOT_TIMESTAMP}
    hot_values = {
        "crm_opportunities": {**hot_account, "owner_id": None},
        "crm_leads": {"converted_opportunity_id": hot_deal["id"]},
        "crm_contacts": hot_account,
        "crm_orders": hot_account,
        "crm_opportunity_updates": {"id": hot_deal["id"]},
        "deal_uploads": {"created_date": None, "amount": 1000.0},
        "score_log": {"score": 0.5, "model_name": "Home Made"},
    }
    for table, columns in TABLES.items():
        rows = read_source(source_dir, table).to_pylist()
        for row in rows:
            if row == hot_deal:
                continue
            for name, dtype in columns.items():
                if name in hot_values.get(table, {}) and rng.random() < 1 / 3:
                    row[name] = hot_values[table][name]
                elif name not in NON_NULL_COLUMNS[table] and rng.random() < 0.04:
                    row[name] = rng.choice(
                        SPECIAL_DOUBLES if dtype == "double" else [None]
                    )
        if table in NON_UNIQUE_KEYS:
            rows_by_key = {row[NON_UNIQUE_KEYS[table]]: row for row in rows}
            rows = [rows_by_key[row[NON_UNIQUE_KEYS[table]]] for row in rows]
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        if table == "deal_uploads":
            template_row = next(row for row in rows if row["target"] == 1)
            preserved_columns = ("row_id", "upload_id", "created_date", "target")
            rows[::3] = [
                template_row | {name: row[name] for name in preserved_columns}
                for row in rows[::3]
            ]
            rows = [row | UNINFORMATIVE_FEATURES for row in rows]
        rng.shuffle(rows)
        for part in range(3):
            write_source(folder, table, rows[part::3], part)
    return str(folder)
