"""DuckDB SQL reference queries for the audit jobs."""

from dealcast.jobs.audits import FOREIGN_KEYS
from dealcast.jobs.features_sql import CLOSED_DEALS_SQL, PROFILED_DEALS_SQL


def _link_audit_sql(
    fk_name: str, child_table: str, fk_column: str, parent_table: str
) -> str:
    return f"""
SELECT '{fk_name}' AS link_name, count(*) AS n_rows, count(*) - count(child_key) AS n_null,
       count(child_key) - count(parent_id) AS n_orphan, count(parent_id) AS n_matched,
       count(DISTINCT parent_id) AS n_parents,
       count(DISTINCT parent_id) FILTER (siblings > 1) AS n_multi_parents,
       coalesce(max(siblings), 0) AS max_children
FROM (
    SELECT c.{fk_column} AS child_key, p.id AS parent_id, count(p.id) OVER (PARTITION BY p.id) AS siblings
    FROM {child_table} c LEFT JOIN {parent_table} p ON p.id = c.{fk_column}
)
"""


LINK_AUDIT_SQL = "UNION ALL".join(
    _link_audit_sql(fk_name, *fk_spec) for fk_name, fk_spec in FOREIGN_KEYS.items()
)

SEGMENT_WIN_RATES_SQL = f"""
WITH closed AS (FROM ({PROFILED_DEALS_SQL}) WHERE target IS NOT NULL)
SELECT feature, category, count(*) AS n_deals, count(*) FILTER (target = 1) AS n_won,
       avg(target) AS win_rate,
       (n_won + 10 * (SELECT avg(target) FROM closed)) / (n_deals + 10) AS smoothed_rate,
       coalesce(fsum(amount) FILTER (target = 1), 0) AS won_amount
FROM closed UNPIVOT INCLUDE NULLS (category FOR feature IN (
    lead_source, account_type, industry, billing_state, billing_country,
    owner_role, owner_department))
GROUP BY feature, category
"""


def _leakage_sql(history_kind: str, join_key: str) -> str:
    return f"""
SELECT '{history_kind}' AS history_kind, (SELECT count({join_key}) FROM closed) AS n_deals, count(*) AS n_pairs,
       count(*) FILTER (leaks) AS n_leaking_pairs,
       count(DISTINCT id) FILTER (leaks) AS n_affected_deals, avg(leaks::INT) AS leak_share
FROM (
    SELECT d.id,
           (e.created_date < d.created_date AND e.close_date < d.created_date) IS NOT TRUE AS leaks
    FROM closed d JOIN closed e ON e.{join_key} = d.{join_key} AND e.place < d.place
)
"""


LABEL_LEAKAGE_SQL = f"""
WITH closed AS (
    SELECT *, row_number() OVER (ORDER BY created_date, id) AS place FROM ({CLOSED_DEALS_SQL})
)
{_leakage_sql("account", "account_id")} UNION ALL {_leakage_sql("owner", "owner_id")}
UNION ALL {_leakage_sql("source", "lead_source")}
"""
