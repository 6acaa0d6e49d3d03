"""DuckDB reference queries for the incremental jobs, each written as a full recompute."""

from dealcast.jobs.features_sql import CLOSED_DEALS_SQL, DEAL_FEATURES_SQL
from dealcast.jobs.history_sql import ACCOUNT_WIN_RATES_SQL, PRIOR_ORDERS_SQL

DEAL_COLUMNS_SQL = "id, account_id, owner_id, amount, lead_source, stage_name, created_date, close_date"

LATEST_UPDATES_SQL = """
FROM crm_opportunity_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, update_id DESC) = 1
"""

MERGED_OPPORTUNITIES_SQL = f"""
SELECT {DEAL_COLUMNS_SQL}, modified_at, IF(known, 'updated', 'inserted') AS change_kind,
       previous_stage
FROM ({LATEST_UPDATES_SQL})
LEFT JOIN (SELECT id, true AS known, stage_name AS previous_stage FROM crm_opportunities) USING (id)
UNION ALL
SELECT {DEAL_COLUMNS_SQL}, NULL, 'untouched', stage_name
FROM crm_opportunities ANTI JOIN crm_opportunity_updates USING (id)
"""

REFRESHED_FEATURES_SQL = f"""
WITH merged AS MATERIALIZED ({MERGED_OPPORTUNITIES_SQL})
SELECT *, id NOT IN (SELECT id FROM ({CLOSED_DEALS_SQL})) AS is_new
FROM ({DEAL_FEATURES_SQL.replace("crm_opportunities", "merged")})
"""

PERIOD_HISTORY_SQL = f"""
SELECT id, o.account_id, IF(created_date < TIMESTAMP '2024-01-01', 1, 2) AS load_no, o.target,
       prior_account_opps, prior_account_wins, prior_order_count, prior_order_value
FROM ({PRIOR_ORDERS_SQL}) o JOIN ({ACCOUNT_WIN_RATES_SQL}) USING (id)
"""
