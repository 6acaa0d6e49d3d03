"""DuckDB reference queries for each streaming job's output after all input is processed."""

from dealcast.jobs.features_sql import RUNNING_ORDERS_SQL, TARGET_SQL
from dealcast.jobs.history_sql import ACCOUNT_EVENTS_SQL
from dealcast.jobs.incremental_sql import (
    DEAL_COLUMNS_SQL,
    LATEST_UPDATES_SQL,
    MERGED_OPPORTUNITIES_SQL,
)
from dealcast.jobs.ingest_sql import typed_lines_sql
from dealcast.jobs.score_reports_sql import (
    CONFUSION_COUNTS_SQL,
    THRESHOLDED_SCORES_SQL,
    MCC_SQL,
)

TYPED_ORDERS_SQL = f"""
SELECT line_id, id, account_id, created_date, total_amount
FROM ({typed_lines_sql("order.csv")}) WHERE accepted AND created_date IS NOT NULL
"""

CURRENT_DEALS_SQL = f"""
SELECT {DEAL_COLUMNS_SQL}, update_id, modified_at, {TARGET_SQL} AS target, n_versions
FROM ({LATEST_UPDATES_SQL}) JOIN (
    SELECT id, count(DISTINCT update_id) AS n_versions FROM crm_opportunity_updates GROUP BY id
) USING (id)
"""

ACCOUNT_ACTIVITY_SQL = f"""
SELECT account_id, count(*) FILTER (kind = 'contact') AS contact_count,
       count(*) FILTER (is_primary) AS primary_contact_count,
       count(*) FILTER (kind = 'order') AS order_count, sum(money)::DOUBLE AS order_value,
       max(created_date) AS last_activity
FROM ({ACCOUNT_EVENTS_SQL}) GROUP BY account_id
"""

ALL_DEALS_PRIOR_ORDERS_SQL = f"""
SELECT d.id, d.account_id, d.created_date, coalesce(o.n, 0) AS prior_order_count,
       coalesce(o.total, 0) AS prior_order_value
FROM crm_opportunities d ASOF LEFT JOIN ({RUNNING_ORDERS_SQL}) o
    ON o.account_id = d.account_id AND o.created_date < d.created_date
"""

CURRENT_SOURCE_WIN_RATES_SQL = f"""
WITH deals AS (SELECT lead_source, {TARGET_SQL} AS target FROM ({MERGED_OPPORTUNITIES_SQL}))
SELECT lead_source, count(*) AS n_closed, count(*) FILTER (target = 1) AS n_won,
       (n_won + 10 * (SELECT avg(target) FROM deals)) / (n_closed + 10) AS win_rate
FROM deals WHERE target IS NOT NULL AND lead_source IS NOT NULL GROUP BY lead_source
"""

MONTHLY_METRICS_SQL = f"""
SELECT run_id, model_name, date_trunc('month', created_date)::DATE AS month_start,
       {CONFUSION_COUNTS_SQL}, (tp + tn) / count(*) AS accuracy, {MCC_SQL} AS mcc
FROM ({THRESHOLDED_SCORES_SQL}) GROUP BY run_id, model_name, month_start
"""
