"""DuckDB SQL reference queries for the feature jobs."""

from dealcast.plans.features import ROW_ID_COLUMNS
from dealcast.schema import FEATURES

TARGET_SQL = "CASE stage_name WHEN 'Closed Won' THEN 1 WHEN 'Closed Lost' THEN 0 END"

LABELLED_DEALS_SQL = f"""
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount), {TARGET_SQL} AS target
FROM crm_opportunities
"""

CLOSED_DEALS_SQL = f"FROM ({LABELLED_DEALS_SQL}) WHERE target IS NOT NULL"

ORDERS_SQL = """
SELECT account_id, created_date,
       CASE WHEN isfinite(total_amount) THEN total_amount::DECIMAL(30, 6) ELSE 0 END AS money
FROM crm_orders WHERE account_id IS NOT NULL
"""

RUNNING_CONTACTS_SQL = """
SELECT DISTINCT account_id, created_date, count(*) OVER so_far AS n,
       count(*) FILTER (is_primary) OVER so_far AS n_primary
FROM crm_contacts WINDOW so_far AS (PARTITION BY account_id ORDER BY created_date)
"""

RUNNING_ORDERS_SQL = f"""
SELECT DISTINCT account_id, created_date, count(*) OVER so_far AS n,
       (sum(money) OVER so_far)::DOUBLE AS total
FROM ({ORDERS_SQL}) WINDOW so_far AS (PARTITION BY account_id ORDER BY created_date)
"""


def _days_between_sql(start: str, end: str) -> str:
    return f"CASE WHEN {start} > {end} THEN 0 ELSE date_sub('day', {start}, {end}) END"


def _log1p_sql(column: str) -> str:
    return f"CASE WHEN {column} < 0 THEN 0 ELSE ln(1e0 + {column}) END"


PROFILED_DEALS_SQL = f"""
SELECT d.*, a.type AS account_type, a.industry, a.employee_count,
       a.billing_state, a.billing_country,
       CASE WHEN isfinite(a.annual_revenue) THEN a.annual_revenue END AS revenue,
       revenue AS annual_revenue,
       (a.is_active IS TRUE)::INT AS account_active, (u.is_active IS TRUE)::INT AS owner_active,
       u.role AS owner_role, u.department AS owner_department,
       {_days_between_sql("u.hire_date", "d.created_date")} AS owner_tenure_days,
       year(d.created_date)::INT AS created_year, month(d.created_date)::INT AS created_month,
       quarter(d.created_date)::INT AS created_quarter,
       (isodow(d.created_date) - 1)::INT AS created_dow,
       {_log1p_sql("d.amount")} AS amount_log, {_log1p_sql("revenue")} AS revenue_log,
       {_log1p_sql("a.employee_count")} AS emp_log,
       d.amount / nullif(revenue + 1, 0) AS amount_revenue_ratio,
       d.amount / nullif(a.employee_count + 1e0, 0) AS amount_per_employee
FROM ({LABELLED_DEALS_SQL}) d
LEFT JOIN crm_accounts a ON a.id = d.account_id
LEFT JOIN crm_users u ON u.id = d.owner_id
"""


def _win_history_sql(history_kind: str, partition_key: str, prior_weight: int) -> str:
    preceding_window = f"""(PARTITION BY {partition_key} ORDER BY created_date, id, lead_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return f"""
    CASE WHEN {partition_key} IS NOT NULL THEN count(target) OVER {preceding_window} END AS prior_{history_kind}_opps,
    (coalesce(sum(target) OVER {preceding_window}, 0) + {prior_weight} * avg(target) OVER ())
        / (prior_{history_kind}_opps + {prior_weight}) AS prior_{history_kind}_win_rate"""


ALL_DEAL_FEATURES_SQL = f"""
SELECT *, {_win_history_sql("account", "account_id", 5)}, {_win_history_sql("owner", "owner_id", 10)},
       {_win_history_sql("source", "lead_source", 10)}
FROM (
    SELECT d.*, l.id AS lead_id, l.lead_source AS lead_source_from_lead,
           {_days_between_sql("l.created_date", "d.created_date")} AS lead_age_days,
           coalesce(c.n, 0) AS prior_contact_count,
           coalesce(c.n_primary, 0) AS prior_primary_contact_count,
           coalesce(o.n, 0) AS prior_order_count, coalesce(o.total, 0) AS prior_order_value
    FROM ({PROFILED_DEALS_SQL}) d
    ASOF LEFT JOIN ({RUNNING_CONTACTS_SQL}) c
        ON c.account_id = d.account_id AND c.created_date < d.created_date
    ASOF LEFT JOIN ({RUNNING_ORDERS_SQL}) o
        ON o.account_id = d.account_id AND o.created_date < d.created_date
    LEFT JOIN crm_leads l ON l.converted_opportunity_id = d.id
)
"""

_SELECT_COLUMNS_SQL = ", ".join([*ROW_ID_COLUMNS, *FEATURES])

DEAL_FEATURES_SQL = f"SELECT {_SELECT_COLUMNS_SQL}, target FROM ({ALL_DEAL_FEATURES_SQL}) WHERE target IS NOT NULL"

OPEN_DEAL_FEATURES_SQL = (
    f"SELECT {_SELECT_COLUMNS_SQL} FROM ({ALL_DEAL_FEATURES_SQL}) WHERE target IS NULL"
)

ENRICHED_CLOSED_DEALS_SQL = f"""
SELECT id, target, account_type, industry, annual_revenue, employee_count, billing_state,
       billing_country, account_active, owner_role, owner_department, owner_active,
       owner_tenure_days
FROM ({PROFILED_DEALS_SQL}) WHERE target IS NOT NULL
"""

SIZE_AND_CALENDAR_SQL = f"""
SELECT id, created_year, created_month, created_quarter, created_dow, amount_log, revenue_log,
       emp_log, amount_revenue_ratio, amount_per_employee
FROM ({PROFILED_DEALS_SQL})
"""

EARLIEST_LEAD_SQL = f"""
SELECT d.id, d.target, count(l.id) OVER (PARTITION BY d.id) AS n_leads, l.id AS lead_id,
       l.lead_source AS lead_source_from_lead,
       {_days_between_sql("l.created_date", "d.created_date")} AS lead_age_days
FROM ({CLOSED_DEALS_SQL}) d LEFT JOIN crm_leads l ON l.converted_opportunity_id = d.id
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY l.created_date NULLS LAST, l.id) = 1
"""
