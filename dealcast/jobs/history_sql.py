"""DuckDB reference queries for the history jobs."""

from dealcast.jobs.features_sql import (
    CLOSED_DEALS_SQL,
    DEAL_FEATURES_SQL,
    EARLIEST_LEAD_SQL,
    ORDERS_SQL,
    RUNNING_CONTACTS_SQL,
    RUNNING_ORDERS_SQL,
)
from dealcast.plans.outcomes import OUTCOME_FEATURES

PRIOR_CONTACTS_SQL = f"""
SELECT d.id, d.account_id, d.created_date, d.target, coalesce(c.n, 0) AS prior_contact_count,
       coalesce(c.n_primary, 0) AS prior_primary_contact_count
FROM ({CLOSED_DEALS_SQL}) d ASOF LEFT JOIN ({RUNNING_CONTACTS_SQL}) c
    ON c.account_id = d.account_id AND c.created_date < d.created_date
"""

PRIOR_ORDERS_SQL = f"""
SELECT d.id, d.account_id, d.created_date, d.target, coalesce(o.n, 0) AS prior_order_count,
       coalesce(o.total, 0) AS prior_order_value
FROM ({CLOSED_DEALS_SQL}) d ASOF LEFT JOIN ({RUNNING_ORDERS_SQL}) o
    ON o.account_id = d.account_id AND o.created_date < d.created_date
"""

ACCOUNT_EVENTS_SQL = f"""
SELECT account_id, created_date, 'contact' AS kind, is_primary, 0 AS money
FROM crm_contacts WHERE account_id IS NOT NULL
UNION ALL
SELECT account_id, created_date, 'order', false, money FROM ({ORDERS_SQL})
"""

RUNNING_ACTIVITY_SQL = f"""
SELECT account_id, valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to,
       contact_count, primary_contact_count, order_count, order_value
FROM (
    SELECT DISTINCT account_id, created_date AS valid_from,
           count(*) FILTER (kind = 'contact') OVER so_far AS contact_count,
           count(*) FILTER (is_primary) OVER so_far AS primary_contact_count,
           count(*) FILTER (kind = 'order') OVER so_far AS order_count,
           (sum(money) OVER so_far)::DOUBLE AS order_value
    FROM ({ACCOUNT_EVENTS_SQL}) WINDOW so_far AS (PARTITION BY account_id ORDER BY created_date)
)
"""

QUARTER_SNAPSHOTS_SQL = f"""
WITH grid AS (
    SELECT id AS account_id, unnest(generate_series(
        TIMESTAMP '2020-04-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH)) AS snapshot_date
    FROM crm_accounts
), activity AS (
    SELECT g.account_id, snapshot_date, count(*) FILTER (kind = 'contact') AS contact_count,
           count(*) FILTER (is_primary) AS primary_contact_count,
           count(*) FILTER (kind = 'order') AS order_count,
           coalesce(sum(money), 0)::DOUBLE AS order_value
    FROM grid g LEFT JOIN ({ACCOUNT_EVENTS_SQL}) e
        ON e.account_id = g.account_id AND e.created_date < snapshot_date
    GROUP BY ALL
), closings AS (
    SELECT g.account_id, snapshot_date, count(target) AS closed_deals,
           count(*) FILTER (target = 1) AS won_deals
    FROM grid g LEFT JOIN ({CLOSED_DEALS_SQL}) d
        ON d.account_id = g.account_id AND d.created_date < snapshot_date
        AND d.close_date < snapshot_date
    GROUP BY ALL
)
FROM activity JOIN closings USING (account_id, snapshot_date)
"""


def _win_rate_history_sql(entity: str, key: str, prior_weight: int) -> str:
    return f"""
SELECT id, {key}, target,
       CASE WHEN {key} IS NOT NULL THEN count(*) OVER earlier END AS prior_{entity}_opps,
       CASE WHEN {key} IS NOT NULL THEN count(*) FILTER (target = 1) OVER earlier END
           AS prior_{entity}_wins,
       (prior_{entity}_wins + {prior_weight} * avg(target) OVER ()) / (prior_{entity}_opps + {prior_weight})
           AS prior_{entity}_win_rate
FROM ({CLOSED_DEALS_SQL})
WINDOW earlier AS (
    PARTITION BY {key} ORDER BY created_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


ACCOUNT_WIN_RATES_SQL = _win_rate_history_sql("account", "account_id", 5)
OWNER_WIN_RATES_SQL = _win_rate_history_sql("owner", "owner_id", 10)
SOURCE_WIN_RATES_SQL = _win_rate_history_sql("source", "lead_source", 10)


def _leak_free_win_rates_sql(entity: str, key: str, prior_weight: int) -> str:
    return f"""
SELECT d.id, CASE WHEN d.{key} IS NOT NULL THEN count(e.id) END AS prior_{entity}_opps,
       (coalesce(sum(e.target), 0) + {prior_weight} * (FROM train_rate)) / (prior_{entity}_opps + {prior_weight})
           AS prior_{entity}_win_rate
FROM closed d LEFT JOIN closed e
    ON e.{key} = d.{key} AND e.created_date < d.created_date AND e.close_date < d.created_date
GROUP BY d.id, d.{key}
"""


LEAK_FREE_WIN_RATES_SQL = f"""
WITH closed AS ({CLOSED_DEALS_SQL}), train_rate AS (
    SELECT avg(target) FROM (
        FROM closed
        QUALIFY row_number() OVER (ORDER BY created_date, id) <= count(*) OVER () * 3 // 5)
)
FROM (SELECT id, target FROM closed)
JOIN ({_leak_free_win_rates_sql("account", "account_id", 5)}) USING (id)
JOIN ({_leak_free_win_rates_sql("owner", "owner_id", 10)}) USING (id)
JOIN ({_leak_free_win_rates_sql("source", "lead_source", 10)}) USING (id)
"""

STRICT_DEAL_FEATURES_SQL = f"""
SELECT f.* REPLACE ({", ".join(f"known.{name} AS {name}" for name in OUTCOME_FEATURES)})
FROM ({DEAL_FEATURES_SQL}) f
JOIN ({EARLIEST_LEAD_SQL}) e ON e.id = f.id AND e.lead_id IS NOT DISTINCT FROM f.lead_id
JOIN ({LEAK_FREE_WIN_RATES_SQL}) known ON known.id = f.id
"""
