"""DuckDB SQL equivalents of the exact split jobs."""

from dealcast.jobs.features_sql import CLOSED_DEALS_SQL

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT id, created_date, target, row_number() OVER (ORDER BY created_date, id) - 1 AS row_index,
       CASE WHEN row_index < count(*) OVER () * 3 // 5 THEN 'train'
            WHEN row_index < count(*) OVER () * 4 // 5 THEN 'validation'
            ELSE 'test' END AS split_name
FROM ({CLOSED_DEALS_SQL})
"""

SPLIT_PROFILE_SQL = f"""
WITH split AS ({CHRONOLOGICAL_SPLIT_SQL})
SELECT split_name, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_won,
       avg(target) AS win_rate, min(created_date) AS first_created,
       max(created_date) AS last_created, n_rows / nullif(2 * n_won, 0) AS weight_won,
       n_rows / nullif(2 * (n_rows - n_won), 0) AS weight_lost
FROM (
    FROM split
    UNION ALL SELECT * REPLACE ('refit' AS split_name) FROM split WHERE split.split_name <> 'test'
    UNION ALL SELECT * REPLACE ('all' AS split_name) FROM split
)
GROUP BY split_name
"""
