"""DuckDB reference queries for the exact (non-approximate) preprocessing jobs."""

from dealcast.schema import DEAL_ROLES

_NUMERIC = list(DEAL_ROLES.numeric)
_CATEGORICAL = list(DEAL_ROLES.categorical)

# Shared CTEs, from the split uploads to "encoded", which has one row per upload and vector element.
ENCODING_TABLES_SQL = f"""
labelled AS (
    SELECT *, row_number() OVER (ORDER BY created_date NULLS LAST, row_id)
                  > count(*) OVER () * 4 // 5 AS is_test
    FROM deal_uploads WHERE target IN (0, 1)
), numbers AS (
    SELECT row_id, is_test, target, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (
        SELECT *, unnest({_NUMERIC}) AS feature, unnest([{", ".join(_NUMERIC)}]::DOUBLE[]) AS raw
        FROM labelled)
), categories AS (
    SELECT row_id, is_test, target, created_date, unnest({_CATEGORICAL}) AS feature,
           unnest([{", ".join(_CATEGORICAL)}]) AS category
    FROM labelled
), scaling AS (
    SELECT feature, count(*) - count(x) AS n_missing, count(x) = 0 AS dropped,
           min(middle) AS fill_value, avg(coalesce(x, middle)) AS mean_value,
           IF(min(x) = max(x), 1, stddev_pop(coalesce(x, middle))) AS scale_value
    FROM numbers
    JOIN (SELECT feature, median(x) AS middle FROM numbers WHERE NOT is_test GROUP BY feature)
        USING (feature)
    WHERE NOT is_test GROUP BY feature
), category_counts AS (
    SELECT feature, category, count(*) AS n_rows FROM categories WHERE NOT is_test GROUP BY ALL
), levels AS (
    SELECT c.feature, c.category,
           (row_number() OVER (PARTITION BY c.feature ORDER BY c.category) - 1)::INT AS level_index,
           c.n_rows,
           row_number() OVER (PARTITION BY c.feature ORDER BY c.n_rows DESC, c.category) = 1
               AS is_fill,
           c.n_rows + IF(is_fill, coalesce(gaps.n_rows, 0), 0) AS n_filled
    FROM category_counts c
    LEFT JOIN category_counts gaps ON gaps.feature = c.feature AND gaps.category IS NULL
    WHERE c.category IS NOT NULL
), encoded AS (
    SELECT row_id, is_test, target, [0, list_position({_NUMERIC}, feature), 0] AS place,
           (coalesce(x, fill_value) - mean_value) / scale_value AS x
    FROM numbers JOIN scaling USING (feature) WHERE NOT dropped
    UNION ALL
    SELECT row_id, is_test, target, [1, list_position({_CATEGORICAL}, c.feature), l.level_index],
           coalesce(c.category = l.category, l.is_fill)::DOUBLE
    FROM categories c JOIN levels l ON l.feature = c.feature
)"""

_EVERY_NUMERIC_FEATURE = f"(SELECT unnest({_NUMERIC}) AS feature)"

NUMERIC_SCALING_SQL = f"""
WITH {ENCODING_TABLES_SQL}
SELECT * REPLACE (coalesce(n_missing, 0) AS n_missing, coalesce(dropped, true) AS dropped)
FROM {_EVERY_NUMERIC_FEATURE} LEFT JOIN scaling USING (feature)
"""

CATEGORY_LEVELS_SQL = f"WITH {ENCODING_TABLES_SQL} FROM levels"

DESIGN_MATRIX_SQL = f"""
WITH {ENCODING_TABLES_SQL}
SELECT row_id, is_test, target, list(x ORDER BY place) AS features FROM encoded GROUP BY ALL
"""

UNSEEN_CATEGORIES_SQL = f"""
WITH {ENCODING_TABLES_SQL}
SELECT feature, category, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_won,
       count(*) / (SELECT count(*) FROM labelled WHERE is_test) AS test_share,
       min(created_date) AS first_seen
FROM categories ANTI JOIN levels USING (feature, category)
WHERE is_test AND category IS NOT NULL GROUP BY feature, category
"""

NUMERIC_DRIFT_SQL = f"""
WITH {ENCODING_TABLES_SQL}, fitted AS (
    SELECT feature, avg((x IS NULL)::INT) AS fit_null_share, avg(x) AS fit_mean,
           stddev_pop(x) AS spread, min(x) AS lowest, max(x) AS highest
    FROM numbers WHERE NOT is_test GROUP BY feature
), drift AS (
    SELECT feature, fit_null_share, avg((x IS NULL)::INT) AS test_null_share, fit_mean,
           avg(x) AS test_mean,
           CASE WHEN lowest < highest THEN (avg(x) - fit_mean) / spread END AS mean_shift,
           avg((x < lowest OR x > highest)::INT) AS outside_share
    FROM numbers LEFT JOIN fitted USING (feature)
    WHERE is_test GROUP BY feature, fit_null_share, fit_mean, spread, lowest, highest
)
FROM {_EVERY_NUMERIC_FEATURE} LEFT JOIN drift USING (feature)
"""

CATEGORY_DRIFT_SQL = f"""
WITH {ENCODING_TABLES_SQL}, changes AS (
    SELECT feature, category, count(*) FILTER (NOT is_test) AS n_fit,
           count(*) FILTER (is_test) / (SELECT count(*) FROM labelled WHERE is_test)
               - n_fit / (SELECT nullif(count(*), 0) FROM labelled WHERE NOT is_test) AS change
    FROM categories GROUP BY feature, category
)
SELECT feature, count(category) FILTER (n_fit > 0) AS n_fit_levels,
       count(category) FILTER (n_fit = 0) AS n_new_levels, sum(abs(change)) / 2 AS moved_share,
       first(category ORDER BY abs(change) DESC, category NULLS FIRST) AS top_category,
       first(change ORDER BY abs(change) DESC, category NULLS FIRST) AS top_share_change
FROM changes GROUP BY feature
"""
