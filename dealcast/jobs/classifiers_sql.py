"""DuckDB SQL reference queries for the two closed-form classifiers, KNN and naive Bayes."""

from dealcast.jobs.preprocessing_sql import DESIGN_MATRIX_SQL, ENCODING_TABLES_SQL

# Brute-force search: compares every test row with every training row, so use on small tables only.
NEAREST_NEIGHBOUR_SCORES_SQL = f"""
WITH vectors AS MATERIALIZED ({DESIGN_MATRIX_SQL}), nearest AS (
    SELECT row_id, target, unnest(min(neighbour, 31), recursive := true)
    FROM (
        SELECT t.row_id, t.target,
               struct_pack(distance := list_distance(t.features, f.features),
                           neighbour_id := f.row_id, vote := f.target) AS neighbour
        FROM vectors t JOIN vectors f ON t.is_test AND NOT f.is_test
    )
    GROUP BY row_id, target
)
SELECT row_id, target, min(distance) AS nearest_distance, max(distance) AS farthest_distance,
       CASE WHEN min(distance) = 0 THEN avg(vote) FILTER (distance = 0)
            ELSE sum(vote / distance) / sum(1 / distance) END AS won_probability
FROM nearest GROUP BY row_id, target
"""

NAIVE_BAYES_SCORES_SQL = f"""
WITH {ENCODING_TABLES_SQL}, fitting AS MATERIALIZED (FROM encoded WHERE NOT is_test),
smoothing AS (SELECT 1e-9 * max(v) FROM (SELECT var_pop(x) AS v FROM fitting GROUP BY place)),
prior_odds AS (SELECT sum(target) / sum(1 - target) FROM labelled WHERE NOT is_test),
normals AS (
    SELECT place, 2 * target - 1 AS side, avg(x) AS centre, var_pop(x) + (FROM smoothing) AS v
    FROM fitting GROUP BY place, target
)
SELECT *, 1 / (1 + exp(-log_odds)) AS won_probability
FROM (
    SELECT row_id, target,
           ln((FROM prior_odds)) - fsum(side * (ln(v) + (x - centre) ** 2 / v)) / 2 AS log_odds
    FROM encoded JOIN normals USING (place) WHERE is_test GROUP BY row_id, target
)
"""
