"""DuckDB SQL equivalent of the scoring job's upload validation."""

from dealcast.schema import DEAL_ROLES

_FEATURE_PRESENCE_EXPRS = [
    *(
        f"(count(*) FILTER (isfinite({name}::DOUBLE)) > 0)::INT"
        for name in DEAL_ROLES.numeric
    ),
    *(f"(count({name}) > 0)::INT" for name in DEAL_ROLES.categorical),
]

UPLOAD_SUMMARIES_SQL = f"""
SELECT upload_id, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_won,
       count(*) FILTER (target = 0) AS n_lost, n_rows - n_won - n_lost AS n_bad_target,
       {" + ".join(_FEATURE_PRESENCE_EXPRS)} AS n_features, n_bad_target = 0 AS accepted,
       CASE WHEN accepted THEN greatest(n_won, n_lost) / n_rows END AS majority_accuracy
FROM deal_uploads GROUP BY upload_id
"""
