"""DuckDB SQL equivalents of the score report jobs."""

from dealcast.schema import MODEL_NAMES

_PARSED_MANIFESTS_SQL = """
SELECT run_id, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
           AS readable,
       IF(readable, body, '{}')::JSON AS doc
FROM run_manifests
"""


def _json_integer_sql(key: str) -> str:
    return f"IF(json_type(doc, '{key}') LIKE '%BIGINT', (doc ->> '{key}')::BIGINT, NULL) AS {key}"


MANIFEST_SUMMARIES_SQL = f"""
SELECT run_id, readable, {_json_integer_sql("train_rows")}, {_json_integer_sql("validation_rows")},
       {_json_integer_sql("test_rows")},
       IF(json_type(doc, 'winner_by_accuracy') = 'VARCHAR', doc ->> 'winner_by_accuracy', NULL)
           AS winner,
       coalesce(json_array_length(doc, 'features'), 0)::INT AS n_features,
       coalesce(json_array_length(doc, 'results'), 0)::INT AS n_results,
       [f FOR f IN (doc ->> '$.features[*]') IF NOT list_contains(available, f)] AS missing_features
FROM (
    SELECT *, (SELECT list(column_name) FROM (DESCRIBE deal_uploads)) AS available
    FROM ({_PARSED_MANIFESTS_SQL})
)
"""

_SAVED_THRESHOLDS_SQL = f"""
SELECT run_id, entry ->> 'ML Model Name' AS model_name,
       IF(json_type(entry, 'Decision Threshold') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          (entry ->> 'Decision Threshold')::DOUBLE, NULL) AS saved
FROM (
    SELECT run_id, unnest(results) AS entry, generate_subscripts(results, 1) AS place
    FROM (SELECT run_id, doc -> '$.results[*]' AS results FROM ({_PARSED_MANIFESTS_SQL}))
)
QUALIFY row_number() OVER (PARTITION BY run_id, model_name ORDER BY place) = 1
"""

_VALID_SCORES_SQL = "FROM score_log WHERE NOT isnan(score) AND score BETWEEN 0 AND 1"
_LABELLED_SCORES_SQL = f"{_VALID_SCORES_SQL} AND target IN (0, 1)"
_TEST_SCORES_SQL = f"{_LABELLED_SCORES_SQL} AND split_name = 'test'"


def _apply_thresholds_sql(
    scores_sql: str, thresholds_sql: str = _SAVED_THRESHOLDS_SQL
) -> str:
    return f"""
WITH thresholds AS MATERIALIZED ({thresholds_sql})
SELECT *, coalesce(saved, 0.5) AS threshold, (score >= threshold)::INT AS predicted_class,
       IF(predicted_class = 1, 'Closed Won', 'Closed Lost') AS predicted_label
FROM ({scores_sql}) LEFT JOIN thresholds USING (run_id, model_name)
"""


THRESHOLDED_SCORES_SQL = _apply_thresholds_sql(_LABELLED_SCORES_SQL)

CONFUSION_COUNTS_SQL = """
count(*) FILTER (target = 0 AND predicted_class = 0) AS tn,
count(*) FILTER (target = 0 AND predicted_class = 1) AS fp,
count(*) FILTER (target = 1 AND predicted_class = 0) AS fn,
count(*) FILTER (target = 1 AND predicted_class = 1) AS tp"""

MCC_SQL = """
coalesce((tp * tn - fp * fn)
    / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0)"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _group_metrics_sql(predictions_sql: str, keys: str = "run_id, model_name") -> str:
    """Build a query for per-group metrics, with AUC from the Mann-Whitney sum of mid-ranks."""
    return f"""
SELECT {keys}, min(threshold) AS threshold, {CONFUSION_COUNTS_SQL},
       count(*) AS n_rows, tp + fn AS n_won, tn + fp AS n_lost, (tp + tn) / n_rows AS accuracy,
       greatest(n_won, n_lost) / n_rows AS majority_accuracy,
       {_safe_divide_sql("tp", "tp + fp")} AS precision_won, {_safe_divide_sql("tp", "tp + fn")} AS recall_won,
       {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1_won,
       {_safe_divide_sql("tn", "tn + fn")} AS precision_lost, {_safe_divide_sql("tn", "tn + fp")} AS recall_lost,
       {_safe_divide_sql("2 * tn", "2 * tn + fp + fn")} AS f1_lost, {MCC_SQL} AS mcc,
       (sum(target * mid_rank) - n_won * (n_won + 1) / 2) / nullif(n_won * n_lost, 0) AS auc
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM ({predictions_sql}) WINDOW upwards AS (PARTITION BY {keys} ORDER BY score)
)
GROUP BY {keys}
"""


def _rank_models_sql(predictions_sql: str, tiebreak_metric: str) -> str:
    return f"""
SELECT *, (row_number() OVER (
    PARTITION BY run_id
    ORDER BY accuracy DESC, {tiebreak_metric} DESC, auc DESC NULLS LAST,
             list_position({list(MODEL_NAMES)}, model_name) NULLS LAST, model_name
))::INT AS model_rank
FROM ({_group_metrics_sql(predictions_sql)})
"""


DECISIONS_SQL = f"""
SELECT score_id, run_id, model_name, deal_id, score, threshold, saved IS NOT NULL AS from_manifest,
       predicted_class, predicted_label
FROM ({_apply_thresholds_sql(_VALID_SCORES_SQL)})
"""

CONFUSION_MATRICES_SQL = f"""
SELECT run_id, model_name, unnest([0, 1]) AS actual_class, unnest([tn, fn]) AS predicted_lost,
       unnest([fp, tp]) AS predicted_won
FROM ({_group_metrics_sql(_apply_thresholds_sql(_TEST_SCORES_SQL))})
"""


def _report_column_sql(metric: str) -> str:
    lost_col = f"{metric}_lost"
    won_col = f"{metric}_won"
    averages = f"({lost_col} + {won_col}) / 2, ({lost_col} * n_lost + {won_col} * n_won) / n_rows"
    return f"unnest([{lost_col}, {won_col}, accuracy, {averages}]) AS {metric}_value"


CLASS_REPORTS_SQL = f"""
SELECT run_id, model_name,
       unnest(['Closed Lost', 'Closed Won', 'accuracy', 'macro avg', 'weighted avg']) AS report_row,
       {_report_column_sql("precision")}, {_report_column_sql("recall")}, {_report_column_sql("f1")},
       unnest([n_lost, n_won, n_rows, n_rows, n_rows]) AS support
FROM ({_group_metrics_sql(_apply_thresholds_sql(_TEST_SCORES_SQL))})
"""

EXACT_AUC_SQL = f"""
SELECT run_id, model_name, split_name, n_won, n_lost, auc
FROM ({_group_metrics_sql(THRESHOLDED_SCORES_SQL, "run_id, model_name, split_name")})
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, model_name, grid_index, threshold, {CONFUSION_COUNTS_SQL},
       (tp + tn) / count(*) AS accuracy
FROM (
    SELECT *, 0.2e0 + grid_index * ((0.2e0 + 0.01e0) - 0.2e0) AS threshold,
           (score >= threshold)::INT AS predicted_class
    FROM (SELECT *, unnest(range(62))::INT AS grid_index {_LABELLED_SCORES_SQL} AND split_name = 'validation')
)
GROUP BY run_id, model_name, grid_index, threshold
"""

BEST_THRESHOLDS_SQL = f"""
SELECT run_id, model_name, n_rows, grid_index, threshold, accuracy, default_accuracy
FROM ({THRESHOLD_SWEEP_SQL}) JOIN (
    SELECT run_id, model_name, count(*) AS n_rows,
           avg(((score >= 0.5)::INT = target)::INT) AS default_accuracy
    {_LABELLED_SCORES_SQL} AND split_name = 'validation' GROUP BY ALL
) USING (run_id, model_name)
QUALIFY row_number() OVER (PARTITION BY run_id, model_name ORDER BY tp + tn DESC, grid_index) = 1
"""

_TUNED_THRESHOLDS_SQL = (
    f"SELECT run_id, model_name, threshold AS saved FROM ({BEST_THRESHOLDS_SQL})"
)

_LEADERBOARD_SELECT_SQL = """
SELECT run_id, model_name, model_rank, n_rows, threshold, accuracy, auc, precision_won, recall_won,
       f1_won, mcc"""

TRAINING_LEADERBOARD_SQL = f"{_LEADERBOARD_SELECT_SQL} FROM ({_rank_models_sql(_apply_thresholds_sql(_TEST_SCORES_SQL, _TUNED_THRESHOLDS_SQL), 'mcc')})"

SCORING_LEADERBOARD_SQL = f"{_LEADERBOARD_SELECT_SQL} FROM ({_rank_models_sql(_apply_thresholds_sql(_TEST_SCORES_SQL), 'f1_won')})"

WINNERS_SQL = f"""
SELECT run_id, model_name AS winner, n_rows, n_won, n_lost, accuracy, majority_accuracy,
       accuracy - majority_accuracy AS gain
FROM ({_rank_models_sql(_apply_thresholds_sql(_TEST_SCORES_SQL), "f1_won")}) WHERE model_rank = 1
"""

PREDICTION_PREVIEW_SQL = f"""
SELECT deal_id, amount, target, predicted_class, predicted_label, score, run_id, model_name,
       (row_number() OVER (
           PARTITION BY run_id, model_name ORDER BY created_date, deal_id, score_id
       ))::INT AS preview_no,
       score_id
FROM ({_apply_thresholds_sql(_TEST_SCORES_SQL)}) QUALIFY preview_no <= 100
"""

LEAD_SOURCE_METRICS_SQL = f"""
SELECT run_id, model_name, lead_source, tn, fp, fn, tp, accuracy, majority_accuracy, f1_won, auc
FROM ({_group_metrics_sql(_apply_thresholds_sql(_TEST_SCORES_SQL), "run_id, model_name, lead_source")})
"""

CURVE_POINTS_SQL = f"""
SELECT DISTINCT run_id, model_name, dense_rank() OVER downwards AS point_no, score AS cutoff,
       count(*) FILTER (target = 1) OVER downwards AS tp,
       count(*) FILTER (target = 0) OVER downwards AS fp,
       tp / nullif(sum(target) OVER model, 0) AS true_positive_rate,
       fp / nullif(sum(1 - target) OVER model, 0) AS false_positive_rate,
       tp / (tp + fp) AS precision_won
{_TEST_SCORES_SQL}
WINDOW model AS (PARTITION BY run_id, model_name), downwards AS (model ORDER BY score DESC)
"""

DECILE_CALIBRATION_SQL = f"""
SELECT run_id, model_name, decile, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_won,
       avg(score) AS mean_score, avg(target) AS win_rate,
       avg(target) / nullif(min(overall_rate), 0) AS lift,
       max(won_so_far) / nullif(min(all_won), 0) AS captured_share
FROM (
    SELECT *, (10 * (row_number() OVER downwards - 1) // count(*) OVER model + 1)::INT AS decile,
           avg(target) OVER model AS overall_rate, sum(target) OVER model AS all_won,
           sum(target) OVER downwards AS won_so_far
    {_TEST_SCORES_SQL}
    WINDOW model AS (PARTITION BY run_id, model_name),
           downwards AS (model ORDER BY score DESC, score_id)
)
GROUP BY run_id, model_name, decile
"""

MODEL_DISAGREEMENT_SQL = f"""
WITH verdicts AS (
    SELECT run_id, model_name, deal_id, predicted_class = target AS ok FROM ({_apply_thresholds_sql(_TEST_SCORES_SQL)})
    QUALIFY row_number() OVER (PARTITION BY run_id, model_name, deal_id ORDER BY score_id DESC) = 1
)
SELECT run_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_deals,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM verdicts a JOIN verdicts b USING (run_id, deal_id)
WHERE a.model_name < b.model_name GROUP BY run_id, a.model_name, b.model_name
"""
