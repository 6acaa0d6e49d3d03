"""Evaluation of past runs from their logged scores and manifests.

Only rows with a target of 0 or 1 and a score from 0 to 1 are evaluated. A model's *saved*
threshold is the one in its run's manifest, or 0.5 if the manifest does not specify one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.decisions import (
    prediction_columns,
    is_probability,
    slugify_column,
)
from dealcast.functions.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    class_report_rows,
    confusion_rows,
    round_metrics,
)
from dealcast.operators import calibration, evaluation, ranking
from dealcast.operators.thresholds import sweep_thresholds, tune_thresholds
from dealcast.plans.score_log import MODEL_KEYS, filter_valid_scores, with_threshold
from dealcast.schema import PREVIEW_ROWS, TARGET
from dealcast.session import run_concurrently
from dealcast.sources import files
from dealcast.sources.csv_files import LEADERBOARD_HEADERS, write_csv
from dealcast.sources.manifests import (
    SPLIT_SIZES,
    parse_manifests,
    extract_saved_thresholds,
)
from dealcast.sources.scratch import materialize, resolve_output_folder
from dealcast.sources.tables import read_as_stored, read_table, write_table

SPLIT_KEYS = (*MODEL_KEYS, "split_name")
LEADERBOARD_COLUMNS = (*MODEL_KEYS, "model_rank", "n_rows", "threshold", *METRICS)


def read_run_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise all run manifests, including corrupt ones, and list features missing in uploads."""
    upload_columns = read_as_stored(spark, source_dir, "deal_uploads").columns
    return parse_manifests(read_table(spark, source_dir, "run_manifests")).select(
        "run_id",
        "readable",
        *SPLIT_SIZES,
        "winner",
        F.size("features").alias("n_features"),
        F.size("results").alias("n_results"),
        F.filter("features", lambda name: ~name.isin(upload_columns)).alias(
            "missing_features"
        ),
    )


def apply_saved_thresholds(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify logged scores as won or lost using each model's saved threshold.

    Each model's predictions are exported as CSV to ``predictions/<model>_predictions``. Rows whose
    score is not a valid probability are written to ``quarantine``.
    """
    score_log = read_table(spark, source_dir, "score_log")
    score = F.col("score")
    predictions = (
        _with_saved_thresholds(
            spark, source_dir, score_log.filter(is_probability(score))
        )
        .withColumn("from_manifest", F.col("saved_threshold").isNotNull())
        .select(
            "score_id", *MODEL_KEYS, "deal_id", "score", "threshold", "from_manifest"
        )
        .withColumns(prediction_columns(score, F.col("threshold")))
    )
    export_name = F.concat(slugify_column(F.col("model_name")), F.lit("_predictions"))
    reason = F.when(score.isNull() | F.isnan(score), "no score").otherwise(
        "score outside 0 to 1"
    )
    invalid_scores = score_log.filter(~is_probability(score)).withColumn(
        "reason", reason
    )
    folder = resolve_output_folder(spark, output_dir, "decisions")
    run_concurrently(
        spark,
        lambda: write_table(invalid_scores, f"{folder}/quarantine"),
        lambda: write_csv(
            predictions.withColumn("export", export_name),
            f"{folder}/predictions",
            partition_by=["export"],
        ),
    )
    files.strip_partition_prefixes(spark, f"{folder}/predictions", "export")
    return predictions


def calibrate_win_probabilities(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each logged model's test scores with isotonic regression fitted on validation.

    The mappings are written to ``calibration``, and the probabilities are computed from that table.
    """
    score_log = read_table(spark, source_dir, "score_log")
    split = F.col("split_name")
    fitted = calibration.fit_isotonic(
        filter_valid_scores(score_log).filter(split == "validation"), MODEL_KEYS
    )
    folder = resolve_output_folder(spark, output_dir, "calibration")
    mappings = write_table(fitted, f"{folder}/calibration")
    test_rows = score_log.filter((split == "test") & is_probability(F.col("score")))
    scores = test_rows.select("score_id", *MODEL_KEYS, "deal_id", "score")
    return calibration.with_calibration(scores, mappings, MODEL_KEYS)


def confusion_matrices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the 2x2 confusion matrix of every logged model on its test rows."""
    counts = evaluation.compute_confusion_counts(
        _read_test_scores_with_thresholds(spark, source_dir), MODEL_KEYS
    )
    return counts.select(*MODEL_KEYS, confusion_rows())


def class_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support by class for every logged model's test rows."""
    counts = evaluation.compute_confusion_counts(
        _read_test_scores_with_thresholds(spark, source_dir), MODEL_KEYS
    )
    return counts.select(*MODEL_KEYS, class_report_rows())


def exact_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every run, model and split, at full score precision."""
    metrics = evaluation.compute_metrics(_read_scores(spark, source_dir), SPLIT_KEYS)
    return metrics.select(*SPLIT_KEYS, "n_won", "n_lost", "auc")


def approx_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bound the ROC AUC of every run, model and split from a histogram, without ranking scores."""
    return evaluation.compute_auc_bounds(_read_scores(spark, source_dir), SPLIT_KEYS)


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's validation confusion counts and accuracy per candidate threshold."""
    sweep = sweep_thresholds(_read_scores(spark, source_dir, "validation"), MODEL_KEYS)
    return sweep.select(
        *MODEL_KEYS, "grid_index", "threshold", *CONFUSION_COLUMNS, "accuracy"
    )


def best_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune each logged model's threshold on validation accuracy and include the accuracy at 0.5."""
    return tune_thresholds(_read_scores(spark, source_dir, "validation"), MODEL_KEYS)


def training_leaderboard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune thresholds on validation, evaluate on test and rank models by accuracy, MCC and AUC.

    Writes ``training_leaderboard`` as CSV in rank order, at full precision.
    """
    tuned_thresholds = best_thresholds(spark, source_dir).select(
        *MODEL_KEYS, F.col("threshold").alias("saved_threshold")
    )
    scores = with_threshold(_read_scores(spark, source_dir, "test"), tuned_thresholds)
    leaderboard = materialize(
        _build_leaderboard(scores, ranking.TRAINING_RANKING).select(
            *LEADERBOARD_COLUMNS
        )
    )
    folder = resolve_output_folder(spark, output_dir, "leaderboard")
    _write_leaderboard(leaderboard, f"{folder}/training_leaderboard")
    return leaderboard


def scoring_leaderboard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each logged model at its saved threshold and rank by accuracy, F1 and AUC.

    Writes ``scoring_leaderboard`` as a human-readable CSV, with metrics rounded to four decimal
    places and thresholds omitted.
    """
    leaderboard = materialize(
        _build_scoring_leaderboard(spark, source_dir).select(*LEADERBOARD_COLUMNS)
    )
    report = leaderboard.drop("threshold").withColumns(round_metrics(*METRICS))
    folder = resolve_output_folder(spark, output_dir, "leaderboard")
    _write_leaderboard(report, f"{folder}/scoring_leaderboard")
    return leaderboard


def winner_vs_majority_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each run's best model and its accuracy gain over the majority-class baseline."""
    winners = _build_scoring_leaderboard(spark, source_dir).filter(
        F.col("model_rank") == 1
    )
    return winners.withColumnRenamed("model_name", "winner").select(
        "run_id",
        "winner",
        "n_rows",
        "n_won",
        "n_lost",
        "accuracy",
        "majority_accuracy",
        "gain",
    )


def prediction_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first 100 test rows per logged model, with label and prediction columns first."""
    preview_rows = ranking.top_n_per_group(
        _read_scores(spark, source_dir, "test"),
        MODEL_KEYS,
        ["created_date", "deal_id", "score_id"],
        PREVIEW_ROWS,
        "preview_no",
    )
    prediction_cols = prediction_columns(F.col("score"), F.col("threshold"))
    predictions = _with_saved_thresholds(spark, source_dir, preview_rows).withColumns(
        prediction_cols
    )
    return predictions.select(
        "deal_id",
        "amount",
        TARGET,
        *prediction_cols,
        "score",
        *MODEL_KEYS,
        "preview_no",
        "score_id",
    )


def metrics_by_lead_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's test metrics by lead source, to find where it is no better than chance."""
    keys = (*MODEL_KEYS, "lead_source")
    metrics = evaluation.compute_metrics(
        _read_test_scores_with_thresholds(spark, source_dir), keys
    )
    return metrics.select(
        *keys, *CONFUSION_COLUMNS, "accuracy", "majority_accuracy", "f1_won", "auc"
    )


def roc_and_precision_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each logged model's ROC and precision-recall curves, one point per distinct score."""
    return evaluation.compute_curve_points(
        _read_scores(spark, source_dir, "test"), MODEL_KEYS
    )


def score_decile_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare predicted and actual win rates by score decile, with lift and cumulative gains."""
    scores = _read_scores(spark, source_dir, "test")
    return evaluation.compute_decile_calibration(scores, MODEL_KEYS, "score_id")


def model_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each pair of models in a run on the same deals, using McNemar's test statistic.

    If a model scored a deal more than once, only the latest score is used.
    """
    is_correct = (F.col("score") >= F.col("threshold")) == (F.col(TARGET) == 1)
    outcomes = (
        _read_test_scores_with_thresholds(spark, source_dir)
        .groupBy(*MODEL_KEYS, "deal_id")
        .agg(F.max_by(is_correct, "score_id").alias("right"))
    )
    return ranking.compare_models(outcomes, ["run_id"], "deal_id")


def _read_scores(
    spark: SparkSession, source_dir: str, split: str | None = None
) -> DataFrame:
    scores = filter_valid_scores(read_table(spark, source_dir, "score_log"))
    return scores.filter(F.col("split_name") == split) if split else scores


def _with_saved_thresholds(
    spark: SparkSession, source_dir: str, scores: DataFrame
) -> DataFrame:
    return with_threshold(
        scores, extract_saved_thresholds(read_table(spark, source_dir, "run_manifests"))
    )


def _read_test_scores_with_thresholds(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    return _with_saved_thresholds(
        spark, source_dir, _read_scores(spark, source_dir, "test")
    )


def _build_leaderboard(scores: DataFrame, rank_by: tuple[str, ...]) -> DataFrame:
    return ranking.rank_models(
        evaluation.compute_metrics(scores, MODEL_KEYS), ["run_id"], rank_by
    )


def _build_scoring_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_leaderboard(
        _read_test_scores_with_thresholds(spark, source_dir), ranking.SCORING_RANKING
    )


def _write_leaderboard(leaderboard: DataFrame, path: str) -> None:
    write_csv(
        leaderboard.orderBy("run_id", "model_rank").withColumnsRenamed(
            LEADERBOARD_HEADERS
        ),
        path,
    )
