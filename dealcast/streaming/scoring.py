"""Streaming inference on uploaded deals, and model monitoring from labelled scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.decisions import prediction_columns
from dealcast.functions.metrics import CONFUSION_COLUMNS, confusion_metrics
from dealcast.jobs.inputs import split_crm_features
from dealcast.models import FITTERS, fit_model, prepare_design
from dealcast.models.run_folder import RunFolder
from dealcast.operators.evaluation import compute_confusion_counts
from dealcast.plans.score_log import MODEL_KEYS, filter_valid_scores, with_threshold
from dealcast.plans.uploads import require_features
from dealcast.schema import FEATURES, LOGISTIC_REGRESSION, PROBABILITY
from dealcast.sources.crm import read_crm
from dealcast.sources.manifests import extract_saved_thresholds
from dealcast.sources.scratch import resolve_output_folder
from dealcast.sources.stored import StoredTable
from dealcast.sources.tables import read_table, require_columns
from dealcast.streaming.batches import (
    process_available_batches,
    upsert_available_batches,
    read_stream,
    read_stream_as_stored,
)

_UPLOAD_KEYS = ("row_id", "upload_id")
_PREDICTIONS_SCHEMA = (
    "row_id bigint, upload_id bigint, won_probability double, "
    "predicted_class int, predicted_label string"
)


def score_arriving_uploads(
    spark: SparkSession,
    source_dir: str,
    run_dir: str,
    model_name: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score uploaded deals, labelled or not, with a saved model and append to ``predictions``.

    The model is loaded and the feature columns are validated before the stream starts.
    """
    run = RunFolder(spark, run_dir)
    model = run.load_model(model_name)
    threshold = run.manifest().threshold(model_name)
    uploads = read_stream_as_stored(spark, source_dir, "deal_uploads")
    require_columns(uploads, _UPLOAD_KEYS, "deal_uploads")
    require_features(uploads, model.encoding.roles)
    folder = resolve_output_folder(spark, output_dir, "upload-scoring")
    predictions = StoredTable(spark, f"{folder}/predictions")

    def write_batch(batch: DataFrame, version: int) -> None:
        scored = model.score(batch, *_UPLOAD_KEYS).select(*_UPLOAD_KEYS, PROBABILITY)
        predictions.add(
            scored.withColumns(prediction_columns(F.col(PROBABILITY), threshold)),
            version,
        )

    process_available_batches(uploads, folder, write_batch)
    return predictions.read_or_empty(_PREDICTIONS_SCHEMA)


def stream_upload_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_name: str = LOGISTIC_REGRESSION,
) -> DataFrame:
    """Score incoming uploads with a model trained on the earliest 80% of closed CRM deals.

    The model is fitted and saved on the first run only. Its threshold is not tuned and defaults
    to 0.5.
    """
    folder = resolve_output_folder(spark, output_dir, "upload-scoring")
    run = RunFolder(spark, f"{folder}/run")
    if not run.manifest().document:
        split = split_crm_features(read_crm(spark, source_dir))
        design = prepare_design(split.refit, split.keys)
        run.save_model(model_name, fit_model(design, FITTERS[model_name]))
        run.write_manifest({"features": FEATURES, "models": [model_name]})
    return score_arriving_uploads(spark, source_dir, run.path, model_name, folder)


def stream_monthly_model_metrics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain confusion counts, accuracy and MCC by model and deal month in ``monthly_metrics``."""
    thresholds = extract_saved_thresholds(
        read_table(spark, source_dir, "run_manifests")
    )
    scores = with_threshold(
        filter_valid_scores(read_stream(spark, source_dir, "score_log")), thresholds
    )
    month_start = F.trunc(F.col("created_date").cast("date"), "month")
    keys = (*MODEL_KEYS, "month_start")
    counts = compute_confusion_counts(
        scores.withColumn("month_start", month_start), keys
    )
    metrics = counts.withColumns(confusion_metrics()).select(
        *keys, *CONFUSION_COLUMNS, "accuracy", "mcc"
    )
    folder = resolve_output_folder(spark, output_dir, "monthly-metrics")
    return upsert_available_batches(
        metrics, folder, StoredTable(spark, f"{folder}/monthly_metrics", keys)
    )
