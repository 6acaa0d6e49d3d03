"""Prepare logged scores from past runs for the evaluation operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.functions.decisions import DEFAULT_THRESHOLD, is_probability
from dealcast.operators.joins import join_lookup
from dealcast.schema import TARGET

MODEL_KEYS = ("run_id", "model_name")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a target of 0 or 1 and a score between 0 and 1."""
    return score_log.filter(F.col(TARGET).isin(0, 1) & is_probability(F.col("score")))


def with_threshold(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add a ``threshold`` column from each model's ``saved_threshold``, defaulting to 0.5."""
    return join_lookup(scores, thresholds, MODEL_KEYS).withColumn(
        "threshold", F.coalesce("saved_threshold", F.lit(DEFAULT_THRESHOLD))
    )
