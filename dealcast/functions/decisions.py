"""Column expressions for applying decision thresholds to win probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealcast.schema import LOST, WON

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds range from 0.20 to 0.81. The step is 0.01 plus the floating-point error of
# adding it to the start value, so that the candidates exactly match those in saved manifests.
GRID_START = 0.2
GRID_STEP = (GRID_START + 0.01) - GRID_START
GRID_SIZE = 62


def grid_threshold(index: Column) -> Column:
    """Return the candidate threshold at a zero-based grid index."""
    return F.lit(GRID_START) + index * F.lit(GRID_STEP)


def thresholds_reached(score: Column) -> Column:
    """Count the candidate thresholds at or below the score without scanning the grid."""
    nearest_index = F.rint((score - GRID_START) / GRID_STEP).cast("int")
    n_reached = nearest_index + (score >= grid_threshold(nearest_index)).cast("int")
    return F.greatest(F.lit(0), F.least(F.lit(GRID_SIZE), n_reached))


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]. The result is never null.

    NaN is checked separately because Parquet min/max statistics exclude it, so a pushed-down
    range filter would miss it.
    """
    return score.isNotNull() & ~F.isnan(score) & score.between(0.0, 1.0)


def prediction_columns(score: Column, threshold: Column | float) -> dict[str, Column]:
    """Build ``predicted_class`` and ``predicted_label``. Scores >= the threshold count as won."""
    predicted_won = score >= threshold
    return {
        "predicted_class": predicted_won.cast("int"),
        "predicted_label": F.when(predicted_won, WON).otherwise(LOST),
    }


def slugify_column(model_name: Column) -> Column:
    """Apply the equivalent of :func:`dealcast.schema.slugify` to a column."""
    return F.translate(F.lower(model_name), " ", "_")
