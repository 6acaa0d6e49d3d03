"""Model evaluation metrics. Every operator takes *scores* and aggregates them by ``keys``.

Scores are rows with the key columns, ``target`` (0 or 1) and ``score`` (from 0 to 1). Only ranking
the scores needs a sort. It runs in slices to handle skew, since one model can dominate a log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.functions.decisions import DEFAULT_THRESHOLD
from dealcast.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    confusion_metrics,
)
from dealcast.operators.slices import SLICE_COLUMN, plan_slices
from dealcast.schema import TARGET

# With this many equal-width bins, scores in the same bin differ by less than 0.001.
AUC_BINS = 1024
DECILES = 10


def compute_confusion_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, using each row's ``threshold``."""
    won = F.col(TARGET)
    predicted_won = F.col("score") >= F.col("threshold")
    return scores.groupBy(*keys).agg(*confusion_counts(won, 1 - won, predicted_won))


def compute_metrics(
    scores: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Compute confusion counts, derived metrics, the Brier score and the exact AUC per group.

    A ``threshold`` column must be constant within a group; if absent, it defaults to 0.5. ``auc``
    is the fraction of won-lost pairs in which the won row scores higher, with ties counting half.
    It is null unless both classes are present. Pairs are counted within and then across slices,
    never materialized.
    """
    if "threshold" not in scores.columns:
        scores = scores.withColumn("threshold", F.lit(DEFAULT_THRESHOLD))
    slices = plan_slices(scores, keys, ["score"], n_rows)
    won = F.col("won")
    lost = F.col("lost")
    score = F.col("score")
    per_score = slices.assign(_class_counts(scores, [*keys, "threshold", "score"]))
    per_slice = (
        per_score.withColumn(
            "lost_below", _sum_preceding(lost, slices.partitioning, "score")
        )
        .groupBy(*keys, "threshold", SLICE_COLUMN)
        .agg(
            *confusion_counts(won, lost, score >= F.col("threshold")),
            F.sum(won * (F.col("lost_below") + lost / 2)).alias("pairs_within"),
            F.sum(won * (1 - score) ** 2 + lost * score**2).alias("squared_error"),
        )
    )
    n_won = (F.col("tp") + F.col("fn")).cast("double")
    n_lost = F.col("tn") + F.col("fp")
    concordant_pairs = F.col("pairs_within") + n_won * _sum_preceding(
        n_lost, keys, SLICE_COLUMN
    )
    return (
        per_slice.withColumn("pairs", concordant_pairs)
        .groupBy(*keys, "threshold")
        .agg(
            *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS),
            F.try_divide(F.sum("pairs"), F.sum(n_won) * F.sum(n_lost)).alias("auc"),
            (F.sum("squared_error") / F.sum(n_won + n_lost)).alias("brier"),
        )
        .withColumns(confusion_metrics())
    )


def compute_auc_bounds(
    scores: DataFrame, keys: Sequence[str], bins: int = AUC_BINS
) -> DataFrame:
    """Compute lower and upper AUC bounds and their midpoint from a fixed-size histogram.

    Only pairs in the same bin are ambiguous, unless all scores in that bin are equal.
    """
    binned = scores.withColumn("bin", F.floor(F.col("score") * bins))
    all_tied = (F.min("score") == F.max("score")).alias("all_tied")
    per_bin = _class_counts(binned, [*keys, "bin"], all_tied)
    won = F.col("won").cast("double")
    lost = F.col("lost")

    def estimate_auc(ambiguous_weight: float) -> Column:
        weight = F.when(F.col("all_tied"), 0.5).otherwise(ambiguous_weight)
        concordant_pairs = F.sum(won * (F.col("lost_below") + lost * weight))
        return F.try_divide(concordant_pairs, F.sum(won) * F.sum(lost))

    return (
        per_bin.withColumn("lost_below", _sum_preceding(lost, keys, "bin"))
        .groupBy(*keys)
        .agg(
            F.sum("won").alias("n_won"),
            F.sum("lost").alias("n_lost"),
            estimate_auc(0.5).alias("approx_auc"),
            estimate_auc(0.0).alias("auc_low"),
            estimate_auc(1.0).alias("auc_high"),
        )
    )


def compute_curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves with one point per distinct score, highest first."""
    descending = scores.withColumn("descent", -F.col("score"))
    points = _class_counts(descending, [*keys, "descent"])
    slices = replace(plan_slices(descending, keys, ["descent"]), basis=points)
    won, lost = F.col("won"), F.col("lost")
    with_totals = slices.running_totals(
        points,
        before={"points_above": F.lit(1), "won_above": won, "lost_above": lost},
        overall={"n_won": won, "n_lost": lost},
    )
    tp = F.col("won_above") + won
    fp = F.col("lost_above") + lost
    return with_totals.select(
        *keys,
        (F.col("points_above") + 1).alias("point_no"),
        F.abs("descent").alias("cutoff"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, F.col("n_won")).alias("true_positive_rate"),
        F.try_divide(fp, F.col("n_lost")).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_won"),
    )


def compute_decile_calibration(
    scores: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Compare predicted and actual win rates per score decile of each group, highest first."""
    rows = scores.select(*keys, (-F.col("score")).alias("descent"), tie_breaker, TARGET)
    ranked = plan_slices(rows, keys, ["descent", tie_breaker]).running_totals(
        rows, before={"rank": F.lit(1)}, overall={"size": F.lit(1)}
    )
    decile = F.expr(f"CAST({DECILES} * rank DIV size + 1 AS int)").alias("decile")
    deciles = ranked.groupBy(*keys, decile).agg(
        F.count("*").alias("n_rows"),
        F.sum(TARGET).alias("n_won"),
        F.avg(F.abs("descent")).alias("mean_score"),
    )
    window = Window.partitionBy(*keys)
    total_won = F.sum("n_won").over(window)
    total_rows = F.sum("n_rows").over(window)
    win_rate = F.col("n_won") / F.col("n_rows")
    return deciles.withColumns(
        {
            "win_rate": win_rate,
            "lift": F.try_divide(win_rate, total_won / total_rows),
            "captured_share": F.try_divide(
                F.sum("n_won").over(window.orderBy("decile")), total_won
            ),
        }
    )


def _class_counts(
    scores: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    won = F.sum(TARGET)
    lost = F.sum(1 - F.col(TARGET))
    return scores.groupBy(*keys).agg(won.alias("won"), lost.alias("lost"), *aggregates)


def _sum_preceding(value: Column, keys: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
