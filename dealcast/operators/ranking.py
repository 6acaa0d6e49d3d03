"""Model leaderboards, top-N rows per group and pairwise model comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.schema import MODEL_NAMES

# Metrics used to rank models after training and during scoring, in priority order.
TRAINING_RANKING = ("accuracy", "mcc", "auc")
SCORING_RANKING = ("accuracy", "f1_won", "auc")


def rank_models(
    metrics: DataFrame, keys: Sequence[str], ranking_metrics: Sequence[str]
) -> DataFrame:
    """Add ``model_rank`` (1 is the best in each group) to a table with one row per model.

    Ties on every metric are broken by training order, with unknown models last, sorted by name.
    """
    training_order = F.array_position(F.lit(list(MODEL_NAMES)), F.col("model_name"))
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_last, ranking_metrics),
        F.nullif(training_order, F.lit(0)).asc_nulls_last(),
        "model_name",
    )
    return metrics.withColumn("model_rank", F.row_number().over(window))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so a skewed group
    shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def compare_models(
    outcomes: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Build McNemar's contingency table for each pair of models in a group, on items both scored.

    ``outcomes`` has one row per group, item and ``model_name``, with a boolean ``right`` marking
    correct predictions. Items are first counted by their pattern of outcomes, so model pairs are
    generated once per pattern rather than once per item.
    """
    outcome = F.struct("model_name", "right")
    patterns = (
        outcomes.groupBy(*keys, item_col)
        .agg(F.sort_array(F.collect_list(outcome)).alias("pattern"))
        .groupBy(*keys, "pattern")
        .count()
    )
    later_models = F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    pairs = patterns.select(
        "*", F.posexplode("pattern").alias("place", "a")
    ).withColumn("b", F.explode(later_models))

    def count_items_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    only_a = count_items_where(a_correct & ~b_correct)
    only_b = count_items_where(b_correct & ~a_correct)
    return pairs.groupBy(
        *keys,
        F.col("a.model_name").alias("model_a"),
        F.col("b.model_name").alias("model_b"),
    ).agg(
        F.sum("count").alias("n_deals"),
        count_items_where(a_correct & b_correct).alias("both_right"),
        only_a.alias("only_a_right"),
        only_b.alias("only_b_right"),
        count_items_where(~a_correct & ~b_correct).alias("both_wrong"),
        F.try_divide((only_a - only_b) ** 2, only_a + only_b).alias("mcnemar"),
    )
