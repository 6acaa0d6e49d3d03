"""Multi-column statistics: moments, medians and category counts.

The columns are unpivoted into ``(feature, value)`` rows, so one pass covers all of them, and each
task aggregates partially before the shuffle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.functions.literals import array_literal
from dealcast.functions.scalars import finite_or_null
from dealcast.operators.columns import as_double_array, quoted
from dealcast.operators.slices import plan_slices
from dealcast.schema import SEED
from dealcast.session import cached

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# A median is bracketed by sample quantiles this many standard errors to either side of it.
BRACKET_ERRORS = 5
MIN_SAMPLE_ROWS = 2_000
_MARGINS = [2.0**-power for power in range(10, 1, -1)]


@dataclass(frozen=True)
class NumericSummary:
    """Exact statistics of one column's finite values, using the population variance."""

    n_missing: int
    count: int
    mean: float
    variance: float
    lowest: float
    highest: float
    median: float


class _MedianBracket(NamedTuple):
    """A range expected to contain a column's median, and an estimate of that median."""

    low: float = -sys.float_info.max
    guess: float = 0.0
    high: float = sys.float_info.max


def unpivot_numeric(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to ``position`` (the index in ``columns``) and ``value`` (null if not finite)."""
    unpivoted_df = df.select(
        *id_cols, F.posexplode(as_double_array(columns)).alias("position", "value")
    )
    return unpivoted_df.withColumn("value", finite_or_null(F.col("value")))


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to ``feature`` (the column name) and ``category`` (its value as a string)."""
    string_casts = (
        f"CAST({quoted(name)} AS string) AS {quoted(name)}" for name in columns
    )
    return df.selectExpr(*id_cols, *string_casts).unpivot(
        list(id_cols), None, "feature", "category"
    )


def sketch_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``n_missing`` and ``approx_median`` per column position in one pass."""
    return (
        unpivot_numeric(df, columns)
        .groupBy("position")
        .agg(
            F.count("value").alias("n_values"),
            (F.count("*") - F.count("value")).alias("n_missing"),
            F.percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("approx_median"),
        )
    )


def summarize_numeric_columns(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, NumericSummary]:
    """Summarize each column that has a finite value, in two passes.

    Spark's ``median`` keeps all distinct values of a column in one task. Here a sample brackets the
    median, and only the values inside the bracket are ranked; the others are just counted (Floyd
    and Rivest, Communications of the ACM 18(3), 1975). If the counts show that the median is
    outside its bracket, that column is ranked in full, so the result is always exact.
    """
    if not (columns and n_rows):
        return {}
    brackets = _sample_brackets(df, columns, n_rows)
    summaries = _summarize_with_brackets(df, brackets, n_rows)
    retry_brackets = {
        name: _MedianBracket(guess=summary.mean)
        for name, summary in summaries.items()
        if not math.isfinite(summary.median)
    }
    return (
        summaries | _summarize_with_brackets(df, retry_brackets, n_rows)
        if retry_brackets
        else summaries
    )


def category_levels(counts_df: DataFrame) -> DataFrame:
    """Derive one-hot levels and a fill value from ``(feature, category, n_rows)`` counts.

    Levels are indexed in code point order. The fill value is the mode (the smallest level on
    ties), and its ``n_filled`` includes the feature's null rows.
    """
    category = F.col("category")
    row_count = F.col("n_rows")
    mode_sort_key = F.struct((-row_count).alias("rarity"), category)
    feature_stats_df = counts_df.groupBy("feature").agg(
        F.min(F.when(category.isNotNull(), mode_sort_key))["category"].alias("fill"),
        F.sum(F.when(category.isNull(), row_count).otherwise(0)).alias("n_null"),
    )
    levels_df = counts_df.filter(category.isNotNull())
    indexed_df = plan_slices(levels_df, ["feature"], ["category"]).running_totals(
        levels_df, {"level_index": F.lit(1)}
    )
    is_fill = category == F.col("fill")
    # Safe to broadcast: there is only one row per feature.
    return indexed_df.join(F.broadcast(feature_stats_df), "feature").select(
        "feature",
        "category",
        F.col("level_index").cast("int"),
        "n_rows",
        is_fill.alias("is_fill"),
        (row_count + F.when(is_fill, F.col("n_null")).otherwise(0)).alias("n_filled"),
    )


def _sample_brackets(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, _MedianBracket]:
    """Bracket each column's median from a sample. Fewer sampled values give a wider margin."""
    fraction = min(1.0, max(MIN_SAMPLE_ROWS, 3 * n_rows ** (2 / 3)) / n_rows)
    probabilities = [0.5 + sign * margin for margin in _MARGINS for sign in (-1, 0, 1)]
    quantiles_df = (
        unpivot_numeric(df.sample(fraction=fraction, seed=SEED), columns)
        .groupBy("position")
        .agg(
            F.count("value"),
            F.expr(
                f"percentile_approx(value, array{tuple(probabilities)}, {SKETCH_ACCURACY})"
            ),
        )
    )
    brackets = dict.fromkeys(columns, _MedianBracket())
    for position, sample_size, quantiles in quantiles_df.collect():
        if sample_size:
            min_margin = (
                BRACKET_ERRORS * 0.5 / math.sqrt(sample_size) + 1 / SKETCH_ACCURACY
            )
            quantile_at = dict(zip(probabilities, quantiles))
            candidates = (
                _MedianBracket(
                    quantile_at[0.5 - margin],
                    quantile_at[0.5],
                    quantile_at[0.5 + margin],
                )
                for margin in _MARGINS
                if margin >= min_margin
            )
            brackets[columns[position]] = next(
                candidates, _MedianBracket(guess=quantile_at[0.5])
            )
    return brackets


def _summarize_with_brackets(
    df: DataFrame, brackets: Mapping[str, _MedianBracket], n_rows: int
) -> dict[str, NumericSummary]:
    """Summarize columns. Values outside a bracket rank as infinite, so a median there is not finite."""
    columns, value = list(brackets), F.col("value")
    low, estimate, high = (
        array_literal(field_values, "double")[F.col("position")]
        for field_values in zip(*brackets.values())
    )
    rank_key = (
        F.when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
    )
    # Center on the estimated median to avoid catastrophic cancellation in the variance.
    offset = value - estimate
    buckets_df = (
        unpivot_numeric(df, columns)
        .groupBy("position", rank_key.alias("ranked"))
        .agg(
            F.count(value).alias("size"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squares"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    size = F.col("size")
    n_below = F.col("below")
    n_total = F.col("total")
    is_median_bucket = (2 * n_below <= n_total) & (2 * (n_below + size) >= n_total)
    mean_offset = F.sum("offsets") / F.sum(size)
    with cached(buckets_df.filter(size > 0)) as non_empty_df:
        summaries = (
            plan_slices(non_empty_df, ["position"], ["ranked"], largest_group=n_rows)
            .running_totals(
                non_empty_df, before={"below": size}, overall={"total": size}
            )
            .groupBy("position")
            .agg(
                n_rows - F.sum(size),
                F.sum(size),
                estimate + mean_offset,
                F.greatest(F.sum("squares") / F.sum(size) - mean_offset**2, F.lit(0.0)),
                F.min("lowest"),
                F.max("highest"),
                F.avg(F.when(is_median_bucket, F.col("ranked"))),
            )
            .collect()
        )
    return {
        columns[position]: NumericSummary(*fields)
        for position, *fields in sorted(summaries)
    }
