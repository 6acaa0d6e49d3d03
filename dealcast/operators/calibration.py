"""Isotonic calibration: a least-squares, non-decreasing map from score to probability per group.

The pool adjacent violators algorithm (PAVA) yields the same blocks regardless of merge order. Each
slice of a group's scores is therefore pooled independently, and a second pass merges the few
remaining blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.operators.joins import join_lookup
from dealcast.operators.slices import plan_slices
from dealcast.schema import TARGET

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of equal-width score bins, used as a join key to look up a score's segment in a mapping.
LOOKUP_BINS = 256

_BLOCK_COLUMNS = ("low", "high", "n_won", "n_rows")


def fit_isotonic(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group's mapping and return its breakpoints as ``score`` and ``probability``."""
    slices = plan_slices(scores, keys, ["score"])
    count_aggs = F.sum(TARGET).alias("n_won"), F.count("*").alias("n_rows")
    blocks = slices.assign(scores.groupBy(*keys, "score").agg(*count_aggs))
    blocks = blocks.withColumns({"low": F.col("score"), "high": F.col("score")})
    for group_cols in dict.fromkeys([tuple(slices.partitioning), tuple(keys)]):
        blocks = blocks.select(*group_cols, *_BLOCK_COLUMNS)
        blocks = blocks.groupBy(*group_cols).applyInArrow(
            pool_adjacent_violators, blocks.schema
        )
    endpoints = F.explode(F.array_distinct(F.array("low", "high"))).alias("score")
    return blocks.select(
        *keys, endpoints, (F.col("n_won") / F.col("n_rows")).alias("probability")
    )


def pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until their win rates are strictly increasing.

    Rates are compared by cross-multiplication to avoid rounding error.
    """
    pooled = []
    for low, high, n_won, n_rows in zip(
        *blocks.sort_by("low").select(_BLOCK_COLUMNS).to_pydict().values()
    ):
        while pooled and pooled[-1][2] * n_rows >= n_won * pooled[-1][3]:
            low, _, prev_n_won, prev_n_rows = pooled.pop()
            n_won = n_won + prev_n_won
            n_rows = n_rows + prev_n_rows
        pooled.append((low, high, n_won, n_rows))
    columns = blocks[: len(pooled)].to_pydict() | dict(
        zip(_BLOCK_COLUMNS, zip(*pooled))
    )
    return pa.table(columns, schema=blocks.schema)


def with_calibration(
    scores: DataFrame, mappings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_probability`` by linear interpolation between the mapping's breakpoints.

    Scores outside the fitted range get the nearest endpoint's value. Groups without a mapping get
    null.
    """
    score_window = Window.partitionBy(*keys).orderBy("score")
    breakpoint_col = F.struct("score", "probability")
    segments_df = mappings.select(
        *keys,
        F.struct(
            breakpoint_col.alias("start"),
            F.lead(breakpoint_col).over(score_window).alias("end"),
        ).alias("piece"),
        F.when(F.row_number().over(score_window) > 1, F.col("score"))
        .otherwise(0.0)
        .alias("since"),
    )
    upper_bound = F.coalesce("piece.end.score", F.lit(1.0))
    bins = F.sequence(
        F.floor(F.col("since") * LOOKUP_BINS), F.floor(upper_bound * LOOKUP_BINS)
    )
    lookup_df = (
        segments_df.withColumn("_bin", F.explode(bins))
        .groupBy(*keys, "_bin")
        .agg(F.collect_list(F.struct("since", "piece")).alias("_pieces"))
    )

    score = F.col("score")
    binned_df = scores.withColumn("_bin", F.floor(score * LOOKUP_BINS))
    segment = F.array_max(F.filter("_pieces", lambda x: x["since"] <= score))["piece"]
    joined_df = join_lookup(binned_df, lookup_df, [*keys, "_bin"]).withColumn(
        "_piece", segment
    )
    start = F.col("_piece.start")
    end = F.col("_piece.end")
    fraction = F.greatest(
        (score - start["score"]) / (end["score"] - start["score"]), F.lit(0.0)
    )
    interpolated = start["probability"] + fraction * F.zeroifnull(
        end["probability"] - start["probability"]
    )
    calibrated = F.least(interpolated, end["probability"]).alias(
        "calibrated_probability"
    )
    return joined_df.select(*scores.columns, calibrated)
