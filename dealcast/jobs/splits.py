"""Jobs that split closed deals chronologically into train, validation and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.jobs.inputs import read_closed_deals
from dealcast.operators.splits import (
    with_chronological_index,
    split_by_time_sketch,
    split_chronologically,
)
from dealcast.plans.deals import DEAL_ORDER
from dealcast.schema import TARGET
from dealcast.sources.scratch import resolve_output_folder
from dealcast.sources.tables import write_table


def chronological_split(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the closed deals in chronological order and split them exactly 60/20/20.

    Writes ``splits`` partitioned by split name, so that each split can be read independently.
    """
    indexed_deals = with_chronological_index(_read_deals(spark, source_dir), DEAL_ORDER)
    path = f"{resolve_output_folder(spark, output_dir, 'splits')}/splits"
    columns = ("id", "created_date", TARGET, "row_index", "split_name")
    return write_table(
        indexed_deals.select(*columns), path, partition_by=["split_name"]
    )


def approx_chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the closed deals approximately 60/20/20 at two time cutoffs, without a row index."""
    return split_by_time_sketch(_read_deals(spark, source_dir), "created_date")


def split_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the row count, date range, win rate and balanced class weights of each split.

    Two additional rows cover ``refit`` (train plus validation) and ``all``.
    """
    split = split_chronologically(_read_deals(spark, source_dir), DEAL_ORDER)
    split_names = F.array(split.name, F.when(split.in_refit, "refit"), F.lit("all"))
    n_rows, n_won = F.count("*"), F.sum(TARGET)
    return (
        split.rows.withColumn("split_name", F.explode(split_names))
        .filter(F.col("split_name").isNotNull())
        .groupBy("split_name")
        .agg(
            n_rows.alias("n_rows"),
            n_won.alias("n_won"),
            (n_won / n_rows).alias("win_rate"),
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
            F.try_divide(n_rows, 2 * n_won).alias("weight_won"),
            F.try_divide(n_rows, 2 * (n_rows - n_won)).alias("weight_lost"),
        )
    )


def _read_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_closed_deals(spark, source_dir).select("id", "created_date", TARGET)
