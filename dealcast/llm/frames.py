"""Join and row-numbering helpers that stay parallel under key skew."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealcast.session import create_local_dataframe
from dealcast.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores the offset within a partition.
ROW_BITS = 33

# Caps the size of the one-row-per-partition tables that are collected or broadcast here.
MAX_PARTITIONS = 200_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_partition: int
) -> int:
    """Return the shuffle partition count, increased if needed to meet ``rows_per_partition``."""
    return min(
        max(get_shuffle_partitions(spark), math.ceil(n_rows / rows_per_partition)),
        MAX_PARTITIONS,
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies a document even if its id is null or not unique.

    Only duplicate rows share a key. Its type exactly matches that of a materialized key; otherwise
    a join would cast it and trigger another shuffle.
    """
    return F.struct(id_column, F.xxhash64(text_column)).cast(
        "struct<id: long, tag: long>"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, partitioned and sorted so that a join on the key needs no shuffle."""
    row_number_column = unique_column_name(df, "copy")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        df.repartition(key)
        .withColumn(row_number_column, row_number)
        .filter(F.col(row_number_column) == 1)
        .drop(row_number_column)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str | Column
) -> DataFrame:
    """Left-join a lookup table of any size, salting on ``salt_by`` to spread out skewed keys.

    ``lookup_df`` must have one row per key. Each row is replicated only for the salts that occur
    with its key, so rare keys add no overhead. ``df`` is read twice and should be materialized.
    """
    salt_column = unique_column_name(df, "salt")
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(salt_column, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup = salted.select(key, salt_column).distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, salt_column], "left").drop(salt_column)


def extract_partition_id(row_id: str) -> Column:
    return F.shiftright(row_id, ROW_BITS)


def extract_row_offset(row_id: str) -> Column:
    return F.col(row_id).bitwiseAND(2**ROW_BITS - 1)


def with_positions(sorted_df: DataFrame) -> DataFrame:
    """Materialize a globally sorted DataFrame and add a consecutive, zero-based ``position``."""
    materialized_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    materialized_df = materialized_df.withColumn(
        "_partition", extract_partition_id("position")
    )
    partition_sizes = sorted(materialized_df.groupBy("_partition").count().collect())
    offsets = accumulate((size for _, size in partition_sizes), initial=0)
    offsets_df = create_local_dataframe(
        sorted_df.sparkSession,
        (
            {"_partition": partition_id, "_start": start}
            for (partition_id, _), start in zip(partition_sizes, offsets)
        ),
        "_partition long, _start long",
    )
    return (
        materialized_df.join(F.broadcast(offsets_df), "_partition")
        .withColumn("position", F.col("_start") + extract_row_offset("position"))
        .drop("_partition", "_start")
    )
