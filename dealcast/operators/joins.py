"""Joins and aggregations between parent and child tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.slices import SLICE_COLUMN, plan_slices, drop_slice_columns

# Size limits for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024**2

_ROW_HASH = "_row_hash"


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table with one row per key. It is usually tiny, so the keys are skewed.

    A small table is computed once and broadcast, which avoids shuffling ``rows``. A larger one
    uses a shuffle join in which hot keys, including null, are split into slices.
    """
    head = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES:
        small_lookup = rows.sparkSession.createDataFrame(head, lookup.schema)
        return rows.join(F.broadcast(small_lookup), list(keys), "left")
    # Hash the row's values so that it lands in the same slice if its task is retried.
    hashed = rows.withColumn(_ROW_HASH, F.xxhash64("*"))
    slices = plan_slices(hashed, keys, [_ROW_HASH])
    return drop_slice_columns(slices.lookup(slices.assign(hashed), lookup)).drop(
        _ROW_HASH
    )


def filter_by_changed_keys(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key appears in ``changes``.

    An outer or anti join from ``changes`` would shuffle the whole table. With this semi join, Spark
    can broadcast the changed keys when there are few of them, and the table is only scanned.
    """
    return table.join(changes.select(key).distinct(), key, "left_semi")


def join_parent(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    row_id: str,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to its single parent, splitting hot keys, including null, into slices.

    Hot keys are detected in ``basis``, if given: the same rows as stored, before any other joins.
    """
    slices = plan_slices(rows if basis is None else basis, [key], [row_id])
    return drop_slice_columns(slices.lookup(slices.assign(rows), parents))


def join_children(
    parents: DataFrame, children: DataFrame, key: str, child_id: str
) -> DataFrame:
    """Left-join parents to their children, giving one row per child or per childless parent.

    Adaptive query execution cannot split skew on the right side of a left join, so a parent with
    very many children is replicated once for each slice of its children.
    """
    children = children.filter(F.col(key).isNotNull())
    slices = plan_slices(children, [key], [child_id])
    if slices.cuts is None:
        return parents.join(children, key, "left")
    sliced = slices.assign(children).withColumn("_matched", F.lit(True))
    joined = slices.replicate(parents).join(sliced, slices.partitioning, "left")
    return drop_slice_columns(
        joined.filter(F.col("_matched") | (F.col(SLICE_COLUMN) == 0)).drop("_matched")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with any extra aggregates over the key's rows.

    Uses an aggregation rather than a window, so each task reduces its rows before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_last"), *aggregates
    )
    return latest.select("*", "_last.*").drop("_last")


def profile_foreign_key(
    children: DataFrame, key: str, parent_ids: DataFrame
) -> DataFrame:
    """Profile ``children[key]`` against ``parent_ids["id"]`` in one row: nulls, orphans, fan-out."""
    per_key = children.groupBy(F.col(key).alias("id")).agg(
        F.count("*").alias("children")
    )
    joined = per_key.join(
        parent_ids.select("id", F.lit(True).alias("found")), "id", "left"
    )
    n_children = F.col("children")
    has_parent = F.col("found").isNotNull()
    is_null_key = F.col("id").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n_children)), F.lit(0))

    return joined.agg(
        count_rows_where(F.lit(True)).alias("n_rows"),
        count_rows_where(is_null_key).alias("n_null"),
        count_rows_where(~is_null_key & ~has_parent).alias("n_orphan"),
        count_rows_where(has_parent).alias("n_matched"),
        F.count_if(has_parent).alias("n_parents"),
        F.count_if(has_parent & (n_children > 1)).alias("n_multi_parents"),
        F.coalesce(F.max(F.when(has_parent, n_children)), F.lit(0)).alias(
            "max_children"
        ),
    )
