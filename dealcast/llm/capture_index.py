"""A globally sorted index of web captures, built with an external merge sort.

Each task sorts its input partition and materializes it as a sorted run. The rows are then
range-partitioned into partitions of bounded size, and each partition merges its slices of all runs
with a loser tree. Partitioning uses the full sort key, so the captures of a heavily crawled URL can
span multiple partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.llm.batches import (
    Batches,
    ColumnBatch,
    table_to_columns,
    map_batches,
    find_run_starts,
)
from dealcast.llm.frames import (
    ROW_BITS,
    extract_partition_id,
    estimate_num_partitions,
    extract_row_offset,
)
from dealcast.llm.warc import CAPTURE_COLUMNS
from dealcast.session import create_local_dataframe
from dealcast.sources.scratch import materialize, materialized, releasing_shuffles

CAPTURES_PER_RANGE = 100_000

_SORT_COLUMNS = ("url_key", "timestamp", "tie")
_MAX_ID = 2**63 - 1


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT sort key: ``http://www.A.org/x?b&a#c`` becomes ``org,a)/x?a&b``."""
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"
    lowercase_url = F.lower(F.coalesce(url, F.lit("")))
    authority, path, query = (
        F.regexp_extract(lowercase_url, pattern, group) for group in (1, 2, 3)
    )
    host = F.array_join(
        F.reverse(F.split(F.regexp_replace(authority, r":\d*$", ""), r"\.")), ","
    )
    port = F.regexp_extract(authority, r":(?!80$|443$)\d+$", 0)
    sorted_query = F.when(
        query != "", F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    base_key = F.concat(host, port, F.lit(")"), F.when(path == "", "/").otherwise(path))
    return F.concat_ws("?", base_key, sorted_query)


def build_capture_index(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Sort the rows of :func:`~dealcast.llm.warc.read_archives` by URL key, time and page id.

    Adds ``url_key``, ``timestamp`` (the digits of the date), ``position`` (0-based, across the
    whole index) and ``capture_number`` (1-based, per URL key). Null URLs and dates are treated as
    empty, null ids sort last, and duplicate rows get consecutive positions. The payload and any
    columns not in ``CAPTURE_COLUMNS`` are dropped. Empty input produces an empty index.
    """
    spark = captures.sparkSession
    keyed = captures.select(
        *(
            name
            for name in CAPTURE_COLUMNS
            if name in captures.columns and name != "payload"
        ),
        url_key(F.col("url")).alias("url_key"),
        F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", "").alias("timestamp"),
        F.coalesce("page_id", F.lit(_MAX_ID)).alias("tie"),
    )
    runs = keyed.sortWithinPartitions(*_SORT_COLUMNS).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with releasing_shuffles(spark), materialized(runs) as runs:
        n_ranges = estimate_num_partitions(spark, runs.count(), captures_per_range)
        merged = map_batches(
            runs.repartitionByRange(n_ranges, *_SORT_COLUMNS, "row"),
            _merge_range,
            StructType(list(runs.schema)).add("history_start", "long"),
        )
        index = materialize(
            merged.drop("tie").withColumn("row", F.monotonically_increasing_id())
        )
    return _with_global_positions(index)


def merge_sorted(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """K-way merge ascending runs with a loser tree, using one comparison per level for each item.

    Each internal node stores the run that lost its comparison, so the next item from the winning
    run is only compared along the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    n_runs, sentinel = len(iterators), object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not sentinel and (
            heads[j] is sentinel or heads[i] < heads[j]
        )

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (winner + n_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Batches) -> Iterator[ColumnBatch]:
    buffer = list(batches)
    if not buffer:
        return
    captures = pa.Table.from_batches(buffer)
    # A shuffle does not preserve row order, so first restore each run's order from the row ids.
    row_ids = captures["row"].to_numpy()
    order = np.argsort(row_ids, kind="stable")
    keys = list(
        zip(
            *(captures[name].take(order).to_pylist() for name in _SORT_COLUMNS),
            order.tolist(),
        )
    )
    run_bounds = pairwise([*find_run_starts(row_ids[order] >> ROW_BITS), len(row_ids)])
    merged = captures.take(
        [key[-1] for key in merge_sorted([keys[a:b] for a, b in run_bounds])]
    )

    starts = find_run_starts(merged["url_key"].to_numpy())
    history_start = np.repeat(starts, np.diff(starts, append=len(merged)))
    yield table_to_columns(merged) | {"history_start": history_start}


def _with_global_positions(index: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global positions, collecting one summary row per range."""
    index = index.withColumn("range", extract_partition_id("row"))
    summaries = index.groupBy("range").agg(
        F.count("*"),
        F.sha2(F.min("url_key"), 256),
        F.sha2(F.max("url_key"), 256),
        F.max("history_start"),
    )
    range_offsets = []
    start = 0
    prev_key = None
    prev_key_count = 0
    for range_id, n_rows, first_key, last_key, last_start in sorted(
        summaries.collect()
    ):
        carry_over = prev_key_count if first_key == prev_key else 0
        range_offsets.append(
            {"range": range_id, "start": start, "inherited": carry_over}
        )
        prev_key = last_key
        prev_key_count = n_rows - last_start + (0 if last_start else carry_over)
        start += n_rows
    range_offsets = create_local_dataframe(
        index.sparkSession, range_offsets, "range long, start long, inherited long"
    )

    row_offset = extract_row_offset("row")
    key_start = F.col("history_start")
    position_cols = {
        "position": F.col("start") + row_offset,
        "capture_number": row_offset
        - key_start
        + 1
        + F.when(key_start == 0, F.col("inherited")).otherwise(0),
    }
    numbered = index.join(F.broadcast(range_offsets), "range").withColumns(
        position_cols
    )
    return numbered.drop("range", "row", "history_start", "start", "inherited")
