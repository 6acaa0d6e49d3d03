"""Approximate nearest neighbour search using windows on multiple space-filling curves.

Identical vectors are deduplicated into one *point*. Every point gets a key on each curve, and a
range-partitioned sort converts keys to positions. A query's candidates are the points in the window
around each of its positions; the windows are merged and reranked by exact distance on the original
vectors.

The required window width depends on the data, so it is calibrated: a bounded sample of the queries
is searched by brute force, and the smallest width that reaches the target recall on them is used.
Data with low intrinsic dimensionality gets narrow windows, while unstructured data needs wide ones.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.batches import (
    Batches,
    ColumnBatch,
    map_batches,
    concat_ranges,
    find_run_starts,
    stream_groups,
)
from dealcast.llm.frames import (
    estimate_num_partitions,
    salted_left_join,
    with_positions,
)
from dealcast.llm.hilbert import HilbertProjection, sample_projections
from dealcast.session import create_local_dataframe
from dealcast.sources.scratch import materialize, materialized, releasing_shuffles

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

KEYS_PER_SORT_PARTITION = 2_000_000
MIN_BLOCK_POINTS = 32
MAX_BLOCK_POINTS = 4096

# Each curve needs its own shuffle of the vectors. This limits how many are on disk at a time.
CURVES_PER_BATCH = 2

# Approximate upper bound on the elements in a distance matrix or a batch of vector differences.
MAX_MATRIX_ELEMENTS = 2**21

logger = logging.getLogger(__name__)


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    n_curves: int = 8,
    n_axes: int = 16,
    sample_points: int = 2048,
    sample_queries: int = 256,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest candidates for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance
    in double precision. Ties are broken by the smaller id, and a query never matches its own id.
    With ``k`` candidates or fewer, all are returned. The curves are fitted on ``sample_points``
    points, and ``recall`` is measured on ``sample_queries`` queries.

    Rows with a null id are dropped, as are vectors that are null or zero, contain a null or
    non-finite value, or differ from the most common candidate length. Duplicate rows count once.
    Other columns are ignored. The result is empty if either input is empty.
    """
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates, id_column, vector_column)
    queries = _filter_valid_vectors(queries, id_column, vector_column)
    (n_dims,) = candidates.agg(F.mode(F.size("vector"), deterministic=True)).first()
    candidates = candidates.filter(F.size("vector") == n_dims)
    # Fetch one extra neighbour, since a query may match itself.
    n_best = k + 1

    with releasing_shuffles(spark):
        queries = materialize(queries.filter(F.size("vector") == n_dims).distinct())
        if queries.isEmpty():
            return create_local_dataframe(spark, [], RESULT_SCHEMA)
        with materialized(_deduplicate_vectors(candidates, queries, n_best)) as points:
            n_points = points.count()
            sample = points.orderBy("draw").limit(sample_points).toArrow()
            curves = sample_projections(
                _to_matrix(sample["vector"]), n_curves, n_axes, seed
            )
            index = materialize(
                points.join(_compute_curve_positions(points, n_points, curves), "point")
            )
        radius = max(
            _estimate_window_radius(index, n_best, recall, sample_queries), 2 * n_best
        )
        hits = [
            materialize(_search(index, curve_batch, n_points, radius, n_best))
            for curve_batch in batched(range(n_curves), CURVES_PER_BATCH)
        ]
        neighbours = materialize(
            _merge_windows(reduce(DataFrame.union, hits), index, n_best)
        )

    top_k_excluding_self = F.slice(
        F.filter("found", lambda hit: hit["id"] != F.col("id")), 1, k
    )
    hits = salted_left_join(queries, neighbours, "vector", "id").select(
        "id", F.posexplode(top_k_excluding_self)
    )
    return hits.select("id", F.col("pos") + 1, "col.id", "col.score").toDF(
        "query_id", "rank", "vec_id", "score"
    )


def exact_knn(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, n_best: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for each query's nearest points.

    Candidates are shortlisted with a matrix product, allowing a tolerance for rounding error. Their
    exact distances are then computed by direct subtraction.
    """
    sq_norm_sums = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
    approx_sq_distances = sq_norm_sums - 2 * queries @ points.T
    tolerance = sq_norm_sums * (4 * points.shape[1] * np.finfo(float).eps)
    kth = min(n_best, len(points)) - 1
    upper_bound = np.partition(approx_sq_distances + tolerance, kth, axis=1)[
        :, kth, None
    ]
    query_idx, point_idx = np.nonzero(~(approx_sq_distances - tolerance > upper_bound))

    distances = np.empty(len(query_idx))
    chunk_size = max(MAX_MATRIX_ELEMENTS // points.shape[1], 1)
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = np.sqrt(
            ((queries[query_idx[chunk]] - points[point_idx[chunk]]) ** 2).sum(axis=1)
        )
    run_starts = find_run_starts(query_idx)
    n_neighbours = np.minimum(np.diff(run_starts, append=len(query_idx)), n_best)
    top_idx = np.lexsort((ids[point_idx], distances, query_idx))[
        concat_ranges(run_starts, n_neighbours)
    ]
    return query_idx[top_idx], point_idx[top_idx], distances[top_idx]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(F.col(id_column).cast("long"), vector_column).toDF("id", "vector")
    # These functions support codegen, unlike higher-order functions. NaN sorts above every number,
    # and array_contains returns null if the value is absent and the array contains a null.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector").cast("double"))
    has_no_null_or_inf = ~F.array_contains("vector", math.inf)
    return df.filter(
        F.col("id").isNotNull()
        & has_no_null_or_inf
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _deduplicate_vectors(
    candidates: DataFrame, queries: DataFrame, n_best: int
) -> DataFrame:
    """Return each distinct vector with its smallest ids; larger ids would lose every tie-break."""
    combined = candidates.unionByName(
        queries.select("vector").distinct(), allowMissingColumns=True
    )
    # Sorting on the hash first avoids comparing whole vectors.
    hashed = combined.withColumn("draw", F.xxhash64("vector"))
    # Query rows have a null id here and rank first, so keep one extra rank.
    id_rank = F.dense_rank().over(Window.partitionBy("draw", "vector").orderBy("id"))
    return (
        hashed.withColumn("place", id_rank)
        .filter(F.col("place") <= n_best + 1)
        .groupBy("draw", "vector")
        .agg(
            F.collect_set("id").alias("ids"),
            F.min("id").alias("id"),
            F.bool_or(F.col("id").isNull()).alias("asked"),
        )
        .withColumn("point", F.monotonically_increasing_id())
    )


def _compute_curve_positions(
    points: DataFrame, n_points: int, curves: list[HilbertProjection]
) -> DataFrame:
    """Return each point's global positions on the concatenated curves, in curve order."""

    def compute_curve_keys(batches: Batches) -> Iterator[ColumnBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"])
            for curve_idx, curve in enumerate(curves):
                yield {
                    "curve": np.full(len(batch), curve_idx),
                    "key": [key.tobytes() for key in curve.keys(vectors)],
                    "draw": batch["draw"],
                    "point": batch["point"],
                }

    schema = "curve int, key binary, draw long, point long"
    keys = map_batches(
        points.select("vector", "draw", "point"), compute_curve_keys, schema
    )
    n_partitions = estimate_num_partitions(
        points.sparkSession, n_points * len(curves), KEYS_PER_SORT_PARTITION
    )
    with materialized(keys) as keys:
        partitioned = keys.repartitionByRange(n_partitions, *keys.columns)
        ordered = partitioned.sortWithinPartitions(*keys.columns).select("point")
        by_point = with_positions(ordered).groupBy("point")
    # Fixed-width aggregates allow hash aggregation, whereas collect_list would need a sort.
    position = F.col("position")
    position_per_curve = (
        F.max(F.when(position.between(start, start + n_points - 1), position))
        for start in range(0, n_points * len(curves), n_points)
    )
    return by_point.agg(F.array(*position_per_curve).alias("positions"))


def _estimate_window_radius(
    index: DataFrame, n_best: int, recall: float, sample_queries: int
) -> int:
    """Estimate the window radius, in positions, that reaches the target recall on a query sample."""
    sample = index.filter("asked").orderBy("draw").limit(sample_queries).toArrow()
    query_vectors = _to_matrix(sample["vector"])
    query_positions = _to_matrix(sample["positions"], np.int64)

    def brute_force_search(batches: Batches) -> Iterator[ColumnBatch]:
        for batch in batches:
            point_positions = _to_matrix(batch["positions"], np.int64)
            for query_idx, point_idx, distances in _exact_knn_in_chunks(
                query_vectors, batch, n_best
            ):
                min_gaps = np.abs(
                    query_positions[query_idx] - point_positions[point_idx]
                ).min(axis=1)
                yield {
                    "query": query_idx,
                    "score": distances,
                    "id": batch["id"].take(point_idx),
                    "gap": min_gaps,
                }

    candidates = index.filter("id IS NOT NULL").select("id", "vector", "positions")
    hits = map_batches(
        candidates, brute_force_search, "query int, score double, id long, gap long"
    )
    gaps = (
        _keep_top_k(hits, n_best)
        .filter("gap > 0")
        .select("gap")
        .toArrow()["gap"]
        .to_numpy()
    )
    if not len(gaps):
        return 0
    radius = int(np.quantile(gaps, recall, method="higher"))
    logger.info(
        "Windows of %d to either side give a recall of %.3f",
        radius,
        np.mean(gaps <= radius),
    )
    return radius


def _search(
    index: DataFrame, curve_ids: Sequence[int], n_points: int, radius: int, n_best: int
) -> DataFrame:
    """Return the ``score`` and ``ids`` of the nearest points in each ``query``'s windows.

    Only the curves in ``curve_ids`` are searched. Each is split into blocks of bounded size, and a
    query is replicated to every block that its window overlaps. A window at either end of a curve
    is shifted inwards to preserve its width.
    """
    block_size = min(max(radius // 2, MIN_BLOCK_POINTS), MAX_BLOCK_POINTS)
    window_width = min(2 * radius + 1, n_points)
    exploded = index.select("*", F.posexplode("positions").alias("curve", "position"))
    exploded = exploded.filter(F.col("curve").isin(*curve_ids))
    rank = F.col("position") % n_points
    window_start = F.greatest(
        F.least(rank - radius, F.lit(n_points - window_width)), F.lit(0)
    )

    def get_block_id(curve_rank: Column) -> Column:
        """Return the block id. Blocks never span curves, so none contains a point twice."""
        return F.col("curve").cast("long") * n_points + F.floor(curve_rank / block_size)

    candidates = exploded.filter("id IS NOT NULL")
    candidates = candidates.select(
        get_block_id(rank).alias("block"), "vector", "id", "ids"
    )
    window_blocks = F.explode(
        F.sequence(
            get_block_id(window_start), get_block_id(window_start + window_width - 1)
        )
    ).alias("block")
    queries = exploded.filter("asked").select(
        window_blocks, "vector", F.col("point").alias("query")
    )
    blocks = candidates.unionByName(queries, allowMissingColumns=True).repartition(
        "block"
    )
    return map_batches(
        blocks.sortWithinPartitions("block", F.asc_nulls_first("query")),
        partial(_rerank_blocks, n_best=n_best),
        "query long, score double, ids array<long>",
    )


def _merge_windows(hits: DataFrame, index: DataFrame, n_best: int) -> DataFrame:
    """Return each query ``vector`` with the sorted top ``(score, id)`` pairs across its windows."""
    merged = hits.withColumn("id", F.explode("ids")).groupBy("query", "id")
    merged = merged.agg(F.min("score").alias("score"))
    sorted_hits = F.sort_array(F.collect_list(F.struct("score", "id"))).alias("found")
    neighbours = _keep_top_k(merged, n_best).groupBy("query").agg(sorted_hits)
    queries = index.filter("asked").select(F.col("point").alias("query"), "vector")
    return neighbours.join(queries, "query").drop("query")


def _rerank_blocks(batches: Batches, n_best: int) -> Iterator[ColumnBatch]:
    """Buffer each block's candidates, which sort first, then stream its queries against them."""
    for block_batches in stream_groups(batches, "block"):
        candidate_batches = []
        for batch in block_batches:
            n_candidates = batch["query"].null_count
            candidate_batches.append(batch[:n_candidates])
            if n_candidates < len(batch):
                break
        candidates = pa.concat_batches(candidate_batches)
        for query_batch in chain([batch[n_candidates:]], block_batches):
            if len(candidates) and len(query_batch):
                query_vectors = _to_matrix(query_batch["vector"])
                for query_idx, point_idx, distances in _exact_knn_in_chunks(
                    query_vectors, candidates, n_best
                ):
                    queries = query_batch["query"].take(query_idx)
                    ids = candidates["ids"].take(point_idx)
                    yield {"query": queries, "score": distances, "ids": ids}


def _exact_knn_in_chunks(
    queries: np.ndarray, candidates: pa.RecordBatch, n_best: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    points = _to_matrix(candidates["vector"])
    ids = candidates["id"].to_numpy()
    chunk_size = max(MAX_MATRIX_ELEMENTS // len(points), 1)
    for start in range(0, len(queries), chunk_size):
        query_idx, point_idx, distances = exact_knn(
            queries[start : start + chunk_size], points, ids, n_best
        )
        yield start + query_idx, point_idx, distances


def _keep_top_k(hits: DataFrame, n_best: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    return hits.withColumn("place", rank).filter(F.col("place") <= n_best).drop("place")


def _to_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().astype(dtype).reshape(len(list_array), -1)
