"""Test that nearest-neighbour searches prune most candidate pairs without losing neighbours."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealcast.operators import cells, distances, neighbours
from dealcast.operators.approximate_neighbours import ApproximateIndex
from dealcast.operators.neighbours import IndexLayout
from tests.test_distances import to_vector_array
from tests.test_neighbours import (
    pairwise_distances,
    to_neighbour_matrices,
    make_points_df,
    make_queries_df,
    build_index,
)


def test_numeric_and_categorical_bounds_prune_most_cells(monkeypatch):
    monkeypatch.setattr(distances, "SWEEP_QUERIES", 64)
    monkeypatch.setattr(distances, "SWEEP_PAIRS", 500)
    rng = np.random.default_rng(11)
    numeric = rng.normal(size=(6_100, 3)).round(1)
    categorical = rng.integers(0, [3, 3, 3, 200], (6_100, 4))
    categorical[:10, 0] = categorical[5:15, 3] = -1
    category_sq_distances = np.where(
        categorical[:100, None] < 0,
        1,
        2 * (categorical[:100, None] != categorical[100:]),
    ).sum(axis=2)
    numeric_diffs = numeric[:100, None] - numeric[100:]
    sq_distances = category_sq_distances + np.stack(
        [cells.squared_norms(diffs) for diffs in numeric_diffs]
    )

    vectors = to_vector_array(numeric, categorical)
    cell_ids = cells.cut_cells(
        vectors[100:], cells.build_split_tree(vectors[100:], 32)
    ).to_numpy()
    keys = [{"id": point_id} for point_id in range(6_000)]
    points = pa.table(
        {"key": keys, "label": cell_ids, "cell": cell_ids, "vector": vectors[100:]}
    )
    points = points.sort_by("cell")
    cell_starts = np.unique(np.sort(cell_ids), True)[1]
    queries = pa.table(
        {"query": np.arange(100), "vector": vectors[:100], "reach": [np.inf] * 100}
    )
    lower_bounds = cells.range_bounds(queries, points, cell_starts)[cell_ids].T
    assert (lower_bounds <= sq_distances).all()
    assert (lower_bounds <= np.sort(sq_distances, axis=1)[:, [4]]).mean() < 0.2

    ids = distances.nearest_in_block(queries, points, 5).flatten()["key.id"].to_numpy()
    np.testing.assert_array_equal(
        ids, np.sqrt(sq_distances).argsort(kind="stable")[:, :5].ravel()
    )


def test_sharded_search_matches_brute_force_for_many_queries(spark):
    rng = np.random.default_rng(12)
    points, queries = (rng.integers(0, 9, (n, 3)).astype(float) for n in (600, 900))
    index = build_index(
        spark, points, 31, IndexLayout(16, 100, 50, 20, shard_points=200)
    )
    ids, _ = to_neighbour_matrices(
        index.nearest(make_queries_df(spark, queries)), len(queries)
    )
    expected = pairwise_distances(queries, points).argsort(axis=1, kind="stable")[
        :, :31
    ]
    np.testing.assert_array_equal(ids, expected)


def test_routes_encode_any_number_of_probed_cells_as_two_thresholds():
    rng = np.random.default_rng(13)
    region_centroids, cell_centroids, query_points = (
        rng.normal(size=(n, 4)) for n in (6, 60, 40)
    )
    clusters = cells.Clusters(
        region_centroids, np.full(6, 10), np.arange(60), cell_centroids, np.full(60, 8)
    )
    vectors = to_vector_array(query_points, np.empty((40, 0), dtype=int))
    in_probed_region = (
        pairwise_distances(query_points, region_centroids).argsort().argsort() < 3
    ).repeat(10, axis=1)
    ranks = (
        np.where(
            in_probed_region, pairwise_distances(query_points, cell_centroids), np.inf
        )
        .argsort()
        .argsort()
    )

    # With eight points per cell, at least four cells must be probed to return 31 neighbours.
    for n_cells, expected_probes in [(1, 4), (25, 25), (60, 30)]:
        routes = pa.Table.from_struct_array(clusters.routes(vectors, 3, n_cells, 31))
        queries = routes.append_column("vector", vectors)
        blocks = (
            pa.table({"cell": cell_ids}) for cell_ids in np.arange(60).reshape(6, 10)
        )
        bounds = np.vstack(
            [clusters.bounds(queries, block, np.arange(10)) for block in blocks]
        )
        np.testing.assert_array_equal(bounds.T == 0, ranks < expected_probes)
        assert routes.nbytes <= 24 * len(query_points)


@pytest.mark.parametrize("n_queries, n_shards", [(20, 4), (40, 2), (200, 1)])
def test_shuffles_at_most_k_candidates_per_query_and_shard(
    spark, monkeypatch, n_queries, n_shards
):
    rng = np.random.default_rng(14)
    points, queries = (rng.normal(size=(n, 12)) for n in (600, n_queries))
    original_best = neighbours.best
    candidate_counts = []

    def spy_best(candidates, k):
        candidate_counts.append(candidates.count())
        return original_best(candidates, k)

    monkeypatch.setattr(neighbours, "best", spy_best)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    index = build_index(
        spark, points, 31, IndexLayout(16, 100, 50, 20, shard_points=100)
    )
    ids, _ = to_neighbour_matrices(
        index.nearest(make_queries_df(spark, queries)), n_queries
    )
    np.testing.assert_array_equal(
        ids, pairwise_distances(queries, points).argsort(axis=1)[:, :31]
    )
    assert candidate_counts[0] <= n_shards * 31 * n_queries


def make_point_block(numeric, categorical, ids, cell_points):
    vectors = to_vector_array(numeric, categorical)
    cell_ids = cells.cut_cells(vectors, cells.build_split_tree(vectors, cell_points))
    keys = pa.StructArray.from_arrays([ids], ["id"])
    return pa.table(
        {"key": keys, "label": cell_ids, "cell": cell_ids, "vector": vectors}
    ).sort_by("cell")


def make_query_batch(numeric, categorical):
    vectors = to_vector_array(numeric, categorical)
    ids = np.arange(len(numeric))
    return pa.table(
        {"query": ids, "vector": vectors, "reach": np.full(len(ids), np.inf)}
    )


def test_queries_skip_blocks_outside_their_search_radius(monkeypatch):
    rng = np.random.default_rng(15)
    numeric = rng.normal(size=(3_120, 3))
    categorical = rng.integers(0, 3, (3_120, 2))
    numeric[:, 0] += 50 * np.append(np.arange(120) % 4, np.arange(3_000) // 500)
    ids_by_block = np.arange(120, 3_120).reshape(6, 500)
    blocks = [
        make_point_block(numeric[ids], categorical[ids], ids, 16)
        for ids in ids_by_block
    ]
    queries = make_query_batch(numeric[:120], categorical[:120]).set_column(
        2, "reach", [np.full(120, 9.0)]
    )
    original_nearest_in_block = distances.nearest_in_block
    query_counts = []

    def spy_nearest_in_block(block_queries, *args):
        query_counts.append(len(block_queries))
        return original_nearest_in_block(block_queries, *args)

    monkeypatch.setattr(distances, "nearest_in_block", spy_nearest_in_block)
    radii, _ = distances.find_nearest_in_blocks(queries, blocks, 5)
    assert query_counts == [30] * 4
    sq_distances = pairwise_distances(numeric[:120], numeric[120:]) ** 2
    sq_distances += 2 * (categorical[:120, None] != categorical[120:]).sum(axis=2)
    np.testing.assert_allclose(
        radii**2, np.sort(sq_distances, axis=1)[:, 4], rtol=1e-12
    )


def test_query_with_unbounded_radius_searches_nearest_cells_first(monkeypatch):
    rng = np.random.default_rng(16)
    numeric = rng.normal(size=(8_200, 2))
    categorical = np.empty((8_200, 0), dtype=int)
    points = make_point_block(numeric[200:], categorical[200:], np.arange(8_000), 32)
    expected = pairwise_distances(numeric[:200], numeric[200:]).argsort()[:, :5]
    row_counts = []

    def spy_chunks(n_rows, n_columns):
        row_counts.append(n_rows)
        return cells.chunks(n_rows, n_columns)

    def count_cell_visits():
        row_counts.clear()
        result = distances.nearest_in_block(
            make_query_batch(numeric[:200], categorical[:200]), points, 5
        )
        np.testing.assert_array_equal(result.flatten()["key.id"], expected.ravel())
        # Exclude the last call, which computes distances for the shortlisted candidates.
        return sum(row_counts[:-1])

    monkeypatch.setattr(distances, "chunks", spy_chunks)
    nearest_first_visits = count_cell_visits()
    monkeypatch.setattr(distances, "FIRST_CELLS", (0,))
    assert nearest_first_visits < count_cell_visits() / 2


def test_initial_search_radius_visits_few_cells_regardless_of_block_size(monkeypatch):
    rng = np.random.default_rng(18)
    numeric = rng.normal(size=(8_100, 12))
    categorical = rng.integers(0, 3, (8_100, 2))
    points = make_point_block(numeric[100:], categorical[100:], np.arange(8_000), 64)
    visit_counts = []

    def spy_chunks(n_rows, n_columns):
        visit_counts.append(n_rows)
        return cells.chunks(n_rows, n_columns)

    monkeypatch.setattr(distances, "chunks", spy_chunks)
    monkeypatch.setattr(distances, "SWEEP_QUERIES", 64)
    radii = distances.initial_search_radius(
        make_query_batch(numeric[:100], categorical[:100]), [points], 5
    )
    assert sum(visit_counts) <= 100 * distances.FIRST_CELLS[-1]
    sq_distances = pairwise_distances(numeric[:100], numeric[100:]) ** 2
    sq_distances += 2 * (categorical[:100, None] != categorical[100:]).sum(axis=2)
    radius_ratios = radii / np.sqrt(np.sort(sq_distances, axis=1)[:, 4])
    assert radius_ratios.min() >= 1 and np.median(radius_ratios) < 1.1


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_initial_search_radius_is_upper_bound_with_ties_duplicates_and_outliers(scale):
    rng = np.random.default_rng(19)
    numeric = scale * rng.integers(0, 6, (2_100, 3))
    categorical = rng.integers(0, [2, 40], (2_100, 2))
    numeric[::3], categorical[::3] = numeric[0], categorical[0]
    numeric[[1, 500]], categorical[2] = 1e7 * scale, -1
    queries = make_query_batch(numeric[:100], categorical[:100])
    points = make_point_block(numeric[100:], categorical[100:], np.arange(2_000), 32)
    exact_radii, _ = distances.find_nearest_in_blocks(queries, [points], 31)
    assert (distances.initial_search_radius(queries, [points], 31) >= exact_radii).all()
    for undersized_blocks in ([], [points[:30]]):
        assert np.isinf(
            distances.initial_search_radius(queries, undersized_blocks, 31)
        ).all()
    assert not len(distances.initial_search_radius(queries[:0], [points], 31))


def test_search_shuffles_each_block_once_and_handles_null_or_duplicate_ids(
    spark, monkeypatch
):
    rng = np.random.default_rng(20)
    point_vectors = rng.normal(size=(1_200, 3))
    query_vectors = rng.normal(size=(400, 3))
    key = F.struct(F.expr("nullif(key.id div 2, 0)").alias("id"))
    points_df = make_points_df(spark, point_vectors).withColumn("key", key)
    index = neighbours.NeighbourIndex.build(
        points_df, 1_200, 3, 7, IndexLayout(8, 600, 400, 20)
    )
    original_plan_groups = neighbours.plan_groups
    group_counts = []

    def spy_plan_groups(*args):
        group_plan = original_plan_groups(*args)
        group_counts.append(group_plan[-1])
        return group_plan

    monkeypatch.setattr(neighbours, "plan_groups", spy_plan_groups)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    duplicate_id_queries = make_queries_df(spark, query_vectors).withColumn(
        "query", F.expr("nullif(query div 2, 0)")
    )
    _, nearest_distances = to_neighbour_matrices(
        index.nearest(duplicate_id_queries), 200
    )
    expected = np.sort(
        pairwise_distances(query_vectors, point_vectors).reshape(200, -1)
    )[:, :7]
    np.testing.assert_allclose(nearest_distances, expected, rtol=1e-12)
    assert group_counts[0] <= index.blocks.rows.filter("is_first").count()


def test_block_serialization_compresses_and_round_trips():
    rng = np.random.default_rng(21)
    numeric = rng.normal(size=(2_000, 3))
    categorical = rng.integers(0, 3, (2_000, 8))
    points = make_point_block(numeric, categorical, np.arange(2_000), 64)
    (serialized,) = distances.serialize_table(points)
    assert len(serialized.as_py()) < points.nbytes / 2
    assert distances.unpack(serialized).equals(points)


def test_approximate_search_ranks_candidates_without_window_function(spark, capsys):
    rng = np.random.default_rng(17)
    points, queries = (rng.integers(0, 5, (n, 3)).astype(float) for n in (200, 30))
    index = ApproximateIndex.build(
        make_points_df(spark, points), 200, 3, k=7, recall=0.95
    )
    neighbours_df = index.nearest(make_queries_df(spark, queries))
    all_distances = pairwise_distances(queries, points)
    neighbours_df.explain()
    assert "Window" not in capsys.readouterr().out
    ids, _ = to_neighbour_matrices(neighbours_df, 30)
    np.testing.assert_array_equal(
        ids, all_distances.argsort(axis=1, kind="stable")[:, :7]
    )

    duplicate_id_queries = make_queries_df(spark, queries).withColumn(
        "query", F.expr("nullif(query div 2, 0)")
    )
    _, nearest_distances = to_neighbour_matrices(
        index.nearest(duplicate_id_queries), 15
    )
    np.testing.assert_array_equal(
        nearest_distances, np.sort(all_distances.reshape(15, -1))[:, :7]
    )


@pytest.mark.parametrize("n_copies", [3, 9])
def test_vectors_are_shuffled_only_when_duplicates_exceed_k(spark, capsys, n_copies):
    points_df = make_points_df(
        spark, np.append(np.zeros(n_copies), np.arange(1.0, 6))[:, None]
    )
    with neighbours.without_spare_copies(points_df, 3) as pruned_df:
        pruned_df.explain()
        assert ("Exchange" in capsys.readouterr().out) == (n_copies > 3)
        ids = sorted(row.key.id for row in pruned_df.collect())
    assert ids == [0, 1, 2, *range(n_copies, n_copies + 5)]
