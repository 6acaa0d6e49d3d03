"""Compare nearest-neighbour search with brute force, using small blocks to force many cells."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from dealcast.models import fit_model, prepare_design
from dealcast.models.knn import NearestNeighbours
from dealcast.operators import approximate_neighbours
from dealcast.operators.approximate_neighbours import ApproximateIndex
from dealcast.operators.neighbours import IndexLayout, NeighbourIndex, as_numeric_vector
from dealcast.schema import FeatureRoles
from tests.helpers import make_df

SMALL_BLOCKS_LAYOUT = IndexLayout(
    cell_points=100, block_points=150, block_queries=60, min_block_queries=20
)


def make_queries_df(spark, vectors):
    table = pa.table({"query": np.arange(len(vectors)), "vector": list(vectors)})
    return spark.createDataFrame(table).withColumn(
        "vector", as_numeric_vector(F.col("vector"))
    )


def make_points_df(spark, vectors):
    key = F.struct(F.col("query").alias("id")).alias("key")
    return make_queries_df(spark, vectors).select(
        key, F.lit(1).alias("label"), "vector"
    )


def build_index(spark, points, k, layout):
    return NeighbourIndex.build(
        make_points_df(spark, points), len(points), points.shape[1], k, layout
    )


def to_neighbour_matrices(neighbours_df, n_queries):
    """Return the neighbour ID and distance matrices, each with one row per query."""
    table = (
        neighbours_df.orderBy("query", "rank").select("key.id", "distance").toArrow()
    )
    return (column.to_numpy().reshape(n_queries, -1) for column in table.columns)


def pairwise_distances(queries, points):
    return np.stack([np.sqrt(((points - query) ** 2).sum(axis=1)) for query in queries])


@pytest.mark.parametrize(
    "layout", [SMALL_BLOCKS_LAYOUT, IndexLayout()], ids=["many cells", "one cell"]
)
def test_exact_search_handles_ties_duplicates_and_outliers(spark, tmp_path, layout):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 12, (1_200, 3)).astype(float)
    points[::3] = points[0]
    points[7] = 1e6
    queries = np.vstack([rng.integers(-2, 14, (150, 3)), points[:8], [[-1e7, 0, 0]]])
    build_index(spark, points, 31, layout).save(str(tmp_path))

    neighbours_df = NeighbourIndex.load(spark, str(tmp_path)).nearest(
        make_queries_df(spark, queries)
    )
    ids, distances = to_neighbour_matrices(neighbours_df, len(queries))
    expected = pairwise_distances(queries, points)
    np.testing.assert_array_equal(ids, expected.argsort(axis=1, kind="stable")[:, :31])
    np.testing.assert_array_equal(distances, np.sort(expected, axis=1)[:, :31])


def test_queries_far_from_cell_boundaries_find_neighbours_in_own_cell(spark):
    points = np.array([[0.0], [1.0], [2.0], [1_000.0], [1_001.0], [1_002.0]])
    index = build_index(spark, points, 2, IndexLayout(cell_points=3, block_points=3))
    ids, _ = to_neighbour_matrices(
        index.nearest(make_queries_df(spark, points[[0, 5]])), 2
    )
    assert ids.tolist() == [[0, 1], [5, 4]]


def test_search_handles_blocks_with_no_points_or_no_queries(spark):
    points = np.arange(8.0)[:, None] ** 2
    index = build_index(spark, points, 2, IndexLayout(4, 1, 1, 1))
    ids, _ = to_neighbour_matrices(
        index.nearest(make_queries_df(spark, points)), len(points)
    )
    assert ids.tolist() == [[0, 1], *([i, i - 1] for i in range(1, 8))]
    assert index.nearest(make_queries_df(spark, points).limit(0)).isEmpty()


def test_approximate_search_returns_k_neighbours_with_tiny_cells_and_split_regions(
    spark, monkeypatch
):
    monkeypatch.setattr(approximate_neighbours, "CELL_POINTS", 4)
    monkeypatch.setattr(approximate_neighbours, "PART_POINTS", 20)
    rng = np.random.default_rng(7)
    points = rng.standard_cauchy((300, 3))
    queries = rng.standard_cauchy((40, 3))
    index = ApproximateIndex.build(
        make_points_df(spark, points), 300, 3, k=31, recall=0.01
    )

    ids, distances = to_neighbour_matrices(
        index.nearest(make_queries_df(spark, queries)), len(queries)
    )
    assert index.cell_probes < 4 and all(len(set(row)) == 31 for row in ids)
    expected = np.take_along_axis(pairwise_distances(queries, points), ids, axis=1)
    np.testing.assert_allclose(distances, expected, rtol=1e-12)


@pytest.mark.parametrize("k, at_two", [(3, 0.8), (31, 2 / 2.625)])
def test_votes_are_weighted_by_inverse_distance_and_exact_matches_take_precedence(
    spark, k, at_two
):
    train_df = make_df(
        spark, "id int, x int, target int", (1, 0, 0), (2, 1, 1), (3, 3, 1), (4, 10, 0)
    )
    design = prepare_design(train_df, ["id"], FeatureRoles(("x",), ()))
    model = fit_model(
        design, lambda training_data: NearestNeighbours.fit(training_data, k)
    )
    scored = (
        model.score(make_df(spark, "x int", (2,), (0,), (2,))).orderBy("x").collect()
    )
    assert [row.won_probability for row in scored] == pytest.approx(
        [0.0, at_two, at_two]
    )
