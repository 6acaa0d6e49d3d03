"""Compare per-block k-NN search with brute force on vectors that stress float32 precision."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealcast.operators.distances import nearest_in_block

SCALES = st.sampled_from([0.0, 1e-25, 1e-9, 1e-4, 1.0, 1e4, 1e9, 1e25])


def to_vector_array(numeric_values, category_indices):
    return pa.StructArray.from_arrays(
        [list(numeric_values), pa.array(list(category_indices), pa.list_(pa.int32()))],
        ["numbers", "places"],
    )


def search(queries, points, radii, k):
    query_table = pa.table(
        {"query": np.arange(len(queries)), "vector": queries, "reach": radii}
    )
    point_table = pa.table(
        {
            "key": [{"id": point_id} for point_id in range(len(points))],
            "label": np.ones(len(points)),
            "cell": np.zeros(len(points)),
            "vector": points,
        }
    )
    neighbors = nearest_in_block(query_table, point_table[::-1], k)
    return [
        (row["query"], row["key"]["id"], row["distance"])
        for row in neighbors.to_pylist()
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    n_points=st.integers(1, 400),
    width=st.sampled_from([1, 3, 88]),
    n_categories=st.sampled_from([0, 1, 8]),
    k=st.sampled_from([1, 5, 31]),
    apart=SCALES,
    spread=SCALES,
    outlier=SCALES,
    on_a_grid=st.booleans(),
    limited=st.booleans(),
)
def test_nearest_in_block_matches_brute_force(
    seed, n_points, width, n_categories, k, apart, spread, outlier, on_a_grid, limited
):
    rng = np.random.default_rng(seed)
    centroids = apart * rng.normal(size=(3, width))
    noise = rng.normal(size=(n_points + 12, width))
    noise = noise.round() if on_a_grid else noise
    vectors = rng.choice(centroids, len(noise)) + spread * noise
    vectors[rng.integers(len(vectors)), 0] += outlier
    vectors[-1, 0] -= outlier
    points = vectors[:n_points]
    queries = vectors[n_points - 1 :]

    # Level -1 represents an unseen category, which one-hot encodes to all zeros.
    query_levels = rng.integers(-1, 3, (len(queries), n_categories))
    point_levels = rng.integers(0, 3, (len(points), n_categories))
    one_hot = np.eye(4, 3)
    categorical_sq_dist = (
        (one_hot[query_levels][:, None] - one_hot[point_levels]) ** 2
    ).sum(axis=(2, 3))
    diffs = queries[:, None] - points
    distances = np.sqrt(
        categorical_sq_dist
        + np.stack([np.einsum("ij,ij->i", diff, diff) for diff in diffs])
    )
    radii = np.quantile(distances, 0.05, axis=1, method="lower")
    radii = radii if limited else np.full(len(queries), np.inf)
    assert search(
        to_vector_array(queries, query_levels),
        to_vector_array(points, point_levels),
        radii,
        k,
    ) == [
        (query, point, query_distances[point])
        for query, query_distances in enumerate(distances)
        for point in query_distances.argsort(kind="stable")[:k]
        if query_distances[point] <= radii[query]
    ]
