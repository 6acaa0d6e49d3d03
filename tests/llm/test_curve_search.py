import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from dealcast.llm import curve_search, hilbert, queries
from tests.helpers import make_df, sorted_rows, settings
from tests.llm.corpus import records

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, vectors, query_ids, k=10):
    """Validate result ranks and distances, and return mean recall@k against brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits_by_query = defaultdict(list)
    for query_id, rank, neighbour_id, distance in sorted_rows(result_df):
        assert rank == len(hits_by_query[query_id]) + 1
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
        hits_by_query[query_id].append((distance, neighbour_id))
    assert sorted(hits_by_query) == sorted(query_ids)
    recalls = []
    for query_id, hits in hits_by_query.items():
        assert len(hits) == k and hits == sorted(hits)
        ranked_ids = ids[
            np.lexsort((ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        ]
        recalls.append(
            len(
                set(ranked_ids[ranked_ids != query_id][:k])
                & {hit_id for _, hit_id in hits}
            )
            / k
        )
    return np.mean(recalls)


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = [key.tobytes() for key in hilbert.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    ordered_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("outlier_scale", [1.0, 1e12], ids=["plain", "outliers"])
def test_curves_preserve_locality_with_low_intrinsic_dimension(outlier_scale):
    rng = np.random.default_rng(7)
    rotation, _ = np.linalg.qr(rng.normal(size=(64, 64)))
    matrix = rng.normal(size=(10_000, 64)) / np.arange(1, 65) ** 0.7 @ rotation
    matrix[:5] *= outlier_scale
    curves = hilbert.sample_projections(matrix[:2048], n_curves=8, n_axes=16, seed=42)
    positions = np.array(
        [np.lexsort(curve.keys(matrix).T[::-1]).argsort() for curve in curves]
    )
    gaps = []
    for query_id in range(5_000, 5_200):
        nearest = np.linalg.norm(matrix - matrix[query_id], axis=1).argsort()[1:11]
        gaps.extend(
            np.abs(positions[:, nearest] - positions[:, [query_id]]).min(axis=0)
        )
    assert np.quantile(gaps, 0.95) < 300


@pytest.mark.parametrize(
    "sample", [[[1.0, 2.0]], [[1.0, 2.0]] * 3, [[1e200, 0.0], [0.0, 1e-200]]]
)
def test_projections_are_finite_for_degenerate_samples(sample):
    for curve in hilbert.sample_projections(
        np.array(sample), n_curves=3, n_axes=16, seed=42
    ):
        assert np.isfinite(curve.projection).all() and np.isfinite(curve.offset).all()


def test_search_embeddings_meets_recall_target(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in records(medium_dir, "embeddings")
    }
    result_df = queries.search_embeddings(spark, medium_dir)
    assert (
        validate_and_compute_recall(
            result_df, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_recall_holds_for_unsampled_queries_with_narrow_windows(spark, caplog):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(8000, 4)) @ rng.normal(size=(4, 32))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, *vectors.items())
    query_df = vectors_df.filter("vec_id % 10 = 0")
    caplog.set_level("INFO", curve_search.__name__)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        result_df = curve_search.nearest_neighbours(
            vectors_df, query_df, sample_queries=100
        )
    assert validate_and_compute_recall(result_df, vectors, range(0, 8000, 10)) >= 0.9
    ((window_radius, _),) = (
        record.args for record in caplog.records if record.name == curve_search.__name__
    )
    assert window_radius < 200


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *[(10, [4.0, 4.0])] * 2,
        (11, [4.0, 9.0]),
        *((vec_id, [1.0, 0.0]) for vec_id in range(100, 400)),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, *rows)
    query_df = vectors_df.filter("vec_id < 11 OR vec_id IN (100, 399)")
    result_df = curve_search.nearest_neighbours(vectors_df, query_df, k=2)
    assert sorted_rows(result_df) == [
        (10, 1, 11, 5.0),
        (10, 2, 100, 5.0),
        (100, 1, 101, 0.0),
        (100, 2, 102, 0.0),
        (399, 1, 100, 0.0),
        (399, 2, 101, 0.0),
    ]


@pytest.mark.parametrize("element", ["float", "double"])
def test_handles_negative_values_and_signed_zeros(spark, element):
    invalid_vectors = [
        [-math.inf, 1.0],
        [-0.0, 0.0],
        [None, None],
        [math.nan, math.nan],
        [None, -1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [-3.0, 0.0]),
        (11, [-3.0, -0.0]),
        (12, [-3.0, -4.0]),
    ]
    vectors_df = make_df(spark, f"vec_id long, embedding array<{element}>", *rows)
    result_df = curve_search.nearest_neighbours(vectors_df, vectors_df, k=1, n_curves=2)
    assert sorted_rows(result_df) == [
        (10, 1, 11, 0.0),
        (11, 1, 10, 0.0),
        (12, 1, 10, 4.0),
    ]


def test_external_query_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, (1, [3.0]), (2, [1.0]))
    result_df = curve_search.nearest_neighbours(
        vectors_df, make_df(spark, VECTORS_SCHEMA, (9, [1.5]))
    )
    assert sorted_rows(result_df) == [(9, 1, 2, 0.5), (9, 2, 1, 1.5)]
