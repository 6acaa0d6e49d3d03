"""Test that boosting builds histograms only for each split's smaller child, yet grows the same tree."""

import numpy as np
import pytest

from dealcast.models import boosting, histograms
from dealcast.models.histograms import (
    N_BINS,
    Bins,
    route_to_nodes,
    find_residual_splits,
    compute_residual_histograms,
)


@pytest.mark.parametrize(
    "n_levels, min_rows", [(4, 10), (3_000, 10), (4, 700), (4, 5_000)]
)
def test_levels_below_root_aggregate_at_most_half_the_rows(n_levels, min_rows):
    rng = np.random.default_rng(2)
    bins = Bins([list(range(N_BINS - 1))] * 3, [3, n_levels] + [1] * 70)
    codes = np.array([rng.integers(size, size=2_000) for size in bins.sizes], np.uint16)
    residuals = (codes[0] > 8) * (1.0 + (codes[3] == 1)) + rng.normal(size=2_000)
    rows_per_level = []

    def compute_histograms(splits, nodes):
        node_masks = [route_to_nodes(codes, splits) == node for node in nodes]
        rows_per_level.append(np.sum(node_masks))
        return np.stack(
            [
                compute_residual_histograms(bins, codes[:, mask], residuals[mask])
                for mask in node_masks
            ],
            1,
        )

    splits, leaves = boosting._grow_tree(compute_histograms, bins, 3, min_rows)
    assert rows_per_level[0] == 2_000 and max(rows_per_level[1:]) <= 1_000

    expected_splits = np.empty((0, 3), int)
    bin_offsets = np.cumsum([0, *bins.sizes])
    for _ in range(3):
        sums, node = np.zeros(
            (2, len(expected_splits) + 1, bin_offsets[-1])
        ), route_to_nodes(codes, expected_splits)
        for offset, feature_codes in zip(bin_offsets, codes):
            np.add.at(sums[0], (node, offset + feature_codes), 1)
            np.add.at(sums[1], (node, offset + feature_codes), residuals)
        level_splits, expected_leaves, _ = find_residual_splits(bins, sums, min_rows)
        expected_splits = np.vstack([expected_splits, level_splits])
    np.testing.assert_array_equal(splits, expected_splits)
    np.testing.assert_allclose(leaves, expected_leaves, rtol=1e-10)


def test_batched_histograms_include_every_sampled_row(spark, monkeypatch):
    monkeypatch.setattr(histograms, "SCAN_ROWS", 64)
    rng = np.random.default_rng(8)
    bins = Bins([list(range(N_BINS - 1))] * 2, [3])
    codes = np.array([rng.integers(size, size=1_000) for size in bins.sizes], np.uint8)
    labels, sample_mask = rng.integers(2, size=(2, 1_000), dtype="uint8")
    chunks = (
        np.split(array, 20, axis=-1)
        for array in (codes, labels, sample_mask[None] * 128)
    )
    batches_rdd = boosting._with_margins(
        spark.sparkContext.parallelize(zip(range(20), *chunks), 1), [], []
    )
    assert batches_rdd.count() == 3

    sums = boosting._compute_level_histograms(
        batches_rdd, bins, 0, [], [], np.empty((0, 3), int), [0]
    )
    for actual, weights in zip(
        sums[:, 0], (sample_mask, sample_mask * (2.0 * labels - 1))
    ):
        expected = [
            np.bincount(feature_codes, weights, size)
            for feature_codes, size in zip(codes, bins.sizes)
        ]
        np.testing.assert_array_equal(actual, np.concatenate(expected))
