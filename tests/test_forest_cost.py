"""Test that the forest builds few, compact histograms that match brute-force counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealcast.models import ensembles, forest, histograms, prepare_design
from dealcast.models.histograms import N_BINS, NO_SPLIT, Bins
from dealcast.schema import FeatureRoles


@pytest.mark.parametrize("n_levels, depth", [(5, 0), (5, 3), (300, 9)])
def test_histograms_match_brute_force_with_two_bins_per_one_hot_column(n_levels, depth):
    rng = np.random.default_rng(1)
    bins = Bins([list(range(N_BINS - 1))] * 2, [3, n_levels])
    codes = np.array([rng.integers(size, size=1_003) for size in bins.sizes])
    codes = codes.astype(np.min_scalar_type(n_levels))
    labels, bootstrap_counts = (
        rng.integers(high, size=1_003, dtype="uint8") for high in (2, 5)
    )
    candidate_splits = np.array(
        [(0, 9, 31), (1, 20, 31), (0, 25, 31), (2, 1, 1), (3, 4, 4), NO_SPLIT]
    )
    splits = candidate_splits[rng.integers(len(candidate_splits), size=2**depth - 1)]

    node_ids = histograms.make_cached_router(codes)(splits)
    np.testing.assert_array_equal(node_ids, histograms.route_to_nodes(codes, splits))
    candidate_columns = histograms.sample_candidate_columns(
        bins.columns(), 2**depth, 1, 1
    )
    expected = []
    for node_id, columns in enumerate(candidate_columns):
        for feature, level in columns:
            bin_ids, n_bins = (
                (codes[feature], N_BINS)
                if feature < 2
                else (codes[feature] != level, 2)
            )
            expected.append(np.zeros((2, n_bins), int))
            np.add.at(
                expected[-1],
                (labels, bin_ids.astype(int)),
                bootstrap_counts * (node_ids == node_id),
            )
    counts = histograms.compute_class_histograms(
        bins, codes, labels, bootstrap_counts, node_ids, candidate_columns
    )
    np.testing.assert_array_equal(counts, np.hstack(expected))


def test_tree_batches_share_cores_and_produce_identical_trees(spark, monkeypatch):
    df = spark.range(400).withColumns(
        {"x": F.col("id") % 17, "target": F.col("id") % 17 % 2}
    )
    design = prepare_design(df, ["id"], FeatureRoles(("x",), ()))
    monkeypatch.setattr(ensembles, "PIECE_ROWS", 50)
    baseline = forest.BinnedForest.fit(design, n_trees=4, depth=2)

    original_grow_level = forest._one_level_deeper
    partition_counts = set()

    def spy_grow_level(blocks_rdd, *args):
        partition_counts.add(blocks_rdd.getNumPartitions())
        return original_grow_level(blocks_rdd, *args)

    monkeypatch.setattr(forest, "_one_level_deeper", spy_grow_level)
    monkeypatch.setattr(forest, "GROVE_TREES", 1)
    monkeypatch.setattr(forest, "RUN_PIECES", 3)
    monkeypatch.setattr(ensembles, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    batched = forest.BinnedForest.fit(design, n_trees=4, depth=2)
    assert partition_counts == {2}
    np.testing.assert_array_equal(batched.splits, baseline.splits)
    np.testing.assert_array_equal(batched.values, baseline.values)


def test_one_hot_columns_are_counted_in_single_scan_per_node(monkeypatch):
    rng = np.random.default_rng(4)
    bins = Bins([], [25] * 4)
    codes = rng.integers(25, size=(4, 500), dtype="uint8")
    labels, node_ids = rng.integers(2, size=(2, 500), dtype="uint8")
    candidate_columns = histograms.sample_candidate_columns(bins.columns(), 2, 1, 1)
    bincount = np.bincount
    scan_sizes = []

    def spy_bincount(values, *args):
        scan_sizes.append(len(values))
        return bincount(values, *args)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    counts = histograms.compute_class_histograms(
        bins, codes, labels, np.full(500, 15, "uint8"), node_ids, candidate_columns
    )
    assert scan_sizes == bincount(node_ids).tolist()
    assert counts.sum() == 10 * 15 * 500


@pytest.mark.parametrize("n_rows", [1, 1_000, 1_003])
def test_bootstrap_counts_match_reference_draws(n_rows):
    poisson_table = histograms.build_poisson_table()
    draws = np.random.default_rng([5, 1]).integers(
        len(poisson_table), size=n_rows, dtype="uint16"
    )
    np.testing.assert_array_equal(
        histograms.draw_bootstrap_counts(poisson_table, n_rows, [5, 1]),
        poisson_table[draws],
    )
    assert poisson_table.max() < histograms.MAX_BOOTSTRAP_COUNT


@pytest.mark.parametrize("n_nodes", [1, 2_048, 4_096])
def test_sort_by_node_handles_narrow_and_wide_sort_keys(n_nodes):
    rng = np.random.default_rng(6)
    labels, bootstrap_counts = (
        rng.integers(high, size=65_536, dtype="uint8") for high in (2, 16)
    )
    node_ids = rng.integers(n_nodes, size=65_536, dtype="uint16")
    rows, weights, spans = histograms._sort_by_node(
        labels, bootstrap_counts, node_ids, n_nodes
    )
    for node_id in (0, n_nodes - 1):
        np.testing.assert_array_equal(
            rows[spans[node_id]],
            np.flatnonzero((node_ids == node_id) & (bootstrap_counts > 0)),
        )
    np.testing.assert_array_equal(
        weights,
        (np.where(labels, histograms.POSITIVE_COUNT_UNIT, 1) * bootstrap_counts)[rows],
    )
