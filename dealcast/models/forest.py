"""Random forest that trains its trees together, with one pass over the binned rows per level."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from operator import add

import numpy as np
from pyspark import RDD
from pyspark.sql import Column
from pyspark.sql import functions as F

from dealcast.models.design import Design
from dealcast.models.ensembles import (
    TreeEnsemble,
    build_binned_blocks,
    fit_bins,
    persisted,
)
from dealcast.models.histograms import (
    Bins,
    build_poisson_table,
    draw_bootstrap_counts,
    compute_class_histograms,
    find_gini_splits,
    make_cached_router,
    sample_candidate_columns,
)
from dealcast.models.mllib import FOREST_SETTINGS
from dealcast.schema import SEED
from dealcast.session import map_concurrently

# Maximum trees per group; each task builds histograms for one group. Groups are trained
# concurrently, and the grouping does not affect the result.
GROVE_TREES = 64

# Maximum blocks per batch. Batching gives even deep nodes enough rows to amortize call overhead.
RUN_PIECES = 32


@dataclass(frozen=True)
class BinnedForest(TreeEnsemble):
    """Random forest that averages class-balanced Gini trees trained on bootstrap samples."""

    shares: np.ndarray

    @classmethod
    def fit(
        cls,
        design: Design,
        n_trees: int = FOREST_SETTINGS["numTrees"],
        depth: int = FOREST_SETTINGS["maxDepth"],
        min_rows: int = FOREST_SETTINGS["minInstancesPerNode"],
        seed: int = SEED,
    ) -> BinnedForest:
        bins = fit_bins(design)
        n_groups = math.ceil(n_trees / GROVE_TREES)
        class_weights = [
            design.n_rows / 2 / class_size
            for class_size in (design.n_lost, design.n_won)
        ]

        def fit_tree_group(tree_ids: np.ndarray) -> list[tuple]:
            trees_by_id = {
                tree_id: (np.empty((0, 3), dtype=int), None, [])
                for tree_id in tree_ids.tolist()
            }
            for _ in range(depth):
                trees_by_id = _one_level_deeper(
                    blocks, trees_by_id, bins, class_weights, min_rows, seed
                )
            return [trees_by_id[tree_id] for tree_id in sorted(trees_by_id)]

        with persisted(
            build_binned_blocks(design, bins, F.array(), n_groups)
        ) as blocks:
            blocks.count()
            tree_groups = np.array_split(np.arange(n_trees), n_groups)
            trees = sum(
                map_concurrently(design.rows.sparkSession, fit_tree_group, tree_groups),
                [],
            )
        splits, values, gains = map(np.array, zip(*trees))

        feature = splits[..., 0]
        level = splits[..., 1] * (splits[..., 0] >= len(bins.cuts))
        columns = np.searchsorted(bins.columns()[:, 0], feature) + level * (gains > 0)
        importances = np.bincount(
            columns.ravel(), _normalize(gains).ravel(), design.width
        )
        return cls(bins, splits, values.clip(0, 1), _normalize(importances))

    def importances(self) -> list[float]:
        """Return each encoded column's share of the impurity decrease, weighting trees equally."""
        return self.shares.tolist()

    def probability(self, total: Column) -> Column:
        return total / len(self.values)


def _one_level_deeper(
    pieces: RDD,
    grown: dict[int, tuple],
    bins: Bins,
    weights: list[float],
    min_rows: int,
    seed: int,
) -> dict[int, tuple]:
    """Grow each tree by one level and return ``(splits, leaf values, gains)`` by tree ID."""
    columns = bins.columns()
    poisson_table = build_poisson_table()
    n_nodes = len(next(iter(grown.values()))[0]) + 1

    def sample_block(block: tuple, tree_id: int) -> np.ndarray:
        block_id, _, labels, _ = block
        return draw_bootstrap_counts(
            poisson_table, len(labels), [seed, 1, tree_id, *block_id]
        )

    def build_histograms(
        partition: Iterator[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        counts = {}
        for batch in batched(partition, RUN_PIECES):
            codes, labels = (
                np.hstack([block[field_idx] for block in batch]) for field_idx in (1, 2)
            )
            route = make_cached_router(codes)
            for tree_id, (splits, _, _) in grown.items():
                bootstrap_counts = np.concatenate(
                    [sample_block(block, tree_id) for block in batch]
                )
                candidates = sample_candidate_columns(columns, n_nodes, seed, tree_id)
                batch_counts = compute_class_histograms(
                    bins, codes, labels, bootstrap_counts, route(splits), candidates
                )
                counts[tree_id] = counts.get(tree_id, np.int64(0)) + batch_counts
        yield from counts.items()

    def select_splits(tree_counts: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        tree_id, counts = tree_counts
        splits, _, gains = grown[tree_id]
        candidates = sample_candidate_columns(columns, n_nodes, seed, tree_id)
        new_splits, values, new_gains = find_gini_splits(
            bins, counts, candidates, weights, min_rows
        )
        return tree_id, (
            np.vstack([splits, new_splits]),
            values,
            np.append(gains, new_gains),
        )

    histograms = pieces.mapPartitions(build_histograms).reduceByKey(
        add, math.ceil(pieces.getNumPartitions() / 8)
    )
    return histograms.map(select_splits).collectAsMap()


def _normalize(values: np.ndarray) -> np.ndarray:
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)
