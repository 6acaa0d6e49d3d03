"""Stochastic gradient boosting of shallow trees on binned features, with unweighted log loss.

A row's *margin* (half its log odds) is the sum of its leaf values across trees. The first tree is
fitted to the labels encoded as -1 and 1. Each later tree is fitted to the pseudo-residuals, the
negative gradient of the loss at the current margins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.models.design import Design
from dealcast.models.encoding import Encoding
from dealcast.models.ensembles import (
    TreeEnsemble,
    build_binned_blocks,
    fit_bins,
    persisted,
)
from dealcast.models.histograms import (
    Bins,
    route_to_nodes,
    pick,
    find_residual_splits,
    compute_residual_histograms,
    find_smaller_children,
    sum_leaf_values,
    derive_sibling_histograms,
)
from dealcast.models.mllib import BOOSTING_SETTINGS
from dealcast.schema import SEED, TARGET

# Cached margins are refreshed after this many trees. In between, each pass adds the newer trees.
TREES_PER_CACHE = 20

# Up to this many blocks are merged into one batch to amortise the cost of histogram setup.
RUN_PIECES = 8

# Above this many tasks, histograms are summed with a two-level tree reduce.
MAX_DIRECT_TASKS = 256


@dataclass(frozen=True)
class BinnedBoosting(TreeEnsemble):
    """Gradient-boosted trees whose leaf values are already scaled by the learning rate."""

    @classmethod
    def fit(
        cls,
        design: Design,
        n_trees: int = BOOSTING_SETTINGS["maxIter"],
        learning_rate: float = BOOSTING_SETTINGS["stepSize"],
        depth: int = BOOSTING_SETTINGS["maxDepth"],
        min_rows: int = BOOSTING_SETTINGS["minInstancesPerNode"],
        subsampling_rate: float = BOOSTING_SETTINGS["subsamplingRate"],
        seed: int = SEED,
    ) -> BinnedBoosting:
        """Fit the ensemble, sampling rows independently for each tree at ``subsampling_rate``."""
        bins, splits, values = fit_bins(design), [], []
        sample_sql = ", ".join(
            f"rand({seed + 1 + tree}) < {subsampling_rate}" for tree in range(n_trees)
        )
        with persisted(
            build_binned_blocks(design, bins, F.expr(f"array({sample_sql})"))
        ) as blocks:
            for first in range(0, n_trees, TREES_PER_CACHE):
                with persisted(
                    _with_margins(blocks, splits[:], values[:])
                ) as margin_blocks:
                    for tree in range(first, min(first + TREES_PER_CACHE, n_trees)):
                        histogram_fn = partial(
                            _compute_level_histograms,
                            margin_blocks,
                            bins,
                            first,
                            splits,
                            values,
                        )
                        tree_splits, leaf_values = _grow_tree(
                            histogram_fn, bins, depth, min_rows
                        )
                        splits.append(tree_splits)
                        values.append(leaf_values * (learning_rate if tree else 1))
        return cls(bins, np.array(splits), np.array(values))

    def probability(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-2 * margin))

    def losses(self, df: DataFrame, encoding: Encoding) -> list[float]:
        """Compute the mean log loss on labelled rows after each tree, in a single pass."""
        bins = self.bins
        trees = list(zip(self.splits, self.values))

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = bins.codes(batch["vector"])
                signs = 2.0 * batch[TARGET].to_numpy() - 1
                margins, losses = 0, []
                for splits, values in trees:
                    margins += values.take(route_to_nodes(codes, splits))
                    losses.append(np.logaddexp(0, -2 * signs * margins).sum())
                columns = [np.arange(len(trees)), losses, [len(batch)] * len(trees)]
                yield pa.record_batch(columns, ["tree", "loss", "n_rows"])

        encoded = df.select(encoding.compact.alias("vector"), TARGET)
        batch_losses = encoded.mapInArrow(
            sum_losses, "tree bigint, loss double, n_rows bigint"
        )
        mean_losses = batch_losses.groupBy("tree").agg(F.sum("loss") / F.sum("n_rows"))
        return [mean for _, mean in sorted(mean_losses.collect())]


def _with_margins(pieces: RDD, splits: list, values: list) -> RDD:
    """Merge blocks into batches of bin codes, labels, upcoming trees' sample flags and margins."""
    flag_slice = slice(len(splits) // 8, (len(splits) + TREES_PER_CACHE + 7) // 8)

    def add_margins(own: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched(own, RUN_PIECES):
            codes, labels, flags = (
                np.hstack([block[field] for block in batch]) for field in (1, 2, 3)
            )
            yield codes, labels, flags[flag_slice], sum_leaf_values(
                codes, splits, values
            )

    return pieces.mapPartitions(add_margins)


def _grow_tree(
    histogram_fn: Callable, bins: Bins, depth: int, min_rows: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level and return its splits and leaf values.

    Below the root, histograms are computed only for the smaller child of each split. The sibling's
    histogram is derived by subtraction.
    """
    tree_splits = np.empty((0, 3), dtype=int)
    nodes = np.zeros(1, dtype=int)
    histograms = None
    for _ in range(depth):
        computed = histogram_fn(tree_splits, nodes.tolist())
        histograms = (
            computed
            if histograms is None
            else derive_sibling_histograms(histograms, nodes, computed)
        )
        level_splits, leaf_values, _ = find_residual_splits(bins, histograms, min_rows)
        tree_splits = np.vstack([tree_splits, level_splits])
        nodes = find_smaller_children(bins, histograms, level_splits)
    return tree_splits, leaf_values


def _compute_level_histograms(
    pieces: RDD,
    bins: Bins,
    first: int,
    splits: list,
    values: list,
    own: np.ndarray,
    nodes: list,
) -> np.ndarray:
    """Compute residual histograms for ``nodes``, given the current tree's splits so far (``own``).

    The margins cached in ``pieces`` cover ``first`` trees. Later trees are added on the fly.
    """
    tree = len(splits)
    uncached_trees = (np.array(splits[first:]), np.array(values[first:]))

    def compute_block_histograms(block: tuple) -> np.ndarray:
        codes, labels, flags, margins = block
        is_sampled = flags[tree // 8 - first // 8] & (128 >> tree % 8) > 0
        row_nodes = route_to_nodes(codes, own)
        histograms = []
        for row_indices in (
            np.flatnonzero(is_sampled & (row_nodes == node)) for node in nodes
        ):
            node_codes = pick(codes, row_indices)
            signs = 2.0 * pick(labels, row_indices) - 1
            node_margins = sum_leaf_values(
                node_codes, *uncached_trees, pick(margins, row_indices)
            )
            residuals = (
                4 * signs / (1 + np.exp(2 * signs * node_margins)) if tree else signs
            )
            histograms.append(compute_residual_histograms(bins, node_codes, residuals))
        return np.stack(histograms, axis=1)

    return pieces.map(compute_block_histograms).treeReduce(
        add, 1 + (pieces.getNumPartitions() > MAX_DIRECT_TASKS)
    )
