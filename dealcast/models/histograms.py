"""NumPy routines that the tree ensembles run on executors, over bounded-size blocks of rows.

Each row has one *code* per feature: the bin index of a numeric feature or the level index of a
categorical one. A *split* is a ``(feature, low, high)`` triple that sends codes in that inclusive
range to the right child. Trees store their splits in level order, and an unsplit node sends every
row left.

This module is shipped to the executors with each job, so it must not import from ``dealcast``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_BINS = 32
NO_SPLIT = (0, 1, 0)

# Maximum number of features, and of code combinations, in a joint histogram built in one scan.
MAX_JOINT_FEATURES = 8
MAX_JOINT_CODES = 2_048

# Rows per scan, sized so that their residuals stay in the CPU cache across all features.
SCAN_ROWS = 16_384

# Gains below this are floating-point noise in a node that is already pure.
MIN_GAIN = 1e-12

# Positive rows add this much and negative rows add 1, so one double holds both counts exactly.
POSITIVE_COUNT_UNIT = 2.0**26

# Exclusive upper bound on the number of times a row appears in a bootstrap sample.
MAX_BOOTSTRAP_COUNT = 16

# Maximum number of one-hot columns per node that are aggregated in one scan.
MAX_JOINT_COLUMNS = 10

# Maximum number of split masks (one bit per row) cached for reuse across trees.
MAX_CACHED_SPLITS = 1_024


@dataclass(frozen=True)
class Bins:
    """Candidate split points per numeric feature and level counts per categorical feature."""

    cuts: list[list[float]]
    n_levels: list[int]

    @property
    def sizes(self) -> list[int]:
        return [N_BINS] * len(self.cuts) + self.n_levels

    def columns(self) -> np.ndarray:
        """Return the ``(feature, level)`` pair of each encoded column."""
        widths = [1] * len(self.cuts) + self.n_levels
        return np.array(
            [(feature, level) for feature, n in enumerate(widths) for level in range(n)]
        )

    def codes(self, vectors: pa.Array) -> np.ndarray:
        """Bin compact vectors into a feature-by-row matrix. Unseen levels get a separate code."""
        numeric_values, one_hot_indices = (
            pc.list_flatten(pc.struct_field(vectors, field)).to_numpy(
                zero_copy_only=False
            )
            for field in ("numbers", "places")
        )
        codes = np.empty(
            (len(self.sizes), len(vectors)), np.min_scalar_type(max(self.sizes))
        )
        offset = n_numeric = len(self.cuts)
        for feature, cuts in enumerate(self.cuts):
            codes[feature] = np.searchsorted(cuts, numeric_values[feature::n_numeric])
        for feature, size in enumerate(self.n_levels):
            indices = one_hot_indices[feature :: len(self.n_levels)]
            codes[n_numeric + feature] = np.where(indices < 0, size, indices - offset)
            offset += size
        return codes


def compute_cut_points(values: np.ndarray) -> list[float]:
    """Return midpoints between distinct values that give roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) < N_BINS:
        return midpoints
    cuts = []
    for midpoint, midrank in zip(
        midpoints, (counts.cumsum() - counts / 2)[1:].tolist()
    ):
        if midrank > (len(cuts) + 1) * len(values) / N_BINS:
            cuts.append(midpoint)
    return cuts


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices must be valid: wrap mode is used to skip bounds checks."""
    return values.take(indices, axis=-1, mode="wrap")


def route_to_nodes(codes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return each row's node index in the level below the given splits."""
    n_rows, width = codes.shape[1], 1
    node = np.zeros(n_rows, np.min_scalar_type(len(splits)))
    while width <= len(splits):
        level_splits = splits[width - 1 : 2 * width - 1]
        # With few nodes, comparing whole columns is cheaper than gathering one code per row.
        if width <= 16:
            goes_right = np.zeros(n_rows, dtype=bool)
            for node_id, (feature, low, high) in enumerate(level_splits.tolist()):
                if low <= high:
                    goes_right |= (codes[feature] - low <= high - low) & (
                        node == node_id
                    )
        else:
            node_ids, (low, high) = node.astype(int), level_splits.T[1:].astype(
                codes.dtype
            )
            code = codes.take(
                (level_splits[:, 0] * n_rows).take(node_ids) + np.arange(n_rows)
            )
            goes_right = (code >= low.take(node_ids)) & (code <= high.take(node_ids))
        node = node + node + goes_right.view(np.uint8)
        width = 2 * width
    return node


def make_cached_router(codes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a :func:`route_to_nodes` equivalent for these rows that caches splits across trees."""

    @lru_cache(MAX_CACHED_SPLITS)
    def evaluate_split(feature: int, low: int, high: int) -> np.ndarray:
        return np.packbits((low <= codes[feature]) & (codes[feature] <= high))

    def route(splits: np.ndarray) -> np.ndarray:
        split_masks = [evaluate_split(*split) for split in splits.tolist()]
        node = np.zeros(codes.shape[1], np.min_scalar_type(len(split_masks)))
        root_mask = np.packbits(node == 0)
        level_masks = np.zeros(
            (len(split_masks).bit_length(), len(root_mask)), np.uint8
        )
        stack = [(1, root_mask)] if split_masks else []
        while stack:
            node_id, node_mask = stack.pop()
            right_mask = node_mask & split_masks[node_id - 1]
            level_masks[node_id.bit_length() - 1] |= right_mask
            if 2 * node_id < len(split_masks):
                stack += [
                    (2 * node_id, node_mask ^ right_mask),
                    (2 * node_id + 1, right_mask),
                ]
        for level_mask in level_masks:
            node += node
            node += np.unpackbits(level_mask, count=len(node))
        return node

    return route


def sum_leaf_values(
    codes: np.ndarray, splits: Sequence, values: Sequence, start: np.ndarray | float = 0
) -> np.ndarray:
    """Return ``start`` plus the sum of each row's leaf values across all trees."""
    total = np.zeros(codes.shape[1]) + start
    for tree_splits, leaf_values in zip(splits, values):
        total += leaf_values.take(route_to_nodes(codes, tree_splits))
    return total


def compute_residual_histograms(
    bins: Bins, codes: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return the row count and residual sum per code, concatenated across features.

    Each scan builds a joint histogram of several features, whose marginals are the per-feature
    histograms. Entries are complex, with the count as the real part and the sum as the imaginary.
    """
    shapes = [[]]
    for size in bins.sizes:
        too_large = shapes[-1] and math.prod(shapes[-1]) * size > MAX_JOINT_CODES
        if too_large or len(shapes[-1]) == MAX_JOINT_FEATURES:
            shapes.append([])
        shapes[-1].append(size)
    joint_hists = [np.zeros(shape, complex) for shape in shapes]
    for start in range(0, len(residuals), SCAN_ROWS):
        rows = slice(start, start + SCAN_ROWS)
        increments = 1 + 1j * residuals[rows]
        columns = iter(codes[:, rows])
        for joint_hist in joint_hists:
            joint_code = next(columns).astype(np.promote_types(codes.dtype, np.uint16))
            for size, code in zip(joint_hist.shape[1:], columns):
                joint_code *= size
                joint_code += code
            np.add.at(joint_hist.ravel(), joint_code.astype(int), increments)
    marginals = []
    for joint_hist in joint_hists:
        axes = set(range(joint_hist.ndim))
        marginals += [
            joint_hist.sum(axis=tuple(axes - {axis})) for axis in sorted(axes)
        ]
    marginals = np.concatenate(marginals)
    return np.array([marginals.real, marginals.imag])


def find_smaller_children(
    bins: Bins, hists: np.ndarray, level_splits: np.ndarray
) -> np.ndarray:
    """Return the index of the child with fewer rows for each node in a newly split level."""
    offsets = np.cumsum([0, *bins.sizes])
    children = []
    for node, (counts, (feature, low, high)) in enumerate(zip(hists[0], level_splits)):
        feature_counts = counts[offsets[feature] : offsets[feature + 1]]
        children.append(
            2 * node + (2 * feature_counts[low : high + 1].sum() < feature_counts.sum())
        )
    return np.array(children)


def derive_sibling_histograms(
    parents: np.ndarray, children: np.ndarray, child_hists: np.ndarray
) -> np.ndarray:
    """Return a full level's histograms, computing each sibling as parent minus known child."""
    level_hists = np.repeat(parents - child_hists, 2, axis=1)
    level_hists[:, children] = child_hists
    return level_hists * (level_hists[0] > 0)


def find_residual_splits(
    bins: Bins, hists: np.ndarray, min_rows: int
) -> tuple[np.ndarray, ...]:
    """Run :func:`find_best_splits` on all columns, given :func:`compute_residual_histograms`."""
    options = np.array(
        [
            (feature, code, code)
            for feature, n in enumerate(bins.sizes)
            for code in range(n)
        ]
    )
    total = hists[:, :, : bins.sizes[0]].sum(axis=2, keepdims=True)
    right = hists.copy()
    for start in range(0, N_BINS * len(bins.cuts), N_BINS):
        span = slice(start, start + N_BINS)
        right[..., span], options[span, 2] = (
            _reverse_cumsum(hists[..., span]),
            N_BINS - 1,
        )
    return find_best_splits(options, right[[0, 0, 1]], total[[0, 0, 1]], min_rows)


def build_poisson_table() -> np.ndarray:
    """Build a lookup table that maps each 16-bit random value to a Poisson(1) bootstrap count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def draw_bootstrap_counts(
    poisson_table: np.ndarray, n_rows: int, seeds: Sequence[int]
) -> np.ndarray:
    """Draw a seeded bootstrap count for each row. Each 64-bit random word yields four draws."""
    words = np.random.default_rng(seeds).bit_generator.random_raw(math.ceil(n_rows / 4))
    return pick(poisson_table, words.astype("<u8", copy=False).view("<u2")[:n_rows])


def sample_candidate_columns(
    columns: np.ndarray, n_nodes: int, seed: int, tree_id: int
) -> np.ndarray:
    """Sample ``ceil(sqrt(len(columns)))`` candidate columns for each node in a tree level."""
    sort_keys = np.random.default_rng([seed, 0, tree_id, n_nodes]).random(
        (n_nodes, len(columns))
    )
    return columns[sort_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(len(columns)))]]


def compute_class_histograms(
    bins: Bins,
    codes: np.ndarray,
    labels: np.ndarray,
    bootstrap_counts: np.ndarray,
    node: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return bootstrap-weighted class counts per bin, concatenated by node and candidate column.

    A one-hot column has two bins: rows with its level, and all other rows. Several such columns
    are counted jointly in one scan of a node. Each of the ``bootstrap_counts`` must be below
    :data:`MAX_BOOTSTRAP_COUNT`, and their sum must be below :data:`POSITIVE_COUNT_UNIT`.
    """
    n_nodes, n_candidates, _ = candidates.shape
    rows, weights, spans = _sort_by_node(labels, bootstrap_counts, node, n_nodes)
    node_samples = [(rows[span], weights[span], span) for span in spans]
    features, levels = candidates.reshape(-1, 2).T
    widths = _histogram_bin_counts(bins, features)
    offsets = widths.cumsum() - widths
    hist_specs = np.transpose(
        [features, levels, *np.divmod(np.arange(len(features)), n_candidates), offsets]
    )
    counts = np.zeros(widths.sum())
    columns = list(codes)
    n_numeric = len(bins.cuts)
    has_level = np.zeros((n_candidates, len(rows)), dtype=bool)
    # Iterate in feature order so that a feature's codes stay in the CPU cache across nodes.
    for feature, level, node_id, candidate_idx, offset in hist_specs[
        features.argsort(kind="stable")
    ].tolist():
        node_rows, node_weights, span = node_samples[node_id]
        if not len(node_rows):
            continue
        if feature < n_numeric:
            counts[offset : offset + N_BINS] = np.bincount(
                pick(columns[feature], node_rows), node_weights, N_BINS
            )
        else:
            np.equal(
                pick(columns[feature], node_rows),
                level,
                out=has_level[candidate_idx, span],
            )
    is_categorical = features >= n_numeric
    for bin_idx, sums in enumerate(_sum_weights_by_flag(has_level, weights, spans)):
        counts[offsets[is_categorical] + bin_idx] = sums.ravel()[is_categorical]
    positives = np.floor(counts / POSITIVE_COUNT_UNIT)
    return np.array([counts - positives * POSITIVE_COUNT_UNIT, positives], np.uint32)


def find_gini_splits(
    bins: Bins,
    counts: np.ndarray,
    candidates: np.ndarray,
    weights: Sequence[float],
    min_rows: int,
) -> tuple[np.ndarray, ...]:
    """Run :func:`find_best_splits` by Gini impurity on summed :func:`compute_class_histograms`."""

    def compute_weighted_stats(
        negatives: np.ndarray, positives: np.ndarray
    ) -> np.ndarray:
        stats = [
            negatives + positives,
            negatives * weights[0] + positives * weights[1],
            positives * weights[1],
        ]
        return np.reshape(stats, (3, len(candidates), -1))

    feature = candidates[..., :1]
    level = candidates[..., 1:]
    code = np.arange(N_BINS)
    is_numeric = feature < len(bins.cuts)
    is_valid_bin = code < _histogram_bin_counts(bins, feature)
    hists = np.zeros((2, *is_valid_bin.shape))
    hists[0][is_valid_bin], hists[1][is_valid_bin] = counts
    right = np.where(is_numeric, _reverse_cumsum(hists), hists * (code == 0))
    split_fields = (
        feature,
        np.where(is_numeric, code, level),
        np.where(is_numeric, N_BINS - 1, level),
    )
    options = np.stack(np.broadcast_arrays(*split_fields), axis=3).reshape(
        len(candidates), -1, 3
    )
    return find_best_splits(
        options,
        compute_weighted_stats(*right),
        compute_weighted_stats(*hists[:, :, 0].sum(axis=2)),
        min_rows,
    )


def find_best_splits(
    options: np.ndarray, right: np.ndarray, total: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split with the lowest squared error, its child means and its gain.

    ``right`` holds the right child's row count, weight and weighted sum per node and candidate
    split. Ties go to the first candidate in ``options``.
    """
    left = total - right
    node_ids = np.arange(total.shape[1])
    with np.errstate(divide="ignore", invalid="ignore"):
        child_means = np.stack([left[2] / left[1], right[2] / right[1]], 2)
        parent_means = total[2] / total[1]
        gains = (
            left[1]
            * right[1]
            / total[1]
            * (child_means[..., 0] - child_means[..., 1]) ** 2
        )
    gains = np.where(np.minimum(left[0], right[0]) >= max(min_rows, 1), gains, 0)
    best_idx = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-10)).argmax(axis=1)
    is_split = gains[node_ids, best_idx, None] > MIN_GAIN * total[1]
    best_splits = np.broadcast_to(options, (*gains.shape, 3))[node_ids, best_idx]
    values = np.where(
        is_split, child_means[node_ids, best_idx], np.nan_to_num(parent_means)
    )
    return (
        np.where(is_split, best_splits, NO_SPLIT),
        values.ravel(),
        gains[node_ids, best_idx] * is_split[:, 0],
    )


def _sort_by_node(
    labels: np.ndarray, bootstrap_counts: np.ndarray, node: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Return the sampled row indices and their weights sorted by node, plus each node's slice.

    Each row's node, index, label and bootstrap count are bit-packed into one integer key, so a
    single sort reorders all four.
    """
    low_bits = (2 * MAX_BOOTSTRAP_COUNT - 1).bit_length()
    row_bits = (len(node) - 1).bit_length()
    key_dtype = np.uint32 if n_nodes << row_bits + low_bits <= 1 << 32 else np.uint64
    rows = np.flatnonzero(bootstrap_counts > 0)
    keys = pick(node, rows).astype(key_dtype)
    keys <<= row_bits
    keys |= rows.astype(key_dtype)
    keys <<= low_bits
    keys |= pick(labels * MAX_BOOTSTRAP_COUNT + bootstrap_counts, rows)
    if n_nodes > 1:
        keys.sort()
    offsets = keys.searchsorted(
        np.arange(n_nodes, dtype=key_dtype) << row_bits + low_bits
    ).tolist()
    np.bitwise_and(keys, (1 << low_bits) - 1, out=rows)
    weights = pick(
        np.outer([1, POSITIVE_COUNT_UNIT], np.arange(MAX_BOOTSTRAP_COUNT)).ravel(), rows
    )
    keys >>= low_bits
    np.bitwise_and(keys, (1 << row_bits) - 1, out=rows)
    return rows, weights, list(map(slice, offsets, [*offsets[1:], len(rows)]))


def _sum_weights_by_flag(
    flags: np.ndarray, weights: np.ndarray, spans: list[slice]
) -> np.ndarray:
    """Sum the weights of the rows with and without each flag set, per span and flag."""
    sums = []
    for start in range(0, len(flags), MAX_JOINT_COLUMNS):
        group, joint_code = flags[start : start + MAX_JOINT_COLUMNS], np.zeros(
            len(weights), np.uint16
        )
        for flag in group[::-1]:
            joint_code += joint_code
            joint_code += flag.view(np.uint8)
        joint_hist = np.array(
            [
                np.bincount(joint_code[span], weights[span], 1 << len(group))
                for span in spans
            ]
        )
        is_set = np.arange(1 << len(group))[:, None] >> np.arange(len(group)) & 1
        sums.append(joint_hist @ np.array([is_set, 1 - is_set], dtype=float))
    return np.concatenate(sums, axis=2)


def _histogram_bin_counts(bins: Bins, features: np.ndarray) -> np.ndarray:
    return np.where(features < len(bins.cuts), N_BINS, 2)


def _reverse_cumsum(hists: np.ndarray) -> np.ndarray:
    return hists[..., ::-1].cumsum(axis=-1)[..., ::-1]
