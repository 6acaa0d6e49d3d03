"""Partitioning of points into cells, and per-query cell pruning, for nearest-neighbour search.

A vector is a struct of ``numbers`` (numeric features) and ``places`` (indices of its one-hot
entries). Two different indices add 2 to a squared distance. A negative index in a query has no
one-hot entry, so it adds 1.

This module is shipped to the executors with each job, so it must not import from ``dealcast``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of elements in an intermediate matrix.
CHUNK_ELEMENTS = 1 << 21

KMEANS_ITERATIONS = 6

# Conservative bound on the relative error of squared distances computed in double precision.
FLOAT64_TOLERANCE = 1e-11

# A split is chosen from a sample of about this many of a cell's points, with these quantiles of
# each numeric feature as candidate thresholds.
SPLIT_SAMPLE_POINTS = 96
SPLIT_QUANTILES = np.array([0.06, 0.25, 0.5, 0.75, 0.94])
MAX_SPLIT_DEPTH = 64

# Number of bands (bins) per feature used to compare queries with the cells' value ranges.
N_BANDS = 48

# Features with few bands share a joint lookup table with at most this many band combinations.
MAX_JOINT_BANDS = 150

# A block is prefiltered using this many runs of consecutive cells.
SCREEN_RUNS = 16

# Maps a block's points and cell start offsets to a lower bound on each query's squared distance.
CellFilter = Callable[[pa.Table, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Clusters:
    """Region ``centres`` and ``sizes`` (cell counts), plus cell metadata sorted by cell ID.

    A query probes the regions and cells whose centres lie within its two squared-distance limits.
    """

    centres: np.ndarray
    sizes: np.ndarray
    cell_ids: np.ndarray
    cell_centres: np.ndarray
    cell_sizes: np.ndarray

    @property
    def cell_regions(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def routes(
        self, vectors: pa.Array, n_regions: int, n_cells: int, k: int
    ) -> pa.Array:
        """Return per-vector limits covering ``n_regions`` regions, ``n_cells`` cells and k points.

        The ``home`` field is the region of the vector's nearest cell.
        """
        rows = to_matrix(vectors)
        regions = self.cell_regions
        home_regions = np.empty(len(rows), dtype=np.int32)
        limits = np.empty((2, len(rows)))
        for chunk in chunks(len(rows), len(regions) * n_regions // len(self.sizes) + 1):
            limits[0, chunk], sq_dists, cells = self._in_regions(rows[chunk], n_regions)
            n_candidates = sq_dists.shape[1]
            top_k = sq_dists.argpartition(min(k, n_candidates) - 1, axis=1)[:, :k]
            top_k = np.take_along_axis(
                top_k, np.take_along_axis(sq_dists, top_k, 1).argsort(1), 1
            )
            nearest_cells = np.take_along_axis(cells, top_k, 1)
            row_idx = np.arange(len(top_k))
            last_required_idx = (
                self.cell_sizes[nearest_cells].cumsum(axis=1)[:, :-1] < k
            ).sum(axis=1)
            min_cell_limit = sq_dists[row_idx, top_k[row_idx, last_required_idx]]
            limits[1, chunk] = np.maximum(
                kth_smallest(sq_dists, min(n_cells, n_candidates)), min_cell_limit
            )
            home_regions[chunk] = regions[nearest_cells[:, 0]]
        limits += FLOAT64_TOLERANCE * (squared_norms(rows) + limits)
        return pa.StructArray.from_arrays(
            [home_regions, *limits], ["home", "region_limit", "cell_limit"]
        )

    def screen(self, queries: pa.Table) -> CellFilter:
        """Return a block filter that gives 0 for queries probing the block's region, else NaN."""
        rows = to_matrix(queries["vector"])
        region_limit = queries["region_limit"].to_numpy()

        def filter_block(points: pa.Table, _: np.ndarray) -> np.ndarray:
            cell = np.searchsorted(self.cell_ids, points["cell"][:1].to_numpy())
            sq_dists = squared_distances(self.centres[self.cell_regions[cell]], rows)[0]
            return np.where(sq_dists <= region_limit, 0, np.nan)

        return filter_block

    def bounds(
        self, queries: pa.Table, points: pa.Table, starts: np.ndarray
    ) -> np.ndarray:
        """Return a cell-by-query matrix with 0 where the query probes the cell, else NaN."""
        rows = to_matrix(queries["vector"])
        cells = np.searchsorted(self.cell_ids, points["cell"].to_numpy()[starts])
        region_centre = self.centres[self.cell_regions[cells[:1]]]
        limits = [queries[name].to_numpy() for name in ("region_limit", "cell_limit")]
        query_idx = np.flatnonzero(
            squared_distances(region_centre, rows)[0] <= limits[0]
        )
        is_probed = (
            squared_distances(self.cell_centres[cells], rows[query_idx])
            <= limits[1][query_idx]
        )
        bounds = np.full((len(starts), len(rows)), np.nan, dtype=np.float32)
        bounds[:, query_idx] = np.where(is_probed, np.float32(0), np.float32(np.nan))
        return bounds

    def region_ranks(self, row: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Rank each cell ID's region by distance to the row. Ties get the maximum rank."""
        sq_dists = squared_distances(row[None], self.centres)[0]
        regions = self.cell_regions[np.searchsorted(self.cell_ids, ids)]
        return np.searchsorted(np.sort(sq_dists), sq_dists[regions], "right")

    def cell_ranks(
        self, row: np.ndarray, ids: np.ndarray, n_regions: int
    ) -> np.ndarray:
        """Rank each cell by distance within the row's nearest regions. Other cells rank last."""
        _, (sq_dists,), (cells,) = self._in_regions(row[None], n_regions)
        ranks = np.full(len(self.cell_ids), len(self.cell_ids))
        ranks[cells[sq_dists.argsort()]] = np.arange(len(cells)) + 1
        return ranks[np.searchsorted(self.cell_ids, ids)]

    def _in_regions(self, rows: np.ndarray, n_regions: int) -> tuple[np.ndarray, ...]:
        """Return each row's region limit and its candidate cells' squared distances and indices."""
        region_sq_dists = squared_distances(rows, self.centres)
        region_limit = kth_smallest(region_sq_dists, n_regions)
        is_probed = region_sq_dists <= region_limit[:, None]
        ends = (is_probed * self.sizes).cumsum(axis=1)
        sq_dists = np.full((len(rows), ends.max()), np.inf)
        cells = np.zeros(sq_dists.shape, dtype=np.int32)
        for region, end in enumerate(self.sizes.cumsum()):
            row_idx = np.flatnonzero(is_probed[:, region])
            offsets = np.arange(-self.sizes[region], 0)
            flat_idx = (row_idx * sq_dists.shape[1] + ends[row_idx, region])[
                :, None
            ] + offsets
            sq_dists.ravel()[flat_idx] = squared_distances(
                rows[row_idx], self.cell_centres[end + offsets]
            )
            cells.ravel()[flat_idx] = end + offsets
        return region_limit, sq_dists, cells


def home_cells(vectors: pa.Array, centres: np.ndarray) -> pa.Array:
    """Return the index of the nearest centre for each vector."""
    return pa.array(_nearest_centres(to_matrix(vectors), centres))


def cluster_rows(rows: np.ndarray, cell_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means (Lloyd's algorithm) seeded with the first rows; return assignments and centres."""
    centres = rows[: -(-len(rows) // cell_points)]
    for _ in range(KMEANS_ITERATIONS):
        _, assignments, sizes = np.unique(
            _nearest_centres(rows, centres), False, True, True
        )
        centres = np.zeros((len(sizes), rows.shape[1]))
        np.add.at(centres, assignments, rows / sizes[assignments, None])
    return assignments, centres


def build_split_tree(vectors: pa.Array, cell_points: float) -> list | int:
    """Build a binary tree that partitions the vectors into cells.

    A node is either a cell ID (leaf) or ``[feature, rule, left, right]``. The rule selects the left
    child: an inclusive upper threshold for a numeric feature, or a list of bands for a categorical
    feature.
    """
    numeric = to_matrix(vectors)
    categorical = to_matrix(vectors, "places")
    cell_ids = count()

    def build_node(rows: np.ndarray, depth: int) -> list | int:
        sample = rows[:: max(len(rows) // SPLIT_SAMPLE_POINTS, 1)]
        should_split = len(rows) > cell_points and depth < MAX_SPLIT_DEPTH
        best_split = should_split and _find_best_split(
            numeric[sample], categorical[sample]
        )
        if not best_split:
            return next(cell_ids)
        is_left = _is_left_of_split(numeric, categorical, rows, *best_split)
        return [
            *best_split,
            build_node(rows[is_left], depth + 1),
            build_node(rows[~is_left], depth + 1),
        ]

    return build_node(np.arange(len(vectors)), 0)


def cut_cells(vectors: pa.Array, cuts: list | int) -> pa.Array:
    """Assign each vector to a cell using a tree from :func:`build_split_tree`."""
    numeric = to_matrix(vectors)
    categorical = to_matrix(vectors, "places")
    cells = np.empty(len(vectors), dtype=np.int32)
    stack = [(cuts, np.arange(len(vectors)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, int):
            cells[rows] = node
        elif len(rows):
            is_left = _is_left_of_split(numeric, categorical, rows, *node[:2])
            stack += [(node[2], rows[is_left]), (node[3], rows[~is_left])]
    return pa.array(cells)


def range_bounds(queries: pa.Table, points: pa.Table, starts: np.ndarray) -> np.ndarray:
    """Return a cell-by-query matrix of lower bounds on the squared distance to the cell's points.

    Each bound sums the query's squared distance to the cell's value range for each numeric feature
    and to its category set for each categorical feature.
    """
    return _sum_feature_distances(
        _QueryBands(queries).gaps(points, starts), len(starts), len(queries)
    )


def range_screen(queries: pa.Table) -> CellFilter:
    """Return a block filter giving a lower bound on each query's squared distance to the block.

    The queries are binned once for all blocks, and are compared with a few runs of consecutive
    cells instead of with every cell.
    """
    query_bands = _QueryBands(queries)

    def filter_block(points: pa.Table, starts: np.ndarray) -> np.ndarray:
        run_starts = np.arange(0, len(starts), -(-len(starts) // SCREEN_RUNS))
        gaps = [
            (np.minimum.reduceat(gap, run_starts, 1), bands)
            for gap, bands in query_bands.gaps(points, starts)
        ]
        return _sum_feature_distances(gaps, len(run_starts), len(queries)).min(axis=0)

    return filter_block


def chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(CHUNK_ELEMENTS // n_columns, 128)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, part: str = "numbers") -> np.ndarray:
    values = pc.list_flatten(pc.struct_field(vectors, part)).to_numpy(
        zero_copy_only=False
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def kth_smallest(rows: np.ndarray, k: int) -> np.ndarray:
    return np.partition(rows, k - 1, axis=1)[:, k - 1]


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_dists = (
        squared_norms(rows)[:, None] - 2 * (rows @ centres.T) + squared_norms(centres)
    )
    return np.maximum(sq_dists, 0)


class _QueryBands:
    """Queries binned into bands for each feature."""

    def __init__(self, queries: pa.Table) -> None:
        self.numbers, self.places = [], []
        for values in to_matrix(queries["vector"]).T.copy():
            sorted_values = np.sort(values)
            band_mins = np.unique(sorted_values[:: max(len(values) // N_BANDS, 1)])
            band_maxs = sorted_values[
                np.append(np.searchsorted(sorted_values, band_mins[1:]), 0) - 1
            ]
            bands = np.searchsorted(band_mins, values, "right") - 1
            self.numbers.append((band_mins[:, None], band_maxs[:, None], bands))
        for values in to_matrix(queries["vector"], "places").T:
            bands = np.where(values < 0, N_BANDS, values % N_BANDS)
            is_used = np.bincount(bands, minlength=N_BANDS + 1) > 0
            self.places.append((is_used, (is_used.cumsum() - 1).take(bands)))

    def gaps(
        self, points: pa.Table, starts: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each feature's band-by-cell squared-distance lower bounds and query bands."""
        numeric = to_matrix(points["vector"]).T.copy()
        gaps = []
        cell_mins, cell_maxs = (
            ufunc.reduceat(numeric, starts, 1) for ufunc in (np.minimum, np.maximum)
        )
        for (band_mins, band_maxs, bands), cell_min, cell_max in zip(
            self.numbers, cell_mins, cell_maxs
        ):
            gap = np.maximum(cell_min - band_maxs, band_mins - cell_max).clip(0, 1e15)
            gaps.append((np.where(gap > 1e-15, gap**2, 0), bands))
        cells = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(points)))
        for (is_used, bands), categories in zip(
            self.places, to_matrix(points["vector"], "places").T
        ):
            # Categories that collide in a band are treated as equal, which can only lower the bound.
            gap = np.full((N_BANDS + 1, len(starts)), 2.0)
            gap[categories % N_BANDS, cells], gap[N_BANDS] = 0, 1
            gaps.append((gap[is_used], bands))
        safety_factor = 1 - (len(gaps) + 2) * float(np.finfo(np.float32).eps)
        return [
            ((gap * safety_factor).astype(np.float32), bands) for gap, bands in gaps
        ]


def _sum_feature_distances(
    gaps: list[tuple[np.ndarray, np.ndarray]], n_cells: int, n_queries: int
) -> np.ndarray:
    """Sum the per-feature lower bounds into a cell-by-query matrix."""
    tables = []
    max_table_size = min(MAX_JOINT_BANDS, n_queries)
    for gap, bands in sorted(
        (entry for entry in gaps if entry[0].any()), key=lambda entry: len(entry[0])
    ):
        if tables and len(tables[-1][0]) * len(gap) <= max_table_size:
            prev_gap, prev_bands = tables.pop()
            gap, bands = (prev_gap[:, None] + gap).reshape(
                -1, n_cells
            ), prev_bands * len(gap) + bands
        tables.append((gap, bands))
    bounds = np.empty((n_cells, n_queries), dtype=np.float32)
    for chunk in chunks(n_queries, 64 * n_cells):
        total = np.zeros(bounds[:, chunk].shape[::-1], dtype=np.float32)
        for gap, bands in tables:
            total += gap.take(bands[chunk], axis=0)
        bounds[:, chunk] = total.T
    return bounds


def _find_best_split(
    numeric: np.ndarray, categorical: np.ndarray
) -> tuple[int, float | list[int]] | None:
    """Return the split with the most squared distance between points per bit of split entropy."""

    def gain_ratio(gain: np.ndarray, left_frac: np.ndarray) -> np.ndarray:
        return np.nan_to_num(
            gain
            / -(
                left_frac * np.log2(left_frac)
                + (1 - left_frac) * np.log2(1 - left_frac)
            )
        )

    candidates = [(0.0, None)]
    with np.errstate(all="ignore"):
        for feature, bands in enumerate(categorical.T % N_BANDS):
            levels, counts = np.unique(bands, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            cumulative_fracs = counts[order].cumsum() / len(bands)
            split_idx = np.abs(cumulative_fracs - 0.5).argmin()
            left_frac, left = (
                cumulative_fracs[split_idx],
                levels[order[: split_idx + 1]].tolist(),
            )
            candidates.append(
                (
                    gain_ratio(4 * left_frac * (1 - left_frac), left_frac),
                    (feature, left),
                )
            )
        if numeric.size:
            thresholds = np.sort(numeric, axis=0)[
                (SPLIT_QUANTILES * (len(numeric) - 1)).astype(int), None
            ]
            left = numeric <= thresholds
            right_mins = np.where(left, np.inf, numeric).min(axis=1, keepdims=True)
            left_frac = left.mean(axis=1, keepdims=True)
            # Cap the gaps: one far beyond the typical search radius prunes no more than a modest one.
            gaps = np.minimum(
                np.where(left, right_mins - numeric, numeric - thresholds) ** 2, 6
            )
            gain = (gaps * np.where(left, 1 - left_frac, left_frac)).mean(axis=1)
            # Splitting on one feature also narrows the ranges of correlated features.
            scaled = np.nan_to_num(
                (numeric - numeric.mean(axis=0)) / numeric.std(axis=0)
            )
            scores = gain_ratio(
                gain * ((scaled.T @ scaled / len(scaled)) ** 8).sum(0), left_frac[:, 0]
            )
            quantile_idx, feature = np.unravel_index(scores.argmax(), scores.shape)
            candidates.append(
                (
                    scores.max(),
                    (int(feature), float(thresholds[quantile_idx, 0, feature])),
                )
            )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def _is_left_of_split(
    numeric: np.ndarray,
    categorical: np.ndarray,
    rows: np.ndarray,
    feature: int,
    rule: float | list,
) -> np.ndarray:
    if isinstance(rule, list):
        return np.isin(categorical[rows, feature] % N_BANDS, rule)
    return numeric[rows, feature] <= rule


def _nearest_centres(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    assignments = np.empty(len(rows), dtype=np.int32)
    for chunk in chunks(len(rows), len(centres)):
        assignments[chunk] = squared_distances(rows[chunk], centres).argmin(axis=1)
    return assignments
