"""NumPy distance kernels that the nearest-neighbour search runs in its tasks on bounded blocks.

The points in a block are sorted by ``cell``. Vectors use the compact representation from
:mod:`dealcast.operators.cells`, which is sent to the executors with this module for each job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealcast.operators.cells import (
    FLOAT64_TOLERANCE,
    CellFilter,
    chunks,
    to_matrix,
    range_bounds,
    range_screen,
    squared_norms,
)

# Maps (queries, points, cell start offsets) to a lower bound on squared distance per cell and query.
BoundsFunction = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]

# Squared norms outside this range would underflow or overflow in single precision.
FLOAT32_SAFE_RANGE = (1e-20, 1e30)

# Batch size limits for queries, points of one cell and candidate pairs.
SWEEP_QUERIES = 16_384
MAX_SCAN_POINTS = 4_096
SWEEP_PAIRS = 1 << 21

# Maximum number of pairs in each record batch returned to Spark.
BATCH_PAIRS = 65_536

# A query with no search radius probes its nearest 2 cells, then up to the 12th, then the rest.
FIRST_CELLS = (2, 12)

# A categorical feature with more levels in a block is compared by index, outside the matrix product.
MAX_PRODUCT_LEVELS = 24


@dataclass(frozen=True)
class Pruning:
    """Functions that prune whole blocks, then cells, for a query. The defaults keep results exact."""

    screen: Callable[[pa.Table], CellFilter] = range_screen
    bounds: BoundsFunction = range_bounds


def serialize_table(rows: pa.Table) -> pa.Array:
    """Serialize a table to one compressed value, which Spark can move without decoding its rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def unpack(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_py()).read_all()


def initial_search_radius(
    queries: pa.Table,
    blocks: Iterable[pa.Table],
    k: int,
    bounds: BoundsFunction = range_bounds,
) -> np.ndarray:
    """Return a radius per query that covers ``k`` points of its nearest cells, or else infinity.

    The radius is only an upper bound on the k-th nearest distance, so no exact distances are needed.
    """
    limit = np.full(len(queries), np.inf)
    for block in map(_PointBlock, blocks):
        for start in range(0, len(queries), SWEEP_QUERIES):
            batch = slice(start, start + SWEEP_QUERIES)
            block.narrow(limit[batch], queries[batch], k, bounds)
    return np.sqrt(limit)


def nearest_in_block(
    queries: pa.Table, points: pa.Table, k: int, bounds: BoundsFunction = range_bounds
) -> pa.Table:
    """Return each query's ``k`` nearest points in the block within its search radius (``reach``).

    Ties go to the lower key. A matrix product selects candidates, whose distances are then
    recomputed by subtraction so that equal vectors are at distance exactly 0.
    """
    results = [_empty_pairs()]
    if len(queries) and len(points):
        block = _PointBlock(points)
        for start in range(0, len(queries), SWEEP_QUERIES):
            query, point, distance = block.nearest(
                queries.slice(start, SWEEP_QUERIES), k, bounds
            )
            results.append((query + start, point, distance))
    query, point, distance = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query": queries["query"].take(query),
            "key": points["key"].take(point),
            "label": points["label"].take(point),
            "cell": points["cell"].take(point),
            "distance": distance,
        }
    )


def find_nearest_in_blocks(
    queries: pa.Table, blocks: Iterable[pa.Table], k: int, pruning: Pruning = Pruning()
) -> tuple[np.ndarray, list[pa.Table]]:
    """Scan the blocks, tightening each query's radius, and return the radii and pairs within them.

    A pair's ``query`` is a row index, which :func:`rank_nearest_pairs` maps back to the query ID.
    """
    radius, top_k = queries["reach"].to_numpy().copy(), np.full(
        (len(queries), k), np.inf
    )
    indexed = queries.drop_columns(["query", "reach"])
    indexed = indexed.append_column(
        "query", pa.array(np.arange(len(queries), dtype=np.int32))
    )

    def filter_by_radius(pairs: pa.Table) -> pa.Table:
        return pairs.filter(
            pairs["distance"].to_numpy() <= radius[pairs["query"].to_numpy()]
        )

    results, lower_bound = [], pruning.screen(queries)
    for points in blocks:
        active = np.flatnonzero(
            lower_bound(points, _cell_starts(points))
            <= radius**2 * (1 + FLOAT64_TOLERANCE)
        )
        if not len(active):
            continue
        active_queries = indexed.take(active).append_column("reach", [radius[active]])
        pairs = nearest_in_block(active_queries, points, k, pruning.bounds)
        query = pairs["query"].to_numpy()
        matched, first, row = np.unique(query, True, True)
        merged = np.hstack([top_k[matched], np.full((len(matched), k), np.inf)])
        merged[row, k + np.arange(len(query)) - first[row]] = pairs[
            "distance"
        ].to_numpy()
        top_k[matched] = np.partition(merged, k - 1, axis=1)[:, :k]
        radius = np.minimum(radius, top_k[:, -1])
        results.append(filter_by_radius(pairs))
        if sum(map(len, results)) > 1.5 * top_k.size:
            results = list(map(filter_by_radius, results))
    return radius, list(map(filter_by_radius, results))


def rank_nearest_pairs(
    queries: pa.Table, candidates: list[pa.Table], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest pairs with their ``rank``. Ties go to the lower key."""
    if not sum(map(len, candidates)):
        return
    # Queries with the same ID are ranked together.
    first_row_by_id = {}
    pairs = pa.concat_tables(candidates)
    groups = np.array(
        [
            first_row_by_id.setdefault(query_id, row)
            for row, query_id in enumerate(queries["query"])
        ]
    )
    pairs = pairs.set_column(0, "query", [groups[pairs["query"].to_numpy()]])
    batch_ids = pairs["query"].to_numpy() // SWEEP_QUERIES
    for batch_id in np.unique(batch_ids):
        batch = pairs.filter(batch_ids == batch_id).combine_chunks()
        batch = batch.take(_argsort_rows(batch.select(["query", "distance", "key"])))
        query = batch["query"].to_numpy()
        rank = (np.arange(len(query)) - np.searchsorted(query, query) + 1).astype(
            np.int32
        )
        batch = batch.set_column(
            0, "query", queries["query"].take(query)
        ).append_column("rank", [rank])
        yield from batch.filter(rank <= k).to_batches(BATCH_PAIRS)


class _PointBlock:
    """A block's points, stored as the right factor of a matrix product for squared distances."""

    def __init__(self, points: pa.Table) -> None:
        self.points = points
        self.key_rank = np.empty(len(points), dtype=np.int32)
        self.key_rank[_argsort_rows(points.select(["key"]))] = np.arange(len(points))
        self.starts = _cell_starts(points)
        self.ends = np.append(self.starts[1:], len(points))
        self.numbers = to_matrix(points["vector"])
        self.places = to_matrix(points["vector"], "places")

        # Centre on the block's median to keep norms small and limit precision loss in the product.
        self.middle = np.median(self.numbers[:: max(len(points) // 256, 1)], axis=0)
        centred = self.numbers - self.middle
        norms = squared_norms(centred)
        self.lengths = np.sqrt(np.maximum.reduceat(norms, self.starts))
        levels = dict(enumerate(pc.unique(codes).to_numpy() for codes in self.places.T))
        self.wide = [
            feature for feature in levels if len(levels[feature]) > MAX_PRODUCT_LEVELS
        ]
        self.levels = {
            feature: codes
            for feature, codes in levels.items()
            if feature not in self.wide
        }
        # Drop each feature's first level: its contribution is included in the per-query offset.
        one_hot = (
            self.places[:, feature, None] == codes[1:]
            for feature, codes in self.levels.items()
        )
        self.factors = [centred, norms[:, None], *one_hot]
        fits_float32 = (
            norms.max() == 0
            or FLOAT32_SAFE_RANGE[0] < norms.max() < FLOAT32_SAFE_RANGE[1]
        )
        self.right = np.hstack(
            self.factors, dtype=np.float32 if fits_float32 else np.float64
        )

    def nearest(
        self, queries: pa.Table, k: int, bounds: BoundsFunction
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices and distances of the nearest pairs, sorted by query and distance."""
        query_values = to_matrix(queries["vector"])
        query_codes = to_matrix(queries["vector"], "places")
        radius = queries["reach"].to_numpy()
        results = _empty_pairs()
        lower_bounds = bounds(queries, self.points, self.starts)
        limit = radius**2 * (1 + FLOAT64_TOLERANCE)
        for query, point in self._shortlists(
            query_values, query_codes, limit, lower_bounds, k, everywhere=True
        ):
            distance = np.empty(len(query))
            for chunk in chunks(len(query), 64 * (query_values.shape[1] + 1)):
                query_idx, point_idx = query[chunk], point[chunk]
                distance[chunk] = _category_distances(
                    query_codes.take(query_idx, 0).T, self.places.take(point_idx, 0).T
                )
                distance[chunk] += squared_norms(
                    query_values.take(query_idx, 0) - self.numbers.take(point_idx, 0)
                )
            exact_pairs = query, point, np.sqrt(distance)
            query, point, distance = map(np.concatenate, zip(results, exact_pairs))
            order = np.lexsort(
                (self.key_rank[point], distance, query.astype(np.uint16))
            )
            query = query[order]
            point = point[order]
            distance = distance[order]
            rank = (
                np.arange(len(query))
                - np.searchsorted(query, np.arange(len(queries)))[query]
            )
            is_neighbour = (rank < k) & (distance <= radius[query])
            results = query[is_neighbour], point[is_neighbour], distance[is_neighbour]
        return results

    def narrow(
        self, limit: np.ndarray, queries: pa.Table, k: int, bounds: BoundsFunction
    ) -> None:
        """Tighten ``limit``, the squared search radii, in place by probing only the nearest cells."""
        query_values = to_matrix(queries["vector"])
        query_codes = to_matrix(queries["vector"], "places")
        lower_bounds = bounds(queries, self.points, self.starts)
        for _ in self._shortlists(
            query_values, query_codes, limit, lower_bounds, k, everywhere=False
        ):
            pass

    def _shortlists(
        self,
        query_values: np.ndarray,
        query_codes: np.ndarray,
        limit: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
        everywhere: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, point) row indices that include each query's nearest points.

        The product uses single precision, which is twice as fast, so the cutoff is widened by the
        worst-case rounding error. A cell is scanned only for queries that could still have a
        neighbour in it within their ``limit``, which is tightened in place.
        """
        left, right, offsets, query_norms = self._product(query_values, query_codes)
        precision = np.finfo(right.dtype)
        rel_error = 2 * (left.shape[1] + 2) * float(precision.eps) + FLOAT64_TOLERANCE
        top_k = np.full((len(query_values), k), np.inf)
        abs_error = rel_error * 4 * query_codes.shape[1] + float(precision.tiny) * (
            1 + query_norms
        )
        abs_error += FLOAT64_TOLERANCE * offsets
        pending, n_pending = [], 0

        def filter_pending() -> tuple[np.ndarray, np.ndarray]:
            query, point, lower = map(np.concatenate, zip(_empty_pairs(), *pending))
            within_limit = ~(lower > limit[query])
            return query[within_limit], point[within_limit]

        for cell, cell_queries in self._visits(
            left, right, lower_bounds, limit, everywhere
        ):
            start = self.starts[cell]
            end = self.ends[cell]
            max_norm = self.lengths[cell]
            for chunk in chunks(len(cell_queries), 12 * (end - start)):
                query = cell_queries[chunk]
                partial_dist = right[start:end] @ left.take(query, axis=0).T
                if self.wide:
                    query_wide = query_codes[query][:, self.wide]
                    point_wide = self.places[start:end, self.wide]
                    partial_dist += _category_distances(
                        query_wide.T[:, None], point_wide.T[:, :, None]
                    )
                margin = (
                    rel_error * max_norm * (2 * query_norms[query] + max_norm)
                    + abs_error[query]
                )
                active = np.flatnonzero(
                    ~(partial_dist.min(axis=0) + offsets[query] - margin > limit[query])
                )
                if not len(active):
                    continue
                query, margin = query[active], margin[active]
                upper = partial_dist.T[active] + (offsets[query] + margin)[:, None]
                merged = np.hstack([top_k[query], upper])
                merged.partition(k - 1, axis=1)
                top_k[query] = merged[:, :k]
                limit[query] = np.fmin(limit[query], merged[:, k - 1])
                hits = np.flatnonzero(~(upper > (limit[query] + 2 * margin)[:, None]))
                row, point = np.divmod(hits, end - start)
                pending.append(
                    (query[row], start + point, upper.take(hits) - 2 * margin[row])
                )
                n_pending += len(hits)
                if n_pending > SWEEP_PAIRS:
                    yield filter_pending()
                    pending, n_pending = [], 0
        yield filter_pending()

    def _visits(
        self,
        left: np.ndarray,
        right: np.ndarray,
        lower_bounds: np.ndarray,
        limit: np.ndarray,
        everywhere: bool,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield cells with the queries that must probe them, as the caller tightens ``limit``.

        A query with no limit first probes the cells whose points are nearest on average, which
        prunes most later cells and candidates. Those probes are set to NaN in ``lower_bounds`` so
        they are not repeated. The remaining cells follow them only if ``everywhere`` is set.
        """
        unbounded = np.flatnonzero(limit == np.inf)
        if len(unbounded) and len(lower_bounds) > FIRST_CELLS[-1]:
            means = np.stack(
                [right[a:b].mean(axis=0) for a, b in zip(self.starts, self.ends)]
            )
            order = (left[unbounded] @ means.T).argpartition(FIRST_CELLS, axis=1)
            for probe_cells in np.split(order, FIRST_CELLS, axis=1)[:-1]:
                probe_mask = np.zeros(lower_bounds.shape, dtype=bool)
                probe_mask[probe_cells, unbounded[:, None]] = True
                for cell, query_idx in enumerate(map(np.flatnonzero, probe_mask)):
                    yield cell, query_idx[
                        lower_bounds[cell, query_idx] <= limit[query_idx]
                    ]
                    lower_bounds[cell, query_idx] = np.nan
            if not everywhere:
                return
        for cell, bound in enumerate(lower_bounds):
            yield cell, np.flatnonzero(bound <= limit)

    def _product(
        self, query_values: np.ndarray, query_codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return both factors, the per-query offsets to add to their product, and the query norms."""
        centred = query_values - self.middle
        norms = squared_norms(centred)
        parts = [-2 * centred, np.ones((len(query_values), 1))]
        offsets = norms.copy()
        for feature, levels in self.levels.items():
            one_hot = (query_codes[:, feature, None] == levels).view(np.int8)
            offsets += 2 - 2 * one_hot[:, 0] - (query_codes[:, feature] < 0)
            parts.append(2 * (one_hot[:, :1] - one_hot[:, 1:]))
        right = (
            self.right
            if norms.max() < FLOAT32_SAFE_RANGE[1]
            else np.hstack(self.factors)
        )
        return np.hstack(parts, dtype=right.dtype), right, offsets, np.sqrt(norms)


def _argsort_rows(rows: pa.Table) -> np.ndarray:
    """Return the indices that sort the rows by all columns and struct fields, nulls first."""
    fields = rows.flatten()
    order = [(name, "ascending") for name in fields.column_names]
    return pc.sort_indices(fields, order, null_placement="at_start").to_numpy()


def _cell_starts(points: pa.Table) -> np.ndarray:
    cells = points["cell"].to_numpy()
    boundaries = np.flatnonzero(cells[1:] != cells[:-1]) + 1
    return np.union1d(boundaries, np.arange(0, len(points), MAX_SCAN_POINTS))


def _empty_pairs() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)


def _category_distances(query_codes: np.ndarray, point_codes: np.ndarray) -> np.ndarray:
    """Return the categorical part of squared distances, given codes with one row per feature."""
    shape = np.broadcast_shapes(query_codes.shape, point_codes.shape)[1:]
    mismatches = np.zeros(shape, np.min_scalar_type(2 * len(point_codes)))
    for query_feature, point_feature in zip(query_codes, point_codes):
        mismatches += (query_feature != point_feature).view(np.uint8)
    return (
        mismatches + mismatches - (query_codes < 0).sum(axis=0, dtype=mismatches.dtype)
    )
