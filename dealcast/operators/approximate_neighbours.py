"""Approximate k-nearest-neighbour join with a target recall, using a two-level cluster index.

Points are clustered into coarse *regions*, and each region into small *cells*. A query is compared
with the cell centres of its nearest regions and probes only the nearest of those cells. Each query
row stores two distance thresholds instead of a list of cells, so its size does not grow with the
number of probes.

The numbers of regions and cells to probe are calibrated once, when the index is built, and saved
with it. A query's result is therefore independent of the other queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.operators import neighbours
from dealcast.operators.cells import Clusters, cluster_rows, home_cells, to_matrix
from dealcast.operators.distances import Pruning, serialize_table
from dealcast.operators.neighbours import PointBlocks, IndexLayout
from dealcast.sources import files
from dealcast.sources.scratch import materialize

CELL_POINTS = 256

# Caps the number of cell centres shipped to every task. Beyond it, cells get larger so that every
# point is still indexed.
MAX_CELLS = 131_072

# Maximum number of points clustered per task. Larger regions are hash-partitioned into parts first.
PART_POINTS = 262_144

# Number of sampled points whose exact neighbours are computed to calibrate the probe counts.
CALIBRATION_POINTS = 500

# Fraction of the allowed recall loss allocated to pruning regions rather than cells.
REGION_MISS_FRACTION = 0.2

_ROUTE_SCHEMA = "home int, region_limit double, cell_limit double"


@dataclass(frozen=True)
class ApproximateIndex:
    """An index of stored points with their ``cell``, plus the region and cell centres.

    Query and result schemas match :class:`~dealcast.operators.neighbours.NeighbourIndex`.
    """

    blocks: PointBlocks
    cells: Clusters
    k: int
    region_probes: int
    cell_probes: int

    @classmethod
    def build(
        cls, points: DataFrame, n_points: int, width: int, k: int, recall: float
    ) -> ApproximateIndex:
        """Build an index that finds roughly a ``recall`` fraction of the exact neighbours."""
        cell_points = max(CELL_POINTS, math.ceil(n_points / MAX_CELLS))
        n_regions = math.ceil(math.sqrt(n_points / cell_points))
        centres = neighbours.fit_cell_centres(points, n_points, width, n_regions)
        region_col = neighbours.make_arrow_udf(home_cells, "int", centres)("vector")
        assigned_df = neighbours.with_precomputed_vector(points).withColumn(
            "home", region_col
        )
        with neighbours.without_spare_copies(assigned_df, k) as deduped_df:
            region_sizes = dict(deduped_df.groupBy("home").count().collect())
            blocks = PointBlocks.store(
                _split_regions_into_cells(deduped_df, region_sizes, cell_points),
                deduped_df,
                n_points,
            )
            sampled_points = deduped_df.orderBy(F.xxhash64("key")).limit(
                CALIBRATION_POINTS
            )
            sample_queries = materialize(
                sampled_points.select(
                    F.xxhash64("key").alias("query"), "vector", "home"
                )
            )

        cells = _collect_clusters(blocks, centres)
        # Probe enough regions that even the smallest ones contain k points in total.
        sorted_sizes = sorted(
            region_sizes.get(region, 0) for region in range(len(centres))
        )
        min_region_probes = min(
            int(np.searchsorted(np.cumsum(sorted_sizes), k)) + 1, len(centres)
        )
        return cls(
            blocks, cells, k, min_region_probes, len(cells.cell_ids)
        )._calibrated(sample_queries, recall)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return the k nearest points for each query among the cells that it probes."""
        probe_params = self.region_probes, self.cell_probes, self.k
        route_col = neighbours.make_arrow_udf(
            self.cells.routes, _ROUTE_SCHEMA, *probe_params
        )("vector")
        queries = neighbours.with_precomputed_vector(queries.select("query", "vector"))
        routed_df = queries.withColumn("route", route_col).select(
            "query", "vector", "route.*"
        )
        return self.blocks.nearest(
            routed_df, self.k, Pruning(self.cells.screen, self.cells.bounds)
        )

    def save(self, path: str) -> None:
        self.blocks.save(path)
        probe_params = {
            "k": self.k,
            "region_probes": self.region_probes,
            "cell_probes": self.cell_probes,
        }
        metadata = probe_params | {"centres": self.cells.centres.tolist()}
        files.write_json(self.blocks.rows.sparkSession, f"{path}/probes.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ApproximateIndex:
        blocks = PointBlocks.load(spark, path)
        metadata = files.read_json(spark, f"{path}/probes.json")
        cells = _collect_clusters(blocks, np.array(metadata.pop("centres")))
        return cls(blocks, cells, **metadata)

    def _calibrated(self, sample_queries: DataFrame, recall: float) -> ApproximateIndex:
        """Tune the probe counts from the region and cell ranks of a sample's exact neighbours."""

        def rank_quantile(ranks: list[np.ndarray], quantile: float) -> int:
            return (
                math.ceil(np.quantile(np.concatenate(ranks), quantile)) if ranks else 1
            )

        # Skip rank 1: it is the sampled point itself, which an unseen query would not match.
        exact_df = self.blocks.nearest(sample_queries, self.k + 1).filter("rank > 1")
        exact_df = exact_df.groupBy("query").agg(F.collect_list("cell").alias("cells"))
        ground_truth = (
            sample_queries.join(exact_df, "query")
            .select("vector.numbers", "cells")
            .collect()
        )
        ground_truth = [
            (np.array(vector), np.array(cell_ids)) for vector, cell_ids in ground_truth
        ]

        ranks = [self.cells.region_ranks(*example) for example in ground_truth]
        region_probes = max(
            self.region_probes,
            rank_quantile(ranks, 1 - REGION_MISS_FRACTION * (1 - recall)),
        )
        ranks = [
            self.cells.cell_ranks(*example, region_probes) for example in ground_truth
        ]
        return replace(
            self, region_probes=region_probes, cell_probes=rank_quantile(ranks, recall)
        )


def _collect_clusters(blocks: PointBlocks, centres: np.ndarray) -> Clusters:
    cells_df = blocks.rows.select("home", F.inline("cells"))
    cells_df = cells_df.withColumn(
        "centre", neighbours.as_numeric_vector(F.col("centre"))
    )
    cells = cells_df.toArrow().sort_by("cell")
    region_ids, cell_ids, cell_sizes = (
        cells[name].to_numpy() for name in ("home", "cell", "size")
    )
    cells_per_region = np.bincount(region_ids, minlength=len(centres))
    return Clusters(
        centres, cells_per_region, cell_ids, to_matrix(cells["centre"]), cell_sizes
    )


def _split_regions_into_cells(
    points: DataFrame, region_sizes: dict[int, int], cell_points: int
) -> DataFrame:
    """Cluster each region into cells and return blocks of points with their ``cell``.

    The first block of each part holds that part's cell metadata in ``cells``.
    """
    block_points = IndexLayout().block_points

    def build_blocks(part: pa.Table) -> pa.Table:
        part = part.sort_by("draw")
        assignments, centres = cluster_rows(to_matrix(part["vector"]), cell_points)
        cell_ids = (part["group"][0].as_py() << 32) + np.arange(len(centres))
        cell_metadata = [
            cell_ids,
            pa.array(centres.tolist(), pa.list_(pa.float64())),
            np.bincount(assignments),
        ]
        cell_metadata = pa.StructArray.from_arrays(
            cell_metadata, ["cell", "centre", "size"]
        )
        point_table = part.select(["key", "label", "vector"]).append_column(
            "cell", pa.array(cell_ids[assignments])
        )
        point_table, starts = point_table.sort_by("cell"), range(
            0, len(part), block_points
        )
        serialized_blocks = [
            serialize_table(point_table.slice(start, block_points)) for start in starts
        ]
        return pa.table(
            {
                "home": part["home"][: len(starts)],
                "is_first": [
                    start == 0 and part["part"][0].as_py() == 0 for start in starts
                ],
                "points": pa.chunked_array(serialized_blocks),
                "cells": pa.ListArray.from_arrays(
                    [0] + [len(cell_ids)] * len(starts), cell_metadata
                ),
            }
        )

    group_offset, n_parts, n_groups = neighbours.plan_groups(region_sizes, PART_POINTS)
    salted_df = points.withColumn("draw", F.xxhash64("key")).withColumn(
        "part", F.pmod("draw", n_parts)
    )
    cells_schema = "cells array<struct<cell bigint, centre array<double>, size bigint>>"
    grouped = neighbours.group_round_robin(
        salted_df, group_offset + F.col("part"), n_groups
    )
    return grouped.applyInArrow(
        build_blocks, f"{neighbours.BLOCK_SCHEMA}, {cells_schema}"
    )
