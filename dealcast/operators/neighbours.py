"""Exact k-nearest-neighbour join by Euclidean distance.

Points are partitioned by their numeric and categorical features into *regions* and stored in
*blocks* of bounded size, each split into small *cells*. A query first probes its nearest few cells
in one block of its home region, where the k-th nearest point sets its search radius (``reach``).
It then probes every cell that could contain a point within that radius. Vectors use the compact
representation from :mod:`dealcast.operators.cells`.

For the second step, queries are hash-partitioned into *lanes* of bounded size. Each task scans the
stored blocks one at a time for a single lane, so vectors are not shuffled once per probe. It emits
only the top k ranked rows per query. When there are fewer lanes than cores, several tasks share a
lane, each scanning a *shard* of the blocks. Only in that case are the pairs shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.operators import cells, distances
from dealcast.operators.cells import cut_cells, build_split_tree
from dealcast.operators.columns import with_pushdown_barrier
from dealcast.operators.distances import (
    Pruning,
    initial_search_radius,
    find_nearest_in_blocks,
    serialize_table,
    rank_nearest_pairs,
    unpack,
)
from dealcast.operators.ranking import top_n_per_group
from dealcast.schema import SEED
from dealcast.sources import files
from dealcast.sources.scratch import materialize, materialized, create_scratch_folder

cloudpickle.register_pickle_by_value(cells)
cloudpickle.register_pickle_by_value(distances)

# Caps the sample used to compute region boundaries. Past the cap, regions have more blocks, which
# does not affect results.
MAX_SAMPLES = 100_000
SAMPLES_PER_CELL = 128
SAMPLE_PARTITION_ROWS = 20_000
MAX_TASKS_PER_CORE = 64

BLOCK_SCHEMA = "home int, is_first boolean, points binary"


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing parameters, in rows. They affect search cost but not results."""

    cell_points: int = 192
    block_points: int = 65_536
    block_queries: int = 49_152
    min_block_queries: int = 1_024
    shard_points: int = 2_097_152


@dataclass(frozen=True)
class PointBlocks:
    """Stored blocks of ``n_points`` points. ``fields`` is the schema of ``key`` and ``label``."""

    rows: DataFrame
    fields: StructType
    n_points: int
    layout: IndexLayout = IndexLayout()

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        points: DataFrame,
        n_points: int,
        layout: IndexLayout = IndexLayout(),
    ) -> PointBlocks:
        """Materialize ``rows``, the blocks built from ``points``, in scratch storage."""
        folder = create_scratch_folder(rows.sparkSession)
        cls(rows, points.select("key", "label").schema, n_points, layout).save(folder)
        return cls.load(rows.sparkSession, folder)

    def save(self, path: str) -> None:
        # Write one file per block so that readers hold only one block in memory at a time.
        writer = self.rows.write.mode("overwrite").option("maxRecordsPerFile", 1)
        writer.parquet(f"{path}/blocks", compression="lz4_raw")
        metadata = {"fields": self.fields.jsonValue(), "n_points": self.n_points}
        files.write_json(
            self.rows.sparkSession,
            f"{path}/blocks.json",
            metadata | asdict(self.layout),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PointBlocks:
        metadata = files.read_json(spark, f"{path}/blocks.json")
        fields = StructType.fromJson(metadata.pop("fields"))
        n_points = metadata.pop("n_points")
        return cls(
            spark.read.parquet(f"{path}/blocks"),
            fields,
            n_points,
            IndexLayout(**metadata),
        )

    def nearest(
        self, queries: DataFrame, k: int, pruning: Pruning = Pruning()
    ) -> DataFrame:
        """Return the k nearest points in the cells left by ``pruning``. Queries need a ``home``."""
        layout = self.layout
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        with materialized(queries.withColumn("reach", F.lit(math.inf))) as queries:
            query_counts = dict(queries.groupBy("home").count().collect())
            n_queries = max(sum(query_counts.values()), 1)
            n_lanes = cores * math.ceil(n_queries / cores / layout.block_queries)
            n_lanes = min(n_lanes, math.ceil(n_queries / layout.min_block_queries))
            if self.n_points > layout.block_points:
                queries = self._with_reach(queries, query_counts, k, pruning)
            lane = F.pmod(F.xxhash64("query"), F.lit(n_lanes))
            lanes = materialize(
                group_round_robin(queries, lane, n_lanes).applyInArrow(
                    lambda rows: pa.table(
                        {"lane": rows["group"][:1], "queries": serialize_table(rows)}
                    ),
                    "lane int, queries binary",
                )
            )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = (record for batch in batches for record in zip(*batch.columns))
            for _, lane_records in groupby(records, lambda record: record[1].as_py()):
                first_block, _, lane_queries = next(lane_records)
                blocks = chain(
                    [unpack(first_block)],
                    (unpack(record[0]) for record in lane_records),
                )
                lane_queries = unpack(lane_queries)
                yield from rank_nearest_pairs(
                    lane_queries,
                    find_nearest_in_blocks(lane_queries, blocks, k, pruning)[1],
                    k,
                )

        # Each shard returns its own k rows per query, so only shard when cores would be idle.
        n_shards = min(
            math.ceil(self.n_points / layout.shard_points), max(cores // n_lanes, 1)
        )
        shards = self.rows.select("points").coalesce(n_shards)
        lanes = lanes.repartitionById(n_lanes, F.col("lane")).hint(
            "shuffle_replicate_nl"
        )
        extra_fields = StructType.fromDDL("cell bigint, distance double, rank int")
        schema = StructType(
            [queries.schema["query"], *self.fields, *extra_fields]
        ).toNullable()
        candidates = shards.crossJoin(lanes).mapInArrow(search, schema)
        return best(candidates.drop("rank") if n_shards > 1 else candidates, k)

    def _with_reach(
        self, queries: DataFrame, query_counts: dict, k: int, pruning: Pruning
    ) -> DataFrame:
        """Tighten each query's ``reach`` using its home region's first block, if it has k points.

        This step is cheap, so a block is replicated only if its queries do not fit in one task.
        """

        def tighten_radius(group_queries: pa.Table, block: pa.Table) -> pa.Table:
            radius = initial_search_radius(
                group_queries, map(unpack, block["points"]), k, pruning.bounds
            )
            return group_queries.drop_columns(["task", "group", "reach"]).append_column(
                "reach", [radius]
            )

        first_group, n_lanes, n_groups = plan_groups(
            query_counts, self.layout.block_queries
        )
        grouped_queries = group_round_robin(
            queries, first_group + F.pmod(F.xxhash64("query"), n_lanes), n_groups
        )
        home_blocks = self.rows.filter(F.col("is_first") & (n_lanes > 0))
        home_blocks = home_blocks.select(
            "points",
            F.explode(F.sequence(first_group, first_group + n_lanes - 1)).alias("to"),
        )
        cogrouped = grouped_queries.cogroup(
            group_round_robin(home_blocks, F.col("to"), n_groups)
        )
        return cogrouped.applyInArrow(tighten_radius, queries.schema)


@dataclass(frozen=True)
class NeighbourIndex:
    """Stored points (``key``, ``label``, ``vector``) and the split tree that defines their regions.

    *Queries* are rows with a unique ``query`` ID and a ``vector``. A search returns ``query``, a
    1-based ``rank``, the neighbour's ``key``, ``label`` and ``cell``, and ``distance``.
    """

    blocks: PointBlocks
    k: int
    cuts: list | int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        n_points: int,
        width: int,
        k: int,
        layout: IndexLayout = IndexLayout(),
    ) -> NeighbourIndex:
        """Index points with a unique struct ``key``, a ``label`` and a ``vector`` of any width."""
        cuts = 0
        if n_points > layout.block_points:
            n_samples = min(
                4 * SAMPLES_PER_CELL * n_points // layout.block_points, MAX_SAMPLES
            )
            sampled = _sample_points(points, n_points, n_samples).withColumn(
                "draw", F.xxhash64("key")
            )
            sample_vectors = (
                sampled.select("draw", "vector").toArrow().sort_by("draw")["vector"]
            )
            # Leave a margin for sampling error so that most regions fit in one block.
            cuts = build_split_tree(
                sample_vectors,
                max(0.9 * len(sample_vectors) * layout.block_points / n_points, 8),
            )
        cell_points = layout.cell_points

        def build_block(rows: pa.Table) -> pa.Table:
            cell_ids = cut_cells(
                rows["vector"], build_split_tree(rows["vector"], cell_points)
            ).cast("int64")
            with_cells = rows.select(["key", "label", "vector"]).append_column(
                "cell", cell_ids
            )
            block = serialize_table(with_cells.sort_by("cell"))
            return rows.select(["home", "is_first"])[:1].append_column("points", block)

        with without_spare_copies(_with_home_region(points, cuts), k) as assigned:
            sizes = dict(assigned.groupBy("home").count().collect())
            first_group, n_blocks, n_groups = plan_groups(sizes, layout.block_points)
            block = F.pmod(F.xxhash64("key"), n_blocks)
            grouped = group_round_robin(
                assigned.withColumn("is_first", block == 0),
                first_group + block,
                n_groups,
            )
            rows = grouped.applyInArrow(build_block, BLOCK_SCHEMA)
            return cls(PointBlocks.store(rows, assigned, n_points, layout), k, cuts)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return the exact k nearest points for each query. Ties go to the lower key."""
        return self.blocks.nearest(
            _with_home_region(queries.select("query", "vector"), self.cuts), self.k
        )

    def save(self, path: str) -> None:
        self.blocks.save(path)
        metadata = {"k": self.k, "cuts": self.cuts}
        files.write_json(self.blocks.rows.sparkSession, f"{path}/cuts.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        return cls(
            PointBlocks.load(spark, path), **files.read_json(spark, f"{path}/cuts.json")
        )


def best(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's k nearest candidates with their ``rank``. Ties go to the lower key.

    Candidates that already have a ``rank`` are only filtered, which avoids a shuffle.
    """
    if "rank" in candidates.columns:
        return candidates.filter(F.col("rank") <= k)
    return top_n_per_group(candidates, ["query"], ["distance", "key"], k, "rank")


def as_numeric_vector(values: Column) -> Column:
    """Wrap a numeric array as a vector with no categorical features."""
    return F.struct(
        values.alias("numbers"), F.array().cast("array<int>").alias("places")
    )


@contextmanager
def without_spare_copies(points: DataFrame, k: int) -> Iterator[DataFrame]:
    """Materialize the points for a ``with`` block, keeping the k lowest keys per distinct vector.

    Further duplicates can never be neighbours. Only vectors whose hash occurs more than k times
    are shuffled.
    """
    with (
        materialized(points.withColumn("hash", F.xxhash64("vector"))) as hashed,
        materialized(
            hashed.groupBy("hash").count().filter(F.col("count") > k)
        ) as frequent_hashes,
    ):
        if not frequent_hashes.isEmpty():
            # Sorting by hash first avoids comparing whole vectors.
            duplicates = hashed.join(frequent_hashes, "hash", "left_semi")
            capped = top_n_per_group(
                duplicates, ["hash", "vector"], ["key"], k, "copy"
            ).drop("copy")
            hashed = hashed.join(frequent_hashes, "hash", "left_anti").unionByName(
                capped
            )
        yield hashed.drop("hash")


def fit_cell_centres(
    points: DataFrame, n_points: int, width: int, n_cells: int
) -> np.ndarray:
    """Fit k-means cell centres of dimension ``width`` on a deterministic, key-based sample."""
    if n_cells == 1 or width == 0:
        return np.zeros((1, width))
    n_samples = n_cells * SAMPLES_PER_CELL
    sample = materialize(_sample_points(points, n_points, n_samples))
    repartitioned = sample.repartition(
        math.ceil(n_samples / SAMPLE_PARTITION_ROWS), "key"
    )
    features = array_to_vector(F.col("vector.numbers")).alias("features")
    kmeans = KMeans(
        k=n_cells, initMode="random", maxIter=cells.KMEANS_ITERATIONS, seed=SEED
    )
    model = kmeans.fit(repartitioned.sortWithinPartitions("key").select(features))
    return np.array(model.clusterCenters())


def make_arrow_udf(
    function: Callable[..., pa.Array], return_type: str, *constants: object
) -> Callable:
    """Create an Arrow UDF that calls ``function(*columns, *constants)`` on each batch."""
    return F.arrow_udf(lambda *columns: function(*columns, *constants), return_type)


def with_precomputed_vector(rows: DataFrame) -> DataFrame:
    """Add a pushdown barrier so ``vector`` is not recomputed for each expression that reads it."""
    renamed = rows.withColumnRenamed("vector", "_formula")
    return with_pushdown_barrier(renamed, {"vector": F.col("_formula")}).select(
        *rows.columns
    )


def plan_groups(sizes: dict[int, int], most: float) -> tuple[Column, Column, int]:
    """Return the first group ID and group count for a row's ``home``, and the total group count."""
    counts = [
        math.ceil(sizes.get(home, 0) / most)
        for home in range(max(sizes, default=0) + 1)
    ]
    offsets = np.cumsum(counts) - counts
    return (
        F.get(F.lit(offsets), "home"),
        F.get(F.lit(np.array(counts)), "home"),
        sum(counts),
    )


def group_round_robin(rows: DataFrame, group: Column, n_groups: int) -> GroupedData:
    """Group rows by ``group``, assigning the groups to tasks round-robin rather than by hash."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(n_groups, 1), MAX_TASKS_PER_CORE * cores)
    assigned = rows.withColumn("group", group.cast("int")).withColumn(
        "task", F.col("group") % n_tasks
    )
    return assigned.repartitionById(n_tasks, F.col("task")).groupBy("task", "group")


def _sample_points(points: DataFrame, n_points: int, n_samples: int) -> DataFrame:
    return points.filter(F.pmod(F.xxhash64("key"), F.lit(n_points)) < n_samples)


def _with_home_region(rows: DataFrame, cuts: list | int) -> DataFrame:
    home = F.lit(0) if cuts == 0 else make_arrow_udf(cut_cells, "int", cuts)("vector")
    return with_precomputed_vector(rows).withColumn("home", home)
