"""Shared code for random forest and boosting: binned training data and tree ensemble scoring.

Rows are binned once, to about one byte per feature, and cached in blocks. Trees are then grown
level by level: each task builds histograms from its blocks, and Spark sums them. A categorical
feature is aggregated once for all of its one-hot columns.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dealcast.models import histograms
from dealcast.models.base import VECTOR_COLUMN, Classifier
from dealcast.models.design import Design
from dealcast.models.encoding import Encoding
from dealcast.models.histograms import Bins, compute_cut_points, sum_leaf_values
from dealcast.operators.cells import to_matrix
from dealcast.schema import PROBABILITY, TARGET
from dealcast.sources import files

cloudpickle.register_pickle_by_value(histograms)

# Sample size for the quantiles used as candidate split points. Splits are evaluated on all rows.
CUT_SAMPLE_ROWS = 10_000

# Blocks fit in the CPU cache. Tasks are large enough to amortize their overhead but fit in memory.
PIECE_ROWS = 32_768
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 500_000


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """An ensemble of trees, stored at full depth as arrays of ``splits`` and leaf ``values``."""

    bins: Bins
    splits: np.ndarray
    values: np.ndarray

    @abstractmethod
    def probability(self, total: Column) -> Column:
        """Convert the sum of a row's leaf values to a win probability."""

    def score(self, encoded: DataFrame, encoding: Encoding) -> DataFrame:
        bins = self.bins
        trees = (self.splits, self.values)
        leaf_sum_udf = F.arrow_udf(
            lambda vectors: pa.array(sum_leaf_values(bins.codes(vectors), *trees)),
            "double",
        )
        return encoded.withColumn(
            PROBABILITY, self.probability(leaf_sum_udf(VECTOR_COLUMN))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {
            name: array.tolist() for name, array in vars(self).items() if name != "bins"
        }
        files.write_json(
            spark, f"{path}/trees.json", {"bins": asdict(self.bins), **arrays}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = files.read_json(spark, f"{path}/trees.json")
        return cls(
            Bins(**saved.pop("bins")), **{name: np.array(saved[name]) for name in saved}
        )


def fit_bins(design: Design) -> Bins:
    """Fit feature bins on a deterministic sample, selected by hashing the row keys."""
    design.require_both_classes()
    hash_bucket = F.pmod(F.xxhash64(*design.keys), F.lit(design.n_rows))
    sample_df = design.rows.filter(hash_bucket < CUT_SAMPLE_ROWS).select(
        design.encoding.compact
    )
    cuts = [
        compute_cut_points(values)
        for values in to_matrix(sample_df.toArrow().column(0)).T
    ]
    return Bins(cuts, [len(feature.levels) for feature in design.encoding.categorical])


@contextmanager
def persisted(pieces: RDD) -> Iterator[RDD]:
    """Persist an RDD of blocks in memory or on disk for the duration of a ``with`` statement.

    Uses deserialized storage because a serialized cache is compressed and would have to be
    decompressed on each of hundreds of passes.
    """
    try:
        yield pieces.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        pieces.unpersist()


def build_binned_blocks(
    design: Design, bins: Bins, flags: Column, n_readers: int = 1
) -> RDD:
    """Return the training rows as an RDD of ``(block ID, codes, labels, bit-packed flags)``.

    Block contents depend only on the data; cluster size only affects which blocks share a task.
    ``n_readers`` is the number of jobs that read the RDD concurrently. They share the available
    cores, so more readers means fewer, larger tasks.
    """
    n_features = len(bins.sizes)
    code_dtype = np.min_scalar_type(max(bins.sizes))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            flag_bits = (
                batch["flags"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            labels = batch["label"].to_numpy().astype(np.uint8)
            chunks.append(
                (bins.codes(batch["vector"]), labels, np.packbits(flag_bits, axis=1).T)
            )
        if chunks:
            arrays = [
                np.concatenate(field_chunks, axis=-1) for field_chunks in zip(*chunks)
            ]
            n_blocks = math.ceil(len(arrays[1]) / PIECE_ROWS)
            for block_idx, block in enumerate(
                zip(*(np.array_split(x, n_blocks, -1) for x in arrays))
            ):
                block_id = [batch["part"][:1], pa.array([block_idx], pa.int32())]
                packed = [pa.array([array.tobytes()]) for array in block]
                yield pa.record_batch(
                    block_id + packed, ["part", "number", "codes", "labels", "flags"]
                )

    def unpack_block(row: Row) -> tuple:
        codes = np.frombuffer(row.codes, code_dtype).reshape(n_features, -1)
        flag_bits = np.frombuffer(row.flags, np.uint8).reshape(-1, codes.shape[1])
        return (
            (row.part, row.number),
            codes,
            np.frombuffer(row.labels, np.uint8),
            flag_bits,
        )

    train_df = design.laid_out().rows.select(
        F.spark_partition_id().alias("part"),
        design.encoding.compact.alias("vector"),
        F.col(TARGET).cast("int").alias("label"),
        flags.cast("array<boolean>").alias("flags"),
    )
    schema = "part int, number int, codes binary, labels binary, flags binary"
    blocks_df = train_df.mapInArrow(pack_blocks, schema)
    cores_per_reader = math.ceil(
        train_df.sparkSession.sparkContext.defaultParallelism / n_readers
    )
    n_full_wave_tasks = cores_per_reader * math.ceil(
        design.n_rows / cores_per_reader / MAX_TASK_ROWS
    )
    n_tasks = min(n_full_wave_tasks, math.ceil(design.n_rows / MIN_TASK_ROWS))
    return blocks_df.repartitionById(n_tasks, F.col("part") + F.col("number")).rdd.map(
        unpack_block
    )
