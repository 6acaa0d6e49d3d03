"""Best-fit-decreasing bin packing of document pieces into training sequences.

A sequence has three capacity limits: tokens, documents and attention cost. Attention cost is the
sum of the squared piece lengths, since pieces do not attend to one another. Pieces are placed
longest first, each in the best-fitting sequence that satisfies all three limits. They are first
hash-partitioned into pools of bounded size, so every pool follows the corpus's length distribution
and packs about equally well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.batches import Batches, ColumnBatch, map_batches, stream_groups
from dealcast.llm.frames import get_shuffle_partitions, unique_column_name
from dealcast.sources.scratch import materialize

PIECES_PER_POOL = 8192


@dataclass(frozen=True)
class VectorBestFit:
    """Sequence capacities and the heuristic for choosing among the sequences that fit a piece.

    Demand and remaining capacity are normalized by the capacities and weighted by ``weights``
    (tokens, documents, attention). ``"norm"`` selects the sequence with the least capacity left
    after placement, and ``"dot"`` the one whose remaining capacity has the smallest dot product
    with the demand. ``max_attention`` defaults to the cost of one piece that fills a sequence.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"Unknown rule {self.rule!r}")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each piece, the index of its sequence's first piece and its token offset."""
        capacity = np.array(
            [
                [self.max_tokens],
                [self.max_documents],
                [self.max_attention or self.max_tokens**2],
            ]
        )
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(float)
        if (demands > capacity).any():
            raise ValueError(
                f"A piece of {lengths.max()} tokens fits no sequence; cut it shorter"
            )
        weights = np.array(self.weights) / capacity[:, 0].astype(float) ** 2

        first_piece_idx = np.arange(len(lengths))
        offsets = np.zeros(len(lengths), np.int64)
        remaining, open_bins = np.empty_like(demands), []
        for piece_idx in np.argsort(-lengths, kind="stable"):
            demand = demands[:, piece_idx, None]
            available = remaining[:, : len(open_bins)]
            feasible_bins = np.flatnonzero((available >= demand).all(axis=0))
            if len(feasible_bins):
                available = available[:, feasible_bins]
                costs = (
                    (available - demand) ** 2
                    if self.rule == "norm"
                    else available * demand
                )
                best_bin = feasible_bins[np.argmin(weights @ costs)]
                first_piece_idx[piece_idx], offsets[piece_idx] = (
                    open_bins[best_bin],
                    self.max_tokens - remaining[0, best_bin],
                )
                remaining[:, best_bin, None] -= demand
            elif (demand < capacity).all():
                remaining[:, len(open_bins), None] = capacity - demand
                open_bins.append(piece_idx)
        return first_piece_idx, offsets


def pack_pieces(
    pieces: DataFrame, packer: VectorBestFit, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Only ``length`` is read; null counts as 0. Every row is a separate piece, including duplicates,
    and pieces of equal length are placed in stored order. Existing columns are preserved unless
    they share a name with one of the two new columns. Empty input returns an empty result.
    """
    row_id_column = unique_column_name(pieces, "row")
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize so that row ids stay stable across task retries.
    pieces = materialize(
        pieces.withColumn(row_id_column, F.monotonically_increasing_id())
    )
    n_pools = max(math.ceil(pieces.count() / pool_pieces), 1)
    pooled = pieces.select(
        F.pmod(F.xxhash64(row_id_column), F.lit(n_pools)),
        row_id_column,
        F.greatest("length", F.lit(0)).cast("long"),
    ).toDF("pool", "row", "length")

    def pack_pools(batches: Batches) -> Iterator[ColumnBatch]:
        for pool_batches in stream_groups(batches, "pool"):
            pool = pa.Table.from_batches(pool_batches)
            row_ids = pool["row"].to_numpy()
            first_piece_idx, offsets = packer.place(pool["length"].to_numpy())
            yield {
                row_id_column: row_ids,
                "sequence_id": row_ids[first_piece_idx],
                "offset": offsets,
            }

    # Set the partition count explicitly, or AQE would coalesce this small shuffle into too few tasks.
    pooled = pooled.repartition(get_shuffle_partitions(pieces.sparkSession), "pool")
    schema = f"{row_id_column} long, sequence_id long, offset long"
    assignments = map_batches(
        pooled.sortWithinPartitions("pool", "row"), pack_pools, schema
    )
    return pieces.join(assignments, row_id_column).drop(row_id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", concatenated_ids.alias("ids"), offsets)
