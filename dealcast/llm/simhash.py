"""Near-duplicate detection with SimHash fingerprints, joined on per-segment bit counts.

A fingerprint is split into 32 two-bit segments, whose set-bit counts form a 32-dimensional point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Wider segments would give a weaker
bound and more points per cell.

The range join is grid-based. The axes are partitioned into blocks; points within distance ``r``
differ in at most ``r`` blocks, so they share a cell in one of the grids that ignore ``r`` blocks
each. Each cell is scanned in order of coordinate sum, candidates within Manhattan range are
verified on their fingerprints, and each task emits only a spanning forest of the matching pairs.
There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.batches import (
    Batches,
    ColumnBatch,
    map_batches,
    map_text,
    batch_by_group,
)
from dealcast.llm.components import connected_components, to_star_edges
from dealcast.llm.frames import (
    deduplicate_by_key,
    row_key,
    salted_left_join,
    unique_column_name,
)
from dealcast.sources.scratch import materialize

HASH_SEED = 42
N_SEGMENTS = 32
SEGMENT_LOW_BITS_MASK = 0x5555555555555555

# Probability that two random segments have equal bit counts: 1/16 + 1/4 + 1/16.
EQUAL_COUNT_PROBABILITY = 3 / 8

# Grids are added until a random point shares its cell with about this many others.
CELL_POINTS = 256
MAX_GRIDS = 512

# Larger cells are split into tiles of about this size, which are compared one pair at a time.
TILE_POINTS = 1024
POINTS_PER_BATCH = 100_000
HASHES_PER_BATCH = 32_768


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    ngrams = zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint 0 and are
    matched normally. Duplicate rows get identical results. Rows with a null id are matched too,
    but ``component_id`` is null only if every id in the group is null. Other columns are ignored,
    and empty input returns an empty result.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return groups.select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, with all columns: the smallest id, with nulls last."""
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_column = unique_column_name(docs, "key")
    duplicate_keys = groups.filter(F.col("key") != F.col("first")).select(
        F.col("key").alias(key_column)
    )
    unique_docs = deduplicate_by_key(
        docs.withColumn(key_column, row_key(id_column, text_column)), key_column
    )
    return unique_docs.join(duplicate_keys, key_column, "left_anti").drop(key_column)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs within the distance.

    ``fingerprints`` must be distinct. It is read several times, so it should be materialized.
    """
    masks = grid_masks(fingerprints.count(), max_distance)
    points = fingerprints.select(
        "fingerprint", segment_counts(F.col("fingerprint")).alias("point")
    )
    cells = F.transform(
        F.array(*(F.lit(mask).cast("long") for mask in masks)),
        lambda mask: F.xxhash64(mask, F.col("point").bitwiseAND(mask)),
    )
    tiled = _assign_comparison_tiles(points.withColumn("cell", F.explode(cells)))
    sorted_points = tiled.repartition("meeting").sortWithinPartitions(
        "meeting", F.bit_count("point")
    )
    return map_batches(
        sorted_points,
        partial(_find_close_pairs, max_distance=max_distance),
        "node long, root long",
    )


def segment_counts(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its bit count, encoded in unary: 00, 01 or 11.

    The Manhattan distance between two such points is the bit count of their XOR.
    """
    low = fingerprint.bitwiseAND(SEGMENT_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(SEGMENT_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return a bitmask of the axes each grid keeps. Larger inputs use more and finer grids."""
    if not 0 <= max_distance < N_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {N_SEGMENTS - 1}")
    for n_blocks in range(max_distance + 1, N_SEGMENTS + 1):
        n_kept_axes = N_SEGMENTS * (n_blocks - max_distance) / n_blocks
        within_cell_limit = (
            n_points * EQUAL_COUNT_PROBABILITY**n_kept_axes <= CELL_POINTS
        )
        if within_cell_limit or math.comb(n_blocks + 1, max_distance) > MAX_GRIDS:
            break
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(N_SEGMENTS)
            if axis % n_blocks not in ignored_blocks
        )
        for ignored_blocks in combinations(range(n_blocks), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``first``."""
    simhash = map_text(
        text_column, "long", partial(fingerprint_of, shingle_words=shingle_words)
    )
    fingerprints = materialize(
        docs.select(
            row_key(id_column, text_column).alias("key"), simhash.alias("fingerprint")
        )
    )
    # Deduplicate identical fingerprints before any pairwise comparison.
    sort_key = F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )

    roots = connected_components(link_fingerprints(nodes, max_distance))
    components = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_keys = components.groupBy("root").agg(
        F.min("least")["key"].alias("first")
    )
    key_lookup = salted_left_join(
        components, canonical_keys, "root", F.col("fingerprint")
    ).select("fingerprint", "first")
    return salted_left_join(fingerprints, key_lookup, "fingerprint", F.col("key"))


def _assign_comparison_tiles(points: DataFrame) -> DataFrame:
    """Split cells into tiles of bounded size and replicate each point to its tile pairs.

    ``meeting`` identifies a tile pair. Any two points in a cell share at least one tile pair.
    """
    oversized_cells = (
        points.groupBy("cell")
        .agg(F.ceil(F.count("*") / TILE_POINTS).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tiled = (
        salted_left_join(
            points, materialize(oversized_cells), "cell", F.col("fingerprint")
        )
        .withColumn("tile", F.pmod(F.xxhash64("cell", "fingerprint"), n_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    )
    tile_pair_id = F.xxhash64(
        "cell", F.least("tile", "other"), F.greatest("tile", "other")
    )
    return tiled.select(tile_pair_id.alias("meeting"), "fingerprint", "point")


def _find_close_pairs(batches: Batches, max_distance: int) -> Iterator[ColumnBatch]:
    """Compare each point with later points in its tile pair whose coordinate sum is in range."""
    for batch in batch_by_group(batches, "meeting", POINTS_PER_BATCH):
        tile_pair_ids = batch["meeting"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        points = batch["point"].to_numpy().view(np.uint64)
        # Use one ascending key for the batch, offsetting tile pairs so no search range spans two.
        sort_keys = 128 * np.cumsum(
            np.r_[0, tile_pair_ids[1:] != tile_pair_ids[:-1]]
        ) + np.bitwise_count(points)
        range_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

        edges, n_edges = [np.empty((2, 0), np.int64)], 0
        left, lag = np.arange(len(sort_keys)), 1
        while len(left := left[left + lag < range_ends[left]]):
            matches = left[
                np.bitwise_count(points[left] ^ points[left + lag]) <= max_distance
            ]
            matches = matches[
                np.bitwise_count(bits[matches] ^ bits[matches + lag]) <= max_distance
            ]
            edges.append(np.stack([fingerprints[matches], fingerprints[matches + lag]]))
            n_edges, lag = n_edges + len(matches), lag + 1
            if n_edges > 4 * len(sort_keys):
                edges = [np.stack(to_star_edges(*np.hstack(edges)))]
                n_edges = 0
        node, root = to_star_edges(*np.hstack(edges))
        yield {"node": node, "root": root}
