"""Content-defined partition keys that send identical byte strings to the same shard.

Every window of a text has an *anchor*: the minimum hash of its k-grams (winnowing, Schleimer et
al. 2003). Identical windows have the same anchor regardless of position, and adjacent windows
usually share one, so a text splits into a small number of *segments*: runs of windows with the
same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dealcast.llm.batches import Batches, ColumnBatch, concat_ranges, find_run_starts

ANCHOR_BYTES = 32
MAX_SEGMENT_WINDOWS = 1024

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Number of windows hashed per chunk, regardless of text length.
WINDOWS_AT_ONCE = 65_536


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given length, doubling the hashed span at each step."""
    hashes, span = data.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        shifted = hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, span, 2**64))
        hashes = np.add(shifted, hashes[step:], out=shifted)
        span += step
    hashes *= np.uint64(HASH_MULTIPLIER)
    return hashes.view(np.int64)


def find_segments(batches: Batches, window: int) -> Iterator[ColumnBatch]:
    """Split ``(key, text)`` rows into ``(key, start, n_windows, anchor, periodic)`` segments.

    Only a ``periodic`` segment, in which the anchor occurs more than once, can contain duplicate
    windows.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        if offsets[-1] - offsets[0] < window:
            continue
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
        # Texts are contiguous in the buffer, so also split where each text's windows begin and end.
        boundaries = np.union1d(offsets, offsets[1:] - window + 1)
        chunk_starts = range(offsets[0], offsets[-1] - window + 1, WINDOWS_AT_ONCE)
        segment_columns = zip(
            *(
                _chunk_segments(data, first, boundaries, window)
                for first in chunk_starts
            )
        )
        start, n_windows, anchor, periodic = map(np.concatenate, segment_columns)

        row_idx = np.searchsorted(offsets, start, side="right") - 1
        valid_idx = np.flatnonzero(start + window <= offsets[row_idx + 1])
        n_splits = -(-n_windows[valid_idx] // MAX_SEGMENT_WINDOWS)
        segment_idx = np.repeat(valid_idx, n_splits)
        split_offset = (
            concat_ranges(np.zeros_like(n_splits), n_splits) * MAX_SEGMENT_WINDOWS
        )
        yield {
            "key": batch["key"].take(row_idx[segment_idx]),
            "start": start[segment_idx] + split_offset - offsets[row_idx[segment_idx]],
            "n_windows": np.minimum(
                n_windows[segment_idx] - split_offset, MAX_SEGMENT_WINDOWS
            ),
            "anchor": anchor[segment_idx],
            "periodic": periodic[segment_idx],
        }


def _chunk_segments(
    data: np.ndarray, first: int, boundaries: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    gram_size = min(ANCHOR_BYTES, (window + 1) // 2)
    hashes = rolling_hashes(
        data[first : first + WINDOWS_AT_ONCE + window - 1], gram_size
    )
    minima, span = hashes, gram_size
    while span < window:
        step = min(span - gram_size + 1, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step

    low, high = np.searchsorted(boundaries, [first, first + len(minima)])
    starts = np.union1d(find_run_starts(minima), boundaries[low:high] - first)
    # If the minimum hash slides out of the window but the minimum is unchanged, that hash repeats.
    is_repeated = np.r_[
        (hashes[: len(minima) - 1] == minima[:-1]) & (minima[:-1] == minima[1:]), False
    ]
    n_windows = np.diff(starts, append=len(minima))
    return (
        first + starts,
        n_windows,
        minima[starts],
        np.logical_or.reduceat(is_repeated, starts),
    )
