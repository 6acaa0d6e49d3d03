"""Per-shard algorithms: suffix arrays, longest common prefix (LCP) arrays and sorted run merges."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# A sort key packs three integers of this many bits, which limits the shard size.
POSITION_BITS = 21
MAX_SHARD_BYTES = 2**POSITION_BITS - 1

# The initial sort compares as many bytes as fit in a key alongside a length and a position.
INITIAL_SORT_DEPTH = 5

# Kasai's algorithm is sequential, so it is vectorised across lanes of this many positions.
LANE_BYTES = 64

# Sentinel owner id for a string that has already been reported as a duplicate.
NO_OWNER = -1

SortedRun = tuple[np.ndarray, np.ndarray]


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order (Larsson-Sadakane algorithm).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its first index. Each
    iteration doubles the depth, sorting only the groups that still have several members by the
    rank of the suffix ``depth`` positions ahead.
    """
    n = len(data)
    if n > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(n, np.int32)
    ranks = np.zeros(n + 1, np.int32)
    indices = np.arange(n)

    # Including the length sorts a shorter suffix before one that continues with zero bytes.
    keys = (
        _to_uint64_windows(data)[:n].byteswap() >> 64 - 8 * INITIAL_SORT_DEPTH
    ).view(np.int64)
    keys = (
        keys << 3 | np.minimum(n - indices, INITIAL_SORT_DEPTH)
    ) << POSITION_BITS | indices
    depth = INITIAL_SORT_DEPTH
    while len(indices):
        keys.view(np.uint64).sort()
        suffixes = keys & MAX_SHARD_BYTES
        keys >>= POSITION_BITS
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        new_ranks = np.maximum.accumulate(indices * is_group_start[:-1]) + 1
        suffix_array[indices] = suffixes
        ranks[suffixes] = new_ranks

        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted] << POSITION_BITS | ranks.take(
            suffixes + depth, mode="clip"
        )
        keys = keys << POSITION_BITS | suffixes
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at ``limit``.

    Uses Kasai's algorithm: in text order, the LCP decreases by at most one from one suffix to the
    next, so comparison resumes from that offset, eight bytes at a time.
    """
    n, words = len(data), _to_uint64_windows(data)
    predecessors = np.full(n, n, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    permuted_lcp = np.empty(n, np.int32)

    lane_lcp = np.zeros(-(-n // LANE_BYTES), np.int64)
    for step in range(min(LANE_BYTES, n)):
        suffixes = np.arange(step, n, LANE_BYTES)
        prev_suffixes = predecessors[step::LANE_BYTES].astype(np.int64)
        max_lcp = np.minimum(n - np.maximum(suffixes, prev_suffixes), limit)
        lane_lcp = np.clip(lane_lcp[: len(suffixes)] - 1, 0, max_lcp)
        active_lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(active_lanes):
            n_matched = lane_lcp[active_lanes]
            diff_bits = (
                words[suffixes[active_lanes] + n_matched]
                ^ words[prev_suffixes[active_lanes] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lane_lcp[active_lanes] = n_matched
            active_lanes = active_lanes[
                (diff_bits == 0) & (n_matched < max_lcp[active_lanes])
            ]
        permuted_lcp[step::LANE_BYTES] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return permuted_lcp[suffix_array]


def find_duplicates_across_runs(runs: Iterable[SortedRun]) -> np.ndarray:
    """Return the owner ids of the strings that occur in more than one run.

    A run is a sorted array of distinct strings and a parallel array of owner ids. Runs of similar
    length are merged as they arrive, so only distinct strings are kept in memory.
    """
    stack: list[SortedRun] = []
    duplicate_owners = [np.empty(0, np.int64)]

    def merge_last_two() -> None:
        (new_strings, new_owners), (old_strings, old_owners) = stack.pop(), stack.pop()
        positions = np.searchsorted(old_strings, new_strings)
        is_duplicate = old_strings.take(positions, mode="clip") == new_strings
        duplicate_owners.extend(
            [new_owners[is_duplicate], old_owners[positions[is_duplicate]]]
        )
        old_owners[positions[is_duplicate]] = NO_OWNER
        strings = np.insert(
            old_strings, positions[~is_duplicate], new_strings[~is_duplicate]
        )
        stack.append(
            (
                strings,
                np.insert(
                    old_owners, positions[~is_duplicate], new_owners[~is_duplicate]
                ),
            )
        )

    for strings, owners in runs:
        stack.append((strings, owners.copy()))
        while len(stack) > 1 and len(stack[-2][0]) <= 2 * len(stack[-1][0]):
            merge_last_two()
    while len(stack) > 1:
        merge_last_two()
    owners = np.concatenate(duplicate_owners)
    return owners[owners != NO_OWNER]


def _to_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
