"""Exact substring deduplication across a corpus, using suffix arrays.

Comparing all pairs of shards would be quadratic in the corpus size, so the data is sharded by
content instead:

1. Texts are split into segments by :mod:`dealcast.llm.anchors`. A segment with a unique anchor
   cannot be a duplicate and is filtered out; the rest are shuffled by anchor and split into shards.
2. A suffix array and a longest common prefix (LCP) array identify the duplicates within each shard.
3. When an anchor's segments span several shards, as with a frequently quoted passage, each shard
   stores its windows in suffix order. Windows whose hash also appears in another shard are shuffled
   as sorted runs, which are merged by binary search.

Hashes only select candidates. Every removal is verified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm import suffix_arrays
from dealcast.llm.anchors import find_segments, rolling_hashes
from dealcast.llm.batches import (
    Batches,
    ColumnBatch,
    map_batches,
    concat_ranges,
    find_run_starts,
    stream_groups,
    to_utf8_bytes,
)
from dealcast.llm.frames import (
    deduplicate_by_key,
    estimate_num_partitions,
    row_key,
    unique_column_name,
)
from dealcast.sources.scratch import materialize, materialized, releasing_shuffles

MAX_WINDOW = 65_536

# Maximum bytes of distinct segments per shard, chosen to keep its arrays close to CPU cache size.
SHARD_BYTES = 2**19

# Skewed anchors are salted into buckets of about this many segments each.
LANE_SEGMENTS = 2048

# Target number of windows per bucket in the cross-shard merge.
WINDOWS_PER_MERGE = 500_000

# Number of salts for joining segments to their anchor counts: one per bit of a long bitmask.
N_SALTS = 64

_KEY_FIELD = "key struct<id: long, tag: long>"
_SPAN_TYPE = "struct<start: int, stop: int>"
_KEYED_SPANS_TYPE = f"array<struct<{_KEY_FIELD}, start int, stop int>>"
_INDEX_COLUMNS = ("pieces", "data", "windows")


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 200,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed`` (a text's maximal duplicated byte ranges) and ``kept`` (the remaining bytes).

    A byte is removed if it is part of a ``window``-byte substring that also occurs elsewhere in the
    input, in the same text or another. All occurrences are removed. With ``whole_characters``,
    ranges are extended to character boundaries so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and texts shorter than the window are unchanged. Ids may be null
    or non-unique. Duplicate rows match each other, so both have their text removed. Other columns
    pass through, except that existing ``removed`` and ``kept`` columns are overwritten. Empty input
    returns an empty result.
    """
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 2 to {MAX_WINDOW}")
    doc_key = row_key(id_column, text_column)
    text = to_utf8_bytes(text_column)
    key_column, spans_column, result_column = (
        unique_column_name(docs, name) for name in ("key", "spans", "cut")
    )
    duplicate_spans = _find_duplicate_spans(
        docs.select(doc_key.alias("key"), text.alias("text")), window
    )
    joined = docs.withColumn(key_column, doc_key).join(
        duplicate_spans.toDF(key_column, spans_column), key_column, "left"
    )

    affected_text = F.when(F.col(spans_column).isNotNull(), text)
    joined = joined.withColumn(
        result_column,
        _remove_spans_column(affected_text, F.col(spans_column), whole_characters),
    )
    output_columns = {
        "removed": F.col(result_column)["removed"],
        "kept": F.coalesce(F.col(result_column)["kept"], text),
    }
    return joined.withColumns(output_columns).drop(
        key_column, spans_column, result_column
    )


def remove_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge adjacent or overlapping spans, and return them along with the remaining bytes."""

    def splits_character(position: int) -> bool:
        return (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        )

    bounds: list[int] = []
    for start, stop in sorted(spans):
        while splits_character(start):
            start -= 1
        while splits_character(stop):
            stop += 1
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], stop)
        else:
            bounds += [start, stop]
    gaps = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    return list(zip(bounds[::2], bounds[1::2])), b"".join(
        text[start:stop] for start, stop in gaps
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return, for each ``key`` with duplicated substrings, byte ranges that cover exactly those."""
    with releasing_shuffles(texts.sparkSession):
        segments = map_batches(
            deduplicate_by_key(texts, "key").join(
                _find_candidate_segments(texts, window), "key"
            ),
            partial(_extract_segments, window=window),
            f"{_KEY_FIELD}, start int, anchor long, n_segments long, bytes binary",
        )
        salt = F.pmod(
            F.xxhash64("key", "start"), F.ceil(F.col("n_segments") / LANE_SEGMENTS)
        )
        shards = map_batches(
            segments.repartition("anchor", salt).sortWithinPartitions("anchor"),
            partial(_search_shards, window=window),
            f"spans {_KEYED_SPANS_TYPE}, pieces {_KEYED_SPANS_TYPE}, data binary, windows array<int>",
        )
        with materialized(
            shards.withColumn("shard", F.monotonically_increasing_id())
        ) as shards:
            local_spans = shards.select("spans")
            cross_shard_spans = _find_cross_shard_spans(
                shards.filter("data IS NOT NULL").drop("spans"), window
            )
            spans = local_spans.union(cross_shard_spans).select(F.inline("spans"))
            span_list = F.collect_list(F.struct("start", "stop")).alias("spans")
            return materialize(spans.groupBy("key").agg(span_list))


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return, for each ``key``, the segments whose anchor repeats, without shuffling any text."""
    segments = map_batches(
        texts,
        partial(find_segments, window=window),
        f"{_KEY_FIELD}, start int, n_windows int, anchor long, periodic boolean",
    )
    with materialized(segments) as segments:
        salted = segments.withColumn(
            "salt", F.pmod(F.hash("key", "start"), F.lit(N_SALTS))
        )
        repeated_anchors = (
            salted.groupBy("anchor")
            .agg(
                F.count("*").alias("n_segments"),
                F.bool_or("periodic").alias("periodic"),
                F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
            )
            .filter("n_segments > 1 OR periodic")
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1))))
            .filter(F.bit_get("salts", "salt") == 1)
            .select("anchor", "salt", "n_segments")
        )
        candidates = salted.join(repeated_anchors, ["anchor", "salt"]).groupBy("key")
        segment = F.struct("start", "n_windows", "anchor", "n_segments")
        return materialize(candidates.agg(F.collect_list(segment).alias("segments")))


def _extract_segments(batches: Batches, window: int) -> Iterator[ColumnBatch]:
    """Yield one row per candidate segment, with its bytes sliced from the text."""
    for batch in batches:
        rows = pc.list_parent_indices(batch["segments"])
        segments = batch["segments"].flatten()
        texts = [memoryview(text.as_buffer()) for text in batch["text"]]
        for offset in range(0, len(rows), LANE_SEGMENTS):
            chunk_rows = rows[offset : offset + LANE_SEGMENTS]
            start, n_windows, anchor, n_segments = segments[
                offset : offset + LANE_SEGMENTS
            ].flatten()
            locations = zip(
                chunk_rows.to_pylist(), start.to_pylist(), n_windows.to_pylist()
            )
            yield {
                "key": batch["key"].take(chunk_rows),
                "start": start,
                "anchor": anchor,
                "n_segments": n_segments,
                "bytes": [
                    bytes(texts[i][pos : pos + n + window - 1])
                    for i, pos, n in locations
                ],
            }


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[ColumnBatch]:
    """Split batches of segments into shards and find the duplicates within each shard.

    An anchor's segments stay together if they fit in one shard. Anchors that also have segments
    elsewhere go into separate shards, which are indexed for the cross-shard merge.
    """
    for batch in batches:
        starts = find_run_starts(batch["anchor"].to_numpy())
        local_counts = np.diff(starts, append=len(batch))
        is_cross_shard = (
            np.repeat(local_counts, local_counts) != batch["n_segments"].to_numpy()
        )
        if is_cross_shard.any() and not is_cross_shard.all():
            yield from _search_shards(
                [batch.filter(is_cross_shard), batch.filter(~is_cross_shard)], window
            )
        elif pc.sum(pc.binary_length(batch["bytes"].unique())).as_py() > SHARD_BYTES:
            split_index = starts[len(starts) // 2] or len(batch) // 2
            yield from _search_shards(
                [batch[:split_index], batch[split_index:]], window
            )
        else:
            shard = _Shard(batch, window)
            index_columns = (
                shard.index()
                if is_cross_shard.all()
                else dict.fromkeys(_INDEX_COLUMNS, [None])
            )
            yield {"spans": shard.inner_repeats(), **index_columns}


class _Shard:
    """A batch's distinct segments ("pieces"), concatenated, with their windows in suffix order."""

    def __init__(self, segments: pa.RecordBatch, window: int) -> None:
        self.segments, self.window = segments, window
        encoded = segments["bytes"].dictionary_encode()
        self.data = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.uint8)
        self.piece_sizes = pc.binary_length(encoded.dictionary).to_numpy()
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_of_row = encoded.indices.to_numpy()

        # A suffix starts a valid window only if the window fits within its segment. Consecutive
        # windows are equal, and share an id in `kinds`, if their LCP reaches the window length.
        suffix_array = suffix_arrays.build_suffix_array(self.data)
        group_ids = np.cumsum(
            suffix_arrays.build_lcp_array(self.data, suffix_array, window) < window
        )
        copy_counts = np.zeros(len(self.data), np.int8)
        n_copies = np.bincount(self.piece_of_row)
        n_windows = self.piece_sizes - window + 1
        copy_counts[concat_ranges(self.piece_starts, n_windows)] = np.repeat(
            n_copies.clip(max=2), n_windows
        )
        copy_counts = copy_counts[suffix_array]
        valid_indices = np.flatnonzero(copy_counts)
        self.windows = suffix_array[valid_indices]
        self.kinds = group_ids[valid_indices]
        equals_next = self.kinds[1:] == self.kinds[:-1]
        self.repeated = (
            (copy_counts[valid_indices] > 1)
            | np.r_[equals_next, False]
            | np.r_[False, equals_next]
        )

    def inner_repeats(self) -> pa.ListArray:
        """Return the spans duplicated within this shard, for every copy of each segment."""
        is_duplicate = np.zeros(len(self.data) + 2, bool)
        is_duplicate[self.windows[self.repeated] + 1] = True
        starts, stops = (
            np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
        )
        bounds = np.searchsorted(starts, np.r_[self.piece_starts, len(self.data)])
        n_ranges = np.diff(bounds)[self.piece_of_row]
        rows = np.repeat(np.arange(len(self.segments)), n_ranges)
        range_indices = concat_ranges(bounds[self.piece_of_row], n_ranges)
        return self._spans(
            rows,
            starts[range_indices],
            (stops - starts)[range_indices] + self.window - 1,
        )

    def index(self) -> ColumnBatch:
        """Return each piece's source span, the shard's bytes, and its sorted distinct windows.

        One occurrence per window is enough, since duplicates within the shard are already found.
        """
        _, rows = np.unique(self.piece_of_row, return_index=True)
        pieces = self._spans(rows, self.piece_starts, self.piece_sizes)
        windows = self.windows[find_run_starts(self.kinds)]
        return dict(zip(_INDEX_COLUMNS, (pieces, [self.data.tobytes()], [windows])))

    def _spans(
        self, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Convert byte ranges in the shard to spans in the source texts of the given rows."""
        shift = self.segments["start"].to_numpy() - self.piece_starts[self.piece_of_row]
        spans = _build_keyed_spans(
            self.segments["key"].take(rows), offsets + shift[rows], lengths
        )
        return _build_list_array([0, len(spans)], spans)


def _find_cross_shard_spans(shards: DataFrame, window: int) -> DataFrame:
    """Return the spans of windows that occur in more than one indexed shard.

    Eight-byte hashes are shuffled first, so only candidate windows are shuffled in full.
    """
    (n_windows,) = shards.agg(F.sum(F.size("windows"))).first()
    n_merges = estimate_num_partitions(
        shards.sparkSession, n_windows or 0, WINDOWS_PER_MERGE
    )

    def shuffle_by_bucket(
        rows: DataFrame, partition_func: Callable, schema: str
    ) -> DataFrame:
        bucketed = map_batches(
            rows, partial(partition_func, window=window, n_merges=n_merges), schema
        )
        return bucketed.repartition("merge").sortWithinPartitions("merge")

    hashes_schema = "shard long, hashes array<long>"
    hashes = shuffle_by_bucket(
        shards.drop("pieces"), _partition_hashes, f"merge long, {hashes_schema}"
    )
    candidates = map_batches(hashes, _find_duplicate_hashes, hashes_schema).groupBy(
        "shard"
    )
    candidates = candidates.agg(F.flatten(F.collect_list("hashes")).alias("wanted"))
    runs_schema = f"merge long, strings binary, spans {_KEYED_SPANS_TYPE}"
    runs = shuffle_by_bucket(
        shards.join(candidates, "shard"), _partition_sorted_runs, runs_schema
    )
    return map_batches(
        runs, partial(_merge_runs, window=window), f"spans {_KEYED_SPANS_TYPE}"
    )


def _iter_window_hashes(
    batches: Batches, window: int, n_merges: int
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each indexed shard with the merge buckets, hashes and offsets of its windows.

    Windows are sorted by bucket, and stay in suffix order within each bucket.
    """
    for batch in batches:
        for shard in batch.to_struct_array():
            offsets = shard["windows"].values.to_numpy()
            data = np.frombuffer(shard["data"].as_buffer(), np.uint8)
            hashes = rolling_hashes(data, window)[offsets]
            buckets = (hashes >> 24) % n_merges
            order = np.argsort(buckets, kind="stable")
            yield shard, buckets[order], hashes[order], offsets[order]


def _partition_hashes(
    batches: Batches, window: int, n_merges: int
) -> Iterator[ColumnBatch]:
    for shard, buckets, hashes, _ in _iter_window_hashes(batches, window, n_merges):
        starts = find_run_starts(buckets)
        yield {
            "merge": buckets[starts],
            "shard": pa.repeat(shard["shard"], len(starts)),
            "hashes": _build_list_array([*starts, len(buckets)], pa.array(hashes)),
        }


def _find_duplicate_hashes(batches: Batches) -> Iterator[ColumnBatch]:
    """Yield, for each shard, the hashes that occur more than once in their merge bucket."""
    for bucket_batches in stream_groups(batches, "merge"):
        bucket = pa.concat_batches(list(bucket_batches))
        hashes = bucket["hashes"].flatten().to_numpy()
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_duplicate = counts[inverse] > 1
        rows = pc.list_parent_indices(bucket["hashes"]).to_numpy()[is_duplicate]
        starts = find_run_starts(rows)
        hash_lists = _build_list_array(
            [*starts, len(rows)], pa.array(hashes[is_duplicate])
        )
        yield {"shard": bucket["shard"].take(rows[starts]), "hashes": hash_lists}


def _partition_sorted_runs(
    batches: Batches, window: int, n_merges: int
) -> Iterator[ColumnBatch]:
    """Split each shard's candidate (``wanted``) windows into one sorted run per merge bucket."""
    for shard, buckets, hashes, offsets in _iter_window_hashes(
        batches, window, n_merges
    ):
        is_candidate = np.isin(hashes, shard["wanted"].values.to_numpy())
        buckets, offsets = buckets[is_candidate], offsets[is_candidate]
        keys, starts, stops = shard["pieces"].values.flatten()
        piece_ends = np.cumsum(stops.to_numpy() - starts.to_numpy())
        piece_indices = np.searchsorted(piece_ends, offsets, side="right")
        text_offsets = offsets + (stops.to_numpy() - piece_ends)[piece_indices]

        data = np.frombuffer(shard["data"].as_buffer(), np.uint8)
        strings = np.lib.stride_tricks.sliding_window_view(data, window)
        bounds = [*find_run_starts(buckets), len(buckets)]
        yield {
            "merge": buckets[bounds[:-1]],
            "strings": [
                strings[offsets[start:stop]].tobytes()
                for start, stop in pairwise(bounds)
            ],
            "spans": _build_list_array(
                bounds,
                _build_keyed_spans(keys.take(piece_indices), text_offsets, window),
            ),
        }


def _merge_runs(batches: Batches, window: int) -> Iterator[ColumnBatch]:
    """Merge each bucket's sorted runs and yield the spans of windows found in more than one run."""

    def iter_runs(
        bucket_batches: Batches, span_arrays: list[pa.StructArray]
    ) -> Iterator[suffix_arrays.SortedRun]:
        n_spans = 0
        for batch in bucket_batches:
            for strings, spans in zip(batch["strings"], batch["spans"]):
                # Copy the spans so they do not keep the batch and its strings in memory.
                span_arrays.append(spans.values.take(np.arange(len(spans))))
                yield np.frombuffer(strings.as_py(), f"S{window}"), n_spans + np.arange(
                    len(spans)
                )
                n_spans += len(spans)

    for bucket_batches in stream_groups(batches, "merge"):
        span_arrays: list[pa.StructArray] = []
        duplicate_ids = suffix_arrays.find_duplicates_across_runs(
            iter_runs(bucket_batches, span_arrays)
        )
        yield {
            "spans": _build_list_array(
                [0, len(duplicate_ids)],
                pa.concat_arrays(span_arrays).take(duplicate_ids),
            )
        }


def _build_keyed_spans(
    keys: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.StructArray:
    bounds = (pa.array(bound, pa.int32()) for bound in (starts, starts + lengths))
    return pa.StructArray.from_arrays([keys, *bounds], ["key", "start", "stop"])


def _build_list_array(offsets: list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _remove_spans_column(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return :func:`remove_spans` as a struct column.

    Texts without spans are passed in as null, so their bytes never leave the JVM.
    """
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    result_type = pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        starts, stops = (field.to_numpy() for field in span_lists.flatten().flatten())
        offsets = np.cumsum(
            np.r_[0, span_lists.value_lengths().fill_null(0).to_numpy()]
        )
        results = []
        for text, (low, high) in zip(texts, pairwise(offsets)):
            text_spans = list(zip(starts[low:high].tolist(), stops[low:high].tolist()))
            results.append(
                remove_spans(text.as_py(), text_spans, whole_characters)
                if text_spans
                else ([], None)
            )
        return pa.array(results, result_type)

    # Marked nondeterministic so a downstream filter does not make Spark evaluate the UDF twice.
    remove_spans_udf = F.arrow_udf(
        remove_spans_batch, f"removed array<{_SPAN_TYPE}>, kept binary"
    ).asNondeterministic()
    return remove_spans_udf(text, spans)
