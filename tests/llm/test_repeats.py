import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealcast.llm import anchors, queries, repeats, suffix_arrays
from tests.helpers import simulate_cluster, sorted_rows
from tests.llm.corpus import documents, edge_case_documents, random_text, records


def reference_repeat_removal(texts, window):
    """Yield each text's removed spans and remaining bytes, using a brute-force count of all windows."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_removal_matches_reference(spark, rows, window):
    actual = repeats.remove_duplicate_substrings(
        documents(spark, *rows), window
    ).collect()
    texts = [row[1] for row in rows]
    expected = dict(zip(texts, reference_repeat_removal(texts, window)))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in rows
    )
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept) == expected[row.text]


@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"]), min_size=1),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, max_lcp):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    expected = [0, *(min(length, max_lcp) for length in lcp_lengths)]
    assert (
        suffix_arrays.build_lcp_array(data, suffix_array, max_lcp).tolist() == expected
    )


@given(
    st.lists(
        st.sets(st.sampled_from([b"\0\0", b"a\0", b"\0a", b"aa", b"\xffa"]), min_size=1)
    )
)
def test_finds_ids_of_strings_duplicated_across_runs(runs):
    runs = [sorted(run) for run in runs]
    strings = sum(runs, [])
    ids_by_run = np.split(
        np.arange(len(strings)), np.cumsum([len(run) for run in runs])
    )
    actual = suffix_arrays.find_duplicates_across_runs(
        (np.array(run, "S2"), ids) for run, ids in zip(runs, ids_by_run)
    )
    assert sorted(actual) == [
        i for i, string in enumerate(strings) if strings.count(string) > 1
    ]


def test_measure_repeats_matches_reference(spark, small_dir):
    docs = records(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, reference_repeat_removal([doc["text"] for doc in docs], 200)
        )
        for size in [len(doc["text"].encode())]
    ]
    assert sorted_rows(queries.measure_repeats(spark, small_dir)) == sorted(expected)


def test_handles_edge_case_documents_overlaps_and_boundary_lengths(spark):
    passage = random_text("passage", 100)
    rows = [
        *edge_case_documents(),
        *enumerate([f"X{passage[:199]}X", f"Y{passage[:199]}Y"], 20),
        *enumerate([passage[-200:], passage[-201:]], 25),
        *enumerate(
            ["z" * 200, "y" * 201, "xw" * 100 + "x", "vu" * 101, "é" * 100_000], 30
        ),
        *enumerate(["q" * 150, "q" * 150], 40),
    ]
    assert_removal_matches_reference(spark, rows, 200)


@pytest.mark.parametrize("window", [2, 13, 200])
def test_finds_repeats_across_many_small_shards(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    monkeypatch.setattr(repeats, "LANE_SEGMENTS", 8)
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 700)
    rng = random.Random(window)
    passage = random_text("common", 60)[:188]

    def random_padding():
        return "".join(rng.choices("xy", k=30))

    rows = [(i, random_padding() + passage + random_padding()) for i in range(120)]
    with simulate_cluster(spark):
        assert_removal_matches_reference(
            spark, rows + [(200 + i, random_text(0, 90)) for i in range(30)], window
        )


def test_spans_can_expand_to_utf8_character_boundaries():
    text = "aé-€b".encode()
    assert repeats.remove_spans(text, [(3, 5), (2, 3)], False) == (
        [(2, 5)],
        b"a\xc3\x82\xacb",
    )
    assert repeats.remove_spans(text, [(3, 5), (2, 3)], True) == ([(1, 7)], b"ab")
