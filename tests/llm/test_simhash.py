import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealcast.llm import queries, simhash
from dealcast.llm.components import connected_components
from tests.helpers import make_df, sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    records,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(fingerprints, labels, max_distance=3):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(labels)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


@given(st.text("abAB É \t\n\x1c", max_size=40))
def test_fingerprints_match_reference(text):
    assert simhash.fingerprint_of(text.encode(), 3) % 2**64 == reference_fingerprint(
        text
    )


def test_packed_segment_counts_encode_manhattan_distance(spark):
    pairs = np.random.default_rng(0).integers(-(2**63), 2**63, (50, 2)).tolist()
    counts_a, counts_b = (simhash.segment_counts(F.col(name)) for name in "ab")
    distances_df = make_df(spark, "a long, b long", *pairs).select(
        "*", F.bit_count(counts_a.bitwiseXOR(counts_b))
    )
    for a, b, distance in distances_df.collect():
        deltas = (
            (a >> shift & 3).bit_count() - (b >> shift & 3).bit_count()
            for shift in range(0, 64, 2)
        )
        assert distance == sum(map(abs, deltas)) <= ((a ^ b) % 2**64).bit_count()


@given(
    st.sampled_from([10, 10**7, 10**9, 10**11]), st.sets(st.integers(0, 63), max_size=3)
)
def test_nearby_points_share_a_grid_cell_at_every_table_size(n_points, flipped_bits):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(mask & diff_mask == 0 for mask in simhash.grid_masks(n_points, 3))


@pytest.mark.parametrize("max_distance, cell_points", [(3, 256), (3, 0.001), (5, 256)])
def test_dense_cells_preserve_connected_components(
    spark, monkeypatch, max_distance, cell_points
):
    monkeypatch.setattr(simhash, "TILE_POINTS", 16)
    monkeypatch.setattr(simhash, "CELL_POINTS", cell_points)
    rng = random.Random(3)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randint(3, 6)) for _ in range(1500))
    fingerprints = sorted(
        {
            rng.choice(centres) ^ sum(1 << bit for bit in flipped_bits)
            for flipped_bits in bit_flips
        }
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    edges_df = simhash.link_fingerprints(
        make_df(spark, "fingerprint long", *zip(signed_fingerprints)), max_distance
    )
    roots = dict(connected_components(edges_df).collect())
    expected = reference_component_ids(fingerprints, signed_fingerprints, max_distance)
    assert [roots.get(fp, fp) for fp in signed_fingerprints] == expected
    assert 3 < len(set(expected)) < len(fingerprints)


def test_near_duplicate_groups_match_all_pairs_reference(spark, small_dir):
    docs = records(small_dir, "documents")
    doc_ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = zip(
        doc_ids,
        (f"{fp:016x}" for fp in fingerprints),
        reference_component_ids(fingerprints, doc_ids),
    )
    assert sorted_rows(queries.group_near_duplicates(spark, small_dir)) == sorted(
        expected
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    docs_df = documents(spark, *edge_case_documents(), (20, random_text(1, 80).upper()))
    groups_df = simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert sorted_rows(groups_df) == [
        (-9, -9),
        (1, 1),
        (1, 1),
        (1, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 7),
        (8, 8),
        (20, 1),
        (None, 4),
        (None, None),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        docs_df.withColumn("_key", F.lit("mine"))
    )
    expected_ids = (-9, 1, 1, 4, 6, 7, 8, None)
    assert sorted_rows(deduplicated_df.select("doc_id", "_key")) == [
        (doc_id, "mine") for doc_id in expected_ids
    ]
