import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealcast.llm import packing, queries, tokens
from dealcast.llm.packing import VectorBestFit
from tests.llm.corpus import documents, edge_case_documents, records

EDGE_CASE_STRINGS = [
    *"aZΣİé'.1 \t\n\v\f\r\x00\x1c\x85 ́😀",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def tokenizer(file_name=queries.TOKENIZER_FILE):
    return Tokenizer.from_file(tokens.resolve_tokenizer_path(file_name))


def reference_chunks(doc_id, text):
    token_ids = tokenizer().encode(text or "", add_special_tokens=False).ids + [0]
    for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
        chunk = np.array(token_ids[start : start + 2048], "<u4")
        yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes())


def assert_valid_packing(packed_df, docs):
    """Validate the chunks and their offsets, and return the fraction of sequence capacity used."""
    rows = packed_df.collect()
    sequences = defaultdict(list)
    expected = Counter(chunk for doc in docs for chunk in reference_chunks(*doc))
    assert Counter(row[:5] for row in rows) == expected
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= 2048
    return sum(row.length for row in rows) / (2048 * len(sequences))


@given(st.lists(st.sampled_from(EDGE_CASE_STRINGS)))
def test_per_word_encoding_matches_full_text_encoding(parts):
    text = "".join(parts).encode()
    assert tokens.build_encoder(tokenizer(), True)(text) == tokens.build_encoder(
        tokenizer(), False
    )(text)


def test_per_word_encoding_matches_tokenizer_for_all_latin_letter_pairs():
    pairs = (
        f"{first}{second}."
        for first in tokens.LATIN_LETTERS
        for second in tokens.LATIN_LETTERS
    )
    text = " ".join(pairs).encode()
    assert tokens.build_encoder(tokenizer(), True)(text) == tokens.build_encoder(
        tokenizer(), False
    )(text)


@given(st.lists(st.integers(0, 12)), st.sampled_from(["norm", "dot"]))
def test_packing_respects_all_capacity_limits(lengths, rule):
    lengths = np.array(lengths, int)
    sequence_ids, _ = VectorBestFit(
        20, max_documents=3, max_attention=150, rule=rule
    ).place(lengths)
    for chunk_lengths in (
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ):
        assert (
            chunk_lengths.sum() <= 20
            and len(chunk_lengths) <= 3
            and (chunk_lengths**2).sum() <= 150
        )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_weights_select_among_sequences_with_free_capacity(rule):
    lengths = np.array([18, 8, 7, 2])
    by_tokens, _ = VectorBestFit(20, 4, weights=(1, 0, 0), rule=rule).place(lengths)
    by_count, offsets = VectorBestFit(20, 4, weights=(0, 1, 0), rule=rule).place(
        lengths
    )
    assert by_tokens.tolist() == [0, 1, 1, 0]
    assert by_count.tolist() == [0, 1, 1, 1] and offsets.tolist() == [0, 0, 8, 15]


def test_oversized_chunk_raises():
    with pytest.raises(ValueError, match="fits no sequence"):
        VectorBestFit(20, max_attention=100).place(np.array([11]))


def test_pack_sequences_achieves_high_utilization(spark, medium_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in records(medium_dir, "documents")]
    assert assert_valid_packing(queries.pack_sequences(spark, medium_dir), docs) > 0.99


def test_handles_edge_case_documents_and_boundary_lengths(spark):
    rows = [*edge_case_documents(), (20, "a " * 2047), (21, "a " * 2048)]
    assert_valid_packing(
        queries.pack_documents(documents(spark, *rows)), [row[:2] for row in rows]
    )


def test_sequences_from_multiple_pools_decode_to_original_texts(spark):
    texts = [f"Line {n}:\n  " + "é word" * (n % 9) for n in range(200)]
    tokenizer_file = "byte_bpe_50k.json"
    docs_df = documents(spark, *enumerate(texts))
    chunks_df = tokens.tokenize_documents(
        docs_df, tokens.resolve_tokenizer_path(tokenizer_file), 64, end_id=50256
    )
    packed_df = packing.pack_pieces(chunks_df, VectorBestFit(64), pool_pieces=30)
    decoded = [
        tokenizer(tokenizer_file).decode(chunk.tolist())
        for _, token_ids, offsets in packing.assemble_sequences(packed_df).collect()
        for chunk in np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
    ]
    assert sorted(decoded) == sorted(texts)
