"""Tokenize documents into chunks of token IDs with a pretrained ``tokenizers`` tokenizer."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealcast.errors import ConfigurationError
from dealcast.llm.batches import Batches, ColumnBatch, map_batches, to_utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_BYTES = 4

# Each task clears its word cache once the estimated memory usage exceeds this limit.
CACHE_BYTES = 128 * 1024**2
CACHE_ENTRY_BYTES = 140
BYTES_PER_BATCH = 4 * 1024**2

# Letters in the Unicode Latin blocks, up to Latin Extended-B.
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PUNCTUATION = string.punctuation.encode()

PIECE_COLUMNS = {
    "doc_id": "long",
    "piece": "int",
    "start": "long",
    "length": "long",
    "ids": "binary",
}


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}."
        )
    return str(Path(folder) / file_name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of at most ``max_tokens``.

    The output schema is :data:`PIECE_COLUMNS`. ``ids`` holds the token IDs as little-endian 32-bit
    integers, and ``start`` is the chunk's token offset within its document. The tokenizer file is
    read on the driver and broadcast to the executors.

    ``by_word`` caches the tokens of each distinct word per task, which is several times faster.
    The IDs are identical provided the tokenizer drops whitespace, normalises letter by letter, and
    passes each run of Latin letters to its model as a single pre-token.

    Null or empty text produces only ``end_id``. Null document IDs and duplicate rows are tokenized
    like any other row. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    eos_bytes = _pack_ids([end_id])
    chunk_bytes = max_tokens * ID_BYTES

    def tokenize_batches(batches: Batches) -> Iterator[ColumnBatch]:
        encode, chunks, n_bytes = None, [], 0
        for batch in batches:
            encode = encode or build_encoder(
                Tokenizer.from_buffer(tokenizer_broadcast.value), by_word
            )
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + eos_bytes
                for index, offset in enumerate(range(0, len(ids), chunk_bytes)):
                    chunk = ids[offset : offset + chunk_bytes]
                    chunks.append(
                        (
                            doc_id,
                            index,
                            offset // ID_BYTES,
                            len(chunk) // ID_BYTES,
                            chunk,
                        )
                    )
                n_bytes += len(ids)
                if n_bytes >= BYTES_PER_BATCH:
                    yield dict(zip(PIECE_COLUMNS, zip(*chunks)))
                    chunks, n_bytes = [], 0
        if chunks:
            yield dict(zip(PIECE_COLUMNS, zip(*chunks)))

    texts = docs.select(F.col(id_column).cast("long"), to_utf8_bytes(text_column)).toDF(
        "doc_id", "text"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in PIECE_COLUMNS.items())
    return map_batches(texts, tokenize_batches, schema)


def build_encoder(tokenizer: Tokenizer, by_word: bool) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 bytes as packed token IDs, adding no special tokens."""
    if not by_word:
        return lambda text: _encode(tokenizer, text)
    cache = _WordTokenCache(tokenizer)
    return lambda text: b"".join(map(cache.__getitem__, text.split()))


class _WordTokenCache(dict):
    """Lazily populated cache that maps each word to its packed token IDs.

    Normalisation and pre-tokenization dominate tokenizer run time. Words of Latin letters skip
    both by using a precomputed per-letter mapping and calling the tokenizer's model directly.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.merge_letters = tokenizer.model.tokenize
        self.n_bytes = 0
        normalise = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        pre_tokens = {
            letter: pre_tokenize(normalise(letter)) for letter in LATIN_LETTERS
        }
        self.spelling = {
            ord(letter): parts[0][0]
            for letter, parts in pre_tokens.items()
            if len(parts) == 1
        }
        self.is_plain = re.compile(f"[{''.join(map(chr, self.spelling))}]+").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        if self.n_bytes > CACHE_BYTES:
            self.clear()
            self.n_bytes = 0
        stripped = word.rstrip(_PUNCTUATION)
        decoded = stripped.decode(errors="replace")
        if not self.is_plain(decoded):
            ids = _encode(self.tokenizer, word)
        elif len(stripped) < len(word):
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self.merge_letters(decoded.translate(self.spelling))
                ]
            )
        self[word] = ids
        self.n_bytes += CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
