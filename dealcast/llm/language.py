"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of sample text. A document is compressed
with every dictionary, and the language with the smallest compressed size is predicted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Mapping
from functools import partial

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.errors import FittingError
from dealcast.llm.batches import map_text_with_setup

UNDETERMINED = "und"

# Compress in chunks, since a long text would soon match against itself instead of the dictionary.
CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 5
MIN_MATCH_BYTES = 4

# Zstandard stores a block uncompressed unless compression saves enough. This padding guarantees
# that it does, so dictionary matches affect the compressed size even for very short texts.
PADDING = bytes(32)

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()

LanguagePrediction = tuple[str, float, float, bool]
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "margin": "double",
    "rejected": "boolean",
}


def fit_dictionaries(
    examples: DataFrame,
    sample_documents: int = 512,
    excerpt_chars: int = 256,
    max_languages: int = 512,
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, ordered by descending frequency.

    A dictionary contains an excerpt of ``excerpt_chars`` from each of up to ``sample_documents``
    texts. Texts and excerpts are selected by text hash, so sampling is deterministic and duplicates
    are sampled at most once. Rows with a null language or no letters are ignored. Empty input
    returns no dictionaries.

    Raises:
        FittingError: if there are more than ``max_languages`` languages.
    """
    df = examples.select(
        F.col(language_column).cast("string"), F.col(text_column).cast("string")
    )
    df = df.toDF("language", "text").filter(F.col("text").rlike(r"\p{L}")).dropna()
    text_hash = F.xxhash64("text")
    start = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    keyed_excerpt = F.struct(
        text_hash.alias("draw"),
        F.substring("text", start + 1, excerpt_chars).alias("text"),
    )
    language_samples = (
        df.select("language", F.pmod(text_hash, F.lit(sample_documents)), keyed_excerpt)
        .toDF("language", "slot", "pick")
        .groupBy("language", "slot")
        .agg(F.min("pick").alias("pick"), F.count("*").alias("n"))
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list("pick"))["text"].alias("excerpts"),
            F.sum("n").alias("n"),
        )
        .orderBy(F.desc("n"), "language")
        .take(max_languages + 1)
    )
    if len(language_samples) > max_languages:
        raise FittingError(
            f"{language_column} holds more than {max_languages} languages"
        )
    return {
        language: _normalize_text(" ".join(["", *excerpts, ""]))
        for language, excerpts, _ in language_samples
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``rejected`` columns.

    The margin is the relative reduction in compressed size from the second-best language to the
    best. A text is rejected if its margin is below ``min_margin``. Ties go to the earlier
    dictionary. Text that is null or has no letters is labelled ``und``, scores 0 and is rejected.
    With a single dictionary there is no second-best language, so no other text is rejected; with
    none, every text is ``und``. Existing columns are preserved unless they share a name with one of
    the four new columns.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )
    prediction = map_text_with_setup(
        text_column,
        ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
        ),
        lambda: classifier(broadcast_dictionaries.value, min_margin),
    )
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[bytes], LanguagePrediction]:
    """Build the classifier used by :func:`identify_languages`, precomputing each dictionary once."""
    encoders = {
        language: _build_compressor(content)
        for language, content in dictionaries.items()
    }
    return partial(_classify_language, encoders=encoders, min_margin=min_margin)


def _normalize_text(text: str) -> bytes:
    return (
        text.lower().encode().translate(_WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION)
    )


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(content),
        min_match=MIN_MATCH_BYTES,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _classify_language(
    raw: bytes, encoders: Mapping[str, Callable[[bytes], bytes]], min_margin: float
) -> LanguagePrediction:
    text = raw.decode(errors="replace")
    has_letters = any(map(str.isalpha, text))
    if not (has_letters and encoders):
        return UNDETERMINED, 0.0, 0.0, not has_letters
    normalized = _normalize_text(text)
    starts = range(0, len(normalized), CHUNK_BYTES)
    chunks = [normalized[start : start + CHUNK_BYTES] + PADDING for start in starts]
    sizes = {
        language: sum(map(len, map(encode, chunks)))
        for language, encode in encoders.items()
    }

    best_size, *other_sizes = sorted(sizes.values())
    margin = 1 - best_size / other_sizes[0] if other_sizes else 1.0
    # Softmax over negative code lengths: each extra byte lowers the odds by a factor of e.
    score = 1 / sum(math.exp(best_size - size) for size in sizes.values())
    return min(sizes, key=sizes.get), score, margin, margin < min_margin
