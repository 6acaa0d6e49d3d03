"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``documents`` and drop any others. Handling of nulls, duplicate
rows and empty tables follows each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm import mixing, queries
from dealcast.llm.repeats import remove_duplicate_substrings
from dealcast.llm.simhash import drop_near_duplicates
from dealcast.sources.scratch import materialize, releasing_shuffles
from dealcast.sources.tables import read_as_stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified."""
    classified_df = queries.with_languages(docs.select(*DOCUMENT_COLUMNS))
    return classified_df.filter(~F.col("rejected")).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings and drop documents that become blank as a result.

    Documents without duplicate substrings are unchanged; ``n_chars`` is recomputed for the rest.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    deduped_df = remove_duplicate_substrings(
        docs, queries.MIN_REPEAT_BYTES, whole_characters=True
    )
    is_modified = F.size("removed") > 0
    deduped_text = F.col("kept").cast("string")
    updated_columns = {
        "text": F.when(is_modified, deduped_text).otherwise(F.col("text")),
        "n_chars": F.when(is_modified, F.length(deduped_text)).otherwise(
            F.col("n_chars")
        ),
    }
    filtered_df = deduped_df.filter(
        ~is_modified | deduped_text.rlike(r"[^\x20\x09-\x0D]")
    )
    return filtered_df.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents repeat with the same id."""
    scored_df = mixing.with_size_and_quality(docs.select(*DOCUMENT_COLUMNS))
    return mixing.explode_copies(queries.mix_documents(scored_df)).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token chunks of every row, including duplicates, into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_as_stored(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
