"""Queries that run each operator, with production settings, on a full table in a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm import language, mixing, quality, warc
from dealcast.llm.batches import to_utf8_bytes
from dealcast.llm.capture_index import build_capture_index
from dealcast.llm.curve_search import nearest_neighbours
from dealcast.llm.host_rules import apply_host_rules
from dealcast.llm.packing import VectorBestFit, pack_pieces
from dealcast.llm.repeats import remove_duplicate_substrings
from dealcast.llm.simhash import near_duplicate_groups
from dealcast.llm.tokens import tokenize_documents, resolve_tokenizer_path
from dealcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from dealcast.sources.scratch import materialize, create_scratch_folder
from dealcast.sources.tables import read_as_stored

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_REPEAT_BYTES = 200
QUERY_SAMPLE_INTERVAL = 100

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Hostname keywords that indicate advertising, adult, gambling and pharmacy spam.
SUSPECT_HOST_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def archive_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and build a sorted capture index.

    ``output_dir`` must not already exist. If omitted, the archives are written to a scratch folder
    that lasts for the lifetime of the application.
    """
    archive_dir = output_dir or f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(
        read_as_stored(spark, source_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    index = build_capture_index(warc.read_archives(spark, archive_dir, payloads=False))
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(
        *record_columns, "url_key", "timestamp", "position", "capture_number"
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the documents and score every document.

    Label rows are deduplicated. Documents with a null id are scored but excluded from training.
    """
    docs = read_as_stored(spark, source_dir, "documents")
    features = materialize(
        docs.select(
            "doc_id",
            _in_fold(1, n_folds=3).alias("held_out"),
            quality.text_statistics("text").alias("statistics"),
        )
    )
    labels = (
        read_as_stored(spark, source_dir, "labels")
        .select("doc_id", "quality")
        .distinct()
    )
    examples = features.filter(~F.col("held_out")).join(labels, "doc_id")
    model = quality.fit_discriminant(examples, label_column="quality")
    scored = features.select(
        "doc_id", "held_out", model.score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_as_stored(spark, source_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_as_stored(spark, source_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=10
    )


def plan_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mix."""
    docs = mixing.with_size_and_quality(read_as_stored(spark, source_dir, "documents"))
    mixed = mix_documents(
        materialize(docs.select("doc_id", "source", "size", "quality"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host trust and distrust scores."""
    return classify_urls(
        read_as_stored(spark, source_dir, "pages"), URL_RULES, SUSPECT_HOST_WORDS
    )


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on four fifths of the documents and predict the language of every document."""
    docs = with_languages(read_as_stored(spark, source_dir, "documents"))
    return docs.select("doc_id", "held_out", "lang_pred", "score", "margin", "rejected")


def measure_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and report removal metrics per document."""
    docs = read_as_stored(spark, source_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(to_utf8_bytes("text")).cast("long")
    return remove_duplicate_substrings(docs, MIN_REPEAT_BYTES).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def check_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the length and repetition rules, using each document's source as its host."""
    return apply_host_rules(
        read_as_stored(spark, source_dir, "documents"), host_column="source"
    )


def pack_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_documents(read_as_stored(spark, source_dir, "documents"), tokenizer_dir)


def with_languages(docs: DataFrame) -> DataFrame:
    """Add ``held_out`` and language predictions from dictionaries fitted on the training split."""
    docs = docs.withColumn("held_out", _in_fold(0, n_folds=5))
    dictionaries = language.fit_dictionaries(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, dictionaries)


def mix_documents(doc_stats: DataFrame) -> DataFrame:
    return mixing.mix_sources(doc_stats, SOURCE_WEIGHTS, MIX_SCALE, MAX_EPOCHS)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in its document and sequence, and a token id checksum."""
    tokenizer_file = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    chunks = tokenize_documents(
        docs, tokenizer_file, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(chunks, VectorBestFit(SEQUENCE_TOKENS))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` maps to ``fold``. Null ids match every fold."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(remainder == fold, F.lit(True))
