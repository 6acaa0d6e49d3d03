"""Mix sources to target weights using whole epochs plus a weighted sample.

A source whose target is 1.4 times its size contributes every document once, and the remaining 0.4
is sampled without replacement. Sampling follows Efraimidis and Spirakis: each document gets an
exponential key divided by its quality weight, and documents are selected in key order until the
budget is exhausted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.batches import map_text
from dealcast.llm.frames import (
    get_shuffle_partitions,
    unique_column_name,
    with_positions,
)
from dealcast.sources.scratch import materialize

MIN_WEIGHT = 1e-6

# Bytes that are uncommon in ordinary prose.
NOISE_BYTES = (string.ascii_uppercase + string.digits + string.punctuation).encode()


def size_and_quality_of(text: bytes) -> tuple[int, float]:
    """Return a text's word count and a quality weight up to 1 that favours varied, plain prose.

    The weight is the squared product of the fraction of non-noise bytes and Herdan's lexical
    diversity, which is largely independent of text length.
    """
    words = text.split()
    if not words:
        return 0, 0.0
    non_noise_ratio = len(text.translate(None, NOISE_BYTES)) / len(text)
    lexical_diversity = math.log1p(len(set(words))) / math.log1p(len(words))
    return len(words), (non_noise_ratio * lexical_diversity) ** 2


def with_size_and_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``size`` and ``quality`` using :func:`size_and_quality_of`. Null text has zero words."""
    metrics = map_text(text_column, "size long, quality double", size_and_quality_of)
    return docs.withColumns({name: metrics[name] for name in ("size", "quality")})


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    scale: float = 1.0,
    max_epochs: int = 4,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
    quality_column: str = "quality",
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` size, and the number of ``copies`` of each row.

    ``weights`` is either a ``(source, weight)`` DataFrame with one row per source, where missing
    sources get weight 0, or a sequence assigned round-robin to the sources in code point order,
    nulls last. A budget of ``scale`` times the total size is allocated by weight. Each source is
    capped at ``max_epochs`` times its own size, and the excess is redistributed. Documents are
    never split, so a source misses its target by at most half a document. Sampling depends only on
    the rows and the seed.

    Null is treated as a regular source. A null or negative size counts as 0, and a null, NaN or
    non-positive quality gets the minimum weight. Duplicate rows get the same sampling key and are
    selected consecutively. Existing columns are preserved unless they share a name with one of the
    three new columns. Empty input returns an empty result.
    """
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    quality = F.nanvl(F.col(quality_column).cast("double"), F.lit(0.0))
    quality = F.least(F.greatest(quality, F.lit(MIN_WEIGHT)), F.lit(1 / MIN_WEIGHT))
    row_hash = F.xxhash64(F.lit(seed), id_column, size, quality)
    sampling_key = -F.log((F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52) / quality

    # The density of the log key is at most 1/e regardless of the weights, so each band of this
    # width holds less than 1 / (shuffle partitions) of its source.
    band = F.floor(F.log(sampling_key) * get_shuffle_partitions(docs.sparkSession))
    bucket_column = unique_column_name(docs, "cell")
    budget_column = unique_column_name(docs, "budget")
    # Cast to the materialized type so that the join and the window share one shuffle.
    bucket_type = "struct<source: struct<name: string>, band: long>"
    bucketed_docs = docs.withColumn(
        bucket_column, F.struct(F.struct(source_column), band).cast(bucket_type)
    )
    bucket_sizes = materialize(
        bucketed_docs.groupBy(bucket_column).agg(F.sum(size)).toDF("cell", "size")
    )

    sources = bucket_sizes.groupBy("cell.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _compute_target_sizes(
        _with_source_weights(sources, weights), scale, max_epochs
    )
    source_window = Window.partitionBy("source").orderBy("band")
    budgets = (
        bucket_sizes.select("*", "cell.*")
        .withColumn("before", F.sum("size").over(source_window) - F.col("size"))
        .join(targets, "source")
        .select("cell", F.struct("source_size", "target", "before"))
        .toDF(bucket_column, budget_column)
    )

    source_size = F.col(budget_column)["source_size"]
    target = F.col(budget_column)["target"]
    bucket_window = Window.partitionBy(bucket_column).orderBy(sampling_key, id_column)
    cumulative_size = F.sum(size).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    is_sampled = (
        F.col(budget_column)["before"] + cumulative_size - size / 2
        < target - epochs * source_size
    )
    output_columns = {
        "source_size": source_size,
        "target": target,
        "copies": epochs + is_sampled.cast("int"),
    }
    return (
        bucketed_docs.join(budgets, bucket_column)
        .withColumns(output_columns)
        .drop(bucket_column, budget_column)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times to produce the final mix."""
    placeholders = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mixed.withColumn("copies", F.explode(placeholders)).drop("copies")


def _with_source_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_key = F.struct(F.col("source").cast("string").alias("name")).alias(
            "source"
        )
        weights_df = weights.select(source_key, F.col("weight").cast("double"))
        return materialize(
            sources.join(weights_df, "source", "left").fillna({"weight": 0.0})
        )
    sort_order = F.col("source.name").asc_nulls_last()
    ranked = with_positions(sources.orderBy(sort_order))
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked.withColumn("weight", weight_array[F.col("position") % len(weights)])


def _compute_target_sizes(
    sources: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until no new cap is hit."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = max(
            size_per_weight, (scale * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped
