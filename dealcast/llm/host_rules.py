"""Document quality rules, and blocking of hosts with a high failure rate.

Each host's failure rate is shrunk towards the corpus-wide rate using a beta prior estimated from
the variance between hosts. This prevents a few bad documents from blocking a small host.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.batches import map_text
from dealcast.llm.frames import salted_left_join
from dealcast.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0

# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, with ``strength`` as its effective sample size."""

    mean: float
    strength: float


def counts_of(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the :data:`COUNT_COLUMNS` for a full text, splitting words on ASCII whitespace.

    In order, these count words, code points in words, :data:`SYMBOLS`, non-blank lines that
    duplicate an earlier line, and words covered by a trigram that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        n_repeat_words = int(np.count_nonzero(np.convolve(is_repeated, [True] * 3)))
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def apply_host_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_relative_pass_rate: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Apply the document and host quality rules, returning one row per input row.

    The output columns are ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept``,
    ``host``, ``host_failure_rate`` and ``host_blocked``.

    A document fails if it has fewer than ``min_words`` words or over ``max_repeat_percent`` of them
    in repeated trigrams. A host is blocked if its smoothed pass rate is below
    ``min_relative_pass_rate`` times the rate across all hosts. A document is kept if it passes and
    its host is not blocked.

    Null text counts as zero words. Documents with a null host are subject only to the document
    rules and get a null ``host_failure_rate``. Null ids and duplicate rows are counted and returned
    like any other row. Other columns are ignored. Empty input returns an empty result.
    """
    counts = map_text(
        text_column, ", ".join(f"{name} long" for name in COUNT_COLUMNS), counts_of
    )
    doc_stats = docs.select(id_column, F.col(host_column).cast("string"), counts)
    doc_stats = doc_stats.toDF("doc_id", "host", "counts").select(
        "doc_id", "host", "counts.*"
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    fails_rules = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    flagged_docs = materialize(doc_stats.withColumn("base_failed", fails_rules))

    by_host = flagged_docs.filter("host IS NOT NULL").groupBy("host")
    host_stats = materialize(
        by_host.agg(F.count("*").alias("n"), F.count_if(fails_rules).alias("failed"))
    )
    prior = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failed") + prior.strength * prior.mean) / (
        F.col("n") + prior.strength
    )
    host_rates = host_stats.select("host", smoothed_rate.alias("host_failure_rate"))

    min_pass_rate = min_relative_pass_rate * (1 - prior.mean)
    is_blocked = F.coalesce(
        1 - F.col("host_failure_rate") < min_pass_rate, F.lit(False)
    )
    return salted_left_join(
        flagged_docs, host_rates, "host", F.struct("doc_id", "word_chars")
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_blocked).alias("kept"),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to each host's ``n`` and ``failed`` by Kleinman's method of moments.

    The overdispersion of the failure rates gives the intraclass correlation between documents of
    the same host, which equals ``1 / (strength + 1)``.
    """
    n_docs = F.col("n").cast("double")
    n_failed = F.col("failed").cast("double")
    n_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sum_sq_rates = (
        host_stats.agg(
            F.count("*"),
            F.sum(n_docs),
            F.sum(n_failed),
            F.sum(n_docs**2),
            F.sum(n_failed**2 / n_docs),
        ).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, MAX_PRIOR_STRENGTH)
    mean = total_failed / total_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_sq_rates - total_docs * mean**2 - variance * (n_hosts - 1)
    )
    max_overdispersion = variance * (
        total_docs - sum_sq_sizes / total_docs - (n_hosts - 1)
    )
    strength = (
        max_overdispersion / overdispersion - 1
        if min(overdispersion, max_overdispersion) > 0
        else MAX_PRIOR_STRENGTH
    )
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))
