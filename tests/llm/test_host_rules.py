import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealcast.llm import host_rules, queries
from tests.helpers import make_df, sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    records,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(st.sampled_from(["a ", "b ", "a\n", "\n", "\r", "é#", "😀", " ", "\x1c"]))
)
def test_counts_match_reference(parts):
    assert host_rules.counts_of("".join(parts).encode()) == reference_counts(
        "".join(parts)
    )


def test_quality_rules_match_reference(spark, medium_dir):
    expected = []
    for doc in records(medium_dir, "documents"):
        counts = reference_counts(doc["text"])
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((doc["doc_id"], *counts, failed, not failed))
    result_df = queries.check_quality_rules(spark, medium_dir)
    assert sorted_rows(result_df.select(result_df.columns[:8])) == expected


def test_edge_case_documents_get_per_row_counts(spark):
    rows = edge_case_documents()
    result_df = host_rules.apply_host_rules(documents(spark, *rows))
    actual = Counter(
        map(tuple, result_df.select("doc_id", *host_rules.COUNT_COLUMNS).collect())
    )
    assert actual == Counter((row[0], *reference_counts(row[1])) for row in rows)
    assert result_df.filter(
        "host IS NULL AND (host_blocked OR host_failure_rate IS NOT NULL)"
    ).isEmpty()


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark):
    host_counts = {f"site{i}": (2, 18) for i in range(12)}
    host_counts |= {"farm": (54, 6), "tiny": (2, 1), None: (30, 1)}
    rows = [
        (None, text, "en", host)
        for host, (n_failing, n_passing) in host_counts.items()
        for text in ["too short"] * n_failing + [random_text(host, 60)] * n_passing
    ]
    result_df = host_rules.apply_host_rules(documents(spark, *rows))
    kept_counts = dict(result_df.filter("kept").groupBy("host").count().collect())
    assert kept_counts == {
        host: n_passing
        for host, (_, n_passing) in host_counts.items()
        if host != "farm"
    }


def test_beta_prior_is_recovered_from_simulated_hosts(spark):
    rng = np.random.default_rng(8)
    doc_counts = rng.integers(1, 200, 3000)
    failure_counts = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    hosts_df = make_df(
        spark, "n long, failed long", *zip(doc_counts.tolist(), failure_counts.tolist())
    )
    prior = host_rules.fit_beta_prior(hosts_df)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)
