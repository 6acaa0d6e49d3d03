"""Classify URLs with explicit rules, falling back to the host link graph when no rule matches.

Trust propagates from trusted hosts along outgoing links, as in personalised PageRank. Distrust
propagates from blocked hosts along reversed links, to the hosts that link to them. This module
uses only built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.frames import salted_left_join
from dealcast.sources.scratch import materialize, releasing_shuffles

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

# To limit skew, a host with more links than this is salted, with its score replicated per salt.
LANE_LINKS = 50_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    suspect_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns one row per input row, with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``trust`` and ``distrust``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page
    is blocked when its host's distrust is at least ``min_distrust`` and exceeds its trust. A host
    becomes a seed for the verdict that the rules assign to the majority of its pages, and a blocked
    seed if a word in its name is in ``suspect_words``. ``seeds`` supplies additional
    ``(host, verdict)`` rows and can be of any size.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Null HTML has
    no links, and duplicate links count once. Null IDs and duplicate rows are preserved. Other
    columns are ignored, and empty input produces empty output.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    parsed = pages.select(
        F.col(id_column).alias("page_id"),
        _lower_ascii(F.regexp_extract(url, URL_PARTS_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
        F.col(html_column).cast("string").alias("html"),
    )
    rule_results = parsed.withColumn("fit", _longest_matching_rule(rules))
    rule_results = materialize(rule_results.select("page_id", "host", "path", "fit.*"))
    links = materialize(extract_host_links(parsed))

    derived_seeds = _build_seeds(rule_results, links, suspect_words)
    seeds = (
        derived_seeds
        if seeds is None
        else derived_seeds.union(seeds.select("host", "verdict"))
    )
    scores = materialize(compute_host_scores(links, seeds, damping, tolerance))

    scored = salted_left_join(rule_results, scores, "host", F.struct("page_id", "path"))
    scored = scored.fillna({"trust": 0.0, "distrust": 0.0})
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(host, target)`` edges from ``(host, html)`` rows, without self-links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(HREF_HOST_PATTERN)))
    links = pages.filter("host != ''").select(
        "host", F.explode_outer(targets).alias("target")
    )
    return (
        links.withColumn("target", _lower_ascii("target"))
        .filter("host != target")
        .distinct()
    )


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every host reachable from a ``(host, verdict)`` seed.

    A score is the expected number of visits by random walks, one per seed, that follow a link with
    probability ``damping`` and otherwise stop. This is personalised PageRank, scaled so that
    thresholds are independent of graph size. Each iteration propagates only the residual score and
    is materialized. Iteration stops when no host receives more than ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    forward = links.select(F.lit(ALLOW).alias("verdict"), "host", "target")
    backward = links.select(F.lit(BLOCK), "target", "host")
    edges = forward.union(backward).select(
        _node_key("host").alias("node"), _node_key("target").alias("to")
    )

    with releasing_shuffles(links.sparkSession):
        degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("degree")))
        n_salts = F.ceil(F.col("degree") / LANE_LINKS)
        salt = F.pmod(F.xxhash64("to"), n_salts).alias("lane")
        edges = materialize(
            salted_left_join(edges, degrees, "node", "to").select("node", salt, "to")
        )

        initial_visits = seeds.select(
            _node_key("host").alias("node"), F.lit(1.0).alias("visits")
        ).distinct()
        frontiers = [materialize(initial_visits)]
        while (frontiers[-1].agg(F.max("visits")).first()[0] or 0) > tolerance:
            outgoing = (
                frontiers[-1]
                .join(degrees, "node")
                .select(
                    "node",
                    F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
                    (damping * F.col("visits") / F.col("degree")).alias("visits"),
                )
            )
            incoming = (
                outgoing.join(edges, ["node", "lane"]).groupBy("to").sum("visits")
            )
            frontiers.append(materialize(incoming.toDF("node", "visits")))

    def sum_visits(verdict: str) -> Column:
        return F.sum(
            F.when(F.col("node.verdict") == verdict, F.col("visits")).otherwise(0.0)
        )

    by_host = reduce(DataFrame.union, frontiers).groupBy(
        F.col("node.host").alias("host")
    )
    return by_host.agg(
        sum_visits(ALLOW).alias("trust"), sum_visits(BLOCK).alias("distrust")
    )


def _node_key(host_column: str) -> Column:
    """Key nodes by verdict and host, so trust and distrust propagate on separate graph copies."""
    return F.struct("verdict", F.col(host_column).alias("host"))


def _lower_ascii(text: str | Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _build_seeds(
    rule_results: DataFrame, links: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    majority_verdict = (
        F.when(is_majority(ALLOW), ALLOW)
        .when(is_majority(BLOCK), BLOCK)
        .alias("verdict")
    )
    hosts = rule_results.filter("host != ''").groupBy("host").agg(majority_verdict)
    keywords = F.lit(list(suspect_words)).cast("array<string>")
    suspect_hosts = hosts.select("host").union(links.select("target"))
    suspect_hosts = suspect_hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    )
    return hosts.filter("verdict IS NOT NULL").union(
        suspect_hosts.withColumn("verdict", F.lit(BLOCK))
    )
