"""URL filter tests. The hosts and pages built here are synthetic."""

import random
import re

import numpy as np
import pytest

from dealcast.llm import queries, url_filter
from dealcast.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.helpers import make_df, sorted_rows
from tests.llm.corpus import SCHEMAS, records


def test_filter_urls_matches_reference(spark, medium_dir):
    rows_by_id = {
        row.page_id: row for row in queries.filter_urls(spark, medium_dir).collect()
    }
    pages = records(medium_dir, "pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", page["url"].partition("://")[2]
        ).groups()
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        rule, row = (
            max(matching_rules, key=lambda rule: len(rule.name), default=None),
            rows_by_id[page["page_id"]],
        )
        assert (row.host, row.path, row.rule) == (
            host.lower(),
            path,
            rule and rule.name,
        )
        link_verdict = BLOCK if row.distrust > row.trust else ALLOW
        assert row.verdict == (rule.verdict if rule else link_verdict)


def test_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "a.net/x": ("", "", None, ALLOW),
        "X://É.Example.NET/en/A?x://b.org/": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://myexample.net/en/\n": ("myexample.net", "/en/\n", "net/", BLOCK),
        "://net/#a": ("net", "/", "net/", BLOCK),
        "http://b.net?/": ("b.net", "", None, ALLOW),
        "http://c.net:80/": ("c.net:80", "/", None, ALLOW),
    }
    pages_df = make_df(
        spark, SCHEMAS["pages"], *[(None, url, None) for url in cases] * 2
    )
    classified_df = url_filter.classify_urls(pages_df, queries.URL_RULES).drop(
        "page_id", "trust", "distrust"
    )
    assert sorted_rows(classified_df) == sorted(
        [*cases.values()] * 2, key=lambda case: case[:2]
    )


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    html_by_host = {
        "good.test": '<a href="https://cited.test/x">',
        "cited.test": "<A class=x HREF=//Bad.test>",
        "pusher.test": "<a href='http://bad.test/'><a href='/own'><a href='http://pusher.test/'>",
        "feeder.test": '<a href="http://pusher.test">',
        "bad.test": '<a href="http://victim.test/">',
        "victim.test": None,
        "tout.test": '<a href="http://big-casino.test/">',
    }
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(html_by_host.items())
    ]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    classified_df = url_filter.classify_urls(
        make_df(spark, SCHEMAS["pages"], *rows), rules, ["casino"]
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == BLOCK
    }
    assert blocked_hosts == {"bad.test", "pusher.test", "feeder.test", "tout.test"}


def test_host_scores_match_exact_pagerank_solution(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LANE_LINKS", 4)
    rng, n_hosts = random.Random(6), 30
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(60)} | {
        (a, 0) for a in range(5, n_hosts)
    }
    links_df = make_df(
        spark, "host string, target string", *((str(a), str(b)) for a, b in edges)
    )
    seeds_df = make_df(
        spark, "host string, verdict string", ("7", ALLOW), ("7", ALLOW), ("0", BLOCK)
    )
    actual = np.zeros((n_hosts, 2))
    for host, *scores in url_filter.compute_host_scores(
        links_df, seeds_df, 0.5, 1e-3
    ).collect():
        actual[int(host)] = scores

    graph = np.array(
        [[(a, b) in edges for b in range(n_hosts)] for a in range(n_hosts)], float
    )
    for scores, adjacency, seed_host in zip(actual.T, (graph, graph.T), (7, 0)):
        transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True).clip(min=1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - 0.5 * transition_matrix.T, np.eye(n_hosts)[seed_host]
        )
        assert scores == pytest.approx(expected, abs=2e-3)
