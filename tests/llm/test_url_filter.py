"""Tests for URL filtering. All URLs and pages are synthetic."""

import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import table
from tillworks.llm import url_filter
from tillworks.llm.queries import URL_RULES

PAGES_SCHEMA = "url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/en/#x", "example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        ("://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
        ("ftp://É.net/es", "É.net", "/es", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_rows_equal(
        url_filter.apply_rules(
            table(spark, "url string", [row[:1] for row in expected]), URL_RULES
        ),
        expected,
    )


def test_extracts_cross_host_links_from_entire_page(spark):
    html = """<A class=x HREF='HTTP://B.test/p'> <a href="//c.test?q"> <a href=https://d.test> <a href="/own">
        <a href="http://a.test/"> <a data-href="http://e.test"> <img src="http://f.test"> <a href="mailto:g@g.test">"""
    pages = [
        ("http://a.test/", html),
        ("http://a.test/2", "<a " * 300_000 + html),
        (None, html),
        ("x://h", None),
    ]
    assert_rows_equal(
        url_filter.extract_host_links(table(spark, PAGES_SCHEMA, pages)),
        [("a.test", f"{name}.test") for name in "bcd"],
    )


def test_trust_and_distrust_match_exact_pagerank_solution(spark):
    rng = random.Random(3)
    edges = {tuple(rng.sample(range(25), 2)) for _ in range(50)} | {
        (host, 0) for host in range(1, 20)
    }
    links_df = table(
        spark, "source string, target string", [tuple(map(str, edge)) for edge in edges]
    )
    seeds_df = table(
        spark,
        "host string, verdict string",
        zip("3340", ["allow", "allow", "allow", "block"]),
    )
    actual = np.zeros((25, 2))
    for host, *scores in rows(
        url_filter.propagate_trust(links_df, seeds_df, damping=0.4, tolerance=1e-5)
    ):
        actual[int(host)] = scores

    adjacency = np.zeros((25, 25))
    adjacency[tuple(zip(*edges))] = 1
    for scores, link_matrix, seed_hosts in (
        (actual[:, 0], adjacency, [3, 4]),
        (actual[:, 1], adjacency.T, [0]),
    ):
        transition_matrix = link_matrix / np.maximum(
            link_matrix.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(25) - 0.4 * transition_matrix.T,
            0.6 * np.isin(np.arange(25), seed_hosts),
        )
        assert scores == pytest.approx(expected, abs=1e-4)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted_or_allowed_by_rule(spark):
    graph = {
        "spam.test/": ["victim.test"],
        "farm.test/": ["spam.test"],
        "farm.test/about": [],
        "feeder.test/": ["farm.test"],
        "victim.test/": [],
        "library.test/": ["news.test"],
        "news.test/": ["spam.test"],
        "ally.test/": ["listed.test"],
    }
    pages = [
        (f"http://{url}", "".join(f'<a href="//{host}">' for host in hosts))
        for url, hosts in graph.items()
    ]
    rules = {
        "spam.test/": "block",
        "library.test/": "allow",
        "farm.test/about": "allow",
    }
    blocklist_df = table(
        spark, "host string, verdict string", [("listed.test", "block")]
    )
    classified_df = url_filter.classify_urls(
        table(spark, PAGES_SCHEMA, [*pages, pages[1], (None, None)]),
        rules,
        blocklist_df,
    )
    blocked_hosts = [
        host
        for host, verdict in rows(classified_df.select("host", "verdict"))
        if verdict != "allow"
    ]
    assert (
        blocked_hosts
        == ["ally.test", "farm.test", "farm.test", "feeder.test", "spam.test"]
        and classified_df.count() == 10
    )


def test_distrust_propagates_through_large_link_farm_to_owner(spark):
    doorway_hosts = [f"door{i}.test" for i in range(3000)]
    farm_links = [
        link
        for host in doorway_hosts
        for link in (("owner.test", host), (host, "spam.test"))
    ]
    seeds_df = table(
        spark, "host string, verdict string", [("spam.test", url_filter.BLOCK)]
    )
    scores_df = url_filter.propagate_trust(
        table(spark, "source string, target string", farm_links), seeds_df
    )
    assert_rows_equal(
        scores_df.filter("host = 'owner.test'"), [("owner.test", 0.0, 0.15 * 0.85**2)]
    )
