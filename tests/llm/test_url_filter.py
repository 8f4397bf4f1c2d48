"""Test URL rule matching, and trust propagation against a direct solve. All hosts are fictional."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, collect_row_counts
from touchline.llm.queries import URL_RULES
from touchline.llm.url_filter import DAMPING, extract_host_links, classify_urls

URL_RULE_CASES = {
    "http://Shop.COM/a/B?q=/c#d": ("shop.com", "/a/B", "com/", "allow"),
    "https://m.example.com/en/1": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://www.example.com/en/": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "https://casino.com/": ("casino.com", "/", "com/", "allow"),
    "https://casino.com": ("casino.com", "", None, "block"),
    "ftp://net/es/x\ny": ("net", "/es/x\ny", "net/es/", "block"),
    "a://É.net#/fr/": ("É.net", "", None, "allow"),
    "x://a.net:80/fr/?u=y://b.com/": ("a.net:80", "/fr/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
LINK_GRAPH = {
    "news.com": ["friend.org", "mixed.org"],
    "friend.org": ["news.com", "far.org", "mixed.org"],
    "mixed.org": ["friend.org", "shill.org"],
    "shill.org": ["cheap-pills.org"],
    "fan.org": ["shill.org"],
    "cheap-pills.org": ["victim.org", "shill.org"],
    "victim.org": [],
    "far.org": [],
    "alone.org": [],
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [
        *((n, url, None) for n, url in enumerate(URL_RULE_CASES)),
        (None, None, "<a href=" * 50_000),
    ]
    rows.append(rows[0])
    classified_df = classify_urls(create_pages_df(spark, rows), URL_RULES).drop(
        "trust", "distrust"
    )
    assert collect_row_counts(classified_df) == to_multiset(
        (page_id, *URL_RULE_CASES[url]) for page_id, url, _ in rows
    )
    assert classify_urls(create_pages_df(spark, []), URL_RULES).collect() == []


def test_extracts_links_from_resources_urls_and_email_addresses(spark):
    html = '<a href="/own"><img src=//Img.org/x> see https://b.org:81. Write to me@c.org, @d.org'
    links_df = extract_host_links(
        create_pages_df(spark, [(1, "http://a.org/", html), (2, None, html)])
    )
    assert collect_row_counts(links_df) == to_multiset(
        ("a.org", host) for host in ("img.org", "b.org:81", "c.org")
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    def build_page(host: str) -> tuple:
        targets = [host, *LINK_GRAPH[host], *LINK_GRAPH[host]]
        return (
            0,
            f"http://{host}/",
            "".join(f"<A class=x HREF='//{t.upper()}/p'>" for t in targets),
        )

    def solve_pagerank(adjacency: np.ndarray, seed_host: str) -> np.ndarray:
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        teleport = [(1 - DAMPING) * (host == seed_host) for host in LINK_GRAPH]
        return np.linalg.solve(
            np.eye(len(LINK_GRAPH)) - DAMPING * transition.T, teleport
        )

    classified_rows = classify_urls(
        create_pages_df(spark, list(map(build_page, LINK_GRAPH)) * 2), URL_RULES
    ).collect()
    by_host = {row.host: row for row in classified_rows}
    adjacency = np.array(
        [
            [target in targets for target in LINK_GRAPH]
            for targets in LINK_GRAPH.values()
        ]
    )
    actual = np.array([by_host[host][-2:] for host in LINK_GRAPH])
    assert actual[:, 0] == pytest.approx(
        solve_pagerank(adjacency, "news.com"), abs=1e-5
    )
    assert actual[:, 1] == pytest.approx(
        solve_pagerank(adjacency.T, "cheap-pills.org"), abs=1e-5
    )
    blocked_hosts = {row.host for row in classified_rows if row.verdict == "block"}
    assert blocked_hosts == {"cheap-pills.org", "shill.org", "fan.org"}
