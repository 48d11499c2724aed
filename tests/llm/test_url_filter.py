"""Tests for URL filtering by rules and link-graph reputation. All hosts here are fictitious."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df
from triplake.llm.link_graph import extract_host_links, compute_host_reputation
from triplake.llm.queries import URL_RULES
from triplake.llm.url_filter import classify_urls, build_url_rules


def make_link_html(*hosts: str) -> str:
    return "".join(
        f'<A class="x" HREF="https://{host}/page">link</a>' for host in hosts
    )


def pages(spark, rows):
    df = create_df(spark, "page_id bigint, url string, html string", rows)
    return df.withColumns(
        {name: F.lit("extra") for name in ("host", "path", "source", "rule")}
    )


# Maps each URL to its expected host, path, matched rule and verdict.
CASES = {
    "http://A.Example.NET/en/1?x=/#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://bare.net?to=://x/": ("bare.net", "", None, "allow"),
    "http://magnet/": ("magnet", "/", None, "allow"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "://É.org/fr/\n#": ("É.org", "/fr/\n", "org/fr/", "allow"),
    "http://casino-win.example/": ("casino-win.example", "/", None, "block"),
    "http://roads.example/": ("roads.example", "/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
LINKED_PAGES = [
    (100, "http://farm.example/", make_link_html("casino-win.example") * 5000),
    (101, "http://feeder.example/", make_link_html("farm.example")),
    (102, "http://victim.example/", None),
    (103, "http://casino-win.example/x", make_link_html("victim.example")),
    (104, "http://good.org/fr/", make_link_html("news.example")),
    (
        105,
        "http://news.example/",
        make_link_html("casino-win.example", "victim.example"),
    ),
    (
        105,
        "http://news.example/",
        make_link_html("casino-win.example", "victim.example"),
    ),
    *(
        (None, f"http://{n}.example/", make_link_html("myexample.net"))
        for n in range(9)
    ),
]


def test_applies_rules_then_falls_back_to_link_reputation(spark):
    rows = [*((n, url, "") for n, url in enumerate(CASES)), *LINKED_PAGES]
    results = classify_urls(
        pages(spark, rows), build_url_rules(spark, URL_RULES), steps=2
    ).collect()
    assert len(results) == len(rows)
    results_by_id = {row.page_id: row for row in results}
    assert [results_by_id[n][1:5] for n in range(len(CASES))] == list(CASES.values())
    assert {n for n, _, _ in LINKED_PAGES if results_by_id[n].verdict == "block"} == {
        100,
        101,
        103,
    }
    assert (results_by_id[105].trust, results_by_id[105].distrust) == pytest.approx(
        (0.85, 0.425)
    )


def test_only_links_to_other_hosts_are_edges(spark):
    html = "<a href=/x><a href='//B.example'><a data-href=//c.example><link href=//d.example>"
    rows = [
        (1, "http://a.example/", html + make_link_html("a.example")),
        (2, None, make_link_html("e.example")),
    ]
    assert to_multiset(extract_host_links(pages(spark, rows))) == to_multiset(
        [("a.example", "b.example")]
    )


def test_reputation_matches_exact_pagerank_solution(spark):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (4, 2), (1, 3)]
    edges_df = create_df(
        spark, "source string, target string", [tuple(map(str, edge)) for edge in edges]
    )
    seeds_df = create_df(
        spark, "host string, trusted boolean", [("0", True), ("3", False)]
    )
    actual = {
        row.host: row[1:]
        for row in compute_host_reputation(edges_df, seeds_df, 0.3, steps=5).collect()
    }

    adjacency = np.zeros((5, 5))
    adjacency[tuple(zip(*edges))] = 1
    for score_idx, (matrix, seed) in enumerate([(adjacency, 0), (adjacency.T, 3)]):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(5) - 0.3 * transitions.T, np.eye(5)[seed])
        assert [actual[str(host)][score_idx] for host in range(5)] == pytest.approx(
            expected, abs=1e-3
        )


def test_distrust_propagates_to_end_of_long_chain(spark):
    spam_hosts = [f"casino-{n}.example" for n in range(4)]
    seeds_df = create_df(
        spark, "host string, trusted boolean", [(host, False) for host in spam_hosts]
    )
    rows = [
        (1, "http://1.example/", make_link_html(*spam_hosts)),
        *(
            (n, f"http://{n}.example/", make_link_html(f"{n - 1}.example"))
            for n in range(2, 24)
        ),
    ]
    results = (
        classify_urls(pages(spark, rows), build_url_rules(spark, {}), seeds_df)
        .sort("page_id")
        .collect()
    )
    assert [row.distrust for row in results] == pytest.approx(
        [4 * 0.85**n for n in range(1, 24)]
    )
    assert [row.verdict for row in results] == ["block"] * 22 + ["allow"]


def test_reputation_converges_within_tolerance_on_cyclic_graph(spark):
    edges_df = create_df(
        spark, "source string, target string", [("a", "b"), ("b", "a")]
    )
    seeds_df = create_df(spark, "host string, trusted boolean", [("a", True)])
    actual = {
        row.host: row.trust
        for row in compute_host_reputation(edges_df, seeds_df, 0.4).collect()
    }
    assert actual == pytest.approx(
        {"a": 1 / (1 - 0.4**2), "b": 0.4 / (1 - 0.4**2)}, abs=1e-10
    )


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(pages(spark, []), build_url_rules(spark, {})).isEmpty()
