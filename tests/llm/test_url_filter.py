"""Tests for URL rules, and for host scores against matrix powers. All hosts are fictitious."""

import numpy as np
import pytest

from larder.llm.host_trust import score_hosts
from larder.llm.queries import URL_RULES
from larder.llm.url_filter import Rule, extract_host_edges, classify_urls
from tests.llm.corpus import assert_clashing_columns_survive, with_clashing_columns
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "url string, html string"


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(table):
    cases = [
        (
            "HTTP://Www.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        (
            "x://É.example.com/de/y://z",
            "É.example.com",
            "/de/y://z",
            "example.com/de/",
            "block",
        ),
        ("http://magnet/", "magnet", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = table([(case[0], None) for case in cases], PAGES_SCHEMA)
    classified_df = classify_urls(
        with_clashing_columns(pages, "host", "trust"), URL_RULES
    )
    assert collect_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(cases)
    assert not any(
        name in get_physical_plan(classified_df)
        for name in ("Python", "Arrow", "Pandas")
    )
    assert_clashing_columns_survive(classified_df)


def test_block_rule_wins_ties_and_empty_rule_set_allows_all(table):
    pages = table([("http://a/", "")], PAGES_SCHEMA)
    tied_rules = [Rule("a", "/", True), Rule("a", "/", False)]
    assert classify_urls(pages, tied_rules).first().verdict == "block"
    assert classify_urls(pages, []).first().verdict == "allow"


def test_host_edges_include_only_anchor_links_to_other_hosts(table):
    html = (
        f"<!-- {make_links_html('comment')} --><script>'{make_links_html('script')}'</script>{make_links_html('own')}"
        "<a href='/relative'><a data-href=//data><link href=//style><a href=mailto:x@y>"
        + "filler " * 200_000
        + "<A rel=x\nHREF = //Far.Away?q>"
    )
    edges = extract_host_edges(
        table([("http://own/", html), (None, html)], PAGES_SCHEMA)
    )
    assert collect_sorted_rows(edges) == [("own", "far.away")]


def test_host_scores_match_transition_matrix_powers(table, as_if_large):
    adjacency = np.random.default_rng(4).random((30, 30)) < 0.08
    adjacency[:20, 29] = True
    edges = [
        (str(source), str(target)) for source, target in zip(*np.nonzero(adjacency))
    ]
    np.fill_diagonal(adjacency, False)
    seeds = [
        ("0", True),
        ("0", True),
        ("1", True),
        ("1", False),
        ("29", False),
        (None, True),
    ]

    def compute_pagerank(matrix, seed_nodes):
        transitions = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return sum(
            0.15 * np.linalg.matrix_power(transitions, n)[seed_nodes].sum(axis=0)
            for n in range(5)
        )

    scores_df = score_hosts(
        table([*edges, *edges[:9], ("3", None)], "source string, target string"),
        table(seeds, "host string, trusted boolean"),
        steps=4,
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in scores_df.collect():
        actual[int(host)] = host_scores
    assert actual.T == pytest.approx(
        np.array(
            [
                compute_pagerank(adjacency, [0, 1]),
                compute_pagerank(adjacency.T, [1, 29]),
            ]
        )
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_outweighs_distrust(
    table,
):
    pages = [
        ("http://spam.net/", make_links_html("victim.com")),
        ("http://farm.com/", make_links_html("spam.net")),
        ("http://feeder.com/", make_links_html("farm.com")),
        ("http://news.com/", make_links_html("spam.net")),
        ("http://library.com/", make_links_html("news.com")),
        ("http://victim.com/", ""),
    ]
    seeds = table([("Library.com", True)], "host string, trusted boolean")
    classified_df = classify_urls(table(pages, PAGES_SCHEMA), URL_RULES, seeds)
    blocked_hosts = {
        row.host for row in classified_df.where("verdict = 'block'").collect()
    }
    assert blocked_hosts == {"spam.net", "farm.com", "feeder.com"}
