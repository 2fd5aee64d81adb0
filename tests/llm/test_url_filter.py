"""Tests for URL rules, link extraction and score propagation, using synthetic hosts and pages."""

import numpy as np
import pytest

from matchlake.llm.recipe import BLOCKED_HOST_WORDS, URL_RULES
from matchlake.llm.url_filter import (
    Propagation,
    filter_pages,
    extract_host_links,
    classify_hosts,
    build_seed_hosts,
)
from tests.compare import get_query_plan
from tests.llm.samples import sort_rows, table


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def run_url_filter(spark, rows):
    pages_df = make_pages_df(spark, rows)
    return filter_pages(
        pages_df, URL_RULES, build_seed_hosts(pages_df, URL_RULES, BLOCKED_HOST_WORDS)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://casino.org/fr/a\nb": ("casino.org", "/fr/a\nb", "org/fr/", "allow"),
        "http://casino.org/en/": ("casino.org", "/en/", None, "block"),
        "http://other.net?u=http://a.org/fr/": ("other.net", "", None, "block"),
        "http://Ü.net:80/": ("Ü.net:80", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i or None, url, None) for i, url in enumerate(cases)] * 2
    result_df = run_url_filter(spark, rows)
    expected = [(page_id, *cases[url]) for page_id, url, _ in rows]
    assert sort_rows(row[:5] for row in result_df.collect()) == sort_rows(expected)
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        """<a href="https://B.test/x"> <A class=k HREF='//c.test?q'> <a href=http://d.test>"""
        """<a href="/own"> <a href="http://a.test/"> <img src="http://e.test/">"""
        """<a data-href="http://f.test"> <abbr href="http://g.test">"""
        + "<a <a " * 50_000
    )
    links_df = extract_host_links(
        make_pages_df(spark, [(1, "http://a.test/", html)] * 2 + [(2, None, html)])
    )
    assert sort_rows(links_df.collect()) == [
        ("a.test", f"{name}.test") for name in "bcd"
    ]


def test_blocking_propagates_to_link_sources_but_not_targets(spark):
    outlinks = {
        "casino.test": ["victim.test"],
        "affiliate.test": ["casino.test"],
        "doorway.test": ["affiliate.test"],
        "victim.test": [],
        "a.org": ["press.test"],
        "press.test": ["casino.test"],
    }
    rows = [
        (
            1,
            f"http://{host}/fr/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for host, targets in outlinks.items()
    ]
    blocked = {
        row.host
        for row in run_url_filter(spark, rows).collect()
        if row.verdict == "block"
    }
    assert blocked == {"casino.test", "affiliate.test", "doorway.test"}


def test_scores_solve_the_personalised_pagerank_equations(spark):
    adjacency = np.random.default_rng(5).random((20, 20)) < 0.15
    adjacency[:, 0], adjacency[7] = True, False
    links_df = spark.createDataFrame(
        np.argwhere(adjacency).astype(str).tolist(), ["source", "target"]
    )
    seeds_df = spark.createDataFrame(
        zip("123", ("allow", "allow", "block")), ["host", "verdict"]
    )
    host_rows = classify_hosts(
        links_df, seeds_df, Propagation(damping=0.3, tolerance=1e-5)
    ).collect()
    for score_column, edges, seed_ids in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [3]),
    ):
        transitions = edges / np.maximum(1, edges.sum(axis=1, keepdims=True))
        expected = 0.7 * np.linalg.solve(
            np.eye(20) - 0.3 * transitions.T, np.isin(range(20), seed_ids)
        )
        scores = {int(row.host): row[score_column] for row in host_rows}
        assert [scores.get(host, 0) for host in range(20)] == pytest.approx(
            expected, abs=1e-4
        )


def collect_hosts(spark, links, blocked=("casino",), trusted=()):
    seeds = [(host, "block") for host in blocked] + [
        (host, "allow") for host in trusted
    ]
    hosts_df = classify_hosts(
        table(spark, links, "source string, target string"),
        table(spark, seeds, "host string, verdict string"),
    )
    return {row.host: row for row in hosts_df.collect()}


@pytest.mark.parametrize("size", [13, 5000])
def test_blocks_link_farm_regardless_of_size(spark, size):
    links = [(f"farm{i}", "casino") for i in range(size)]
    links += [(f"feeder{i}", f"farm{i}") for i in range(size)]
    hosts = collect_hosts(spark, links)
    assert (
        sum(host in hosts and hosts[host].verdict == "block" for host, _ in links)
        == 2 * size
    )


def test_blocks_low_trust_farm_host_and_allows_legitimate_hosts(spark):
    links = [(f"farm{i}", "casino") for i in range(5000)]
    links += [("portal", host) for host in ("casino", "farm0", *map(str, range(98)))]
    links += [("library", "portal"), ("library", "casino"), ("reader", "library")]
    hosts = collect_hosts(spark, links, trusted=["library"])
    blocked = {host for host, row in hosts.items() if row.verdict == "block"}
    assert hosts["farm0"].trust > hosts["farm0"].distrust
    assert (
        len(blocked) == 5001
        and "farm0" in blocked
        and not blocked & {"portal", "reader"}
    )


@pytest.mark.parametrize("score", ["trust", "distrust"])
def test_scores_propagate_through_wide_fan_out_and_fan_in(spark, score):
    seed = 0
    fan_out_host = 1
    fan_in_host = 2
    size = 1003
    transitions = np.zeros((size, size))
    (
        transitions[seed, fan_out_host],
        transitions[fan_out_host, 3:],
        transitions[3:, fan_in_host],
    ) = (1, 1 / 1000, 1)
    expected = 0.15 * np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.eye(size)[seed]
    )
    links = (
        np.argwhere(transitions if score == "trust" else transitions.T)
        .astype(str)
        .tolist()
    )
    if score == "trust":
        hosts = collect_hosts(spark, links, blocked=[], trusted=[str(seed)])
    else:
        # The fan-out host mostly links elsewhere, so exposure cannot keep the propagation going.
        links += [(str(fan_out_host), f"other{i}") for i in range(900)]
        hosts = collect_hosts(spark, links, blocked=[str(seed)])
    scores = {int(host): row[score] for host, row in hosts.items()}
    assert [scores.get(host, 0) for host in range(size)] == pytest.approx(
        list(expected), abs=1e-9
    )
    assert hosts[str(fan_in_host)].verdict == ("allow" if score == "trust" else "block")


def test_trust_from_many_seeds_propagates_along_long_chain(spark):
    seeds = [f"seed{i}" for i in range(1000)]
    links = [(seed, "1") for seed in seeds] + [
        (str(n), str(n + 1)) for n in range(1, 52)
    ]
    trust = {
        host: row.trust for host, row in collect_hosts(spark, links, [], seeds).items()
    }
    assert trust.get("52", 0) == pytest.approx(1000 * 0.15 * 0.85**52)


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).collect() == []


@pytest.mark.parametrize("settings", [{"damping": 1}, {"tolerance": 0}])
def test_rejects_propagation_settings_that_may_not_converge(settings):
    with pytest.raises(ValueError):
        Propagation(**settings)
