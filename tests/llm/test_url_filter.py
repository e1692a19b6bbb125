"""Tests for URL rules and trust/distrust propagation over links. All hosts are fictional."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_rows
from tests.llm.corpora import read_table_rows
from waxledger.llm import queries, recipe
from waxledger.llm.url_filter import PropagationConfig, classify_hosts, classify_urls
from waxledger.llm.urls import apply_rules, extract_host, extract_path

URL_CASES = {
    "HTTP://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.org:80/": ("example.org:80", "/", None, None),
    "a?b://É.com/fr/://x.org/": ("É.com", "/fr/://x.org/", "com/fr/", "allow"),
    "example.org/es/": ("", "", None, None),
    None: ("", "", None, None),
}


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    urls_df = make_df(spark, [(url,) for url in URL_CASES], "url string")
    parsed_df = urls_df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    result = collect_rows(apply_rules(parsed_df, recipe.create_url_rules_df(spark)))
    assert {row[0]: row[1:] for row in result} == URL_CASES


def test_scores_match_matrix_iteration(spark):
    rng, n_hosts = Random(1), 25
    links = {
        (rng.randrange(n_hosts), int(n_hosts * rng.random() ** 2)) for _ in range(60)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1

    def compute_pagerank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        scores = restart = np.isin(np.arange(n_hosts), seeds).astype(float)
        for _ in range(7):
            scores = (
                restart + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        return scores

    edges_df = make_df(
        spark, [(str(src), str(dst)) for src, dst in links], "src string, dst string"
    )
    seeds = [
        ("3", "allow"),
        ("4", "allow"),
        ("0", "block"),
        ("0", "allow"),
        (None, "block"),
    ]
    verdicts_df = make_df(spark, seeds, "host string, verdict string")
    hosts_df = classify_hosts(edges_df, verdicts_df, PropagationConfig(iterations=7))
    actual = np.zeros((2, n_hosts))
    for host, trust, distrust, _ in collect_rows(hosts_df):
        actual[:, int(host)] = trust, distrust
    assert actual == pytest.approx(
        np.array(
            [compute_pagerank(adjacency, [3, 4]), compute_pagerank(adjacency.T, [0])]
        )
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(spark):
    html_by_url = {
        "good.test/": '<a href="//news.test">',
        "news.test/": '<a href="http://bad.test/x">',
        "bad.test/": '<a href="https://victim.test">',
        "farm.test/": "<A class=x HREF=HTTP://BAD.TEST>",
        "www.farm.test/": "",
        "feeder.test/": "<a\nhref='//farm.test#top'>",
        "feeder.test/a": None,
        "feeder.test/ok": None,
        "victim.test/": '<img src="http://bad.test"><a data-href="//bad.test" href="/home">',
        "big-casino.test/": None,
        "roads.test/": None,
    }
    rows = [
        (n, f"http://{url}", html) for n, (url, html) in enumerate(html_by_url.items())
    ]
    rules = [
        ("good.test", "allow"),
        ("bad.test/", "block"),
        ("feeder.test/ok", "allow"),
    ]
    classified_df = classify_urls(
        make_df(spark, rows, "page_id bigint, url string, html string"),
        make_df(spark, rules, "rule string, verdict string"),
        propagation=PropagationConfig(iterations=4),
    )
    blocked = {
        host + path
        for _, host, path, *_ in collect_rows(classified_df.filter("verdict = 'block'"))
    }
    assert set(html_by_url) - blocked == {
        "good.test/",
        "news.test/",
        "feeder.test/ok",
        "victim.test/",
        "roads.test/",
    }


def test_every_page_gets_verdict_of_matching_rule(spark, small_dir):
    result = collect_rows(queries.url_verdicts(spark, small_dir))
    assert sorted(row[:1] for row in result) == sorted(
        read_table_rows(small_dir, "pages", "page_id")
    )
    for _, host, path, rule, verdict, *_ in result:
        matching_rules = [
            pattern for pattern in recipe.URL_RULES if f".{pattern}" in f".{host}{path}"
        ]
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict in ([recipe.URL_RULES[rule]] if rule else ["allow", "block"])
