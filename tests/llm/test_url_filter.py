"""Tests for URL rules, and for host reputation against the exact PageRank solution. All hosts are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm.queries import URL_RULES, url_verdicts
from formbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    UrlRule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    apply_url_rules,
)
from tests.llm.helpers import capture_physical_plan

SHORT_PROPAGATION = PropagationSettings(steps=3)


def make_pages_df(spark, urls, **extra_columns):
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"url": urls, **extra_columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"page_id": pa.array(range(len(urls)), pa.int64()), **columns})
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=http://example.com/de/": ("example.org", "", None, None),
        "x://É.example.com/de/a\nb": ("É.example.com", "/de/a\nb", "com/de/", BLOCK),
        "http://example.com:80/fr/": ("example.com:80", "/fr/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_url_rules(make_pages_df(spark, list(expected)), URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_block_takes_precedence_on_equal_length_and_unknown_verdict_is_rejected(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/xy")]
    assert (
        apply_url_rules(make_pages_df(spark, ["http://a.test/xy"]), rules)
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="not maybe"):
        UrlRule("maybe", "test")


def test_extracts_links_from_anchors_anywhere_in_page(spark):
    anchors = """<A id="x" HREF='HTTP://One.test/p'> <a href=//two.test> <a href="/own"> <img src="http://no.test">"""
    pages_df = make_pages_df(
        spark,
        ["http://a.test/", "http://b.test/"],
        html=["<p>filler</p>" * 50_000 + anchors, None],
    )
    assert sorted(extract_host_links(pages_df).collect()) == [
        ("a.test", "one.test"),
        ("a.test", "two.test"),
    ]


def test_trust_and_distrust_match_exact_pagerank_solution(spark):
    edges = np.random.default_rng(2).integers(0, 25, size=(70, 2)).tolist() + [
        [host, 3] for host in range(25)
    ]
    adjacency = np.zeros((25, 25))
    adjacency[tuple(np.transpose(edges))] = 1
    np.fill_diagonal(adjacency, 0)
    link_rows = [
        *((str(source), str(target)) for source, target in edges),
        ("1", None),
        ("", "2"),
    ]
    seed_rows = [("0", True), ("0", True), ("1", True), ("3", False), (None, False)]
    links_df = spark.createDataFrame(link_rows, ["source", "target"])
    seeds_df = spark.createDataFrame(seed_rows, ["host", "trusted"])
    actual = (
        compute_host_reputation(
            links_df, seeds_df, PropagationSettings(damping=0.3, steps=10)
        )
        .toPandas()
        .set_index("host")
    )

    for name, matrix, seed_hosts in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [3]),
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(25) - 0.3 * transition.T, 0.7 * np.isin(range(25), seed_hosts)
        )
        np.testing.assert_allclose(
            actual[name].reindex(map(str, range(25)), fill_value=0), expected, atol=1e-5
        )


def test_blocks_hosts_linking_to_blocked_host_but_not_hosts_linked_from_it(
    spark, capsys
):
    link_graph = {
        "bad": "victim",
        "farm": "bad",
        "feeder": "farm",
        "good": "friend",
        "friend": "bad",
    }
    link_graph |= {"victim": "", "listed": ""}
    urls = [
        *(f"http://{host}.test/" for host in link_graph),
        "http://farm.test/ok",
        "http://farm.test/",
        None,
    ]
    anchors = [
        *(
            target and f'<a href="http://{target}.test">'
            for target in link_graph.values()
        ),
        None,
        None,
        None,
    ]
    pages_df = make_pages_df(spark, urls, html=anchors, verdict=urls, standing=urls)
    rules = [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test")]
    blocklist_df = spark.createDataFrame(
        pa.table({"host": ["listed.test"], "trusted": [False]})
    )
    classified_df = classify_urls(
        pages_df, rules, extract_host_links(pages_df), SHORT_PROPAGATION, blocklist_df
    )
    rows = classified_df.orderBy("page_id").collect()
    assert [row.verdict for row in rows] == [BLOCK] * 3 + [ALLOW] * 3 + [BLOCK] * 3 + [
        ALLOW
    ]
    assert [row.standing for row in rows] == urls and not re.search(
        "Python|Arrow|Pandas", capture_physical_plan(classified_df, capsys)
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, [], html=[])
    assert (
        classify_urls(
            pages_df, [], extract_host_links(pages_df), SHORT_PROPAGATION
        ).collect()
        == []
    )


def test_verdict_uses_matching_rule_or_falls_back_to_host_reputation(spark, small_dir):
    rows = url_verdicts(spark, small_dir).collect()
    verdict_by_rule = {str(rule): rule.verdict for rule in URL_RULES}
    assert len(rows) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, BLOCK if row.distrust > row.trust else ALLOW)
        for row in rows
    )
