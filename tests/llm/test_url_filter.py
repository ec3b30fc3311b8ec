"""Test that URL rules take precedence and that reputation is personalised PageRank over the host link graph."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ictalwatch.llm import queries
from ictalwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpora import sort_rows, with_clashing_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def pages(spark, rows):
    return with_clashing_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
        ),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://internet/": ("internet", "/", None, ALLOW),
        "x://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", ALLOW),
        "http://example.com?/de/": ("example.com", "", None, ALLOW),
        "http://my-casino.example.org/fr/": (
            "my-casino.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        "http://my-casino.example.org/": ("my-casino.example.org", "/", None, BLOCK),
        "http://adulthood.example.org/"
        + "p" * 50_000: ("adulthood.example.org", "/" + "p" * 50_000, None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    classified_df = classify_urls(pages(spark, rows), queries.URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert sort_rows(classified_df.collect()) == sort_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_distrust_propagates_backward_and_trust_forward_along_links(spark):
    html_by_host = {
        "bad.net": '<a href="http://victim.test/">',
        "farm.test": "<A class=x HREF='HTTPS://Bad.NET/buy'>",
        "feeder.test": "<a href=//farm.test>",
        "good.org": '<a href="http://news.test/"><a href="/own">',
        "news.test": '<a href="http://bad.net/">',
        "victim.test": '<!-- <a href="http://bad.net/"> --><script>"<a href=//bad.net>"</script> http://bad.net/',
    }
    rows = [
        (page_id, f"http://{host}/fr/", html)
        for page_id, (host, html) in enumerate(html_by_host.items())
    ]
    classified_df = classify_urls(pages(spark, rows), queries.URL_RULES)
    assert {row.host for row in classified_df.collect() if row.verdict == BLOCK} == {
        "bad.net",
        "farm.test",
        "feeder.test",
    }
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_blocked_hosts_without_pages_propagate_distrust(spark):
    targets = {
        "a.test": "unseen.net",
        "b.test": "unseen-casino.test",
        "c.test": "unseen.test",
        "d.test": "example.net",
    }
    rows = [
        (0, f"http://{host}/", f'<a href="http://{target}/">')
        for host, target in targets.items()
    ]
    classified_rows = classify_urls(
        pages(spark, [*rows, (1, "http://example.net/en/")]), queries.URL_RULES
    ).collect()
    assert len(classified_rows) == 5
    assert {row.host for row in classified_rows if row.verdict == BLOCK} == {
        "a.test",
        "b.test",
    }


def test_reputation_ignores_userinfo_port_and_trailing_dot(spark):
    rows = [
        (0, "http://bad.test:8080/", None),
        (1, "http://farm.test./", '<a href="http://good.test@BAD.test.:443/">'),
        (2, "http://bad.test@good.test/", '<a href="http://bad.test:80@other.test/">'),
    ]
    seeds_df = spark.createDataFrame(
        pa.table({"host": ["Bad.Test"], "verdict": [BLOCK]})
    )
    classified_df = classify_urls(pages(spark, rows), [], seeds_df).select(
        "page_id", "host", "verdict"
    )
    expected = [
        (0, "bad.test:8080", BLOCK),
        (1, "farm.test.", BLOCK),
        (2, "bad.test@good.test", ALLOW),
    ]
    assert sort_rows(classified_df.collect()) == expected


def test_reputation_solves_the_pagerank_equations(spark):
    rng, n, damping = random.Random(3), 30, 0.3
    edges = [(rng.randrange(n), rng.choice([0, rng.randrange(n)])) for _ in range(120)]
    rows = [
        {"source": f"h{source}", "target": f"h{target}"} for source, target in edges
    ] + [{"source": "h1"}]
    seeds = pa.table(
        {
            "host": ["h1", "h2", "h2", "h0", None],
            "verdict": [ALLOW, ALLOW, ALLOW, BLOCK, BLOCK],
        }
    )
    input_dfs = spark.createDataFrame(
        pa.Table.from_pylist(rows)
    ), spark.createDataFrame(seeds)
    actual = np.zeros((n, 2))
    for row in compute_host_reputation(*input_dfs, damping, tolerance=1e-3).collect():
        actual[int(row.host[1:])] = row.trust, row.distrust

    links = np.zeros((n, n))
    links[tuple(zip(*edges))] = 1
    np.fill_diagonal(links, 0)
    for column, (adjacency, seed_nodes) in enumerate([(links, [1, 2]), (links.T, [0])]):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(n) - damping * transition_matrix.T, np.isin(np.arange(n), seed_nodes)
        )
        assert actual[:, column] == pytest.approx(expected, abs=1e-3)


def test_small_distrust_contributions_accumulate_at_hub(spark):
    # The link farm is made up for the test.
    doorway_hosts = [f"door{i}.test" for i in range(1000)]
    rows = [
        (
            0,
            "http://hub.test/",
            "".join(f'<a href="http://{host}/">' for host in doorway_hosts),
        )
    ]
    rows += [
        (1, f"http://{host}/", '<a href="http://bad.net/">') for host in doorway_hosts
    ]
    hub = (
        classify_urls(pages(spark, rows), queries.URL_RULES)
        .filter("page_id = 0")
        .first()
    )
    assert (hub.verdict, hub.distrust) == (BLOCK, pytest.approx(0.85**2))


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(pages(spark, []), []).collect() == []


def test_url_verdicts_query_classifies_every_page(spark, corpus_dir, corpus_db):
    classified_rows = queries.url_verdicts(spark, corpus_dir).collect()
    urls = dict(corpus_db.sql("SELECT page_id, url FROM pages").fetchall())
    assert sorted(row.page_id for row in classified_rows) == sorted(urls)
    for row in classified_rows:
        host_rules = [
            rule for rule in queries.URL_RULES if row.host.endswith(rule.host)
        ]
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule.path)]
        longest_rule = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        assert f"://{row.host}{row.path}" in urls[row.page_id].lower()
        assert (
            (row.rule, row.verdict) == (longest_rule.name, longest_rule.verdict)
            if longest_rule
            else row.rule is None
        )
