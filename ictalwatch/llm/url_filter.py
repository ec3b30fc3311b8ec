"""Classify URLs by rules and by host reputation in the link graph, using built-in Spark functions.

Trust propagates from trusted hosts along outgoing links as personalised PageRank, since good sites rarely link to bad
ones. Distrust propagates backwards from blocked hosts, so a site is penalised for outgoing links, not incoming ones.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    translate,
    when,
)

from ictalwatch.session import materialize

ALLOW, BLOCK = "allow", "block"

# A host is a blocked seed if its name contains one of these as a dot- or hyphen-delimited token.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_OR_PORT = r"^.*@|\.?(?::\d*)?\z"
# Comments and scripts are matched only so that links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    spam_words: Sequence[str] = SPAM_WORDS,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Assign a ``verdict`` to each row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest matching ``rule`` applies, with ties going to the first. If none matches, a page is blocked when its
    host's ``distrust`` is at least ``min_distrust`` and exceeds its ``trust``. Both scores propagate from ``seeds``
    (``host``, ``verdict``). By default, blocked seeds are hosts with one of the ``spam_words`` in their name or with
    most pages blocked by rules, and trusted seeds are the remaining hosts with more pages allowed than blocked. A
    link target with no pages of its own, which is common for blocked hosts, uses the rule for its root path.

    ``host`` runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and ``path`` continues
    to ``?`` or ``#``. If the URL is null or lacks ``://``, both are empty and the row is allowed and excluded from the
    graph. Null HTML has no links. Duplicate rows are each classified. Other columns are ignored. Graph nodes are
    normalised by stripping user info, ports and trailing dots, so these can't be used to evade a host's reputation.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "html", _ascii_lower(host).alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn("node", _normalise_host("host"))
    rule_results = (
        parsed.drop("html")
        .withColumn("best", _longest_matching_rule(rules, col("path")))
        .select("*", "best.*")
    )

    linked_host = explode(
        array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    )
    links = parsed.select(col("node").alias("source"), linked_host.alias("target"))
    links = materialize(
        links.withColumn("target", _normalise_host("target")).distinct()
    )
    seeds = (
        _seeds_from_rules(rule_results, links, rules, spam_words)
        if seeds is None
        else seeds
    )
    reputation = compute_host_reputation(
        links, seeds.withColumn("host", _normalise_host("host"))
    )

    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return (
        rule_results.join(reputation.withColumnRenamed("host", "node"), "node", "left")
        .fillna(0.0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            "trust",
            "distrust",
        )
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` reachable from a seed via ``links`` (``source``, ``target``).

    Both are personalised PageRank scores, scaled so that each seed starts at 1 and thresholds are independent of graph
    size. In each iteration, a host splits ``damping`` times the mass it just received evenly among its neighbours,
    until the total propagated mass is below ``tolerance`` for both scores. The error for any host is then at most
    ``tolerance * damping / (1 - damping)``, even if all residual mass were to reach it. Self-links, duplicate links,
    duplicate seeds and null or empty hosts are ignored.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    both_directions = array(
        struct(
            lit(ALLOW).alias("verdict"),
            col("source").alias("host"),
            col("target").alias("neighbour"),
        ),
        struct(
            lit(BLOCK).alias("verdict"),
            col("target").alias("host"),
            col("source").alias("neighbour"),
        ),
    )
    edges = (
        links.select("source", "target")
        .filter("source <> target AND source <> '' AND target <> ''")
        .distinct()
    )
    # All join inputs below are materialized, so Spark knows their sizes and can split partitions skewed by hub hosts.
    edges = materialize(edges.select(inline(both_directions)))
    join_keys = ["verdict", "host"]
    degrees = materialize(edges.groupBy(join_keys).agg(count("*").alias("degree")))

    deltas = [
        materialize(
            seeds.select(join_keys)
            .filter("host <> ''")
            .distinct()
            .withColumn("mass", lit(1.0))
        )
    ]
    while any(
        mass >= tolerance
        for _, mass in deltas[-1].groupBy("verdict").sum("mass").collect()
    ):
        contribs = (
            deltas[-1]
            .join(degrees, join_keys)
            .select(*join_keys, (col("mass") / col("degree")).alias("share"))
        )
        incoming = edges.join(materialize(contribs), join_keys).groupBy(
            "verdict", col("neighbour").alias("host")
        )
        deltas.append(
            materialize(incoming.agg((damping * F.sum("share")).alias("mass")))
        )

    def sum_mass(verdict: str) -> Column:
        # Round so that floating-point summation order can't break a tie between trust and distrust.
        return F.round(
            F.sum(when(col("verdict") == verdict, col("mass")).otherwise(0.0)), 9
        )

    by_host = reduce(DataFrame.unionByName, deltas).groupBy("host")
    return materialize(
        by_host.agg(sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust"))
    )


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_host(host: str) -> Column:
    return regexp_replace(_ascii_lower(host), _USER_OR_PORT, "")


def _longest_matching_rule(rules: Sequence[Rule], path: Column) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _seeds_from_rules(
    rule_results: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    spam_words: Sequence[str],
) -> DataFrame:
    host_occurrences = rule_results.selectExpr(
        "node AS host", "path", "verdict"
    ).unionByName(links.selectExpr("target AS host"), allowMissingColumns=True)
    n_pages = count("path")
    n_allowed, n_blocked = (
        count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    has_spam_word = arrays_overlap(
        split("host", "[.-]"), lit(list(spam_words)).cast("array<string>")
    )
    verdict = (
        when(has_spam_word | (2 * n_blocked > n_pages), BLOCK)
        .when(n_allowed > n_blocked, ALLOW)
        .when(n_pages == 0, _longest_matching_rule(rules, lit("/"))["verdict"])
    )
    return host_occurrences.groupBy("host").agg(verdict.alias("verdict")).dropna()
