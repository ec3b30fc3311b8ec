"""Detect credentials in texts by selecting candidates with a trigram index and verifying them with regexes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, arrow_udf, col, when

from ictalwatch.llm import trigram_index


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    Selects the leftmost non-overlapping matches of ``pattern`` where ``group`` has at least ``min_length`` characters.
    Patterns use Python regex syntax, with ASCII character classes and ASCII case folding.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic secrets: assignments to sensitive names, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Match a private key through its END marker or, if truncated, through its last base64 line.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]|-(?!----))*+-----END {_KEY_LABEL}|(?:\s+[A-Za-z0-9+/=]{{40,}})*)"

# Well-known key and token formats.
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]{4,}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Run ``scan_index`` on a one-off index containing only the trigrams required by ``rules``."""
    queries = [trigram_index.regex_to_query(rule.pattern) for rule in rules]
    return scan_index(trigram_index.build_index(docs, only_for=queries), rules)


def scan_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each indexed row, with secrets sorted by start offset, then rule order.

    Each secret has the ``kind``, ``start`` and exclusive ``end`` (in code points) of a full match. Matches from
    different rules may overlap. A rule with no required trigrams scans every text. Null and empty texts have no
    secrets, duplicate rows are reported separately, and other columns are ignored.
    """

    def verify_candidates(texts: pa.Array, rule_masks: pa.Array) -> pa.Array:
        compiled = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        matches = [
            _find_matches(text.as_py(), list(compress(compiled, mask)))
            for text, mask in zip(texts, rule_masks.to_pylist())
        ]
        return pa.array(
            matches,
            pa.list_(
                pa.struct({"kind": texts.type, "start": pa.int32(), "end": pa.int32()})
            ),
        )

    verify_udf = arrow_udf(
        verify_candidates, "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )
    candidates = trigram_index.candidates(
        index, [trigram_index.regex_to_query(rule.pattern) for rule in rules]
    )
    candidate_text = when(array_contains("fulfils", True), col("text"))
    return candidates.select(
        "doc_id", verify_udf(candidate_text, "fulfils").alias("secrets")
    )


def _find_matches(
    text: str, rules: Sequence[tuple[Rule, re.Pattern]]
) -> list[tuple[str, int, int]]:
    matches = [
        (rule.kind, *match.span())
        for rule, pattern in rules
        for match in pattern.finditer(text)
        if len(match[rule.group] or "") >= rule.min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])
