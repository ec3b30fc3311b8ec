"""Test that the trigram index has no false negatives and that secret detection matches a full regex scan."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ictalwatch.llm import queries, secrets, trigram_index
from ictalwatch.llm.trigram_index import MATCH_ALL, regex_to_query
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_rows

# All credentials here are made up for the test.
TEXTS_WITH_SECRETS = [
    "ü\U0001f600 \"PassWord\" :  'hunter22' and API_KEY=abc+/_.=-1, apikey=short",
    "token: token: swallowed by the failing match; token=token=inside",
    "to\u212aen = kelvinsign, \u017fecret = longess",
    "AKIA" + "X" * 15 + " xAKIA" + "TEST0" * 4 + " akia" + "X" * 16,
    "f" * 23 + " " + "0a" * 12 + " secret=" + "ab12" * 8,
    "ghp_"
    + "t" * 36
    + " xoxb-"
    + "1" * 12
    + " sk_live_"
    + "T" * 24
    + " AIza"
    + "t" * 35,
    "-----BEGIN RSA PRIVATE KEY----- postgres://user:madeup@host eyJtesttest.eyJtesttest.testtest",
    "pass",
    "word=crosses two documents",
]


def reference_scan(text, rules):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def collect_secrets(df):
    return sort_rows(
        (row.doc_id, [tuple(secret) for secret in row.secrets]) for row in df.collect()
    )


ATOMS = st.sampled_from(
    ["a", "bc", "Abc", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)", "(?<!b)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,}", "+?"]),
        ),
        st.builds("(?i:{})".format, inner),
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(
        st.sampled_from(["a", "b", "c", "bc", "Abc", "ABC", "é", " "]), max_size=10
    ).map("".join),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert matches_query(regex_to_query(pattern), text) or not re.search(
        pattern, text, re.ASCII
    )


def test_query_requires_mandatory_trigrams():
    assert regex_to_query("AKIA[A-Z0-9]+").trigrams() == {b"aki", b"kia"}
    query = regex_to_query("(api_?key|token)=.*end")
    assert [
        matches_query(query, text)
        for text in ("end APIKEY=", "api_key= end", "token=", "api end")
    ] == [1, 1, 0, 0]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "abc|x", "(abc)?", "(abc)*", ""]
)
def test_patterns_without_mandatory_trigrams_fall_back_to_full_scan(pattern):
    assert regex_to_query(pattern) == MATCH_ALL


def test_scan_secrets_matches_reference_scan(spark):
    rows = [*enumerate(TEXTS_WITH_SECRETS), *edge_case_rows()]
    actual = collect_secrets(secrets.scan_secrets(create_documents_df(spark, rows)))
    assert actual == sort_rows(
        (doc_id, reference_scan(text, secrets.RULES)) for doc_id, text in rows
    )
    assert {secret[0] for _, doc_secrets in actual for secret in doc_secrets} == {
        rule.kind for rule in secrets.RULES
    }
    assert actual[:3] == [
        (0, [("assign", 4, 26), ("assign", 32, 50)]),
        (1, [("assign", 46, 64)]),
        (2, []),
    ]


def test_private_key_span_includes_key_body(spark):
    # These keys are made up for the test.
    body = "\n" + "TEST" * 16
    keys = [
        f"-----BEGIN PRIVATE KEY-----{body}\nTE==\n-----END PRIVATE KEY-----",
        f"-----BEGIN RSA PRIVATE KEY-----\nDEK-Info: AES-128-CBC,00\n{body}\n-----END RSA PRIVATE KEY-----",
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----{body}\n-----END PGP PRIVATE KEY BLOCK-----".replace(
            "\n", r"\n"
        ),
        f"-----BEGIN EC PRIVATE KEY-----{body}{body}",
    ]
    docs_df = create_documents_df(
        spark,
        [(doc_id, f"see {key}\nand prose -----") for doc_id, key in enumerate(keys)],
    )
    expected = [
        (doc_id, [("private_key", 4, 4 + len(key))]) for doc_id, key in enumerate(keys)
    ]
    assert collect_secrets(secrets.scan_secrets(docs_df)) == expected


def test_persisted_index_supports_new_rules_and_prunes_candidates(spark, tmp_path):
    rows = [*enumerate(TEXTS_WITH_SECRETS), *edge_case_rows()]
    trigram_index.build_index(create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rules = [
        secrets.Rule("summer", "été|stra(ß|ss)e"),
        secrets.Rule("hunter", r"hunter\d+"),
    ]
    assert collect_secrets(secrets.scan_index(index_df, rules)) == sort_rows(
        (doc_id, reference_scan(text, rules)) for doc_id, text in rows
    )
    candidates_df = trigram_index.candidates(
        index_df, [regex_to_query("password")]
    ).filter("fulfils[0]")
    assert [row.doc_id for row in candidates_df.collect()] == [0]


def test_empty_input_returns_no_rows(spark):
    assert secrets.scan_secrets(create_documents_df(spark, [])).collect() == []


def test_secret_scan_query_counts_and_hashes_base_rule_matches(
    spark, corpus_dir, corpus_db
):
    reference_rules = [
        secrets.BASE_RULES[0],
        secrets.Rule("access", "AKIA[A-Z0-9]+", min_length=20),
        secrets.Rule("hex", "[0-9a-f]+", min_length=24),
    ]
    expected = []
    for doc_id, text in corpus_db.sql("SELECT doc_id, text FROM documents").fetchall():
        matches = reference_scan(text, reference_rules)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        counts = [
            sum(kind == rule.kind for kind, _, _ in matches) for rule in reference_rules
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(queries.secret_scan(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
