"""Builders for small test corpora, and pure Python reference implementations for checking results."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key block bucket digest kept keep_id group_size size weight copies name rows_before seed n_samples "
    "set_id prefix lot score toxic length is_training secrets sketch host path rule verdict col _range"
).split()


def generate_text(
    seed: int, n_words: int, alphabet: str = "aeinorst", n_kinds: int = 2000
) -> str:
    """Generate text by sampling from a vocabulary of ``n_kinds`` random words over ``alphabet``."""
    vocabulary_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(alphabet, k=vocabulary_rng.randint(2, 9)))
        for _ in range(n_kinds)
    ]
    return " ".join(text_rng.choices(vocabulary, k=n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "x",
    "12 34 !!!",
    "Two  words",
    "two\twords",
    "two words",
    "TWO WORDS",
    " two words\n",
    "two\u00a0words\u2003apart\x00and\x1fa nul",
    "ÉTÉ été İstanbul straße ▁ \U0001f600\U0001f9ea e\u0301",
    "漢字だけの文。句読点もある！",
    "again " * 300,
    "w" * 3000,
    generate_text(1, 30_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus extra columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return with_clashing_columns(spark, table)


def with_clashing_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat(f"own {name}", len(table)))
    return spark.createDataFrame(table).coalesce(3)


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, an id with two texts and a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        (first_id - 1, "said twice"),
        (first_id - 1, "said twice"),
        (first_id, "same id"),
        (None, "no id"),
    ]


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def get_shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(value is None, value or type(value)()) for value in row],
    )
