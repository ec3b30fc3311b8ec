"""Spark SQL expressions for strict parsing and formatting of numbers and JSON.

Each function takes and returns a SQL expression string, for use in ``selectExpr`` or ``expr``.
Spark's built-in casts and JSON parser are more permissive than the wire formats allow: they accept ``NaN``, ``1d``,
single quotes and trailing text after the closing brace.
"""

from __future__ import annotations

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
INFINITY = "double('Infinity')"


def parse_float(text: str, data_type: str = "DOUBLE") -> str:
    """Parse a decimal number with an optional exponent as a finite ``DOUBLE`` or ``FLOAT``; null if invalid."""
    number = f"try_cast({text} AS {data_type})"
    return rf"CASE WHEN {text} RLIKE r'\A{DECIMAL_PATTERN}\z' AND abs({number}) < {INFINITY} THEN {number} END"


def parse_bigint(text: str) -> str:
    """Parse digits with an optional sign as a ``BIGINT``; null if invalid."""
    return (
        rf"CASE WHEN {text} RLIKE r'\A[+-]?\d+\z' THEN try_cast({text} AS BIGINT) END"
    )


def parse_json_object(text: str, fields: str) -> str:
    """Parse ``fields`` from ``text``; null unless it is exactly one complete UTF-8 JSON object.

    The parser stops at the end of the first value, so the text is parsed twice, wrapped in braces and in
    brackets. Trailing text can be valid in one of the two, but never in both.
    """
    parsed = f"""from_json(
        concat('{{"body":', {text}, '}}'), 'body STRUCT<{fields}>, broken STRING',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken'))"""
    return f"""CASE WHEN is_valid_utf8({text}) AND json_array_length(concat('[', {text}, ']')) = 1
        THEN transform(array({parsed}), parsed -> IF(parsed.broken IS NULL, parsed.body, NULL))[0] END"""


def format_millionths(millionths: str) -> str:
    """Format a ``BIGINT`` count of millionths as a string with six decimal places."""
    return (
        f"concat(IF({millionths} < 0, '-', ''), abs({millionths}) DIV 1000000, '.', "
        f"lpad(CAST(abs({millionths}) % 1000000 AS STRING), 6, '0'))"
    )


def format_six_decimals(number: str) -> str:
    """Format a finite ``DOUBLE`` with six decimal places, rounding half to even and preserving negative zero.

    ``format_string`` rounds half up, and ``format_number`` is slow and emits only 17 significant digits, so the
    string is built from integers. ``format_number`` is the fallback for small values so close to a tie that scaling
    makes the rounding direction ambiguous, and for magnitudes above 9e18.
    """
    int_part = f"floor(abs({number}))"
    scaled = f"((abs({number}) - {int_part}) * 1e6)"
    millionths = f"bigint(rint({scaled}))"
    return f"""CASE
        WHEN abs({number}) <= 5e-7 THEN IF(startswith(string({number}), '-'), '-0.000000', '0.000000')
        WHEN abs({number}) > 9e18 OR abs({number}) < 1e9 AND abs({scaled} - rint({scaled})) = 0.5
            THEN format_number({number}, '0.000000')
        ELSE concat(IF({number} < 0, '-', ''), {int_part} + {millionths} DIV 1000000, '.', lpad({millionths} % 1000000, 6, '0'))
        END"""
