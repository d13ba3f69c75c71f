"""Strict parsers for text fields. Spark's built-in casts also accept forms like `12d` or `inf`."""

from __future__ import annotations

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    whitespace = "".join(map(chr, _WHITESPACE_CODE_POINTS))
    return f"btrim({text}, '{whitespace}')"


def is_decimal(text: str) -> str:
    """Check that the text is digits with an optional sign, decimal point and exponent."""
    return f"{text} RLIKE r'{_DECIMAL_PATTERN}'"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, yielding infinity on overflow and null if invalid."""
    return f"CASE WHEN {is_decimal(text)} THEN try_cast({text} AS double) END"


def parse_integer(text: str) -> str:
    """Parse optionally signed digits as a bigint, yielding null if invalid or out of range."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS bigint) END"
