"""Helpers for trimming, unquoting and counting the fields of tab-separated text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def upper_case(text: Column | str) -> Column:
    """Uppercase the text. ASCII bypasses ``upper``, whose case mappings take seconds to load."""
    ascii_upper = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.octet_length(text) == F.length(text), ascii_upper).otherwise(
        F.upper(text)
    )


def unquote(field: Column | str) -> Column:
    """Strip one pair of enclosing double quotes, if present."""
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def count_tabs(line: Column | str) -> Column:
    """Count tabs, which gives the number of fields after the first, including empty ones."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(TAB)))
