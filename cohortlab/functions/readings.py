"""Parsing and validation of numeric fields in expression files.

A trimmed field is a valid value if it is a decimal number, ``inf`` or ``infinity``, with an
optional sign. It is a missing value if it is empty, ``NA`` or ``NaN``. Anything else is malformed.
Matching is case-insensitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.arrays import to_ragged_lists
from cohortlab.functions.text import TAB, WHITE_SPACE

NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf(?:inity)?))"
)
MISSING_VALUE_PATTERN = r"[nN][aA][nN]?"

_ANCHORED_NUMBER_PATTERN = rf"\A(?:{NUMBER_PATTERN})\z"
_PADDING_PATTERN = f"[{WHITE_SPACE.replace(TAB, '')}]*+"
# Nearly all fields are plain decimals, which this fast path matches several times faster.
_PLAIN_DECIMAL_PATTERN = r"[0-9]++\.?+[0-9]*+"
_MALFORMED_FIELD_PATTERN = rf"\t(?!{_PLAIN_DECIMAL_PATTERN}\t|{_PADDING_PATTERN}(?:{NUMBER_PATTERN}|{MISSING_VALUE_PATTERN})?{_PADDING_PATTERN}(?:\t|\z))"


def parse_line_values(line: Column | str) -> Column:
    """Parse a tab-separated line into a float array, with null for missing or malformed fields."""

    @F.arrow_udf("array<float>")
    def parse(lines: pa.Array) -> pa.Array:
        fields = pc.split_pattern(lines, TAB)
        return to_ragged_lists(
            parse_numeric_fields(fields.values), fields.value_lengths().to_numpy()
        )

    return parse(line)


def parse_numeric_fields(fields: pa.Array) -> np.ndarray:
    """Parse a batch of fields as 32-bit floats, with NaN for missing or malformed fields.

    Spark's built-in cast is both slower and too lenient: it accepts ``1f`` and ``0x1p3``.
    """
    trimmed = pc.utf8_trim(fields, WHITE_SPACE)
    numeric = pc.if_else(
        pc.match_substring_regex(trimmed, _ANCHORED_NUMBER_PATTERN), trimmed, None
    )
    return numeric.cast(pa.float32()).to_numpy(zero_copy_only=False)


def count_malformed_fields(line: Column) -> Column:
    """Count malformed fields, excluding the first field, without splitting the line."""
    return F.regexp_count(line, F.lit(_MALFORMED_FIELD_PATTERN))
