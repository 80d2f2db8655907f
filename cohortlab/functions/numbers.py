"""Predicates and arithmetic for numeric columns that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def is_infinite(value: Column) -> Column:
    """Return true for positive or negative infinity; null for null."""
    return F.abs(value) == math.inf


def is_missing(value: Column) -> Column:
    """Return true for null and NaN. Infinite values do not count as missing."""
    return value.isNull() | F.isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def all_finite(array_col: str) -> Column:
    """Check that an array is non-empty and all finite. Unlike ``forall``, this supports codegen."""
    has_finite_bounds = is_finite(F.array_min(array_col)) & is_finite(
        F.array_max(array_col)
    )
    # For an absent value, array_contains returns null instead of false if the array has a null.
    return (
        has_finite_bounds
        & F.array_contains(array_col, F.lit(math.nan).cast("float")).isNotNull()
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(count: Column, total: int) -> Column:
    """Return a percentage rounded half to even at two decimals, using exact integer arithmetic."""
    remainder = count * 10_000 % total
    hundredths = F.call_function("div", count * 10_000, F.lit(total))
    should_round_up = 2 * remainder + hundredths % 2 > total
    return (hundredths + should_round_up.cast("int")) / 100


def round_significant(value: Column | str, digits: int = 12) -> Column:
    """Round to ``digits`` significant digits so that summation order cannot break a tie."""
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
