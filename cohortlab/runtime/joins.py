"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.runtime.workspace import checkpoint_with_metrics

BROADCAST_BYTES = 64 << 20
NUM_SALT_BUCKETS = 256


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    salt_by: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, without sending a hot key to one task.

    A small lookup is broadcast; a larger one uses a shuffle join salted by the ``salt_by`` columns.
    Unless ``lookup_bytes`` gives an upper bound, the lookup is checkpointed to estimate its size.
    """
    if lookup_bytes is None:
        lookup, metrics = checkpoint_with_metrics(
            lookup, bytes=F.sum(estimate_row_bytes(*lookup.columns))
        )
        lookup_bytes = metrics["bytes"] or 0
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on), how)
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = salted.select(*on, "salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "salt"], how).drop("salt")


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast threshold."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate row size from its JSON length, which is close to or above its in-memory size."""
    return F.octet_length(F.to_json(F.struct(*columns)))
