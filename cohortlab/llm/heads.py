"""Approximate top-n selection and fixed-size sampling for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.numbers import uniform_hash

BINS_PER_DOUBLING = 16
ROW_MARGIN = 64


def approx_top_rows(
    df: DataFrame, score: Column, key: str, n_rows: int, seed: int = 0
) -> DataFrame:
    """Return the top ``n_rows`` rows by positive score, breaking near ties by a hash of the key.

    A plain top-n sends n rows from every partition to a single task. Prefiltering the candidates
    with a histogram of the scores means that task receives only about 2n rows in total.
    """
    score_bin = F.floor(F.log2(score) * BINS_PER_DOUBLING)
    key_hash = uniform_hash(seed, key)
    n_remaining = n_rows
    for cutoff_bin, count in sorted(
        df.groupBy(score_bin).count().collect(), reverse=True
    ):
        if count >= n_remaining:
            is_sampled = key_hash < (2 * n_remaining + ROW_MARGIN) / count
            df = df.where(
                (score_bin > cutoff_bin) | ((score_bin == cutoff_bin) & is_sampled)
            )
            break
        n_remaining -= count
    return df.orderBy(score.desc(), key_hash).limit(n_rows)


def sample_rows(df: DataFrame, key: str, n_rows: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of ``n_rows`` rows, or all rows if there are fewer."""
    return approx_top_rows(df, F.lit(1.0), key, n_rows, seed)
