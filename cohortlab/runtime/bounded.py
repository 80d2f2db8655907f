"""Bounded collection. All rows collected to the driver go through an explicit row limit here.

The number of samples, files and runs is unbounded. Genes and classes are the dimensions of a fitted
model, so tables with one row per gene or class are held on the driver after a size check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.errors import SizeLimitError

MAX_GENES = 500_000
MAX_CLASSES = 100_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows. Above ``limit``, raise ``SizeLimitError`` instead of truncating."""
    collected = df.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"Found more than {limit:,} {description}.")
    return collected


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples. Spark knows its size and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_bounded(df: DataFrame, limit: int, description: str) -> DataFrame:
    """Materialize a DataFrame of at most ``limit`` rows on the driver to avoid recomputation."""
    return local_table(
        df.sparkSession, collect_bounded(df, limit, description), df.schema
    )
