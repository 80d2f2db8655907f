"""CSV reports: one subdirectory per report, UTF-8, with a header."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlab.errors import SettingsError
from cohortlab.runtime.session import run_concurrently
from cohortlab.runtime.workspace import write_and_count, new_folder
from cohortlab.sources import files

log = logging.getLogger(__name__)

# These options preserve whitespace, quotes, line breaks and empty strings on a round trip.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_single_sorted_partition(
    report: DataFrame, *sort_columns: Column | str
) -> DataFrame:
    """Repartition and sort a small report (a row per gene, class or model) for single-file output."""
    repartitioned_df = report.repartition(1)
    return (
        repartitioned_df.sortWithinPartitions(*sort_columns)
        if sort_columns
        else repartitioned_df
    )


@dataclass(frozen=True)
class Reports:
    """Writer for a job's output directory. Rewriting a report overwrites only that report."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Reports:
        """Return a writer for ``output_dir``, or for a new directory in the shared workspace."""
        return cls(spark, output_dir or new_folder(spark, "reports"))

    def write(self, name: str, report: DataFrame) -> None:
        report.write.mode("overwrite").options(**CSV_OPTIONS).csv(
            self._replaceable(name)
        )
        log.info("Wrote %s", self.path(name))

    def write_counted(self, name: str, report: DataFrame) -> int:
        """Write a report and return its row count."""
        return write_and_count(partial(self.write, name), report)

    def write_table(self, name: str, table: DataFrame) -> None:
        """Write a Parquet table, for data too large or nested for CSV, such as a scaled matrix."""
        table.write.mode("overwrite").parquet(self._replaceable(name))
        log.info("Wrote %s", self.path(name))

    def write_all(
        self,
        reports: Mapping[str, DataFrame],
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write CSV ``reports`` and Parquet ``tables`` concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.write_table, *item) for item in (tables or {}).items()),
            *(partial(self.write, *item) for item in reports.items()),
        )

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**CSV_OPTIONS)
        # Unquoted empty fields are always null; the default nullValue would also read "" as null.
        return reader.csv(self.path(name), multiLine=True, nullValue="\0")

    def path(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
            raise SettingsError(
                f"{name!r} cannot name a report; use letters, digits, _ and -."
            )
        return posixpath.join(self.folder, name)

    def _replaceable(self, name: str) -> str:
        """Return the report path after checking that it contains only previous Spark output."""
        for entry in files.list_names(self.spark, self.path(name)):
            if not entry.startswith(("part-", "_", ".")):
                raise SettingsError(
                    f"{self.path(name)} holds {entry}, so it will not be replaced."
                )
        return self.path(name)
