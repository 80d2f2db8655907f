"""Base classes for streaming jobs: exactly-once micro-batch writes and keyed upserts.

None of the jobs sets a watermark, so late data is always processed.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.runtime.bounded import local_table
from cohortlab.sources.versions import Version, VersionedFolder

BATCHES_PER_SNAPSHOT = 16


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in one folder and resumes on restart.

    Each micro-batch is written as a version keyed by its batch ID. This makes writes idempotent:
    replayed batches are detected by ID, and partially written batches are never committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.progress_folder = posixpath.join(folder, "progress")
        self.batches = VersionedFolder(spark, posixpath.join(folder, "batches"))

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers every ``interval``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress_folder)
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(source).awaitTermination()
        return self.result()

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id in self.batches.numbers():
            # Consume the replayed batch so upstream stateful operators can rebuild their state.
            rows.write.format("noop").mode("append").save()
            return
        with self.batches.writing(batch_id) as version:
            self.store(rows, version)

    def stored(
        self, table: str, schema: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read a table from the given batch versions, defaulting to all committed batches."""
        paths = [
            v.path(table)
            for v in (self.batches.all() if versions is None else versions)
        ]
        if not paths:
            return local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return source

    @abstractmethod
    def store(self, rows: DataFrame, version: Version) -> None:
        """Write one batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed batch. Safe to call while the query runs."""


class UpsertJob(StreamJob):
    """A streaming job that maintains one row per key using merge-on-read upserts.

    Each batch writes only its changed rows, which readers merge with earlier batches. A full
    snapshot is written periodically to limit the number of batches a reader has to merge.
    """

    output_mode = "update"
    keys: Sequence[str]
    schema: str

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into one row per key, keeping the latest by default."""
        value_cols = [
            column for column in rows.columns if column not in (*self.keys, "batch_id")
        ]
        latest = F.max_by(F.struct(*value_cols), "batch_id").alias("newest")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")

    def store(self, rows: DataFrame, version: Version) -> None:
        rows.write.parquet(version.path("changes"))
        version.facts["table"] = "changes"
        live_batches = [*self._live_batches(), version]
        if len(live_batches) > BATCHES_PER_SNAPSHOT:
            self._merged(live_batches).write.parquet(version.path("snapshot"))
            version.facts["table"] = "snapshot"

    def result(self) -> DataFrame:
        return self._merged(self._live_batches())

    def _live_batches(self) -> list[Version]:
        live_batches: list[Version] = []
        for batch_id in reversed(self.batches.numbers()):
            live_batches.append(self.batches.get(batch_id))
            if live_batches[-1].facts["table"] == "snapshot":
                break
        return live_batches

    def _merged(self, batches: Sequence[Version]) -> DataFrame:
        if len(batches) <= 1:
            return self.stored(
                batches[0].facts["table"] if batches else "", self.schema, batches
            )
        batch_dfs = (
            self.stored(b.facts["table"], self.schema, [b]).withColumn(
                "batch_id", F.lit(b.number)
            )
            for b in batches
        )
        return self.merge(reduce(DataFrame.unionByName, batch_dfs))
