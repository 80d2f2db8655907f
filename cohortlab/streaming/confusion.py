"""Streaming confusion matrix counts from a prediction log that contains duplicates from retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators import evaluation
from cohortlab.runtime.session import configured
from cohortlab.streaming.base import UpsertJob

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ConfusionStream(UpsertJob):
    """Deduplicate predictions and maintain a confusion matrix per run and model.

    Retries can arrive at any time, so the state retains every prediction key. It is partitioned by
    that key to avoid skew from large runs, and is stored off-heap in RocksDB. Matrix cells are
    joined to their runs at read time, so a run can be registered late.
    """

    keys = evaluation.CELL_KEYS
    schema = "run_id bigint, model_name string, y_true int, y_pred int, n_samples bigint, last_day date"

    def __init__(self, spark: SparkSession, folder: str, runs: DataFrame) -> None:
        super().__init__(spark, folder)
        self.runs = runs

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        with configured(source.sparkSession, STATE_STORE, ROCKSDB):
            return super().start(source, interval)

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            source.where(evaluation.has_valid_class_indices())
            .dropDuplicates([*evaluation.MODEL_KEYS, "sample_col"])
            .groupBy(*self.keys)
            .agg(
                F.expr("count(*) AS n_samples"),
                F.expr("to_date(max(scored_at)) AS last_day"),
            )
        )

    def result(self) -> DataFrame:
        cells = evaluation.filter_valid_cells(super().result(), self.runs)
        return evaluation.with_rates(cells).select(
            *self.keys, "n_samples", "rate", "last_day"
        )
