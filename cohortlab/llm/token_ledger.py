"""Token totals by source, language and tokenizer version, maintained from signed deltas.

Each batch of changes is converted to deltas that retract the stored count of every affected
document and add its new count. The deltas are aggregated and added to the previous totals, so a
batch never recounts or re-aggregates the corpus. Deltas and totals take effect only when their
manifest is published together with the batch id. A batch that is replayed, or retried after a
partial failure, is therefore applied exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import tokenizing
from cohortlab.llm.texts import rebatch
from cohortlab.runtime.joins import attach
from cohortlab.runtime.workspace import checkpoint
from cohortlab.sources.versions import VersionedFolder

KEY = ["doc_id", "tokenizer"]
GROUP = ["source", "lang", "tokenizer"]
GROUP_SCHEMA = "source string, lang string, tokenizer string"
COUNT_SCHEMA = f"doc_id long, {GROUP_SCHEMA}, n_tokens long"
TOTAL_SCHEMA = f"{GROUP_SCHEMA}, n_docs long, n_tokens long"
LEDGER_ENTRY_SCHEMA = f"doc_id long, {TOTAL_SCHEMA}"

# After this many batches the journal is compacted into one table to keep reads cheap.
MAX_JOURNAL_TABLES = 16


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """Count the tokens in each ``text`` with every tokenizer version, without truncation.

    ``tokenizers`` maps version names to vocabulary paths.
    Returns ``doc_id, source, lang, tokenizer, n_tokens``; a null or empty text has no tokens.
    """
    spark = docs.sparkSession
    broadcasts = {
        name: tokenizing.broadcast_vocabulary(spark, path)
        for name, path in tokenizers.items()
    }

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = {}
        for batch in rebatch(batches, tokenizing.BATCH_BYTES):
            encoders = encoders or {
                name: tokenizing.create_task_encoder(broadcasts[name])
                for name in broadcasts
            }
            for name, encoder in encoders.items():
                tokenizer_column = pa.repeat(name, len(batch))
                with_tokenizer = batch.drop_columns("text").append_column(
                    "tokenizer", tokenizer_column
                )
                yield with_tokenizer.append_column(
                    "n_tokens", encoder.encode(batch["text"])[1]
                )

    text = F.make_valid_utf8("text").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), "source", "lang", text)
    return texts.mapInArrow(count_partition_tokens, COUNT_SCHEMA)


@dataclass(frozen=True)
class TokenLedger:
    """Versioned token counts stored in one folder. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty ``source, lang, tokenizer`` group."""
        return self._read(self._state()["totals"], TOTAL_SCHEMA)

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return self._state()["batches"]

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch in the :func:`count_tokens` schema; return False if already committed.

        Each row upserts the count, source and language for its ``doc_id, tokenizer`` key. A null
        ``n_tokens`` deletes the key, which is a no-op if it does not exist. Rows are deduplicated
        by key: a delete takes precedence, then the largest count. Null is a valid source or
        language, but rows with a null key column are dropped. Other columns are ignored, and an
        empty batch is committed without changing any counts.
        """
        if batch_id in self.batches():
            return False
        changes = checkpoint(_deduplicate_changes(changes))
        affected = attach(
            self._journal(), changes.select(KEY), KEY, salt_by=KEY, how="semi"
        )
        self._book(batch_id, affected, changes)
        return True

    def synchronise(self, batch_id: str, counts: DataFrame) -> bool:
        """Like :meth:`commit`, for a full snapshot: keys missing from ``counts`` are deleted."""
        if batch_id in self.batches():
            return False
        self._book(batch_id, self._journal(), _deduplicate_changes(counts))
        return True

    def _book(self, batch_id: str, outdated: DataFrame, changes: DataFrame) -> None:
        state = self._state()
        additions = changes.where("n_tokens IS NOT NULL").withColumn("n_docs", F.lit(1))
        retractions = outdated.withColumns(
            {name: -F.col(name) for name in ("n_docs", "n_tokens")}
        )
        with self._versions.writing() as version:

            def write_table(table: str, df: DataFrame) -> list[str]:
                df.write.parquet(version.path(table))
                return [version.path(table).removeprefix(self.folder).lstrip("/")]

            delta_paths = write_table(
                "postings", _sum_deltas(additions.unionByName(retractions), "doc_id")
            )
            deltas = self._read(delta_paths, LEDGER_ENTRY_SCHEMA).drop("doc_id")
            totals_paths = write_table(
                "totals", _sum_deltas(deltas.unionByName(self.totals()))
            )
            journal_paths = state["journal"] + delta_paths
            if len(journal_paths) > MAX_JOURNAL_TABLES:
                journal_paths = write_table(
                    "balances",
                    _sum_deltas(
                        self._read(journal_paths, LEDGER_ENTRY_SCHEMA), "doc_id"
                    ),
                )
            version.facts.update(
                batches=[*state["batches"], batch_id], journal=journal_paths
            )
            version.facts.update(totals=totals_paths)

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.folder)

    def _state(self) -> dict[str, list[str]]:
        latest = self._versions.latest()
        return latest.facts if latest else {"batches": [], "journal": [], "totals": []}

    def _journal(self) -> DataFrame:
        return self._read(self._state()["journal"], LEDGER_ENTRY_SCHEMA)

    def _read(self, tables: list[str], schema: str) -> DataFrame:
        paths = [f"{self.folder}/{table}" for table in tables]
        return self.spark.read.schema(schema).parquet(*paths)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    valid_changes = changes.select("doc_id", *GROUP, "n_tokens").dropna(subset=KEY)
    change = F.struct(F.col("n_tokens").isNull(), "n_tokens", "source", "lang")
    deduplicated = valid_changes.groupBy(KEY).agg(F.max(change).alias("change"))
    return deduplicated.select(*KEY, "change.source", "change.lang", "change.n_tokens")


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Aggregate signed deltas and drop groups that net to zero."""
    sums = deltas.groupBy(*keys, *GROUP).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.where("n_docs != 0 OR n_tokens != 0")
