"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, packing, simhash, substring_dedup, url_filter
from cohortlab.llm.language_id import LanguageIdentifier
from cohortlab.llm.language_model import fit_and_score
from cohortlab.llm.nearest import find_nearest_neighbours
from cohortlab.llm.quality import QualityModel
from cohortlab.llm.texts import to_utf8_bytes
from cohortlab.llm.token_ledger import TokenLedger, count_tokens
from cohortlab.llm.tokenizing import vocabulary_path
from cohortlab.runtime.session import repartition_small_scan
from cohortlab.runtime.workspace import checkpoint, new_folder
from cohortlab.sources.tables import read_table

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
GOOD_QUALITY_THRESHOLD = 0.3
QUERY_ID_STEP = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it has a few large splits."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (
        (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with substituted values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_documents(spark, data_dir), benchmark)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum per chunk."""
    chunks = packing.chunk_documents(read_documents(spark, data_dir), tokenizer_path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    batch_id: str = "first-load",
    tokenizer_paths: Sequence[str] = (),
) -> DataFrame:
    """Synchronise the token totals by source, language and tokenizer with the current documents.

    Given the ledger of an earlier run and a new batch id, only the changes are committed.
    """
    tokenizers = {
        Path(path).stem: path for path in tokenizer_paths or [vocabulary_path()]
    }
    ledger = TokenLedger(spark, ledger_dir or new_folder(spark, "token-ledger"))
    ledger.synchronise(
        batch_id, count_tokens(read_documents(spark, data_dir), tokenizers)
    )
    return ledger.totals()


def token_totals_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce :func:`token_totals` through inserts, updates, deletes and a replayed batch.

    Each document is counted once and assigned a change history by its id: loaded in its final form,
    updated from a shorter draft with a null language, deleted and reinserted, or late-arriving.
    """
    tokenizers = {Path(vocabulary_path()).stem: vocabulary_path()}
    counts = checkpoint(count_tokens(read_documents(spark, data_dir), tokenizers))
    is_updated, is_deleted, is_late = (_in_fold(fold, of=4) for fold in range(3))
    draft_columns = {
        "n_tokens": F.expr("n_tokens DIV 2"),
        "lang": F.lit(None).cast("string"),
    }
    drafts = counts.where(is_updated).withColumns(draft_columns)
    deletes = counts.where(is_deleted).withColumn("n_tokens", F.lit(None).cast("long"))

    ledger = TokenLedger(spark, new_folder(spark, "token-ledger"))
    ledger.commit(
        "first-load", counts.where(~is_updated & ~is_late).unionByName(drafts)
    )
    ledger.commit("revisions", counts.where(is_updated))
    ledger.commit("withdrawals", deletes)
    ledger.commit("arrivals", counts.where(is_deleted | is_late))
    # Replay the deletes last, where a non-idempotent commit would remove the reinserted documents.
    ledger.commit("withdrawals", deletes)
    return ledger.totals()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them from training."""
    held_out = _in_fold(2, of=7)
    _, scores = fit_and_score(read_documents(spark, data_dir), learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ALLOWED_URLS,
    block: Sequence[str] = BLOCKED_URLS,
) -> DataFrame:
    """Allow or block each page by the longest allowlist or blocklist entry matching its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, allow, block).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that appear in earlier documents, and hash the remaining text."""

    @F.arrow_udf("string")
    def hash_words(texts: pa.Array) -> pa.Array:
        normalised = (b" ".join(text.split()) for text in to_utf8_bytes(texts))
        return pa.array(
            [hashlib.sha256(words).hexdigest() for words in normalised], pa.string()
        )

    deduplicated = substring_dedup.remove_duplicate_spans(
        read_documents(spark, data_dir)
    )
    digest = hash_words("text").alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
