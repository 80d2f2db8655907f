"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and is written to Parquet before the next one reads it,
so executor loss only recomputes the current stage. All stages but the last preserve the document
schema. Cheap filters run first, and document deduplication precedes substring deduplication.
The stages share executors and Python workers, so text is transferred in small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, packing, simhash, substring_dedup
from cohortlab.llm.language_id import LanguageIdentifier
from cohortlab.llm.staging import stage
from cohortlab.runtime.session import repartition_small_scan, use_small_batches
from cohortlab.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    use_small_batches(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the lowest ``doc_id`` per group."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents.

    Documents with no words left are dropped, and ``n_chars`` is recomputed if present.
    """
    use_small_batches(spark)
    deduped = substring_dedup.deduplicate_substrings(docs, window=50)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or with substituted values."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ``ids`` and pack them into 2,048-token sequences."""
    use_small_batches(spark)
    return packing.pack_pieces(packing.chunk_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(
            transform(spark, repartition_small_scan(docs, "doc_id"), sf_dir), name
        )
    return docs
