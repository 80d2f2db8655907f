"""Word-based language identification with backoff to progressively shorter character n-grams.

A known word is scored by its log frequency in each language. An out-of-vocabulary word is scored by
the mean log frequency of its longest n-grams known in any language, as in the HeLI method
(Jauhiainen, Lindén and Jauhiainen, 2016). Spark counts the words and n-grams, and only the most
frequent are kept to bound the model size. Prediction is a scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.arrays import array_literal, mix64
from cohortlab.llm.heads import approx_top_rows
from cohortlab.llm.staging import scratch_tables
from cohortlab.llm.texts import (
    Words,
    lengths_to_offsets,
    concat_bytes,
    lookup_indices,
    concat_ranges,
    rebatch,
    segment_sums,
    iter_batch_slices,
)
from cohortlab.runtime.bounded import collect_bounded, local_table

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
MAX_MODEL_CELLS = 1 << 23
MAX_WORD_LENGTH = 40
BATCH_BYTES = 6 << 20
SCORE_CELLS = 1 << 25

# Word separators: anything except letters and the combining marks that follow a letter.
WORD_SEPARATOR_PATTERN = r"^\pM+|[^\pL\pM]\PL*"


@dataclass(frozen=True)
class LanguageSettings:
    """Limits on the training sample and model size.

    A language with more than ``max_documents`` labelled documents is randomly downsampled to about
    that many; ``None`` disables sampling. The model keeps ``max_features`` words and as many
    n-grams, or fewer if there are so many languages that it would exceed ``MAX_MODEL_CELLS``.
    """

    max_documents: int | None = 5_000
    max_features: int = 100_000
    longest_gram: int = 4
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier storing natural log frequencies of words and n-grams, one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    words: pa.Array
    word_scores: np.ndarray
    gram_keys: np.ndarray
    gram_scores: np.ndarray
    longest_gram: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageIdentifier:
        """Train on rows with non-null ``text`` and ``lang``, counting exact duplicates once."""
        labelled = docs.select("lang", "text").dropna()
        per_language = labelled.groupBy("lang").agg(
            F.count_distinct(F.xxhash64("text"))
        )
        doc_counts = sorted(collect_bounded(per_language, MAX_LANGUAGES, "languages"))
        limit = min(settings.max_features, MAX_MODEL_CELLS // max(len(doc_counts), 1))
        with scratch_tables(docs.sparkSession) as store:
            words = store(
                _count_words(_sample_training_texts(labelled, doc_counts, settings)),
                "language-words",
            )
            ngrams = store(
                _count_ngrams(words, settings.longest_gram), "language-grams"
            )
            short_words = words.where(F.length("feature") <= MAX_WORD_LENGTH)
            word_vocab, word_scores = _select_top_features(
                short_words, len(doc_counts), limit
            )
            ngram_vocab, ngram_scores = _select_top_features(
                ngrams, len(doc_counts), limit
            )
        n_documents = np.array([n for _, n in doc_counts], np.float64)
        return cls(
            [language for language, _ in doc_counts],
            np.log(n_documents / n_documents.sum()),
            word_vocab,
            word_scores,
            _ngram_keys(*_to_code_points(ngram_vocab)),
            ngram_scores,
            settings.longest_gram,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for each row, based only on its full ``text``.

        The score is the language's posterior probability times the fraction of words with a known
        word or n-gram feature, so a text in an unseen script scores 0. Ties go to the first language
        in sort order. The prediction is ``und`` with score 0 if the text is null or has no letters,
        or if the model has no languages. Duplicate rows and rows with a null id are scored like any
        other. Empty input gives an empty result.
        """
        predictions = docs.select("doc_id", self._guess(docs).alias("guess"))
        return predictions.select("doc_id", "guess.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents in one of the model's languages, preserving all columns.

        A model with no languages cannot classify, so it drops only texts that have no letters.
        """
        if not self.languages:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        prediction = self._guess(docs)
        return docs.where(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _guess(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = LanguageIdentifier(**broadcast_model.value)
            ngram_index = pd.Index(model.gram_keys)
            max_bytes = min(BATCH_BYTES, SCORE_CELLS // (len(model.languages) + 2))
            for texts in batches:
                slices = iter_batch_slices(texts, max_bytes)
                yield pa.concat_arrays(
                    [model._decide(texts[rows], ngram_index) for rows in slices]
                )

        return predict_language(F.make_valid_utf8("text"))

    def _decide(self, texts: pa.Array, ngram_index: pd.Index) -> pa.Array:
        tokens = Words.of(texts)
        words = _extract_words(tokens.distinct)
        totals = tokens.sum_per_text(
            words.sum_per_text(self._evidence(words.distinct, ngram_index))
        )
        log_odds, n_informative, n_words = (
            totals[:, :-2] + self.log_priors,
            *totals[:, -2:].T,
        )
        lang_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            lang_ids = np.where(n_words > 0, log_odds.argmax(axis=1), lang_ids)
            posterior = 1 / np.exp(log_odds - log_odds.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            score = posterior * n_informative / np.maximum(n_words, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

    def _evidence(self, words: pa.Array, ngram_index: pd.Index) -> np.ndarray:
        """Return one row per word: its language scores, a known-feature flag and a count of 1."""
        scores = np.zeros((len(words), len(self.languages) + 2))
        scores[:, -2:] = 1
        word_ids = lookup_indices(words, self.words)
        scores[word_ids >= 0, :-2] = self.word_scores[word_ids[word_ids >= 0]]

        oov_rows = np.flatnonzero(word_ids < 0)
        oov_words = words.take(oov_rows).cast(pa.string())
        code_points, offsets, lengths = _to_code_points(
            pc.binary_join_element_wise(" ", oov_words, " ", "")
        )
        for n in range(self.longest_gram, 0, -1):
            ngram_counts = np.maximum(lengths - n + 1, 0)
            starts = concat_ranges(offsets, ngram_counts)
            ngram_ids = ngram_index.get_indexer(
                _ngram_keys(code_points, starts, np.full(len(starts), n))
            )
            n_matches = segment_sums(ngram_ids >= 0, ngram_counts)
            matched = n_matches > 0
            sums = segment_sums(
                self.gram_scores[ngram_ids[ngram_ids >= 0]], n_matches[matched]
            )
            scores[oov_rows[matched], :-2] = sums / n_matches[matched, None]
            oov_rows = oov_rows[~matched]
            offsets = offsets[~matched]
            lengths = lengths[~matched]
        scores[oov_rows, -2] = 0
        return scores


def _extract_words(tokens: pa.Array) -> Words:
    """Extract the lowercase words from each whitespace-delimited token."""
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(tokens), WORD_SEPARATOR_PATTERN, " ")
    )


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and each string's offset and length."""
    code_points = np.frombuffer(
        concat_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(strings).to_numpy()
    return code_points.astype(np.uint64), lengths_to_offsets(lengths)[:-1], lengths


def _ngram_keys(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        next_keys = mix64(keys + code_points.take(starts + offset, mode="clip"))
        keys = np.where(offset < lengths, next_keys, keys)
    return keys


def _sample_training_texts(
    labelled: DataFrame, doc_counts: list, settings: LanguageSettings
) -> DataFrame:
    """Sample training texts with their language index. Duplicates are sampled as a single text."""
    rates = [
        (lang, i, (settings.max_documents or n) / n)
        for i, (lang, n) in enumerate(doc_counts)
    ]
    rates_df = local_table(
        labelled.sparkSession, rates, "lang string, language int, rate double"
    )
    text_hash = F.pmod(F.xxhash64("text", F.lit(settings.seed)), F.lit(1 << 52)) / (
        1 << 52
    )
    sampled = labelled.join(F.broadcast(rates_df), "lang").where(
        text_hash < F.col("rate")
    )
    return sampled.select(
        "language", F.make_valid_utf8("text").alias("text")
    ).distinct()


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, BATCH_BYTES):
            for language in batch["language"].unique():
                tokens = Words.of(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                words = _extract_words(tokens.distinct)
                n = np.bincount(
                    words.codes, np.repeat(tokens.frequencies(), words.per_text)
                )
                columns = [
                    pa.repeat(language, len(n)),
                    words.distinct,
                    n.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["language", "feature", "n"])

    counts = texts.mapInArrow(count_partition, "language int, feature string, n long")
    return counts.groupBy("language", "feature").agg(F.sum("n").alias("n"))


def _count_ngrams(words: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count the character n-grams of each space-padded distinct word, weighted by word count."""
    word_chars = words.selectExpr(
        "language", "n", "split(concat(' ', feature, ' '), '') AS letters"
    )
    return (
        word_chars.withColumn("start", F.expr("explode(sequence(1, size(letters)))"))
        .withColumn("width", F.explode(F.sequence(F.lit(1), F.lit(max_ngram_length))))
        .where("start + width - 1 <= size(letters)")
        .withColumn("feature", F.array_join(F.slice("letters", "start", "width"), ""))
        .where("width > 1 OR start BETWEEN 2 AND size(letters) - 1")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
    )


def _select_top_features(
    counts: DataFrame, n_languages: int, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top features and their log relative frequencies in every language.

    Features are ranked by their highest relative frequency in any language. A feature unseen in a
    language is smoothed to half an occurrence in the largest language. Using the same penalty for
    all languages keeps unseen features from favouring those with little training data.
    """
    totals = np.ones(n_languages)
    totals_df = counts.groupBy("language").agg(F.sum("n"))
    for language, total in collect_bounded(totals_df, MAX_LANGUAGES, "languages"):
        totals[language] = total
    freq = F.col("n") / F.get(array_literal(totals.tolist(), "double"), "language")
    features = counts.groupBy("feature").agg(
        F.max(freq).alias("top"),
        F.collect_list(F.struct("language", freq)).alias("shares"),
    )
    top_features = approx_top_rows(features, F.col("top"), "feature", limit).toArrow()
    freq_lists = top_features["shares"].combine_chunks()
    languages, freqs = (field.to_numpy() for field in freq_lists.flatten().flatten())
    freq_matrix = np.full((len(freq_lists), n_languages), 0.5 / totals.max(initial=1))
    freq_matrix[freq_lists.value_parent_indices().to_numpy(), languages] = freqs
    return top_features["feature"].combine_chunks(), np.log(freq_matrix).astype(
        np.float32
    )
