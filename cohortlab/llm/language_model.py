"""Score whole documents with a gated recurrent language model that is trained on the corpus.

The corpus is read twice: once to count words, and once to encode it as two bytes per token. The
training documents are split across a few rounds (``sweeps``). Each round trains shards in parallel
with truncated backpropagation through time and averages the results. Scoring carries the hidden
state across windows, so each token is conditioned on all preceding tokens in its document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.descent import AdamState, Tensors, train_epoch
from cohortlab.llm.lexicon import SYMBOL_DTYPE, Lexicon
from cohortlab.llm.recurrent import (
    END,
    PADDING,
    Predictions,
    UnrolledStates,
    init_weights,
)
from cohortlab.llm.staging import stage
from cohortlab.llm.texts import (
    concat_bytes,
    concat_ranges,
    segment_sums,
    iter_batch_slices,
)

SHARD_TOKENS = 1 << 21
MAX_LANES = 256
UPDATES_PER_SHARD = 128
SCORING_BYTES = 16 << 20


@dataclass(frozen=True)
class RecurrentSettings:
    """Model and training hyperparameters. Backpropagation is truncated to ``window`` tokens."""

    word_symbols: int = 4096
    classes: int = 48
    embedding_units: int = 12
    units: int = 16
    window: int = 32
    sweeps: int = 4
    rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class RecurrentModel:
    """A trained network, with the lexicon whose symbols it predicts."""

    lexicon: Lexicon
    weights: Tensors
    settings: RecurrentSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents. See :func:`fit_and_score` for the output schema and edge cases."""
        return _score_documents(self, _stage_encoded(self.lexicon.encode(docs)))


def fit_and_score(
    docs: DataFrame, learn: Column, settings: RecurrentSettings = RecurrentSettings()
) -> tuple[RecurrentModel, DataFrame]:
    """Train on the ``doc_id, text`` rows where ``learn`` is true, then score every row.

    Tokens are the ASCII-lowercased words plus one end token. The result has ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the text's log10
    probability under an add-one smoothed unigram model (``base_score``) and the network (``score``).

    A null or blank text contains only the end token. Duplicate rows and rows with a null id are
    trained on and scored normally, and other columns are ignored. If the training set is empty, no
    token is known and the network is untrained. Empty input produces empty output.
    """
    flagged_docs = docs.select("doc_id", "text", learn.alias("learn"))
    lexicon = Lexicon.count(flagged_docs.where("learn"), settings.word_symbols)
    encoded = _stage_encoded(lexicon.encode(flagged_docs, "learn"))
    model = RecurrentModel(
        lexicon, _train(encoded.where("learn"), lexicon, settings), settings
    )
    return model, _score_documents(model, encoded)


def text_log_probabilities(
    weights: Tensors, class_borders: np.ndarray, window: int, texts: pa.Array
) -> np.ndarray:
    """Return the natural log probability of each text, given as binary-packed symbols."""
    data, byte_offsets = concat_bytes(texts)
    lengths = np.diff(byte_offsets) // SYMBOL_DTYPE.itemsize
    lanes, starts = _assign_lanes(lengths)
    token_indices = (np.repeat(lanes, lengths), concat_ranges(starts, lengths))
    batch = np.full((lanes.max() + 1, (starts + lengths).max()), PADDING, SYMBOL_DTYPE)
    batch[token_indices] = data.view(SYMBOL_DTYPE)
    outputs = _forward_lanes(weights, class_borders, window, batch)
    log_probabilities = np.concatenate(
        [predictions.log_probabilities for _, predictions in outputs]
    )
    return segment_sums(log_probabilities.T[token_indices], lengths)


def _stage_encoded(encoded: DataFrame) -> DataFrame:
    """Stage the encoded texts and add a surrogate key, ``row``, from the file path and row index."""
    row_key = F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    return stage(encoded, "encoded-texts").withColumn("row", row_key)


def _train(
    encoded: DataFrame, lexicon: Lexicon, settings: RecurrentSettings
) -> Tensors:
    class_borders = lexicon.class_borders(settings.classes)
    layer_sizes = settings.embedding_units, settings.units
    model = AdamState.starting_at(
        init_weights(lexicon.masses, class_borders, *layer_sizes, settings.seed)
    )
    n_shards = max(1, math.ceil(lexicon.n_tokens / settings.sweeps / SHARD_TOKENS))
    doc_key = F.coalesce("doc_id", F.xxhash64("row"))
    examples = encoded.select(
        "symbols", F.xxhash64(doc_key, F.lit(settings.seed)).alias("draw")
    )
    assigned_sweep = F.pmod(F.xxhash64("draw"), F.lit(settings.sweeps))
    for sweep_no in range(settings.sweeps):
        fit = partial(_fit_shard, class_borders, settings, sweep_no)
        model = train_epoch(
            examples.where(assigned_sweep == sweep_no), n_shards, model, fit
        )
    return model.weights


def _fit_shard(
    borders: np.ndarray,
    settings: RecurrentSettings,
    sweep_no: int,
    shard: pa.Table,
    model: AdamState,
) -> int:
    """Split the concatenated texts into equal lanes (batch rows) and update after each window."""
    tokens = concat_bytes(shard["symbols"].combine_chunks())[0].view(SYMBOL_DTYPE)
    n_lanes = min(
        math.ceil(len(tokens) / settings.window / UPDATES_PER_SHARD), MAX_LANES
    )
    batch = np.pad(
        tokens, (0, -len(tokens) % n_lanes), constant_values=PADDING
    ).reshape(n_lanes, -1)
    n_windows = math.ceil(batch.shape[1] / settings.window)
    # Smaller batches give noisier gradients, so scale down the learning rate.
    peak_learning_rate = settings.rate * (n_lanes / MAX_LANES) ** 0.25
    outputs = _forward_lanes(model.weights, borders, settings.window, batch)
    for window_idx, (unrolled, predictions) in enumerate(outputs):
        d_layers, d_states = predictions.gradients()
        progress = (sweep_no + window_idx / n_windows) / settings.sweeps
        model.step(
            d_layers | unrolled.gradients(d_states), peak_learning_rate * (1 - progress)
        )
    return len(tokens)


def _forward_lanes(
    weights: Tensors, class_borders: np.ndarray, window: int, batch: np.ndarray
) -> Iterator[tuple[UnrolledStates, Predictions]]:
    """Run the forward pass one window at a time, carrying the hidden state across windows."""
    symbols = np.pad(batch.T, ((1, 0), (0, 0)), constant_values=END).copy(order="C")
    state = np.zeros(
        (weights["recurrent"].shape[1], len(batch)), weights["recurrent"].dtype
    )
    for start in range(0, batch.shape[1], window):
        window_symbols = symbols[start : start + window + 1]
        unrolled = UnrolledStates(weights, window_symbols[:-1], state)
        state = unrolled.states[-1]
        yield unrolled, Predictions(
            weights, class_borders, unrolled.states, window_symbols[1:]
        )


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign each whole text, longest first, to the shortest lane. Return lanes and start offsets."""
    n_lanes = min(math.ceil(lengths.sum() / lengths.max()), 2 * MAX_LANES)
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    lanes, starts = np.zeros((2, len(lengths)), np.int64)
    for text_idx in np.argsort(-lengths, kind="stable").tolist():
        starts[text_idx], lanes[text_idx] = end, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (end + int(lengths[text_idx]), lane))
    return lanes, starts


def _score_documents(model: RecurrentModel, encoded: DataFrame) -> DataFrame:
    lexicon, settings = model.lexicon, model.settings
    class_borders = lexicon.class_borders(settings.classes)
    score_texts = partial(
        text_log_probabilities, model.weights, class_borders, settings.window
    )

    @F.arrow_udf("double")
    def log10_probability(texts: pa.Array) -> pa.Array:
        batch_scores = [
            score_texts(texts[rows]) for rows in iter_batch_slices(texts, SCORING_BYTES)
        ]
        return pa.array(np.concatenate(batch_scores) / math.log(10))

    # Tail words are rare in the training data, so no matching join key is heavily skewed.
    tail_stats = (
        encoded.select("row", F.explode("tail").alias("word"))
        .join(lexicon.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("tail_counts"),
        )
    )
    scored = encoded.withColumn("network", log10_probability("symbols")).drop(
        "symbols", "tail"
    )
    doc_stats = scored.join(tail_stats, "row", "left").fillna(
        0, ["tail_known", "tail_counts"]
    )
    log_counts = F.col("log_counts") + F.col("tail_counts")
    log_total = math.log10(lexicon.n_tokens + lexicon.n_distinct + 1)
    return doc_stats.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("tail_known")).alias("n_known"),
        F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("network") + log_counts - F.col("log_masses")).alias("score"),
    )
