"""Document quality by attention-based multiple-instance learning.

Labels belong to whole documents, but a document is often spoiled by a few of its passages. The
network encodes every passage, weighs the encodings by gated attention (Ilse, Tomczak and Welling,
2018), and scores their weighted mean. It thus learns from document labels which passages matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.descent import AdamState, Tensors, sigmoid, train_epoch
from cohortlab.llm.heads import sample_rows
from cohortlab.llm.passages import N_FEATURES, extract_passage_features
from cohortlab.llm.texts import lengths_to_offsets, concat_ranges, rebatch
from cohortlab.runtime.joins import broadcast_if_small
from cohortlab.runtime.workspace import checkpoint_with_metrics

BATCH_BYTES = 1 << 19
SHARD_BYTES = 8 << 20
LABEL_ROW_BYTES = 32


@dataclass(frozen=True)
class QualitySettings:
    """The network is fitted on a random sample of at most ``max_documents`` labelled documents."""

    max_documents: int = 20_000
    encoding_units: int = 32
    attention_units: int = 16
    sweeps: int = 4
    updates_per_sweep: int = 150
    documents_per_update: int = 32
    rate: float = 0.01
    weight_decay: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """The weights of the passage encoder, the gated attention and the scoring layer."""

    weights: Tensors

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityModel:
        """Learn from whole texts ``doc_id, text`` and their labels ``doc_id, quality``.

        Rows without an id, and labels other than 0 and 1, are not learned from. A repeated row
        counts as often as it occurs. Without any example, the model scores everything 0.5.
        """
        usable = labels.select("doc_id", "quality").dropna().where("quality IN (0, 1)")
        chosen = sample_rows(usable, "doc_id", settings.max_documents, settings.seed)
        chosen = chosen.withColumn("draw", F.xxhash64("doc_id", F.lit(settings.seed)))
        chosen = broadcast_if_small(chosen, settings.max_documents * LABEL_ROW_BYTES)
        examples, size = checkpoint_with_metrics(
            docs.select("doc_id", "text").join(chosen, "doc_id"),
            n_bytes=F.sum(F.octet_length("text")),
        )
        n_shards = max(1, math.ceil((size["n_bytes"] or 0) / SHARD_BYTES))
        model = AdamState.starting_at(init_weights(settings))
        for sweep_no in range(settings.sweeps):
            model = train_epoch(
                examples, n_shards, model, partial(_fit_shard, settings, sweep_no)
            )
        return cls(model.weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """For each row ``doc_id, score, n_passages, key_passage``; only ``text`` is looked at.

        ``score`` is the probability of label 1, and ``key_passage`` the number of the passage with
        the most attention, the first of equals. Null and empty texts are scored as one empty
        passage, and long ones over all their passages. Repeated rows and rows without an id are
        scored like any other; no rows give no rows.
        """

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, BATCH_BYTES):
                bags = BagForwardPass(
                    self.weights, *extract_passage_features(batch["text"])
                )
                by_attention = np.lexsort((-bags.attention, bags.owner))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": bags.scores.astype(np.float64),
                        "n_passages": np.bincount(bags.owner),
                        "key_passage": by_attention[bags.firsts] - bags.firsts,
                    }
                )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(
            apply, "doc_id long, score double, n_passages long, key_passage long"
        )


class BagForwardPass:
    """The network's forward pass over the passages of some documents, and its gradients."""

    def __init__(
        self, weights: Tensors, features: np.ndarray, per_text: np.ndarray
    ) -> None:
        self.weights, self.features = weights, features
        self.firsts = lengths_to_offsets(per_text)[:-1]
        self.owner = np.repeat(np.arange(len(per_text)), per_text)
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        relevance = (self.content * self.gate) @ weights["relevance"]
        odds = np.exp(
            relevance - np.maximum.reduceat(relevance, self.firsts)[self.owner]
        )
        self.attention = odds / np.add.reduceat(odds, self.firsts)[self.owner]
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, self.firsts
        )
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Tensors:
        """Of the mean cross entropy between the scores and the documents' labels."""
        weights = self.weights
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"])[self.owner]
        d_relevance = self.attention * np.vecdot(
            d_pooled, self.encoded - self.pooled[self.owner]
        )
        d_gated = np.outer(d_relevance, weights["relevance"]) * self.gate
        d_content = d_gated * (1 - self.content**2)
        d_gate = d_gated * self.content * (1 - self.gate)
        d_encoded = self.attention[:, None] * d_pooled
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": self.encoded.T @ d_content,
            "gate": self.encoded.T @ d_gate,
            "relevance": d_relevance @ (self.content * self.gate),
            "output": d_logit @ self.pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def init_weights(settings: QualitySettings) -> Tensors:
    """Random inner layers under a scoring layer of zeros."""
    random = np.random.default_rng(settings.seed)
    encoding = settings.encoding_units
    attention = settings.attention_units
    return {
        "encoder": random.normal(0, 0.1, (N_FEATURES, encoding)),
        "encoder_bias": np.zeros(encoding),
        "content": random.normal(0, encoding**-0.5, (encoding, attention)),
        "gate": random.normal(0, encoding**-0.5, (encoding, attention)),
        "relevance": random.normal(0, attention**-0.5, attention),
        "output": np.zeros(encoding),
        "output_bias": np.zeros(1),
    }


def _fit_shard(
    settings: QualitySettings, sweep_no: int, shard: pa.Table, model: AdamState
) -> int:
    parts = [
        extract_passage_features(part["text"])
        for part in rebatch(shard.to_batches(), BATCH_BYTES)
    ]
    features, per_text = map(np.concatenate, zip(*parts, strict=True))
    firsts = lengths_to_offsets(per_text)[:-1]
    labels = shard["quality"].to_numpy().astype(np.float32)
    order = np.random.default_rng([settings.seed, sweep_no]).permutation(len(labels))
    updates = np.resize(
        order, (settings.updates_per_sweep, settings.documents_per_update)
    )
    weights = model.weights
    for update_no, drawn in enumerate(updates):
        documents = np.unique(drawn)
        passages = concat_ranges(firsts[documents], per_text[documents])
        bags = BagForwardPass(weights, features[passages], per_text[documents])
        progress = (sweep_no + update_no / len(updates)) / settings.sweeps
        rate = settings.rate * (1 - progress)
        model.step(bags.gradients(labels[documents]), rate, settings.weight_decay)
    return len(labels)
