"""Toxicity scores from a logistic regression over hashed word n-grams.

The model is trained online with the FTRL-proximal rule: every coordinate has
its own learning rate, and an L1 penalty keeps all but a few thousand weights
at exactly zero, so the fitted model is a short list of (feature, weight)
that travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm import models
from spendflow.llm.textarrays import NOT_WORD, frees_memory, mix, text_chunks, word_hashes

FEATURE_BITS = 22
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_SKIP = np.uint64(0xA0761D6478BD642F)


@dataclass
class ToxicityModel:
    """Non-zero weights by feature number; an empty model scores every text by its bias."""

    bias: float = 0.0
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, word pairs and pairs around one skipped word, each with its row."""
    words, offsets = word_hashes(data, bounds, NOT_WORD)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(offsets))
    near, far = row[1:] == row[:-1], row[2:] == row[:-2]
    grams = [
        words,
        mix(words[:-1] * _PAIR + words[1:])[near],
        mix(words[:-2] * _SKIP + words[2:])[far],
    ]
    found = np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)
    return found.astype(np.int64), np.concatenate([row, row[:-1][near], row[:-2][far]])


def train(
    rows: pa.Table, rounds: int = 2, alpha: float = 1.0, beta: float = 1.0, l1: float = 15.0, l2: float = 0.0
) -> ToxicityModel:
    """Fit on columns text and toxic, ``rounds`` times over all rows in a fixed order.

    Toxic rows weigh as much in total as the others, so that the few words
    that mark them can carry a short text past an even score.
    """
    examples, labels = [], np.asarray(rows["toxic"].fill_null(0), np.float64)
    for column in rows["text"].chunks:
        for first, last, data, bounds in text_chunks(column):
            index, row = features(data, bounds)
            index = index[np.argsort(row, kind="stable")]
            cuts = np.cumsum(np.bincount(row, minlength=last - first))[:-1]
            examples += [np.unique(x).astype(np.int32) for x in np.split(index, cuts)]
    order = np.argsort([int(x.sum()) * 2654435761 % (1 << 32) for x in examples], kind="stable")
    toxic = labels.mean() if len(labels) else 0.5
    scale = np.where(labels > 0, 0.5 / max(toxic, 0.01), 0.5 / max(1 - toxic, 0.01))
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias, bias_n = 0.0, 0.0
    for _ in range(rounds):
        for i in order:
            at = examples[i]
            zi, ni = z[at], n[at]
            root = np.sqrt(ni)
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2), 0.0)
            g = scale[i] * (1 / (1 + np.exp(-min(30.0, max(-30.0, bias + w.sum())))) - labels[i])
            z[at] = zi + g - (np.sqrt(ni + g * g) - root) / alpha * w
            n[at] = ni + g * g
            bias_n += g * g
            bias -= alpha / (beta + bias_n**0.5) * g
    kept = np.flatnonzero(np.abs(z) > l1)
    weights = (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return ToxicityModel(bias, kept, weights.astype(np.float32))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents, chosen evenly by a hash of their id.

    Labels that are null, or whose document is missing, are not used.
    Without any usable row the model scores every text 0.5.
    """
    chosen = models.sample_rows(
        labels.filter(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")),
        "doc_id",
        max_rows,
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return models.fit(rows, train) or ToxicityModel()


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add each whole text's probability of being toxic as ``column``.

    Only ``text`` is read. A null or empty text has no features and gets the
    base rate. A feature counts once however often it occurs, so a long text
    is not toxic for its length. A column named
    like ``column`` is replaced; all others pass, as do repeated rows.
    """
    rows = documents.drop(column)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[model.features] = model.weights
        for batch in batches:
            total = np.full(batch.num_rows, model.bias)
            for first, last, data, bounds in text_chunks(batch.column("text")):
                index, row = features(data, bounds)
                hit = np.flatnonzero(table[index])
                once = np.unique(row[hit] << FEATURE_BITS | index[hit])
                total[first:last] += np.bincount(
                    once >> FEATURE_BITS, table[once & ((1 << FEATURE_BITS) - 1)], last - first
                )
            scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(column, T.DoubleType())]))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents scored below ``threshold``, with their own columns."""
    scored = score_toxicity(documents, model, "_toxicity")
    return scored.filter(F.col("_toxicity") < threshold).drop("_toxicity")
