"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of a fixed number of bytes; the
strongest response of each filter in a window (max pooling) feeds a softmax
over the languages. On one-hot bytes a convolution is a sum of table rows, one
for each place in the filter, so no text is ever expanded to vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm import models
from spendflow.llm.textarrays import LOWER, text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
_BATCH = 64


@dataclass
class ByteNetwork:
    """Filter tables by width as (place, byte, filter), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, (window, position, filter) responses."""
        for table in self.filters:
            positions = windows.shape[1] - len(table) + 1
            out = table[0].take(windows[:, :positions], axis=0)
            for k in range(1, len(table)):
                out += table[k].take(windows[:, k : k + positions], axis=0)
            yield out

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows)], axis=1)
        return _log_softmax(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes, zeros behind each text's end; the text and the bytes of each row."""
    sizes = np.diff(bounds)
    rows = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), rows)
    ends = np.cumsum(rows)
    first = bounds[text] + (np.arange(ends[-1] if len(ends) else 0) - (ends - rows)[text]) * WINDOW
    filled = np.minimum(bounds[1:][text] - first, WINDOW)
    padded = np.concatenate([LOWER[data], np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[first]
    windows[np.arange(WINDOW) >= filled[:, None]] = 0
    return windows, text, filled


def train(rows: pa.Table, per_text: int = 4, rounds: int = 6, rate: float = 0.05, seed: int = 7) -> ByteNetwork | None:
    """Fit on columns text and lang, from up to ``per_text`` windows spread over each text."""
    languages = sorted(set(rows["lang"].to_pylist()) - {None})
    if not languages:
        return None
    number = {name: k for k, name in enumerate(languages)}
    windows, labels = [], []
    for batch in rows.to_batches():
        names = batch.column("lang").to_pylist()
        for first, _, data, bounds in text_chunks(batch.column("text")):
            cut, text, _ = cut_windows(data, bounds)
            for k, at in enumerate(np.split(np.arange(len(text)), np.searchsorted(text, np.arange(1, len(bounds) - 1)))):
                chosen = at[np.unique(np.linspace(0, len(at) - 1, per_text).astype(int))] if len(at) else at
                windows.append(cut[chosen])
                labels += [number[names[first + k]]] * len(chosen)
    x, y = np.concatenate(windows), np.array(labels, np.int64)
    random = np.random.default_rng(seed)
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(size, np.float32),
        random.normal(0, 0.3, (size, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parameters = [*net.filters, net.bias, net.weights, net.offset]
    squares = [np.full_like(p, 1e-3) for p in parameters]
    for _ in range(rounds):
        for at in np.array_split(random.permutation(len(x)), max(1, len(x) // _BATCH)):
            for p, s, g in zip(parameters, squares, _gradients(net, x[at], y[at]), strict=True):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Mean gradients of the log loss; max pooling passes them to the strongest position only."""
    strongest = [r.argmax(axis=1) for r in net.responses(windows)]
    pooled = np.concatenate([np.take_along_axis(r, s[:, None], 1)[:, 0] for r, s in zip(net.responses(windows), strongest, strict=True)], axis=1)
    hidden = np.maximum(pooled + net.bias, 0)
    error = np.exp(_log_softmax(hidden @ net.weights + net.offset))
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ net.weights.T) * (hidden > 0)
    out, rows, places = [], np.arange(len(labels))[:, None], np.arange(FILTERS)[None]
    for k, (table, s) in enumerate(zip(net.filters, strongest, strict=True)):
        g = np.zeros_like(table)
        part = back[:, k * FILTERS : (k + 1) * FILTERS]
        for j in range(len(table)):
            np.add.at(g[j], (windows[rows, s + j], places), part)
        out.append(g)
    return [*out, back.sum(0), hidden.T @ error, error.sum(0)]


def fit_language(documents: DataFrame, max_rows: int = 6_000) -> ByteNetwork | None:
    """Learn from the text and lang of at most ``max_rows`` documents, chosen evenly by a hash of their id.

    Rows with a null text or lang are not used. None if no row is left.
    """
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = models.sample_rows(known.select("doc_id"), "doc_id", max_rows).distinct()
    return models.fit(known.join(F.broadcast(chosen), "doc_id").select("text", "lang"), train)


def predict_language(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) from all windows of every text.

    Only ``text`` is read. The mean log probability over a text's windows,
    weighted by their bytes, decides; of equal languages the first in
    alphabetical order wins. A text that is null or holds no letter is
    ``und`` with score 0, as is every text without a network. Columns of the
    added names are replaced; other columns and repeated rows pass.
    """
    rows = documents.drop("lang_pred", "lang_score")
    names = [*rows.columns, "lang_pred", "lang_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, last, data, bounds in text_chunks(batch.column("text")):
                windows, text, filled = cut_windows(data, bounds)
                total = np.zeros((last - first, len(network.languages)))
                for k in range(0, len(windows), _BATCH):
                    part = slice(k, k + _BATCH)
                    np.add.at(total, text[part], network.log_probabilities(windows[part]) * filled[part, None])
                found = np.exp(_log_softmax(total / np.maximum(np.diff(bounds), 1)[:, None]))
                best[first:last], score[first:last] = found.argmax(1), found.max(1)
            made = [pa.array(network.languages, pa.string()).take(pa.array(best)), pa.array(score)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    schema = T.StructType([*rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return rows.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
        "lang_score": F.when(lettered, F.col("lang_score")).otherwise(0.0),
    })
