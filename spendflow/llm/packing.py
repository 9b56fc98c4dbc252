"""Packing documents into fixed-length token sequences at a controlled mixture.

Every source is a queue of tokens. A window is a run of sequences, and each
window serves the queues in turn (deficit round-robin): a queue gets its share
of the window in whole tokens and carries what is left of a token over as its
deficit. The tokens a queue has been served after w of W windows are therefore
``floor(total * w / W)``, a closed form. So every task can place its documents
by itself, given only where they begin in their queue.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.llm.bytebpe import ByteBpe
from spendflow.llm.durable import written
from spendflow.llm.textarrays import frees_memory, in_parts

PIECES = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
QUEUES_BROADCAST_ROWS = 1_000_000

#: Documents whose tokens a task holds at a time.
BATCH_DOCUMENTS = 500


@dataclass
class Phase:
    """A stretch of the output in which the same queues take part at constant shares."""

    begins: int
    windows: int
    first: list[int]
    amounts: list[int]

    def served(self, window: int) -> list[int]:
        """Tokens each queue has given before ``window``."""
        return [n * window // self.windows for n in self.amounts]


def plan_mixture(totals: list[int], targets: list[float] | None, window_tokens: int) -> list[Phase]:
    """Phases that serve all queues whole.

    Without targets each queue's share is its part of all tokens, so every
    window has the same mixture to the end. With targets, queues that run out
    leave their share to the others; queues with target 0 come last.
    """
    left, first, begins, phases = list(totals), [0] * len(totals), 0, []
    while any(left):
        weights = [t if n else 0.0 for t, n in zip(targets or left, left, strict=True)]
        if not any(weights):
            weights = [float(n) for n in left]
        rounds = min(n / w for n, w in zip(left, weights, strict=True) if w)
        amounts = [min(n, int(w * rounds)) if n > w * rounds * (1 + 1e-12) else n for n, w in zip(left, weights, strict=True)]
        amounts = [a if w else 0 for a, w in zip(amounts, weights, strict=True)]
        total = sum(amounts)
        phases.append(Phase(begins, max(1, round(total / window_tokens)), list(first), amounts))
        first = [a + b for a, b in zip(first, amounts, strict=True)]
        left = [a - b for a, b in zip(left, amounts, strict=True)]
        begins += total
    return phases


class Placer:
    """Where a range of a queue's tokens lands in the output."""

    def __init__(self, phases: list[Phase], sequence_tokens: int):
        self.phases, self.size = phases, sequence_tokens
        self._window: tuple[int, int] | None = None

    def pieces(self, queue: int, begin: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """(position in the queue, length, sequence, offset) of each piece, in queue order."""
        k = bisect.bisect_right([p.first[queue] for p in self.phases], begin) - 1
        while begin < end:
            phase = self.phases[k]
            amount, at = phase.amounts[queue], begin - phase.first[queue]
            if at >= amount:
                k += 1
                continue
            window = ((at + 1) * phase.windows - 1) // amount
            if self._window != (k, window):
                self._window = (k, window)
                self._before, self._after = phase.served(window), phase.served(window + 1)
                given = np.subtract(self._after, self._before)
                self._lead = (phase.begins + sum(self._before) + np.cumsum(given) - given).tolist()
            stop = min(end, phase.first[queue] + self._after[queue])
            place = self._lead[queue] + at - self._before[queue]
            while begin < stop:
                length = min(stop - begin, self.size - place % self.size)
                yield begin, length, place // self.size, place % self.size
                begin, place = begin + length, place + length


def tokenise(documents: DataFrame, tokenizer_dir: str, end_id: int = 1) -> DataFrame:
    """doc_id, source, ids, n_tokens, and each document's place in its queue.

    The ids are 32-bit little-endian and close with ``end_id``. A document's
    queue place is the task that read it and the tokens that this task had
    seen from the same source before.
    """

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, seen = ByteBpe(tokenizer_dir), TaskContext.get().partitionId(), {}
        for batch in in_parts(batches, BATCH_DOCUMENTS):
            values, begins, sources = [], [], batch.column("source").to_pylist()
            for ids, cuts in zip(*bpe.encode(batch.column("text")), strict=True):
                closed = np.insert(ids, cuts[1:], end_id).astype("<u4")
                ends = cuts[1:] + np.arange(1, len(cuts))
                values += [closed[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            for source, ids in zip(sources, values, strict=True):
                begins.append(seen.get(source, 0))
                seen[source] = begins[-1] + len(ids) // 4
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "source": batch.column("source"),
                "ids": pa.array(values, pa.binary()),
                "n_tokens": pa.array([len(v) // 4 for v in values], pa.int64()),
                "task": pa.array([task] * len(values), pa.int64()),
                "begins": pa.array(begins, pa.int64()),
            })

    schema = "doc_id long, source string, ids binary, n_tokens long, task long, begins long"
    return documents.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(run, schema)


def pack(
    documents: DataFrame,
    tokenizer_dir: str,
    sequence_tokens: int = 2048,
    targets: Mapping[str | None, float] | None = None,
    window_sequences: int = 64,
    end_id: int = 1,
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``sequence_tokens`` tokens without gaps.

    Only the last sequence can be short. Every window of ``window_sequences``
    sequences holds the sources at their target proportions, which default to
    their parts of the whole corpus; ``targets`` gives others by source, and
    sources not named there follow at the end. Sources are few (a mixture
    table), documents any number.

    Returns one row per piece: doc_id, source, start (tokens of its document
    before it), length, doc_tokens, sequence_id, offset, and ids (32-bit
    little-endian). A document with a null or empty text is its end token
    alone. Rows with a null source form a queue of their own; rows of one id
    are packed as separate documents. An empty table gives no rows.
    """
    tokens = written(tokenise(documents, tokenizer_dir, end_id), "tokens")
    parts = tokens.groupBy("source", "task").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(parts.withColumn("ahead", F.coalesce(F.sum("held").over(earlier), F.lit(0))), "queues")
    sources = sorted(
        ((r["source"], r["total"]) for r in parts.groupBy("source").agg(F.sum("held").alias("total")).collect()),
        key=lambda r: (r[0] is not None, r[0] or ""),
    )
    weights = [float(targets.get(s, 0.0)) for s, _ in sources] if targets else None
    phases = plan_mixture([n for _, n in sources], weights, window_sequences * sequence_tokens)
    queue_of = {s: k for k, (s, _) in enumerate(sources)}

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placer = Placer(phases, sequence_tokens)
        for batch in in_parts(batches, BATCH_DOCUMENTS):
            rows: list[tuple] = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "source", "ids", "n_tokens", "begins"))
            for doc_id, source, ids, n, begins in zip(*columns, strict=True):
                for at, length, sequence, offset in placer.pieces(queue_of[source], begins, begins + n):
                    start = at - begins
                    rows.append((doc_id, source, start, length, n, sequence, offset, ids[4 * start : 4 * (start + length)]))
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 8, kinds, strict=True)], names)

    queues = parts.select(F.col("source").alias("queue"), F.col("task").alias("part"), "ahead")
    if parts.count() <= QUEUES_BROADCAST_ROWS:
        queues = F.broadcast(queues)
    placed = tokens.join(queues, tokens["source"].eqNullSafe(queues["queue"]) & (tokens["task"] == queues["part"]))
    placed = placed.select("doc_id", "source", "ids", "n_tokens", (F.col("begins") + F.col("ahead")).alias("begins"))
    return placed.mapInArrow(run, PIECES)
