"""Ranked lexical search with the Best Position Algorithm.

For every term that is asked for, a block of documents has an impact list: the
documents that hold it, strongest first. A search reads the lists of its terms
from the top. Each document met is scored at once by direct access to all of
them, so it is also seen in the others, wherever it stands there. A list's best
position is the end of its part without a gap; what follows it bounds all
documents not yet seen, and the search ends when even that bound lies below the
k-th score.

Blocks are searched by themselves, and Spark merges their best documents. The
scores a task has found so far let it leave later blocks early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.durable import written
from spendflow.llm.textarrays import NOT_WORD, text_chunks, word_hashes

#: Items searched for at a time; their terms travel to every task.
BLOCK_ITEMS = 5_000

#: Documents whose impact lists are held at a time.
BLOCK_DOCUMENTS = 2048

#: Entries read from each list before the first look at the bound; doubled each time.
FIRST_READ = 16


def _items(items: DataFrame, block: int, blocks: int) -> tuple[list, list[np.ndarray]]:
    """Ids and distinct terms of one block of items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for _, _, data, bounds in text_chunks(batch.column("text")):
                words, offsets = word_hashes(data, bounds, NOT_WORD)
                terms += [np.unique(words[a:b]).view(np.int64) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch({"item_id": batch.column("item_id"), "terms": pa.array(terms, pa.list_(pa.int64()))})

    own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
    found = own.mapInArrow(run, items.select("item_id").schema.add("terms", T.ArrayType(T.LongType()))).toArrow()
    return found["item_id"].to_pylist(), [np.array(x, np.int64).view(np.uint64) for x in found["terms"].to_pylist()]


def index_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts) of each document with a term: its length, and how often it holds which of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_chunks(batch.column("text")):
                words, offsets = word_hashes(data, bounds, NOT_WORD)
                n = np.diff(offsets)
                at = np.searchsorted(vocabulary, words)
                at[at == len(vocabulary)] = 0
                asked = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
                text = np.repeat(np.arange(last - first), n)[asked]
                pairs, counts = np.unique(text * len(vocabulary) + at[asked], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(last - first + 1) * len(vocabulary)).astype(np.int32)
                rows = pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "n": pa.array(n.astype(np.int64)),
                    "terms": pa.ListArray.from_arrays(ends, pa.array((pairs % max(1, len(vocabulary))).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                })
                yield rows.filter(pa.array(n > 0))

    return documents.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class _Block:
    """The impact lists of some documents: ``impact[term, document]``, and each term's documents by falling impact."""

    def __init__(self, doc_id: np.ndarray, impact: np.ndarray):
        self.doc_id, self.impact = doc_id, impact
        term, doc = np.nonzero(impact)
        order = np.lexsort((-impact[term, doc], term))
        self.listed = doc[order]
        self.starts = np.searchsorted(term, np.arange(len(impact) + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and documents that may be among the ``k`` best, given that scores below ``floor`` are not."""
        start, end = self.starts[terms], self.starts[terms + 1]
        some = end > start
        terms, weights, at, end = terms[some], weights[some], start[some], end[some]
        seen = np.zeros(len(self.doc_id), bool)
        scores, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        read = FIRST_READ
        while True:
            ahead = np.minimum(at, end - 1)
            bound = int((weights * self.impact[terms, self.listed[ahead]] * (at < end)).sum())
            if bound < max(floor, 1):
                break
            entries = at[:, None] + np.arange(read)
            docs = np.unique(self.listed[entries[entries < end[:, None]]])
            docs = docs[~seen[docs]]
            seen[docs] = True
            scores.append(weights @ self.impact[np.ix_(terms, docs)])
            found.append(docs)
            known = np.concatenate(scores)
            if len(known) >= k:
                floor = max(floor, int(np.partition(known, len(known) - k)[len(known) - k]))
            at = np.minimum(at + read, end)
            while True:  # past what direct accesses have seen
                entries = at[:, None] + np.arange(read)
                inside = entries < end[:, None]
                gap = ~(seen[self.listed[np.where(inside, entries, 0)]] & inside)
                step = np.where(gap.any(axis=1), gap.argmax(axis=1), read)
                at = at + step
                if (step < read).all():
                    break
            read *= 2
        scores, found = np.concatenate(scores), np.concatenate(found)
        keep = scores >= max(floor, 1)
        return scores[keep], self.doc_id[found[keep]]


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for the text of each item.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased. A rare term weighs more, and its further occurrences in a
    document count ever less, the sooner so the shorter the document is; all in
    whole numbers, so every run gives the same scores. Equal scores rank by
    ascending doc_id. Documents without a common term are not listed, so an
    item without terms (null or empty) has no rows. Documents without terms or
    without a doc_id count nowhere. An item given twice is searched once; a
    document given twice is listed twice.
    """
    documents = documents.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = [_search_block(documents, items, block, blocks, k) for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _search_block(documents: DataFrame, items: DataFrame, block: int, blocks: int, k: int) -> DataFrame:
    ids, asked = _items(items, block, blocks)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *asked]))
    index = written(index_terms(documents, vocabulary), "term-index")
    n_documents, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    terms = [np.searchsorted(vocabulary, x) for x in asked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(terms)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                rows = batch.slice(first, BLOCK_DOCUMENTS)
                part = _Block(rows.column("doc_id").to_numpy(), _impacts(rows, len(vocabulary), n_documents, n_terms))
                for i, own in enumerate(terms):
                    scores, docs = best[i]
                    more, others = part.best(own, weight[own], k, int(scores[-1]) if len(scores) == k else 0)
                    if len(more):
                        best[i] = _top(np.concatenate([scores, more]), np.concatenate([docs, others]), k)
        sizes = [len(x) for x, _ in best]
        yield pa.record_batch({
            "item": pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
            "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(x for _, x in best)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(x for x, _ in best)])),
        })

    ranked = index.mapInArrow(run, "item int, doc_id long, score long")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    schema = items.select("item_id").schema.add("item", T.IntegerType())
    names = items.sparkSession.createDataFrame([(name, i) for i, name in enumerate(ids)], schema)
    return ranked.filter(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _impacts(rows: pa.RecordBatch, size: int, n_documents: int, n_terms: int) -> np.ndarray:
    """What each occurring term adds to its document's score, before its weight."""
    n, counts = rows.column("n").to_numpy(), pc.list_flatten(rows.column("counts")).to_numpy().astype(np.int64)
    doc = pc.list_parent_indices(rows.column("counts")).to_numpy()
    length = 10 + 90 * n * n_documents // n_terms
    out = np.zeros((size, rows.num_rows), np.int64)
    out[pc.list_flatten(rows.column("terms")).to_numpy(), doc] = 1_000_000_000 * counts // (1000 * counts + 8 * length[doc])
    return out
