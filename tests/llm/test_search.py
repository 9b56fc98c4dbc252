"""Ranked search, compared with scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from spendflow.llm import search as module
from spendflow.llm.search import search

DOCUMENTS = "doc_id long, text string, n long, score string"
ITEMS = "item_id string, text string, rank int"
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def scored_by_hand(documents, items, k):
    held = [(row[0], Counter(words)) for row in documents if (words := terms(row[1]))]
    total = sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in {(row[0], row[1]) for row in items}:
        ranked = []
        for doc, counts in held:
            length = 10 + 90 * counts.total() * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * length))
                for w in set(terms(text)) if w in counts
            )
            if score > 0:
                ranked.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:k])]
    return sorted(out)


def found(spark, documents, items, k=10):
    df = search(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS), k)
    return sorted(tuple(r) for r in df.collect())


def test_equals_scores_by_hand(spark, monkeypatch):
    """Frequent and rare words, equal documents, several blocks of documents and of items."""
    monkeypatch.setattr(module, "BLOCK_ITEMS", 7)
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(5000)] + ["Été", "A", "a", "日本"]
    documents = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(0, 60))), 1, "s") for i in range(5000)]
    documents += [(i + 6000, documents[i % 3][1], 1, "s") for i in range(40)]
    documents += [(7000, None, None, None), (7001, "", 0, ""), (7002, "?!", 0, ""), (7003, "a " * 100_000, 0, "")]
    items = [(f"i{i}", " ".join(draw.choices(words, k=draw.randint(1, 30))), 1) for i in range(20)]
    items += [items[0], ("none", None, 1), ("empty", "", 1), ("unknown", "zzz", 1)]
    got = found(spark, documents, items)
    assert got == scored_by_hand(documents, items, 10)


def test_empty_tables(spark):
    assert found(spark, [], [("i", "word", 1)]) == []
    assert found(spark, [(1, "word", 1, "")], []) == []


def test_documents_without_id_count_nowhere(spark):
    documents = [(None, "word", 1, ""), (5, "word other", 1, ""), (6, "third", 1, "")]
    assert [r[:3] for r in found(spark, documents, [("i", "word", 1)])] == [("i", 1, 5)]
