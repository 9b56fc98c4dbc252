"""Removal of repeated passages, compared with looking at every window of every text."""

from __future__ import annotations

import random
import re

from spendflow.llm.repeats import drop_repeats

SCHEMA = "doc_id long, text string, key string, matched_keys int, n_words string"


def windows_by_hand(rows, window):
    first: dict[tuple, int] = {}
    texts = [(row[0], re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows]
    for doc, words in texts:
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            first[run] = min(first.get(run, doc), doc)
    out = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out)


def result(df):
    return sorted((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in df.collect())


def test_equals_windows_by_hand(spark):
    """Random texts over few words, so that passages of all lengths recur, whole texts and runs of one word among them."""
    draw = random.Random(5)
    passages = [[draw.choice("abcdefg") + draw.choice("xyz") for _ in range(draw.randint(4, 40))] for _ in range(25)]
    rows = []
    for doc in draw.sample(range(1000), 120):
        words = [w for p in draw.choices(passages, k=draw.randint(0, 6)) for w in p[draw.randint(0, 3) :]]
        words += ["ha"] * draw.choice([0, 0, 12, 13, 14, 40])
        rows.append((doc, draw.choice([" ", "\n", " \t "]).join(words), "x", 1, "y"))
    rows += [(1001, None, None, None, None), (1002, "", "", 2, ""), (1003, " \n", "", 2, "")]
    for window in (3, 13):
        assert result(drop_repeats(spark.createDataFrame(rows, SCHEMA), window)) == windows_by_hand(rows, window)


def test_very_long_text_and_other_columns(spark):
    long = " ".join(str(i * i) for i in range(200_000))
    rows = [(7, long, "k", 5, "n"), (9, "new " + long + " end", "l", 6, "n")]
    got = drop_repeats(spark.createDataFrame(rows, SCHEMA))
    assert [(r.doc_id, len(r.text), r.key, r.matched_keys, r.n_removed) for r in got.orderBy("doc_id").collect()] == [
        (7, len(long), "k", 5, 0), (9, len("new end"), "l", 6, 200_000),
    ]


def test_rows_without_or_with_the_same_doc_id_lose_nothing(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text, "", 0, ""), (4, text, "", 0, ""), (4, text, "", 0, "")]
    assert [r.n_removed for r in drop_repeats(spark.createDataFrame(rows, SCHEMA)).collect()] == [0, 0, 0]


def test_empty_table(spark):
    assert drop_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
