"""Every text operator on small made-up rows: nulls, empty and long texts, ties, repeats, empty tables, clashing names."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from spendflow.llm import bytebpe, decontaminate, fingerprints, language, line_dedup, main_text, near_duplicates, packing, token_counts, toxicity, url_filter

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with and without words, one repeated row, and one very long text."""
    texts = [None, "", " \n\t", "one", "Zwei  Wörter\n", "same line\nown", "a b c d e f g h i j " * 3000, "one"]
    rows = [(k, t, None if k % 3 == 0 else f"s{k % 2}") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def test_toxic_words_decide_and_an_empty_table_scores_even(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(rng.choices(words, k=30)) + (" awful" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "w1 w2 Awful, w3", 9), (2, "w1 w2 w3", 9), (3, None, 9), (4, "", 9)], "doc_id long, text string, toxicity int")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(new, model).collect()}
    assert found[1] > 0.7 > max(found[2], found[3]) and found[3] == found[4]
    assert toxicity.fit_toxicity(table.limit(0), table.limit(0)).bias == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    words = {"en": "the water and with this light house".split(), "de": "das wasser und mit dieses licht haus".split()}
    rows = [(k, " ".join(rng.choices(words[x], k=rng.randint(3, 200))), x) for k, x in enumerate(["en", "de"] * 200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit_language(table.filter("doc_id < 300"))
    found = language.predict_language(table.filter("doc_id >= 300"), network)
    assert found.filter("lang = lang_pred").count() >= 95
    empty = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict_language(empty, network).collect()} == {"und"}
    assert language.fit_language(table.limit(0)) is None


def test_recurring_lines_go_from_every_text(spark):
    rows = [(k, f" Menu \nown {k}\n\nmenu") for k in range(9)] + [(9, "menu"), (10, None), (11, "a\nmenu\nb")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_recurring_lines(table, 10).collect()}
    assert found[0] == ("own 0\n", 4, 2)
    assert (found[9], found[10], found[11]) == (("", 1, 1), ("", 1, 0), ("a\nb", 3, 1))
    assert line_dedup.drop_recurring_lines(table.limit(0)).count() == 0


def test_line_index_finds_all_its_lines_and_no_others():
    lines = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 30_000, np.uint64))
    index = line_dedup.LineIndex.build(lines[::2], np.arange(len(lines[::2])) + 1)
    assert (index.count(lines[::2]) == np.arange(len(lines[::2])) + 1).all() and not index.count(lines[1::2]).any()


def _groups(texts: list[str | None], size: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a] and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 60)])
def test_near_duplicate_groups_equal_brute_force(spark, size, percent):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "x", "x", "X y"]
    for _ in range(12):
        base = rng.choices([f"w{k}" for k in range(300)], k=rng.randint(1, 90))
        for _ in range(rng.randint(1, 30)):
            copy = [w if rng.random() > 0.015 else f"n{rng.random()}" for w in base]
            texts.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(table, size, percent).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == _groups(texts, size, percent)
    assert [r.n_shingles for r in found[:3]] == [0, 0, 1]


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>A &amp; B</h1><p>One<br>two <b>three<p>Four</p><aside class=ad>Buy</aside></article>"
        "<section class='comments'><p>I disagree</p></section><footer>(c)</footer>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<")], "page_id long, html string").withColumn("text", F.lit(1))
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert found[1] == "A & B\nOne two three\nFour" and found[2] == found[3] == ""


def test_benchmark_items_are_found_with_changed_words_only_where_they_are(spark):
    item = [f"q{k}" for k in range(20)]
    changed = [w if k not in (6, 15) else "other" for k, w in enumerate(item)]
    half = [w if k % 2 else f"z{k}" for k, w in enumerate(item)]
    rows = [(1, "so " + " ".join(item).upper() + "."), (2, "a b " + ", ".join(changed) + " c"), (3, " ".join(half)), (4, None), (5, ""), (1, " ".join(item))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "q1 q2")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, benchmark).collect()) == [(1, 7), (1, 9), (2, 7), (2, 9)]
    assert decontaminate.drop_leaks(documents, benchmark).count() == 3
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_wherever_the_words_they_may_miss_stand(spark):
    long = [f"q{k}" for k in range(40)]
    rows = [("0", long, [w if k % 5 else "other" for k, w in enumerate(long)])]
    for size, changes in [(1, 0), (2, 0), (6, 0), (7, 1), (8, 1), (9, 1), (10, 1), (12, 1), (13, 2)]:
        item = [f"s{size}w{k}" for k in range(size)]
        for places in itertools.combinations(range(size), changes):
            rows.append((f"{size}", item, [w if k not in places else "other" for k, w in enumerate(item)]))
    documents = spark.createDataFrame([(k, " ".join(text)) for k, (_, _, text) in enumerate(rows)], "doc_id long, text string")
    items = {int(name): " ".join(item) for name, item, _ in rows}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.find_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, int(name)) for k, (name, _, _) in enumerate(rows)]


def test_a_long_text_full_of_benchmark_items_does_not_fill_the_memory(spark):
    # One copy of the text per place where an item is met would take more than 10 GB.
    item = " ".join(f"q{k}" for k in range(20))
    documents = spark.createDataFrame([(1, " ".join([item] * 1500)), (2, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (None, item)], "item_id long, text string")
    found = {tuple(r) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 7, 13), (1, None, 13), (2, 7, 13), (2, None, 13)}


def test_documents_are_not_shuffled_to_drop_the_leaks(spark, tmp_path):
    item = " ".join(f"q{k}" for k in range(20))
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 3, item).otherwise("other words").alias("text"))
    rows.write.parquet(f"{tmp_path}/documents")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = decontaminate.drop_leaks(spark.read.parquet(f"{tmp_path}/documents"), benchmark)
    assert left.count() == 999 and left.where("doc_id = 3").isEmpty()
    assert "BroadcastHashJoin" in left._jdf.queryExecution().sparkPlan().toString()


def test_benchmark_items_joined_in_blocks_give_the_same_leaks(spark, monkeypatch):
    items = [" ".join(f"i{n}w{k}" for k in range(15)) for n in range(6)]
    documents = spark.createDataFrame([(n, f"so {item} and") for n, item in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_SEEDS", 100)
    found = decontaminate.find_leaks(documents, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(n, n, 13) for n in range(6)]


@pytest.mark.parametrize("targets", [None, {"s1": 3.0, "s0": 1.0}])
def test_packing_returns_every_token_once_without_gaps(spark, odd, targets):
    pieces = packing.pack(odd, TOKENIZERS, sequence_tokens=64, targets=targets, window_sequences=4).collect()
    ids = b"".join(p.ids for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)))
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False)) and places[0][0] == 0
    bpe = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    texts = [r.text or "" for r in odd.collect()]
    want = sorted(i for t in texts for i in [*bpe.encode(t, add_special_tokens=False).ids, 1])
    assert sorted(np.frombuffer(ids, "<u4").tolist()) == want
    assert packing.pack(odd.limit(0), TOKENIZERS).count() == 0


def test_cached_token_ids_equal_the_tokenizers():
    rng = random.Random(5)
    parts = ["'s", "'", "'re", " ", "  ", "\n", "a", "Bc", "é", "1", "½", "!?", " ", "中", "😀", "don't", "\r\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    ids, cuts = bytebpe.ByteBpe(TOKENIZERS).encode(pa.array(texts))
    found = [x[a:b].tolist() for x, c in zip(ids, cuts, strict=True) for a, b in zip(c[:-1], c[1:], strict=True)]
    bpe = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert found == [bpe.encode(t, add_special_tokens=False).ids for t in texts]


def test_fingerprints_estimate_resemblance_and_containment(spark, odd):
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefghij ", k=20_000))
    a, b, c = (fingerprints.sketch(fingerprints.shingle_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0]) for t in (text, text[:10_000], "short"))
    prints = ["".join(f"{int(h):016x}"[:12] for h in x) for x in (a, b, c)]
    alike, inside = fingerprints.likeness(prints[0], prints[1])
    assert abs(alike - 0.5) < 0.1 and inside == 1 and fingerprints.likeness(prints[0], prints[2]) == (0, 0)
    found = fingerprints.add_fingerprints(odd, {"text": "print"}).orderBy("doc_id").collect()
    assert found[0].print == found[1].print == "" and found[3].print == found[-1].print != ""


def test_urls_are_judged_by_the_longest_rule_then_by_words(spark):
    rules = [url_filter.UrlRule("allow", "org", "/"), url_filter.UrlRule("block", "a.org", "/x")]
    urls = ["http://B.A.org/x?y", "https://org/", "http://casino.net", "http://mycasinos.net", "http://free.net/win", "http://free.net/free", None, "org/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(0))
    found = url_filter.judge_urls(rows, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[0].rule, found[6].host, found[7].rule) == ("b.a.org", "/x", "a.org/x", "", None)


def test_unigram_counts_equal_the_tokenizers(spark, odd):
    vocabulary = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -5.0), ("ba", -3.5), ("aba", -6.0)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    counter, rng = token_counts.UnigramCounter(vocabulary), random.Random(7)
    words = ["".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(2000)]
    assert [counter.count("▁" + w) for w in words] == [len(library.encode("▁" + w).ids) for w in words]
    found = token_counts.count_tokens(odd, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert [r.n_words for r in found] == [0, 0, 0, 1, 2, 3, 3, 30_000, 1] and found[0].n_tokens == 0


def test_token_counts_cover_white_space_and_unknown_characters(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    byte_pieces = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *token_counts.read_vocabulary(model), *byte_pieces], 0, True))
    rng = random.Random(8)
    parts = [" ", "    ", "\n", "\t", "\r\n", ";", "()", "word", "if", "é", "中", "𒀀", "\u3000", "▁", "x1"]
    texts = ["", " ", "\n", "def f():\n        return 1\n", "𒀀𒀀 𒀀", *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(1000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.n_tokens for r in token_counts.count_tokens(rows, model).orderBy("doc_id").collect()]
    assert found == [len(library.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in texts]
