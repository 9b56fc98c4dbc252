"""Finding benchmark passages in training text, also when some words were changed.

A spaced seed hashes the words of a short window at fixed places and skips the
others, so a changed word at a skipped place does no harm. Seeds of documents
and benchmark items meet in a join; around each hit the texts are then compared
word by word. A hit keeps only the words that the item would cover, so a long
text with many hits takes no more memory than its hits do. Everything is plain
DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.durable import written

#: Words in the compared stretch, and how many of them must agree.
STRETCH, AGREE = 13, 11

#: Places that count (1) in the windows of items from so many words on. However
#: the changed words that an item may have are placed, one window avoids them all.
#: Items of up to six words may have none, so their window is the whole item.
MASKS = {n: ("1" * n,) for n in range(1, 7)} | {
    7: ("11111", "1101011", "1110111"),
    STRETCH: ("110110011", "101011101", "111000111"),
}

#: Seeds of benchmark items joined at a time. They travel to every task, at about 64 bytes each.
BLOCK_SEEDS = 1_000_000


def words_of(text: str) -> Column:
    """A hash of each run of letters or digits in column ``text``, case ignored.

    The hash of an empty word stands before or after them where the text
    begins or ends with something else.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeded(rows: DataFrame, words: str, place: str, masks: Sequence[str]) -> DataFrame:
    """``rows`` once for each seed of their column ``words``, with the seed's place."""
    span = min(map(len, masks))

    def seed(mask: str) -> Column:
        counted = [F.get(words, F.col(place) + k) for k, x in enumerate(mask) if x == "1"]
        made = F.xxhash64(F.lit(mask), *counted)
        return made if len(mask) == span else F.when(F.col(place) <= F.size(words) - len(mask), made)

    # Plain explodes and hashes compile into one loop, which passes the words on without copying them.
    at_words = rows.select("*", F.posexplode_outer(words).alias(place, "word")).drop("word")
    full = at_words.filter(F.col(place) <= F.size(words) - span)
    return full.select("*", F.explode(F.array(*map(seed, masks))).alias("seed"))


def _agreement(covered: Column, before: Column, item: Column) -> Column:
    """Most agreeing words in any stretch of the item, of which ``before`` words lie ahead of the ``covered`` ones."""
    same = F.transform(item, lambda w, k: F.when(F.get(covered, k - before) == w, 1).otherwise(0))
    last = F.greatest(F.size(item) - STRETCH, F.lit(0))
    return F.array_max(
        F.transform(F.sequence(F.lit(0), last), lambda k: F.aggregate(F.slice(same, k + 1, STRETCH), F.lit(0), lambda a, x: a + x))
    )


def _hits(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each way an item can lie over a text so that seeds meet, once, with the words of the text below it."""
    shift = F.col("place") - F.col("item_place")
    before = F.greatest(-shift, F.lit(0))
    covered = F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("item_words") - before)
    met = texts.join(F.broadcast(seeds), "seed")
    return met.select("doc_id", "item_id", "item_key", before.alias("before"), covered.alias("covered")).distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, words): benchmark items found in documents, and the most agreeing words of a stretch.

    A document holds an item if in some stretch of ``STRETCH`` words at least
    ``AGREE`` agree, at the same distances; of a shorter item all but a
    seventh must, so items of up to six words are found as exact copies only.
    Null and empty texts hold nothing. A document found twice, or given in
    several rows, comes once per item.
    """
    items = benchmark.select("item_id", F.array_remove(words_of("text"), F.xxhash64(F.lit(""))).alias("item")).distinct()
    items = items.withColumn("item_key", F.xxhash64("item"))
    least = F.greatest(*(F.when(F.size("item") >= n, n) for n in MASKS))
    seeded = items.withColumn("least", least).filter(F.col("least").isNotNull())
    sizes = {r["least"]: r["words"] for r in seeded.groupBy("least").agg(F.sum(F.size("item")).alias("words")).collect()} or {STRETCH: 0}
    blocks = max(1, -(-sum(words * len(MASKS[n]) for n, words in sizes.items()) // BLOCK_SEEDS))
    seeds = reduce(DataFrame.unionAll, [_seeded(seeded.filter(F.col("least") == n), "item", "item_place", MASKS[n]) for n in sizes])
    seeds = seeds.select("seed", "item_id", "item_key", "item_place", F.size("item").alias("item_words"))
    # Documents only get the seeds that some item can meet.
    masks = [mask for n in sizes for mask in MASKS[n]]
    texts = _seeded(documents.select("doc_id", words_of("text").alias("words")), "words", "place", masks)
    if blocks == 1:
        hits = _hits(texts, seeds)
    else:
        # One block after the other, so that tasks never hold the seeds of two.
        own = [seeds.filter(F.pmod("item_key", F.lit(blocks)) == block) for block in range(blocks)]
        hits = reduce(DataFrame.unionAll, [written(_hits(texts, block), "leaks") for block in own])
    needed = F.least(F.lit(AGREE), F.size("item") - F.floor(F.size("item") / 7))
    judged = hits.join(items.select("item_key", "item").distinct(), "item_key").select(
        "doc_id", "item_id", _agreement(F.col("covered"), F.col("before"), F.col("item")).alias("agree"), needed.alias("needed"))
    return judged.filter(F.col("agree") >= F.col("needed")).groupBy("doc_id", "item_id").agg(F.max("agree").cast("long").alias("words"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    The ids of the others are written first. Spark then knows how few they are
    and sends them to the documents, instead of shuffling all texts.
    """
    leaked = written(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaked")
    return documents.join(leaked, "doc_id", "left_anti")
