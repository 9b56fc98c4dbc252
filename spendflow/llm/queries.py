"""The operators of this package applied to whole tables, as functions of (spark, folder of tables).

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm import models
from spendflow.llm.decontaminate import find_leaks
from spendflow.llm.language import fit_language, predict_language
from spendflow.llm.line_dedup import drop_recurring_lines
from spendflow.llm.main_text import extract_main_text
from spendflow.llm.near_duplicates import group_near_duplicates
from spendflow.llm.packing import pack
from spendflow.llm.repeats import drop_repeats
from spendflow.llm.search import search
from spendflow.llm.token_counts import count_tokens
from spendflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from spendflow.llm.url_filter import UrlRule, judge_urls
from spendflow.sources.tables import read_table

TOXIC_FROM = 0.7

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def learned_toxicity(spark: SparkSession, documents: DataFrame, root: str) -> ToxicityModel:
    """A model learned from the labels of all documents that are not held out."""
    return fit_toxicity(documents, read_table(spark, root, "labels").filter(~models.held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, learned_toxicity(spark, documents, root), "score")
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", models.held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    documents = read_table(spark, root, "documents")
    network = fit_language(documents.filter(~models.held_out()))
    found = predict_language(documents.select("doc_id", "text"), network)
    return found.select("doc_id", models.held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def recurring_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines found in ten documents or more."""
    left = drop_recurring_lines(read_table(spark, root, "documents").select("doc_id", "text"), min_documents=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return group_near_duplicates(read_table(spark, root, "documents"), size=4, percent=85)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    pages = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = pack(read_table(spark, root, "documents"), tokenizer_dir(), sequence_tokens=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its words."""
    pages = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many words and unigram tokens every document has."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(documents, os.path.join(tokenizer_dir(), "piece_bpe_32k.model")).drop("text")


def repeats_dropped(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the runs of 13 words that an earlier document has."""
    left = drop_repeats(read_table(spark, root, "documents").select("doc_id", "text"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
