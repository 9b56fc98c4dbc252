"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage's result is written to the
shared checkpoint folder and read back as the next one's documents, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.decontaminate import drop_leaks
from spendflow.llm.durable import written
from spendflow.llm.line_dedup import drop_recurring_lines
from spendflow.llm.near_duplicates import keep_one_of_each
from spendflow.llm.packing import pack
from spendflow.llm.queries import TOXIC_FROM, learned_toxicity, tokenizer_dir
from spendflow.llm.toxicity import drop_toxic
from spendflow.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    return drop_toxic(docs, learned_toxicity(spark, docs, sf_dir), TOXIC_FROM)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes the lines that ten documents or more share; ``n_chars`` follows the text."""
    left = drop_recurring_lines(docs, min_documents=10).drop("n_lines", "n_dropped")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs, size=5, percent=80).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, every window at the corpus's mixture of sources."""
    return pack(docs, tokenizer_dir(), sequence_tokens=2048)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
