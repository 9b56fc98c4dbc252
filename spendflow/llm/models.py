"""Choosing bounded training rows and fitting one model from them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.durable import hand_over_small_batches
from spendflow.llm.textarrays import frees_memory

#: Documents whose checksum leaves this remainder are never learned from.
HELD_OUT_FOLD = 1


def held_out(doc_id: str = "doc_id") -> Column:
    """True for documents kept apart to measure accuracy: crc32(id) mod 3 is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == HELD_OUT_FOLD, F.lit(False))


def sample_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, the same at every run, spread evenly over the keys."""
    return rows.orderBy(F.xxhash64(key), key).limit(limit)


def fit(rows: DataFrame, train: Callable[[pa.Table], Any]) -> Any:
    """Run ``train`` over all given rows in one task and return what it makes.

    Only for samples of a bounded number of rows.
    """

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = list(batches)
        model = train(pa.Table.from_batches(kept)) if kept else None
        yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    hand_over_small_batches(rows.sparkSession)
    found = rows.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else None
