"""Run control for streaming queries.

``drain`` starts a query that processes every file available now, honouring
the source's per-trigger limits, then stops by itself; a later ``drain`` with
the same checkpoint resumes where the previous one stopped.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Seconds between two looks at a running query, and the triggers Spark keeps the figures of until the next look.
LOOK_SECONDS, KEPT_TRIGGERS = 1.0, 10_000

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: State on disk: one memory limit for all of an executor's stores, and commits that write what has changed.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_with_partitions(writer: DataStreamWriter, state_partitions: int | None,
                          state_on_disk: bool = False) -> StreamingQuery:
    """Start ``writer``; a stateful query started for the first time keeps
    ``state_partitions`` state partitions for its whole life (the count is
    stored in its checkpoint), whatever the session's shuffle setting.  With
    ``state_on_disk`` its state lies in RocksDB, whatever the session's store."""
    spark = SparkSession.getActiveSession()
    wanted = dict(ON_DISK) if state_on_disk else {}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    wanted = wanted if spark is not None else {}
    previous = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def drain(writer: DataStreamWriter, name: str | None = None,
          timeout_s: float = 3600.0, state_partitions: int | None = None, state_on_disk: bool = False,
          report: Callable[[list[dict]], None] | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait for it to end.

    ``report`` gets the figures of finished triggers while the query runs and
    once more when it has ended or failed, every trigger once.
    """
    if name:
        writer = writer.queryName(name)
    spark = SparkSession.getActiveSession()
    if spark is not None and report:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(KEPT_TRIGGERS))
    query = start_with_partitions(writer.trigger(availableNow=True), state_partitions, state_on_disk)
    deadline, told = time.monotonic() + timeout_s, ""

    def tell() -> None:
        nonlocal told
        new = [p for p in progress_rows(query) if p["timestamp"] > told]
        if report and new:
            report(new)
            told = new[-1]["timestamp"]

    try:
        while not query.awaitTermination(LOOK_SECONDS):
            tell()
            if time.monotonic() > deadline:
                query.stop()
                raise TimeoutError(f"stream {name or query.id} still running after {timeout_s} s")
    finally:
        tell()
    return query


def progress_rows(query: StreamingQuery) -> list[dict]:
    """Per-trigger figures of a finished query: rows read per source, rows the
    state operators dropped as late, and the event-time watermark."""
    out = []
    for p in query.recentProgress:
        p = json.loads(p.json) if hasattr(p, "json") else dict(p)
        ops = p.get("stateOperators", [])
        out.append({
            "batch_id": p.get("batchId"),
            "timestamp": p.get("timestamp"),
            "watermark": (p.get("eventTime") or {}).get("watermark"),
            "input_rows": [src.get("numInputRows", 0) for src in p.get("sources", [])],
            "sources": [src.get("description", "") for src in p.get("sources", [])],
            "rows_dropped_by_watermark": sum(o.get("numRowsDroppedByWatermark", 0) for o in ops),
            "state_rows": sum(o.get("numRowsTotal", 0) for o in ops),
        })
    return out
