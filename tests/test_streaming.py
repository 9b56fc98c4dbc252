"""Streaming jobs on small inputs the tests write: window edges, a quoted
comma, NULLs, a return and a late line for retail; bound hits, early and
repeated clicks, NULL keys and late rows for attribution."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendflow.plans import retail
from spendflow.sources.tables import CLICK_SCHEMA, IMPRESSION_SCHEMA, read_csv
from spendflow.streaming import jobs
from spendflow.streaming.runner import ROCKSDB, drain
from spendflow.streaming.sinks import append_files, read_keyed, upsert_groups

# Two daily files of invented invoice lines, in arrival order; INV6 arrives late.
DAY_1 = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
INV1,SKU1,mug,2,2024-01-01T08:00:00.000000Z,2.50,1,France
INV1,SKU2,"plate, blue",4,2024-01-01T08:59:59.000000Z,1.25,1,France
INV2,SKU1,mug,1,2024-01-01T09:00:00.000000Z,2.50,1,France
INV3,SKU3,,3,2024-01-01T09:10:00.000000Z,4.00,,
"""
DAY_2 = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
INV4,SKU1,mug,-1,2024-01-02T10:00:00.000000Z,2.50,2,Spain
INV5,,lamp,,2024-01-02T10:05:00.000000Z,9.00,3,Spain
INV6,SKU2,"plate, blue",2,2024-01-01T08:30:00.000000Z,1.25,1,France
INV7,SKU3,bowl,5,,4.00,2,Spain
"""
HOURLY = {
    (1, "2024-01-01 08:00:00"): 12.5,
    (1, "2024-01-01 09:00:00"): 2.5,
    (None, "2024-01-01 09:00:00"): 12.0,
    (2, "2024-01-02 10:00:00"): -2.5,
    (3, "2024-01-02 10:00:00"): None,
}
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0_NAIVE = dt.datetime(2024, 1, 1)


def since_t0(t: dt.datetime) -> int:
    base = T0 if t.tzinfo else T0_NAIVE
    return int((t - base).total_seconds())


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def land_text(folder: str, files: list[tuple[str, str]]) -> None:
    """Write files with increasing modification times, in list order."""
    for i, (name, text) in enumerate(files):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def hourly_rows(df):
    return {(r["CustomerID"], r["window_start"].strftime("%Y-%m-%d %H:%M:%S")):
            (None if r["total_cost"] is None else round(r["total_cost"], 9))
            for r in df.collect()}


def test_batch_csv_scan_and_stats(spark):
    folder = fresh("csv")
    land_text(folder, [("by-day/2024-01-01.csv", DAY_1), ("by-day/2024-01-02.csv", DAY_2)])
    df = read_csv(spark, f"{folder}/by-day/*.csv")
    assert df.count() == 8
    assert df.where("Description = 'plate, blue'").count() == 2
    assert hourly_rows(retail.spend_per_window(df, "1 hour")) == HOURLY
    assert df.na.drop().count() == 5
    stats = df.groupBy("InvoiceNo").agg(F.avg("Quantity").alias("a"),
                                        F.stddev_pop("Quantity").alias("s"),
                                        F.count("Quantity").alias("n"))
    got = {r["InvoiceNo"]: (r["a"], r["s"], r["n"]) for r in stats.collect()}
    assert got["INV1"] == (3.0, 1.0, 2) and got["INV2"][1] == 0.0
    assert got["INV5"] == (None, None, 0)


def test_line_stream_matches_batch_across_restart(spark):
    folder, work = fresh("land"), fresh("work")
    land_text(folder, [("by-day/2024-01-01.csv", DAY_1)])
    for step in range(2):
        if step == 1:
            land_text(folder, [("by-day/2024-01-01.csv", DAY_1), ("by-day/2024-01-02.csv", DAY_2)][1:])
        lines = jobs.retail_line_stream(spark, folder)
        assert lines.isStreaming
        table = jobs.run_complete(spark, lines, "hourly_spend", f"{work}/t", f"{work}/c")
    assert hourly_rows(table.read(spark)) == HOURLY


def test_ingest_records_file_names(spark):
    folder, work = fresh("land"), fresh("work")
    land_text(folder, [("by-day/2024-01-01.csv", DAY_1), ("by-day/2024-01-02.csv", DAY_2)])
    jobs.ingest(jobs.retail_line_stream(spark, folder), f"{work}/t", f"{work}/c")
    jobs.ingest(jobs.retail_line_stream(spark, folder), f"{work}/t", f"{work}/c")  # restart: no repeats
    out = spark.read.parquet(f"{work}/t")
    assert out.count() == 8
    names = {r[0]: r[1] for r in out.groupBy("SourceFile").count().collect()}
    assert names == {"by-day/2024-01-01.csv": 4, "by-day/2024-01-02.csv": 4}
    row = out.where("InvoiceNo = 'INV3'").first()
    assert row["Description"] is None and row["CustomerID"] is None


def test_upsert_is_keyed_and_replay_safe(spark):
    folder, work = fresh("land"), fresh("work")
    land_text(folder, [("by-day/2024-01-01.csv", DAY_1), ("by-day/2024-01-02.csv", DAY_2)])
    jobs.run_upsert(spark, jobs.retail_line_stream(spark, folder), f"{work}/t", f"{work}/c")
    table = read_keyed(spark, f"{work}/t")
    assert hourly_rows(table) == HOURLY
    assert table.groupBy("CustomerID", "window_start").count().where("count > 1").count() == 0
    # Replaying the last trigger must not count it twice.
    merge = upsert_groups(f"{work}/t", ["CustomerID", "window_start"], "total_cost",
                          "window_start", jobs.hourly_spend_delta)
    batch = read_csv(spark, f"{folder}/by-day/2024-01-02.csv", schema=None)
    merge(batch, 1)  # the second of two files, one per trigger
    assert hourly_rows(read_keyed(spark, f"{work}/t")) == HOURLY


def write_events(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def imp_row(key, sec):
    t = T0 + dt.timedelta(seconds=sec)
    return (key, t, 7, t)


def clk_row(key, sec):
    t = T0 + dt.timedelta(seconds=sec)
    return (key, t, t)


def attribution_rows(df):
    out = []
    for r in df.collect():
        ct = None if r["clickTime"] is None else since_t0(r["clickTime"])
        out.append((r["impressionAdId"], since_t0(r["impressionTime"]), ct))
    return sorted(out, key=repr)


# Made-up events for the test: (ad id, seconds after 2024-01-01 00:00 UTC).
BOUNDARY_IMPRESSIONS = [(1, 0), (2, 0), (3, 0), (4, 10), (5, 10), (6, 20), (None, 20)]
BOUNDARY_CLICKS = [(1, 0), (2, 60), (3, 61), (4, 5), (5, 20), (5, 30), (7, 30), (None, 25)]


@pytest.mark.parametrize("kind,expected", [
    ("left_outer", [(1, 0, 0), (2, 0, 60), (3, 0, None), (4, 10, None), (5, 10, 20),
                    (5, 10, 30), (6, 20, None), (None, 20, None)]),
    ("inner", [(1, 0, 0), (2, 0, 60), (5, 10, 20), (5, 10, 30)]),
])
def test_attribution_boundaries(spark, kind, expected):
    work = fresh("attr")
    imp, clk = f"{work}/in/imp", f"{work}/in/clk"
    write_events(spark, imp, [imp_row(k, s) for k, s in BOUNDARY_IMPRESSIONS], IMPRESSION_SCHEMA)
    write_events(spark, clk, [clk_row(k, s) for k, s in BOUNDARY_CLICKS], CLICK_SCHEMA)
    job = jobs.AttributionJob(spark, imp, clk, f"{work}/job", kind)
    job.run()
    if kind == "left_outer":
        # Before the end of input only matched pairs can be final.
        assert all(r[2] is not None for r in attribution_rows(job.result()))
    job.finish()
    assert attribution_rows(job.result()) == sorted(expected, key=repr)


def test_late_rows_are_dropped(spark):
    work = fresh("late")
    imp, clk = f"{work}/in/imp", f"{work}/in/clk"
    os.makedirs(imp), os.makedirs(clk)
    batches = [([(1, 0)], [(-2, 0)]), ([(-1, 300)], [(-2, 300)]), ([(-1, 310)], [(-2, 310)]),
               ([(2, 5)], [(1, 30)]), ([(-1, 1000)], [(-2, 1000)])]
    job = jobs.AttributionJob(spark, imp, clk, f"{work}/job", "left_outer")
    for i, (imps, clks) in enumerate(batches):
        write_events(spark, imp, [imp_row(k, s) for k, s in imps], IMPRESSION_SCHEMA)
        write_events(spark, clk, [clk_row(k, s) for k, s in clks], CLICK_SCHEMA)
        job.run()
    job.finish()
    got = [r for r in attribution_rows(job.result()) if r[0] is None or r[0] >= 0]
    assert got == [(1, 0, None)]
    assert job.report().agg(F.sum("rows_dropped_by_watermark")).first()[0] == 2


def test_key_join_stream_keeps_everything(spark):
    work = fresh("keyjoin")
    imp, clk = f"{work}/in/imp", f"{work}/in/clk"
    write_events(spark, imp, [imp_row(k, s) for k, s in BOUNDARY_IMPRESSIONS] * 2, IMPRESSION_SCHEMA)
    write_events(spark, clk, [clk_row(k, s) for k, s in BOUNDARY_CLICKS], CLICK_SCHEMA)
    job = jobs.AttributionJob(spark, imp, clk, f"{work}/job", "key_join")
    job.run()
    rows = job.result().collect()
    # keys 1 to 4 pair once, key 5 twice, key 6 not at all; each impression twice
    assert len(rows) == 2 * 6


def test_append_sink_restart_keeps_multiset(spark):
    work = fresh("append")
    src = f"{work}/in"
    write_events(spark, src, [clk_row(1, 0), clk_row(1, 0), clk_row(None, 5)], CLICK_SCHEMA)
    stream = spark.readStream.schema(CLICK_SCHEMA).parquet(src)
    drain(append_files(stream, f"{work}/t", f"{work}/c"))
    write_events(spark, src, [clk_row(2, 9)], CLICK_SCHEMA)
    stream = spark.readStream.schema(CLICK_SCHEMA).parquet(src)
    drain(append_files(stream, f"{work}/t", f"{work}/c"))
    assert spark.read.parquet(f"{work}/t").count() == 4


def test_live_table_is_readable_by_name_while_running(spark):
    from spendflow.streaming.sinks import snapshot
    folder, work = fresh("land"), fresh("work")
    land_text(folder, [("by-day/2024-01-01.csv", DAY_1), ("by-day/2024-01-02.csv", DAY_2)])
    lines = jobs.retail_line_stream(spark, folder)
    _, query = jobs.start_complete(spark, lines, "hourly_spend", f"{work}/t", f"{work}/c",
                                   "hourly_live_test", state_partitions=2)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert hourly_rows(snapshot(spark, "hourly_live_test")) == HOURLY
    finally:
        query.stop()


@pytest.mark.parametrize("kind", ["ten_minute_spend", "daily_spend", "hourly_approx_distinct_stock", "invoice_customer_rows",
                                  "max_line_cost", "quantity_totals"])
def test_running_aggregates_equal_batch_across_a_restart_with_state_on_disk(spark, kind):
    folder, work = fresh("land"), fresh("work")
    files = [("by-day/2024-01-01.csv", DAY_1), ("by-day/2024-01-02.csv", DAY_2)]
    store = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(store, ROCKSDB)
    try:
        for n in (1, 2):
            land_text(folder, files[:n])
            table = jobs.run_complete(spark, jobs.retail_line_stream(spark, folder), kind, f"{work}/t", f"{work}/c", state_partitions=2)
    finally:
        spark.conf.unset(store)
    batch = jobs.retail_aggregate(read_csv(spark, f"{folder}/by-day/*.csv"), kind)
    assert sorted(map(repr, table.read(spark).select(*batch.columns).collect())) == sorted(map(repr, batch.collect()))
