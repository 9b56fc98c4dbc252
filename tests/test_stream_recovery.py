"""Streams over files with odd dates and values, interrupted writes and live readers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spendflow.sources.files import one_line_records
from spendflow.sources.tables import CLICK_SCHEMA, IMPRESSION_SCHEMA, RETAIL_FILE_SCHEMA, read_csv, read_daily_files
from spendflow.streaming import jobs, sinks
from spendflow.streaming.sinks import CompleteTable, GroupTable, read_keyed, upsert_groups

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(folder: str, name: str, text: str, day: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)
    os.utime(path, (1_600_000_000 + 86_400 * day,) * 2)


def test_a_file_dated_before_those_already_read_is_ingested(spark):
    work = fresh()
    land(f"{work}/in", "by-day/a.csv", HEADER + "1,S,x,1,2024-01-01T08:00:00.000000Z,1.0,1,France\n", 60)
    for name, day in (("b", 30), ("c", 61)):
        jobs.ingest(jobs.retail_line_stream(spark, f"{work}/in"), f"{work}/table", f"{work}/checkpoint")
        land(f"{work}/in", f"by-day/{name}.csv", HEADER + "2,S,x,1,2024-01-01T08:00:00.000000Z,1.0,1,France\n", day)
    jobs.ingest(jobs.retail_line_stream(spark, f"{work}/in"), f"{work}/table", f"{work}/checkpoint")
    assert spark.read.parquet(f"{work}/table").count() == 3


@pytest.mark.parametrize("schema", [RETAIL_FILE_SCHEMA, None])
def test_csv_keeps_empty_strings_quotes_and_line_breaks(spark, schema):
    work = fresh()
    land(work, "a.csv", HEADER + '1,"","say ""hi""\nthere",,2024-01-01T08:00:00.000000Z,1.5,,France\n', 1)
    row = read_csv(spark, work, schema).first()
    assert (row.StockCode, row.Description, row.Quantity, row.UnitPrice) == ("", 'say "hi"\nthere', None, 1.5)


@pytest.mark.parametrize("description, whole", [
    ("x", True), ('"a ""b"", c"', True), ('""', True), ('"a\nb"', False), ('5" x,"a\n5" b"', False), ('"a\rb"', False)])
def test_records_that_span_lines_are_found(spark, description, whole):
    work = fresh()
    land(work, "a.csv", HEADER + f"1,S,{description},1,2024-01-01T08:00:00.000000Z,1.0,1,France\n", 1)
    assert one_line_records(spark, work) is whole


def test_one_daily_file_is_shared_out_among_tasks(spark):
    """Same rows as when one task reads the file, the header and quoted commas included."""
    work = fresh()
    rows = "".join(f'{n},S,"x, ""{n}""",1,2024-01-01T08:00:00.000000Z,1.0,,France\n' for n in range(2000))
    land(f"{work}/in", "by-day/a.csv", HEADER + rows, 1)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16384")
    try:
        assert one_line_records(spark, f"{work}/in/by-day/*.csv")
        jobs.ingest(jobs.retail_line_stream(spark, f"{work}/in", multiLine="false"), f"{work}/table", f"{work}/checkpoint")
    finally:
        spark.conf.set(key, before)
    table = spark.read.parquet(f"{work}/table")
    assert len(table.inputFiles()) > 1
    assert {(r.InvoiceNo, r.Description) for r in table.collect()} == {(str(n), f'x, "{n}"') for n in range(2000)} and table.count() == 2000


def test_a_value_its_column_cannot_hold_stops_the_read(spark):
    work = fresh()
    land(work, "a.csv", HEADER + "1,S,x,oops,2024-01-01T08:00:00.000000Z,1.0,1,France\n", 1)
    with pytest.raises(Exception, match="MALFORMED|malformed|oops"):
        read_csv(spark, work, RETAIL_FILE_SCHEMA).collect()


def test_a_trigger_of_a_group_table_writes_only_what_it_adds(spark, monkeypatch):
    monkeypatch.setattr(sinks, "MERGED", 3)
    path = f"{fresh()}/table"
    table = GroupTable(path, lambda rows: rows.groupBy("k").count(), {"count": F.sum})
    for trigger in [0, 1, 2, 2, 3, 4]:  # the third one is replayed
        table._write(spark.createDataFrame([(trigger,), (None,)], "k long"), trigger)
    assert {tuple(r) for r in table.read(spark).collect()} == {(None, 5), (0, 1), (1, 1), (2, 1), (3, 1), (4, 1)}
    assert [spark.read.parquet(f"{path}/trigger={t}").count() for t in range(5)] == [2, 2, 4, 2, 2]


def test_keyed_table_survives_an_interrupted_first_write_and_a_change_of_time_zone(spark):
    path = f"{fresh()}/table"
    os.makedirs(path)
    lines = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 23, 30), 2.0)], "k long, at timestamp, total double")
    merge = upsert_groups(path, ["k", "at"], "total", "at", lambda batch: batch)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        merge(lines, 0)
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        merge(lines, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.total for r in read_keyed(spark, path).collect()] == [4.0]


def test_a_read_opened_before_a_trigger_finishes_after_it(spark):
    table = CompleteTable(f"{fresh()}/table")
    table._write(spark.range(3).toDF("n"), 0)
    opened = table.read(spark)
    table._write(spark.range(5).toDF("n"), 1)
    assert (opened.count(), table.read(spark).count()) == (3, 5)


def test_the_number_of_stored_versions_is_bounded_across_restarts(spark):
    path = f"{fresh()}/table"
    for trigger in range(12):
        table = CompleteTable(path, versions=3)  # as after a restart
        table._write(spark.range(trigger).toDF("n"), trigger)
        assert table.read(spark).count() == trigger
        assert len(os.listdir(path)) <= 3


def test_keyed_table_survives_a_stop_at_any_point_of_a_write(spark, monkeypatch):
    """Totals before the interrupted trigger stay readable; its replay counts once."""
    path, day = f"{fresh()}/table", dt.datetime(2024, 1, 1, 8)
    merge = upsert_groups(path, ["k", "at"], "total", "at", lambda batch: batch)

    def batch(*rows):
        return spark.createDataFrame([(k, day + dt.timedelta(days=d), v) for k, d, v in rows], "k long, at timestamp, total double")

    def totals():
        return {(r.k, r["at"].day): r.total for r in read_keyed(spark, path).collect()}

    merge(batch((1, 0, 1.0), (2, 0, 5.0), (1, 1, 2.0)), 0)
    merge(batch((1, 0, 10.0)), 1)
    before = {(1, 1): 11.0, (2, 1): 5.0, (1, 2): 2.0}
    assert totals() == before
    marks = []

    def stop_after(allowed):
        def mark(spark, folder, batch_id, real=sinks._mark):
            if len(marks) == allowed:
                raise KeyboardInterrupt
            marks.append(folder)
            real(spark, folder, batch_id)
        return mark

    third = batch((1, 0, 100.0), (None, 1, 7.0), (1, 1, 20.0))
    for allowed in (0, 1):  # all days written but none declared complete, then one of two
        marks.clear()
        with monkeypatch.context() as patched:
            patched.setattr(sinks, "_mark", stop_after(allowed))
            with pytest.raises(KeyboardInterrupt):
                merge(third, 2)
        assert {k: v for k, v in totals().items() if k[0] == 2} == {(2, 1): 5.0} and set(before) <= set(totals())
    for _ in range(2):
        merge(third, 2)
        assert totals() == {(1, 1): 111.0, (2, 1): 5.0, (1, 2): 22.0, (None, 2): 7.0}


def test_a_finished_job_takes_no_more_input(spark):
    work = fresh()
    at = dt.datetime(2024, 6, 1)
    for folder, row, schema in (("i", (1, at, 7, at), IMPRESSION_SCHEMA), ("c", (1, at, at), CLICK_SCHEMA)):
        spark.createDataFrame([row], schema).write.parquet(f"{work}/{folder}")
    folders = (spark, f"{work}/i", f"{work}/c", f"{work}/job")
    job = jobs.AttributionJob(*folders, state_partitions=2)
    job.run()
    job.finish()
    assert job.result().filter(F.col("impressionAdId") == 1).count() == 1
    with pytest.raises(RuntimeError, match="finished"):
        jobs.AttributionJob(*folders).run()
    report = jobs.AttributionJob(*folders).report()
    assert report.agg(F.sum("impression_rows"), F.sum("click_rows")).first() == (3, 3)


def test_a_run_that_fails_halfway_reports_its_finished_triggers(spark):
    work, at = fresh(), dt.datetime(2024, 6, 1)
    os.makedirs(f"{work}/i")
    for n in range(3):
        spark.createDataFrame([(n, at, 7, at)] * (n + 1), IMPRESSION_SCHEMA).coalesce(1).write.parquet(f"{work}/stage{n}")
        part = next(x for x in os.listdir(f"{work}/stage{n}") if x.startswith("part"))
        os.rename(f"{work}/stage{n}/{part}", f"{work}/i/{n}.parquet")
        os.utime(f"{work}/i/{n}.parquet", (1_600_000_000 + n,) * 2)
    with open(f"{work}/i/3.parquet", "w") as file:
        file.write("not a table")
    spark.createDataFrame([(1, at, at)], CLICK_SCHEMA).write.parquet(f"{work}/c")
    job = jobs.AttributionJob(spark, f"{work}/i", f"{work}/c", f"{work}/job", state_partitions=2)
    with pytest.raises(Exception, match="3.parquet"):
        job.run()
    assert [r.impression_rows for r in job.report().orderBy("batch_id").collect()][:3] == [1, 2, 3]


def test_file_names_below_a_folder_with_odd_characters(spark):
    work = f"{fresh()}/a folder, 50 % +1"
    land(work, "by-day/a b+c.csv", HEADER + "1,S,x,1,2024-01-01T08:00:00.000000Z,1.0,1,France\n", 1)
    assert [r.SourceFile for r in read_daily_files(spark, work).collect()] == ["by-day/a b+c.csv"]
    jobs.ingest(jobs.retail_line_stream(spark, work), f"{work}/table", f"{work}/checkpoint")
    assert [r.SourceFile for r in spark.read.parquet(f"{work}/table").collect()] == ["by-day/a b+c.csv"]


def test_file_names_without_encoded_characters_are_taken_as_they_are(spark):
    work = fresh()
    land(work, "by-day/b+c.csv", HEADER + "1,S,x,1,2024-01-01T08:00:00.000000Z,1.0,1,France\n", 1)
    assert [r.SourceFile for r in read_daily_files(spark, work).collect()] == ["by-day/b+c.csv"]


def test_unreadable_values_are_set_aside_with_their_text(spark):
    """Deliberately damaged lines: every row of the files is loaded or set aside, once, also across a restart."""
    work = fresh()
    good = '1,"","say ""hi""\nthere",-2,2024-01-01T08:00:00.000000Z,1.5,,France\n'
    land(f"{work}/in", "by-day/a.csv", HEADER + good + "2,S, x ,12 pcs,2024-01-01T08:00:00.000000Z,1.5,7,Germany\n", 1)
    jobs.load_with_quarantine(spark, f"{work}/in", f"{work}/table", f"{work}/checkpoint")
    land(f"{work}/in", "by-day/b.csv", HEADER + '3,S,x,9999999999,yesterday,1.5d,"",France\n' + "4,S,x\n" + good, 2)
    jobs.load_with_quarantine(spark, f"{work}/in", f"{work}/table", f"{work}/checkpoint")
    rows = jobs.loaded(spark, f"{work}/table").collect()
    assert [(r.StockCode, r.Description, r.Quantity, r.UnitPrice, r.CustomerID) for r in rows] == [("", 'say "hi"\nthere', -2, 1.5, None)] * 2
    aside = {r.InvoiceNo: r for r in jobs.quarantined(spark, f"{work}/table").collect()}
    assert [tuple(x) for x in aside["2"].unreadable] == [("Quantity", "12 pcs")]
    assert (aside["2"].Quantity, aside["2"].Description, aside["2"].CustomerID, aside["2"].SourceFile) == (None, " x ", 7, "by-day/a.csv")
    assert [tuple(x) for x in aside["3"].unreadable] == [
        ("Quantity", "9999999999"), ("InvoiceDate", "yesterday"), ("UnitPrice", "1.5d"), ("CustomerID", "")]
    assert [tuple(x) for x in aside["4"].unreadable] == [(None, "4,S,x")]
    assert len(aside) == 3


@pytest.mark.parametrize("kind, needed", [
    ("hourly_spend", {"CustomerID", "InvoiceDate", "Quantity", "UnitPrice"}),
    ("ten_minute_spend", {"CustomerID", "InvoiceDate", "Quantity", "UnitPrice"}),
    ("daily_spend", {"CustomerID", "InvoiceDate", "Quantity", "UnitPrice"}),
    ("hourly_approx_distinct_stock", {"InvoiceDate", "StockCode"}),
    ("invoice_customer_rows", {"InvoiceNo", "CustomerID"}),
])
def test_a_running_result_takes_only_the_columns_it_needs(spark, monkeypatch, kind, needed):
    seen, write = [], GroupTable._write

    def watched(self, batch, batch_id):
        seen.append(set(batch.columns))
        write(self, batch, batch_id)

    monkeypatch.setattr(GroupTable, "_write", watched)
    work = fresh()
    land(f"{work}/in", "by-day/a.csv", HEADER + "1,S,x,2,2024-01-01T08:00:00.000000Z,1.5,1,France\n", 1)
    lines = jobs.retail_line_stream(spark, f"{work}/in", multiLine="false")
    assert jobs.run_complete(spark, lines, kind, f"{work}/table", f"{work}/checkpoint").read(spark).count() == 1
    assert seen == [needed]


def test_a_record_without_all_fields_stops_a_running_result(spark):
    work = fresh()
    land(f"{work}/in", "by-day/a.csv", HEADER + "1,S,x,2,2024-01-01T08:00:00.000000Z,1.5\n", 1)  # made up: cut off after the price
    lines = jobs.retail_line_stream(spark, f"{work}/in", multiLine="false")
    with pytest.raises(StreamingQueryException):
        jobs.run_complete(spark, lines, "hourly_spend", f"{work}/table", f"{work}/checkpoint")


@pytest.mark.parametrize("files_per_trigger", [1, 10])
def test_first_arrivals_are_kept_whatever_the_triggers(spark, files_per_trigger):
    """Repeats within a file, across files, hours later and across a restart; NULLs agree."""
    work, at = fresh(), dt.datetime(2024, 6, 1)
    keys = [(1, at, 7), (2, at, 7), (None, at, None), (3, at, None)]
    files = [[(0, 5), (0, 3), (1, 4), (2, 9), (2, 8)], [(1, 20), (3, 30), (0, 21)], [(2, 4000), (3, 4001), (1, 4002)]]
    os.makedirs(f"{work}/in")
    for n, rows in enumerate(files):
        seen = [(*keys[k][:2], keys[k][2], at + dt.timedelta(seconds=s)) for k, s in rows]
        spark.createDataFrame(seen, IMPRESSION_SCHEMA).coalesce(1).write.parquet(f"{work}/stage{n}")
        part = next(x for x in os.listdir(f"{work}/stage{n}") if x.startswith("part"))
        os.rename(f"{work}/stage{n}/{part}", f"{work}/in/{n}.parquet")
        os.utime(f"{work}/in/{n}.parquet", (1_600_000_000 + n,) * 2)
        if n:  # the first run takes two files, the second one more
            jobs.keep_first(jobs.impression_stream(spark, f"{work}/in", files_per_trigger), ["adId", "impressionTime", "campaignId"],
                            "receivedAt", f"{work}/table", f"{work}/checkpoint", state_partitions=2)
    got = sinks.read_triggers(spark, f"{work}/table").collect()
    assert sorted((repr(r.adId), (r.receivedAt - at).seconds) for r in got) == [("1", 3), ("2", 4), ("3", 30), ("None", 8)]
