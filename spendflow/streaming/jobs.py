"""Streaming jobs over landed files.

Retail lines land as headed daily CSV files below a landing folder (for
example ``by-day/2024-01-01.csv``); impressions and clicks land as Parquet
files in two folders, in arrival order.  Each job is defined once on
DataFrames and runs the same expression as its batch query, so the drained
stream and the batch query agree.

Stream-stream attribution keeps each side in state until the other side's
watermark makes a match impossible.  A watermark only moves when data
arrives, so ``AttributionJob.finish`` sends an end-of-input marker on both
sides through the job's own control folders: the watermark passes every real
event and the last unmatched impressions are released.  Markers carry
reserved ad ids (the two smallest 64-bit values, different per side) and a
time in the year 9000: they never match each other, an impression marker
never expires, and a click marker is never output.  Their ids must be
non-NULL because Catalyst filters NULL join keys out before the watermark.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendflow.operators import attribution, stats
from spendflow.plans.retail import (RETAIL_COLUMNS, approx_distinct_stock_per_window, estimated_stock, spend_per_window,
                                    stock_sketch_per_window)
from spendflow.sources.files import csv_stream, file_stream
from spendflow.sources.tables import (CLICK_SCHEMA, IMPRESSION_SCHEMA, RETAIL_FILE_SCHEMA,
                                      qualified, with_source_file)
from spendflow.sources.typed import BROKEN_RECORD, text_schema, typed
from spendflow.streaming.runner import drain, start_with_partitions
from spendflow.streaming.sinks import CompleteTable, GroupTable, append_files, upsert_groups, write_trigger

IMPRESSION_LATENESS = "10 seconds"
CLICK_LATENESS = "20 seconds"
END_OF_INPUT = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)
IMPRESSION_MARKER_ID = -(2 ** 63)
CLICK_MARKER_ID = -(2 ** 63) + 1

#: Bytes of numbered rows, as compressed Parquet files, that ``keep_once`` compares in one trigger.
NUMBERED_BYTES = 64 << 20

REPORT_SCHEMA = ("batch_id bigint, watermark string, impression_rows bigint, click_rows bigint, "
                 "rows_dropped_by_watermark bigint")


# ----------------------------------------------------------------- retail

def retail_line_stream(spark: SparkSession, landing: str, pattern: str = "by-day/*.csv",
                       files_per_trigger: int | None = 1, **options: str) -> DataFrame:
    """Invoice lines from the daily CSV files below ``landing``, under a fixed
    schema, with ``SourceFile`` set to each file's path relative to ``landing``.
    A record with too few or too many fields stops the stream, whichever columns are used."""
    raw = csv_stream(spark, f"{landing.rstrip('/')}/{pattern}", RETAIL_FILE_SCHEMA,
                     files_per_trigger, **{"columnPruning": "false", **options})
    return with_source_file(raw, qualified(spark, landing)).select(*RETAIL_COLUMNS)


def retail_aggregate(lines: DataFrame, kind: str) -> DataFrame:
    """The running aggregate ``kind`` over a stream (or table) of lines."""
    if kind == "hourly_spend":
        return spend_per_window(lines, "1 hour")
    if kind == "ten_minute_spend":
        return spend_per_window(lines, "10 minutes")
    if kind == "daily_spend":
        return spend_per_window(lines, "1 day")
    if kind == "hourly_approx_distinct_stock":
        return approx_distinct_stock_per_window(lines, "1 hour", 0.02)
    if kind == "invoice_customer_rows":
        return stats.rows_per_group(lines, ["InvoiceNo", "CustomerID"])
    if kind == "max_line_cost":
        return stats.max_line_cost(lines)
    if kind == "quantity_totals":
        return stats.quantity_totals(lines).select(
            "total_transactions", "total_purchases", "avg_purchases")
    raise ValueError(f"unknown aggregate {kind}")


#: How the values of a running aggregate's parts are merged. Aggregates that are not listed have one row.
MERGED_VALUES = {
    "hourly_spend": {"total_cost": F.sum},
    "ten_minute_spend": {"total_cost": F.sum},
    "daily_spend": {"total_cost": F.sum},
    "hourly_approx_distinct_stock": {"line_rows": F.sum, "stock": F.hll_union_agg},
    "invoice_customer_rows": {"count": F.sum},
}

#: The columns that a running aggregate needs. No others are taken from the files.
NEEDED_COLUMNS = {
    "hourly_spend": ["CustomerID", "InvoiceDate", "Quantity", "UnitPrice"],
    "ten_minute_spend": ["CustomerID", "InvoiceDate", "Quantity", "UnitPrice"],
    "daily_spend": ["CustomerID", "InvoiceDate", "Quantity", "UnitPrice"],
    "hourly_approx_distinct_stock": ["InvoiceDate", "StockCode"],
    "invoice_customer_rows": ["InvoiceNo", "CustomerID"],
}


def _grouped_table(kind: str, path: str, name: str | None) -> GroupTable:
    if kind == "hourly_approx_distinct_stock":
        return GroupTable(path, lambda lines: stock_sketch_per_window(lines, "1 hour", 0.02), MERGED_VALUES[kind], estimated_stock, name)
    return GroupTable(path, lambda lines: retail_aggregate(lines, kind), MERGED_VALUES[kind], name=name)


def _result_writer(lines: DataFrame, kind: str, path: str, checkpoint: str,
                   name: str | None) -> tuple[CompleteTable | GroupTable, DataStreamWriter]:
    if kind in MERGED_VALUES:
        table = _grouped_table(kind, path, name)
        return table, table.writer(lines.select(*NEEDED_COLUMNS[kind]), checkpoint)
    table = CompleteTable(path, name)
    return table, table.writer(retail_aggregate(lines, kind), checkpoint)


def run_complete(spark: SparkSession, lines: DataFrame, kind: str, table_path: str,
                 checkpoint: str, name: str | None = None,
                 state_partitions: int | None = None) -> CompleteTable | GroupTable:
    """Drain the line stream into a table of aggregate ``kind`` that is whole after every trigger."""
    table, writer = _result_writer(lines, kind, table_path, checkpoint, name)
    drain(writer, name=name, state_partitions=state_partitions)
    return table


def start_complete(spark: SparkSession, lines: DataFrame, kind: str, table_path: str,
                   checkpoint: str, name: str,
                   state_partitions: int | None = None) -> tuple[CompleteTable | GroupTable, StreamingQuery]:
    """Start a continuously running aggregate whose whole result is published under
    ``name``; the caller reads it with ``snapshot`` and stops the query."""
    table, writer = _result_writer(lines, kind, table_path, checkpoint, name)
    return table, start_with_partitions(writer.queryName(name), state_partitions)


def ingest(stream: DataFrame, table_path: str, checkpoint: str,
           name: str | None = None) -> None:
    """Drain ``stream`` into the Parquet table ``table_path``, every row kept."""
    drain(append_files(stream, table_path, checkpoint), name=name)


def load_with_quarantine(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         pattern: str = "by-day/*.csv", files_per_trigger: int | None = None) -> None:
    """Load the daily files that have landed, typed, and set rows with unreadable values aside.

    One pass over the files fills both parts of the table, loaded rows and
    rows in quarantine, so no row can be missed or land in both.  ``loaded``
    and ``quarantined`` read them.
    """
    path = f"{landing.rstrip('/')}/{pattern}"
    text = csv_stream(spark, path, text_schema(RETAIL_FILE_SCHEMA), files_per_trigger,
                      mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN_RECORD)
    rows = typed(with_source_file(text, qualified(spark, landing)), RETAIL_FILE_SCHEMA)
    aside = (F.size("unreadable") > 0).cast("int")
    drain(append_files(rows.withColumn("set_aside", aside), table_path, checkpoint, partition_by=["set_aside"]))


def loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows that ``load_with_quarantine`` could read in full."""
    return spark.read.parquet(table_path).where("set_aside = 0").select(*RETAIL_COLUMNS)


def quarantined(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows with unreadable values, which are NULL and listed with their text in ``unreadable``."""
    return spark.read.parquet(table_path).where("set_aside = 1").select(*RETAIL_COLUMNS, "unreadable")


def keep_first(stream: DataFrame, keys: list[str], arrival: str, table_path: str, checkpoint: str,
               state_partitions: int | None = None, timeout_s: float = 3600.0) -> None:
    """Append each row of ``stream`` whose ``keys`` have not come before, with the earliest ``arrival`` of its trigger.

    NULL keys agree with each other.  There is no watermark: every key is kept
    for good, on disk, so a repeat is known however late it comes.  Of the
    state's answer only the keys count, as it takes any of a trigger's equal
    rows; the earliest of them is found among all rows of the trigger.
    ``sinks.read_triggers`` reads the table.
    """
    new = stream.dropDuplicates(keys).withColumn("__new", F.lit(True))
    both = new.unionByName(stream.withColumn("__new", F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        others = [c for c in stream.columns if c not in [*keys, arrival]]
        first = F.min(F.struct(arrival, *others))
        rows = batch.groupBy(*keys).agg(first.alias("__first"), F.max("__new").alias("__new")).where("__new")
        write_trigger(rows.select(*[F.col(c) if c in keys else F.col(f"__first.{c}") for c in stream.columns]), table_path, batch_id)

    writer = both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    drain(writer, timeout_s=timeout_s, state_partitions=state_partitions, state_on_disk=True)


def keep_once(stream: DataFrame, file_column: str, table_path: str, work: str,
              state_partitions: int | None = None) -> None:
    """Append the rows of ``stream`` without those that a later file sends again.

    Equal rows within one file all count, so each row stays as often as the
    file that has it most often, and its copies name the first files with so
    many.  Rows are first numbered among their equals of the same file, which
    a single trigger always holds in full.  Equal rows with equal numbers are
    then the same one.  The numbered rows stay below ``work``, with both
    checkpoints; a restart finishes the numbering before it goes on.  Equal rows
    of a trigger lie in one numbered file, so the files can be taken a few at a
    time, and memory does not grow with what has landed.
    ``sinks.read_triggers`` reads the table, which also has the column ``copy``.
    """
    rest = [c for c in stream.columns if c != file_column]

    def number(batch: DataFrame, batch_id: int) -> None:
        copies = F.explode(F.sequence(F.lit(1), F.col("__held").cast("int")))
        held = batch.repartition(*rest).groupBy(*stream.columns).agg(F.count(F.lit(1)).alias("__held"))
        write_trigger(held.select(*stream.columns, copies.alias("copy")), f"{work}/numbered", batch_id)

    drain(stream.writeStream.foreachBatch(number).option("checkpointLocation", f"{work}/numbering"))
    schema = T.StructType([*stream.schema, T.StructField("copy", T.IntegerType())])
    numbered = file_stream(stream.sparkSession, f"{work}/numbered/trigger=*", schema, maxBytesPerTrigger=str(NUMBERED_BYTES))
    keep_first(numbered, [*rest, "copy"], file_column, table_path, f"{work}/keeping", state_partitions)


def hourly_spend_delta(batch: DataFrame) -> DataFrame:
    """One micro-batch's partial hourly spend per customer."""
    return spend_per_window(batch, "1 hour")


def run_upsert(spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str,
               name: str | None = None) -> None:
    """Drain the line stream, merging each trigger's hourly spend into a
    durable table keyed by (CustomerID, window_start)."""
    merge = upsert_groups(table_path, ["CustomerID", "window_start"], "total_cost",
                          "window_start", hourly_spend_delta)
    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    drain(writer, name=name)


# --------------------------------------------------------------------- ads

def impression_stream(spark: SparkSession, folder: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Impression rows from the Parquet files arriving in ``folder``."""
    return file_stream(spark, folder, IMPRESSION_SCHEMA, "parquet", files_per_trigger)


def click_stream(spark: SparkSession, folder: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Click rows from the Parquet files arriving in ``folder``."""
    return file_stream(spark, folder, CLICK_SCHEMA, "parquet", files_per_trigger)


def watermarked_pairs(impressions: DataFrame, clicks: DataFrame, how: str,
                      within_seconds: int = 60) -> DataFrame:
    """Stream-stream interval join of shaped, watermarked impressions and clicks.

    State is keyed by ad id and bounded in time: the range condition on the
    two event-time columns lets Spark evict an impression once the click
    watermark passes its time plus the bound, and a click once the
    impression watermark passes its time.  Each input row enters the join
    once, so the operator's late-row count is a count of input rows.
    """
    imp = (attribution.shape_impressions(impressions, keep=("campaignId",))
           .withWatermark("impressionTime", IMPRESSION_LATENESS))
    clk = attribution.shape_clicks(clicks).withWatermark("clickTime", CLICK_LATENESS)
    cond = ((imp["impressionAdId"] == clk["clickAdId"])
            & (clk["clickTime"] >= imp["impressionTime"])
            & (clk["clickTime"] <= imp["impressionTime"] + F.expr(f"INTERVAL {within_seconds} SECONDS")))
    return imp.join(clk, cond, how)


class AttributionJob:
    """A streaming attribution of clicks to impressions with a durable result.

    ``kind`` is ``left_outer`` (every pair plus unclicked impressions),
    ``inner`` (pairs only), ``unclicked`` (impressions without a click),
    ``key_join`` (all same-ad pairs, no watermark, every row kept on disk) or ``click_through``
    (per campaign-hour counts, appended once each hour is final).
    """

    def __init__(self, spark: SparkSession, impressions_folder: str, clicks_folder: str,
                 work: str, kind: str = "left_outer", files_per_trigger: int | None = 1,
                 state_partitions: int | None = None):
        self.spark = spark
        self.kind = kind
        self.work = work.rstrip("/")
        self.output = f"{self.work}/result"
        self.checkpoint = f"{self.work}/checkpoint"
        self.control_impressions = f"{self.work}/control/impressions"
        self.control_clicks = f"{self.work}/control/clicks"
        self.impressions_folder = impressions_folder
        self.clicks_folder = clicks_folder
        self.files_per_trigger = files_per_trigger
        self.state_partitions = state_partitions
        self.progress = f"{self.work}/progress"
        for folder, schema in ((self.control_impressions, IMPRESSION_SCHEMA),
                               (self.control_clicks, CLICK_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)

    def _sources(self) -> tuple[DataFrame, DataFrame]:
        imp = impression_stream(self.spark, self.impressions_folder, self.files_per_trigger)
        clk = click_stream(self.spark, self.clicks_folder, self.files_per_trigger)
        if self.kind == "key_join":
            return imp, clk
        imp = imp.unionByName(impression_stream(self.spark, self.control_impressions))
        clk = clk.unionByName(click_stream(self.spark, self.control_clicks))
        return imp, clk

    def plan(self) -> DataFrame:
        imp, clk = self._sources()
        cols = ["impressionAdId", "impressionTime", "clickAdId", "clickTime"]
        if self.kind == "key_join":
            return attribution.ad_key_join(imp, clk)
        if self.kind in ("left_outer", "inner"):
            return watermarked_pairs(imp, clk, self.kind).select(*cols)
        if self.kind == "unclicked":
            pairs = watermarked_pairs(imp, clk, "left_outer")
            return pairs.where(F.col("clickTime").isNull()).select(
                F.col("impressionAdId").alias("adId"), "impressionTime", "campaignId")
        if self.kind == "click_through":
            return self._click_through(imp, clk)
        raise ValueError(f"unknown attribution kind {self.kind}")

    def _click_through(self, imp: DataFrame, clk: DataFrame) -> DataFrame:
        """Distinct impressions (repeats dropped within the watermark), the
        ones a click follows within the bound (a semi join emits each once),
        and their counts per campaign-hour, appended once the hour closes."""
        distinct = (imp.withWatermark("impressionTime", IMPRESSION_LATENESS)
                    .dropDuplicatesWithinWatermark(["adId", "impressionTime", "campaignId"])
                    .where(F.col("adId").isNotNull()))
        shaped = attribution.shape_impressions(distinct, keep=("campaignId",))
        clicks = attribution.shape_clicks(clk).withWatermark("clickTime", CLICK_LATENESS)
        cond = ((shaped["impressionAdId"] == clicks["clickAdId"])
                & (clicks["clickTime"] >= shaped["impressionTime"])
                & (clicks["clickTime"] <= shaped["impressionTime"] + F.expr("INTERVAL 60 SECONDS")))
        clicked = shaped.join(clicks, cond, "left_semi")
        tagged = (shaped.select("campaignId", "impressionTime", F.lit(1).alias("i"), F.lit(0).alias("c"))
                  .unionByName(clicked.select("campaignId", "impressionTime",
                                              F.lit(0).alias("i"), F.lit(1).alias("c"))))
        hourly = tagged.groupBy("campaignId", F.window("impressionTime", "1 hour").alias("window")) \
                       .agg(F.sum("i").cast("long").alias("impressions"),
                            F.sum("c").cast("long").alias("clicked_impressions"))
        return hourly.select("campaignId", F.col("window.start").alias("window_start"),
                             F.col("window.end").alias("window_end"), "impressions",
                             "clicked_impressions",
                             (F.col("clicked_impressions") / F.col("impressions")).alias("click_through"))

    def _finished(self):
        """Hadoop file system and path of the marker that ``finish`` leaves."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.work}/finished")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def run(self, timeout_s: float = 3600.0) -> None:
        """Process every file that has landed so far.

        Not possible after ``finish``: the watermark then lies behind every
        event, and all new rows would be dropped as late.
        """
        fs, marker = self._finished()
        if fs.exists(marker):
            raise RuntimeError(f"the job in {self.work} has been finished and takes no more input; start one in a new folder")
        self._run(timeout_s)

    def _run(self, timeout_s: float) -> None:
        writer = append_files(self.plan(), self.output, self.checkpoint)
        drain(writer, timeout_s=timeout_s, state_partitions=self.state_partitions,
              state_on_disk=self.kind == "key_join", report=self._report)

    def _report(self, triggers: list[dict]) -> None:
        """Add a file with the figures of some triggers; it shows once it is complete."""
        lines = []
        for p in triggers:
            impressions, clicks = self._rows_by_side(p)
            lines.append(json.dumps({
                "batch_id": p["batch_id"], "watermark": p["watermark"], "impression_rows": impressions,
                "click_rows": clicks, "rows_dropped_by_watermark": p["rows_dropped_by_watermark"]}))
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path
        name = uuid.uuid4().hex
        hidden = hadoop_path(f"{self.progress}/_{name}")
        fs = hidden.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = fs.create(hidden, True)
        out.write("\n".join(lines).encode())
        out.close()
        fs.rename(hidden, hadoop_path(f"{self.progress}/{name}.json"))

    def finish(self, timeout_s: float = 3600.0) -> None:
        """Mark the end of input on both sides and release what is left.

        The first marker moves the watermark past every event when its
        trigger ends; an available-now run stops there, so a second marker
        starts the trigger that applies the new watermark and emits the
        expired unmatched rows.
        """
        if self.kind == "key_join":
            self.run(timeout_s)
            return
        fs, marker = self._finished()
        fs.create(marker, True).close()
        for _ in range(2):
            marker_i = [(IMPRESSION_MARKER_ID, END_OF_INPUT, None, END_OF_INPUT)]
            marker_c = [(CLICK_MARKER_ID, END_OF_INPUT, END_OF_INPUT)]
            self.spark.createDataFrame(marker_i, IMPRESSION_SCHEMA).write.mode("append") \
                .parquet(self.control_impressions)
            self.spark.createDataFrame(marker_c, CLICK_SCHEMA).write.mode("append") \
                .parquet(self.control_clicks)
            self._run(timeout_s)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.output)

    def _rows_by_side(self, progress: dict) -> tuple[int, int]:
        """Impression and click rows that one trigger read."""
        imp = clk = 0
        for desc, n in zip(progress["sources"], progress["input_rows"]):
            if "/control/clicks" in desc or self.clicks_folder.rstrip("/") in desc:
                clk += n
            else:
                imp += n
        return imp, clk

    def report(self) -> DataFrame:
        """Per finished trigger, also of runs that failed later: impression and click rows read
        (markers included), the watermark in effect, and rows dropped as late.
        Spark counts those for the join as a whole, not for each side."""
        return self.spark.read.schema(REPORT_SCHEMA).json(self.progress)
