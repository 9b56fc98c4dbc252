"""Durable sinks for streaming results.

* ``append_files``: rows appended to a Parquet table by Spark's file sink; its
  commit log makes every trigger land exactly once across restarts.
* ``CompleteTable``: the whole result republished on every trigger as a new
  version of a Parquet table, readable by name while the stream runs.
* ``GroupTable``: the whole result of a grouped aggregation after every trigger,
  readable by name too; a trigger writes only what its own rows add.
* ``upsert_groups``: a keyed table partitioned by day; each trigger merges
  its per-key deltas into the days it touches and rewrites only those.
* ``write_trigger``: rows appended in one folder per trigger, for results that
  are only known once the trigger's rows have been compared.

No sink changes data in place. A new version goes where the oldest one was,
and counts once a marker file names the trigger that made it. A crash leaves
the version before, from which the replayed trigger makes the same again, and
no more versions are stored than there are places for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

#: Versions of a complete table that are stored at a time.
VERSIONS = 20

#: Triggers of a group table whose parts are merged into one folder, then as many of those, and so on.
MERGED = 16

_MARKER = "_trigger_"
_NO_DAY = "none"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _mark(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Declare the version in ``folder`` complete."""
    fs, marker = _fs(spark, f"{folder}/{_MARKER}{batch_id:012d}")
    fs.create(marker, True).close()


def _marked(spark: SparkSession, pattern: str) -> list[tuple[int, str]]:
    """(trigger, folder) of the complete versions whose folders match ``pattern``, oldest first."""
    fs, markers = _fs(spark, f"{pattern}/{_MARKER}*")
    found = [x.getPath() for x in fs.globStatus(markers) or []]
    return sorted((int(p.getName()[len(_MARKER):]), p.getParent().toString()) for p in found)


def append_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """A writer appending ``df``'s rows to the files of table ``path``."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


class CompleteTable:
    """The whole result of a complete-mode aggregation, one version per trigger.

    ``writer`` returns the stream writer; ``read`` returns the newest
    complete version; with ``name`` set, every new version is also
    published as the global temporary view ``global_temp.<name>``.

    ``versions`` are stored at most, restarts included.  A query that has
    opened one can finish while fewer than that many triggers pass.
    """

    def __init__(self, path: str, name: str | None = None, versions: int = VERSIONS):
        self.path = path.rstrip("/")
        self.name = name
        self.versions = versions

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/place={batch_id % self.versions}"
        batch.write.mode("overwrite").parquet(target)
        spark = batch.sparkSession
        _mark(spark, target, batch_id)
        if self.name:
            spark.read.schema(batch.schema).parquet(target).createOrReplaceGlobalTempView(self.name)

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        return (df.writeStream.outputMode("complete").foreachBatch(self._write)
                .option("checkpointLocation", checkpoint))

    def latest(self, spark: SparkSession) -> str | None:
        found = _marked(spark, f"{self.path}/place=*")
        return found[-1][1] if found else None

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        latest = self.latest(spark)
        if latest is None:
            if schema is None:
                raise FileNotFoundError(f"no complete version below {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(latest)


def _merged_triggers(count: int) -> int:
    """Of how many of the first ``count`` triggers the folder of the last one holds the parts."""
    span = 1
    while count % (span * MERGED) == 0:
        span *= MERGED
    return span


class GroupTable:
    """The running result of a grouped aggregation whose parts can be merged.

    Each trigger aggregates its own rows with ``part_of`` and writes only that
    part, so it costs what it brings and not what came before; no state is
    kept.  ``merged`` tells how the parts' value columns are put together, all
    others are keys.  ``finish`` turns merged rows into the result's rows.

    Every ``MERGED`` triggers their parts are merged, which leaves a read few
    folders however long the stream runs.  No folder is reused, so a query can
    finish on the result it has opened.  ``read`` returns the whole result after
    the newest complete trigger; with ``name`` set, every trigger also publishes
    it as the global temporary view ``global_temp.<name>``.
    """

    def __init__(self, path: str, part_of: Callable[[DataFrame], DataFrame], merged: dict[str, Callable[[str], Column]],
                 finish: Callable[[DataFrame], DataFrame] = lambda rows: rows, name: str | None = None):
        self.path = path.rstrip("/")
        self.part_of, self.merged, self.finish = part_of, merged, finish
        self.name = name

    def _parts(self, spark: SparkSession, schema: T.StructType, start: int, end: int) -> DataFrame:
        """The stored parts of the triggers from ``start`` up to, not including, ``end``."""
        folders = []
        while end > start:
            folders.append(f"{self.path}/trigger={end - 1}")
            end -= _merged_triggers(end)
        return spark.read.schema(schema).parquet(*folders)

    def _merge(self, parts: DataFrame) -> DataFrame:
        keys = [c for c in parts.columns if c not in self.merged]
        return parts.groupBy(*keys).agg(*[merge(c).alias(c) for c, merge in self.merged.items()]).select(*parts.columns)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        spark, count = batch.sparkSession, batch_id + 1
        part = self.part_of(batch)
        schema, first = part.schema, count - _merged_triggers(count)
        if first < batch_id:
            part = self._merge(self._parts(spark, schema, first, batch_id).unionByName(part))
        write_trigger(part, self.path, batch_id)
        if self.name:
            self._result(spark, schema, count).createOrReplaceGlobalTempView(self.name)

    def _result(self, spark: SparkSession, schema: T.StructType, count: int) -> DataFrame:
        return self.finish(self._merge(self._parts(spark, schema, 0, count)))

    def writer(self, rows: DataFrame, checkpoint: str) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(self._write).option("checkpointLocation", checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        found = _marked(spark, f"{self.path}/trigger=*")
        if not found:
            raise FileNotFoundError(f"no complete trigger below {self.path}")
        newest, folder = found[-1]
        return self._result(spark, spark.read.parquet(folder).schema, newest + 1)


def write_trigger(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append one trigger's rows to the table ``path``; a replayed trigger writes its own folder again."""
    rows.write.mode("overwrite").parquet(f"{path}/trigger={batch_id}")
    _mark(rows.sparkSession, f"{path}/trigger={batch_id}", batch_id)


def read_triggers(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all complete triggers of a table written by ``write_trigger``."""
    folders = [folder for _, folder in _marked(spark, f"{path}/trigger=*")]
    if not folders:
        raise FileNotFoundError(f"no complete trigger below {path}")
    return spark.read.parquet(*folders)


def snapshot(spark: SparkSession, name: str) -> DataFrame:
    """The current rows of a live result table published under ``name``."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.table(f"global_temp.{name}")


def _merge_sum(old: str, new: str) -> F.Column:
    """Sum of two partial sums where NULL means 'no non-NULL value yet'."""
    return F.when(F.col(old).isNull() & F.col(new).isNull(), F.lit(None).cast("double")) \
            .otherwise(F.coalesce(F.col(old), F.lit(0.0)) + F.coalesce(F.col(new), F.lit(0.0)))


def _utc_day(time_column: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    micros, day = F.unix_micros(F.col(time_column)), F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def _newest(versions: list[tuple[int, str]]) -> dict[str, str]:
    """The newest of the given versions of each day, by day."""
    return {re.search(r"/day=([^/]+)/", folder)[1]: folder for _, folder in versions}


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table kept by ``upsert_groups``."""
    folders = list(_newest(_marked(spark, f"{path}/day=*/place=*")).values())
    if not folders:
        raise FileNotFoundError(f"no complete day below {path}")
    return spark.read.parquet(*folders)


def upsert_groups(path: str, keys: Sequence[str], value: str, day_of: str,
                  delta_of: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging per-key sums into table ``path``.

    ``delta_of`` turns a micro-batch of input rows into one row per key with
    the batch's partial ``value``; ``day_of`` names the timestamp column whose
    UTC date partitions the table.  Keys compare NULL-safely, so a NULL key
    is one group, never dropped or doubled.  ``read_keyed`` reads the table.

    Each day has two places.  A trigger reads the newest version of a day that
    an earlier trigger made and writes to the other place, so a replayed
    trigger never adds its rows twice.
    """
    keys = list(keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(_utc_day(day_of).cast("string"), F.lit(_NO_DAY))
        delta = delta_of(batch).withColumn("day", day).persist()
        touched = [r[0] for r in delta.select("day").distinct().collect()]
        if not touched:
            return
        before = _newest([v for v in _marked(spark, f"{path}/day=*/place=*") if v[0] < batch_id])
        before = {d: folder for d, folder in before.items() if d in touched}
        place = {d: int(before.get(d, "1")[-1] == "0") for d in touched}
        columns = [c for c in delta.columns if c != "day"]
        current = spark.read.parquet(*before.values()) if before else spark.createDataFrame([], delta.drop("day").schema)
        old = current.select(*[F.col(c).alias(f"o_{c}") for c in columns])
        same = F.lit(True)
        for k in keys:
            same = same & old[f"o_{k}"].eqNullSafe(delta[k])
        # A key is in one of the two tables at least; ``day`` tells whether the trigger has it.
        merged = old.join(delta, same, "full_outer").select(
            *[(_merge_sum(f"o_{c}", c) if c == value else F.when(F.col("day").isNull(), F.col(f"o_{c}")).otherwise(F.col(c))).alias(c)
              for c in columns])
        merged = merged.withColumn("day", F.coalesce(_utc_day(day_of).cast("string"), F.lit(_NO_DAY)))
        places = spark.createDataFrame(list(place.items()), "day string, place int")
        (merged.join(F.broadcast(places), "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("day", "place").parquet(path))
        for d, at in place.items():
            _mark(spark, f"{path}/day={d}/place={at}", batch_id)
        delta.unpersist()

    return merge
