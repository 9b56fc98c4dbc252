"""File streams: new files in a folder become rows of an unbounded table.

A file source reads each file once, in order of modification time, and records
which files it took in its checkpoint, so a restarted query neither loses nor
repeats a file.  ``files_per_trigger`` paces ingestion; one file per trigger
replays daily files one day at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.sources.tables import CSV_OPTIONS


MAX_FILE_AGE = "36500d"

#: A line on which every field is either quoted from end to end or has no quotes, so that no field goes on below.
_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
WHOLE_RECORD = f"^{_FIELD}(?:,{_FIELD})*+$"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet", files_per_trigger: int | None = None,
                **options: str) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``path``.

    A streaming file source needs its schema up front; it is never inferred.
    Files are taken however old they are: by default Spark would skip those
    dated a week before the newest one it has read.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.options(**options).load(path)


def csv_stream(spark: SparkSession, path: str, schema: T.StructType,
               files_per_trigger: int | None = 1, **options: str) -> DataFrame:
    """Headed CSV files arriving in ``path``, at most ``files_per_trigger`` per trigger."""
    return file_stream(spark, path, schema, "csv", files_per_trigger, **options)


def one_line_records(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether each record of the CSV files in ``path`` lies on one line.

    If so, they can be read with ``multiLine="false"``, which gives the same
    rows and shares one file out among many tasks.  In case of doubt, as with
    a quote inside an unquoted field, the answer is no.
    """
    line = F.col("value")
    whole = ~line.contains("\r") & (~line.contains('"') | F.regexp_like(line, F.lit(WHOLE_RECORD)))
    return spark.read.text(path, lineSep="\n").where(~whole).isEmpty()
