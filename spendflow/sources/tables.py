"""Batch readers for the three raw tables and for headed CSV files.

Tables are Parquet, one folder or file per table below a root path.  Readers
never select columns themselves: each operator projects what it needs and
Catalyst prunes the scan to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Invoice lines as they land in the daily files, without the file name.
RETAIL_FILE_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])

# Invoice lines with the daily file each row arrived in.
RETAIL_SCHEMA = T.StructType(
    RETAIL_FILE_SCHEMA.fields + [T.StructField("SourceFile", T.StringType())])

IMPRESSION_SCHEMA = T.StructType([
    T.StructField("adId", T.LongType()),
    T.StructField("impressionTime", T.TimestampType()),
    T.StructField("campaignId", T.LongType()),
    T.StructField("receivedAt", T.TimestampType()),
])

CLICK_SCHEMA = T.StructType([
    T.StructField("adId", T.LongType()),
    T.StructField("clickTime", T.TimestampType()),
    T.StructField("receivedAt", T.TimestampType()),
])

# Timestamps in CSV files keep microseconds and an explicit offset, so a
# round trip through text changes no value whatever the session time zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options that make CSV text carry values unchanged: quoted fields may span
# lines, nothing is trimmed, and an empty quoted string stays a string while an
# empty unquoted field is NULL (the parser hands those on as ``nullValue``, so
# that must differ from the empty string).  A value that its column's type
# cannot hold stops the read instead of turning into NULL.  Pass
# ``multiLine="false"`` for large files without line breaks inside fields: one
# file is then read by many tasks.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "nullValue": "\u0001",
    "mode": "FAILFAST",
}


# Options for writing CSV that a read with CSV_OPTIONS turns back into the
# same values: no trimming on write, quotes doubled inside quoted fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` stored below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """Scan a glob of headed CSV files as one table.

    Without a schema the types are inferred from a pass over the files, as an
    exploratory scan does; with one, no inference pass runs, which is what a
    production job over many files should do.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for SQL as a session temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def with_source_file(df: DataFrame, base: str) -> DataFrame:
    """Add ``SourceFile``: each row's file path relative to the folder
    ``base`` (a fully qualified path), taken from the file metadata."""
    prefix = base.rstrip("/") + "/"
    # The metadata hold a URI, in which spaces and other characters are encoded, but for the plus sign.
    uri = F.col("_metadata.file_path")
    path = F.when(F.contains(uri, F.lit("%")), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)
    relative = F.when(F.startswith(path, F.lit(prefix)),
                      F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    return df.withColumn("SourceFile", relative)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark reports it for files in it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def read_daily_files(spark: SparkSession, landing: str, pattern: str = "by-day/*.csv",
                     schema: T.StructType | None = None) -> DataFrame:
    """All headed daily CSV files below ``landing`` as one table, with the
    file each row came from; types are inferred unless ``schema`` is given."""
    df = read_csv(spark, f"{landing.rstrip('/')}/{pattern}", schema)
    return with_source_file(df, qualified(spark, landing))
