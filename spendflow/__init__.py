"""spendflow: retail spend analytics and ad click attribution on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), table
and file-stream readers (``sources``), column helpers (``functions``), ready
queries over the standard tables (``plans``) and Structured Streaming jobs with
durable sinks (``streaming``).  Every operator builds a declarative plan so that
Catalyst prunes columns, pushes filters into the Parquet scan and plans partial
aggregation; nothing collects data to the driver.
"""

__version__ = "0.1.0"
