"""Readers for the retail and ad tables, CSV scans and file streams."""

from spendflow.sources.tables import (
    CLICK_SCHEMA,
    IMPRESSION_SCHEMA,
    RETAIL_FILE_SCHEMA,
    RETAIL_SCHEMA,
    read_csv,
    read_table,
    register_view,
)
from spendflow.sources.files import csv_stream, file_stream

__all__ = [
    "CLICK_SCHEMA", "IMPRESSION_SCHEMA", "RETAIL_FILE_SCHEMA", "RETAIL_SCHEMA",
    "read_csv", "read_table", "register_view", "csv_stream", "file_stream",
]
