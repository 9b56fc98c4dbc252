"""Lines that a later file sends again count once, whatever the trigger sizes and after a restart."""

from __future__ import annotations

import pytest

from spendflow.sources.files import file_stream
from spendflow.streaming import jobs
from spendflow.streaming.jobs import keep_once
from spendflow.streaming.sinks import read_triggers

SCHEMA = "code string, units int, file string"

#: Made-up files: line a comes once, twice and once; b with a NULL comes again; c is twice in its only file.
FILES = [
    [("a", 1), ("b", None), ("d", 4)],
    [("a", 1), ("a", 1), ("b", None)],
    [("a", 1), ("c", 3), ("c", 3), ("A", 1)],
]
KEPT = [("A", 1, "f2"), ("a", 1, "f0"), ("a", 1, "f1"), ("b", None, "f0"), ("c", 3, "f2"), ("c", 3, "f2"), ("d", 4, "f0")]


@pytest.mark.parametrize("files_per_trigger", [1, None])
def test_each_line_stays_as_often_as_one_file_has_it(spark, tmp_path, files_per_trigger):
    land = str(tmp_path / "land")
    for stop in (2, 3):
        for k in range(0 if stop == 2 else 2, stop):
            rows = spark.createDataFrame([(*r, f"f{k}") for r in FILES[k]], SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(land)
        stream = file_stream(spark, land, rows.schema, files_per_trigger=files_per_trigger)
        keep_once(stream, "file", str(tmp_path / "table"), str(tmp_path / "work"), state_partitions=2)
    found = [tuple(r) for r in read_triggers(spark, str(tmp_path / "table")).select("code", "units", "file").collect()]
    assert sorted(found, key=repr) == sorted(KEPT, key=repr)


def test_numbered_files_can_be_compared_one_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "NUMBERED_BYTES", 1)
    land = str(tmp_path / "land")
    for k, lines in enumerate(FILES):
        spark.createDataFrame([(*r, f"f{k}") for r in lines], SCHEMA).coalesce(1).write.mode("append").parquet(land)
    stream = file_stream(spark, land, spark.read.parquet(land).schema)
    keep_once(stream, "file", str(tmp_path / "table"), str(tmp_path / "work"), state_partitions=2)
    found = [tuple(r) for r in read_triggers(spark, str(tmp_path / "table")).select("code", "units", "file").collect()]
    assert sorted(found, key=repr) == sorted(KEPT, key=repr)
