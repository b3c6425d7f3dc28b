"""Keyed merges into partitions, the layout check before a load, feed batches, and what counts as a JSON object."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockyard.functions import json_is_object
from stockyard.sources import sinks
from stockyard.sources.sinks import PART, merge_partitions, read_partitioned_table, read_store, stored_rows, upsert_partitions

SCHEMA = "id string, month string, value int"


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="merge-", dir="/tmp") + "/table"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_moves_keys_and_keeps_null_partitions(spark):
    root = new_folder()
    first = spark.createDataFrame([("a", "2025-01", 1), ("b", "2025-02", 1), ("n", None, 1), ("m", None, 1)], SCHEMA)
    upsert_partitions(first, root, F.col("month"), ["id"], first.schema)
    delta = spark.createDataFrame([("a", "2025-02", 2), ("n", None, 2)], SCHEMA)
    for _ in range(2):
        upsert_partitions(delta, root, F.col("month"), ["id"], first.schema, keys_may_move=True)
        assert rows(read_partitioned_table(spark, root, first.schema)) == [
            ("a", "2025-02", 2), ("b", "2025-02", 1), ("m", None, 1), ("n", None, 2)]


def test_merge_moves_keys_and_keeps_null_partitions(spark):
    root = new_folder()
    frame = lambda data: spark.createDataFrame(data, SCHEMA).withColumn(PART, F.col("month"))
    first = frame([("a", "2025-01", 1), ("b", "2025-02", 1), ("n", None, 1)])
    order = [F.col("value").desc()]
    merge_partitions(first, root, [PART], ["id"], order, first.schema, keys_may_move=True)
    merge_partitions(frame([("a", "2025-02", 2), ("o", None, 1)]), root, [PART], ["id"], order, first.schema, keys_may_move=True)
    stored = stored_rows(read_store(spark, root, first.schema), [PART]).drop(PART)
    assert rows(stored) == [("a", "2025-02", 2), ("b", "2025-02", 1), ("n", None, 1), ("o", None, 1)]


def test_json_objects(spark):
    texts = {'{"a": 1}': True, '\n\t {"a": 1}': True, '{"a": 1, "a": 2}': True, "{}": True, "[1]": False, '"{"': False,
             "3": False, "null": False, '{"a": ': False, "": False}
    found = spark.createDataFrame([(x,) for x in texts], "payload string").select("payload", json_is_object("payload"))
    assert dict(map(tuple, found.collect())) == texts


def test_stopped_write_is_finished_by_the_next(spark, monkeypatch):
    root = new_folder()
    first = spark.createDataFrame([("a", "2025-01", 1), ("b", "2025-01", 1), ("c", "2025-02", 1)], SCHEMA)
    upsert_partitions(first, root, F.col("month"), ["id"], first.schema)
    replace = sinks._replace_partitions

    def stop(*args):
        """What a run leaves that stops after the old files went and before the new ones came."""
        for name in ("2025-01", "2025-03"):
            shutil.rmtree(f"{root}/{PART}={name}", ignore_errors=True)
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "_replace_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        delta = spark.createDataFrame([("b", "2025-03", 2)], SCHEMA)
        upsert_partitions(delta, root, F.col("month"), ["id"], first.schema, keys_may_move=True)
    assert rows(read_partitioned_table(spark, root, first.schema)) == [("c", "2025-02", 1)]

    monkeypatch.setattr(sinks, "_replace_partitions", replace)
    upsert_partitions(spark.createDataFrame([("d", "2025-02", 3)], SCHEMA), root, F.col("month"), ["id"], first.schema)
    assert rows(read_partitioned_table(spark, root, first.schema)) == [
        ("a", "2025-01", 1), ("b", "2025-03", 2), ("c", "2025-02", 1), ("d", "2025-02", 3)]
    assert sinks.finish_writes(spark, root, [PART]) == 0


def test_quarantine_only_adds_files(spark):
    root = new_folder()
    schema = "value double, source string, ticker string, quarantine_date string"
    first = spark.createDataFrame([(1.0, "s", "A", "d"), (1.0, "s", "A", "d"), (float("nan"), "s", None, "d")], schema)
    files = lambda: {str(path) for path in Path(root).rglob("*.parquet")}
    sinks.write_quarantine(first, root, first.schema)
    before = files()
    sinks.write_quarantine(first, root, first.schema)
    assert files() == before
    more = spark.createDataFrame([(2.0, "s", "A", "d"), (1.0, "s", "B", "d")], schema)
    sinks.write_quarantine(first.union(more), root, first.schema)
    assert files() > before
    assert rows(read_store(spark, root, first.schema)) == [
        (1.0, "s", "A", "d"), (1.0, "s", "B", "d"), (2.0, "s", "A", "d"), (pytest.approx(float("nan"), nan_ok=True), "s", None, "d")]


def test_writing_tasks_follow_the_data(spark, monkeypatch):
    data = spark.range(3000).select("id", (F.col("id") % 3).cast("string").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    for size, least in ((1 << 30, 1), (20_000, 6)):
        monkeypatch.setattr(sinks, "FILE_BYTES", size)
        root = new_folder()
        sinks.write_partitions(data, root, ["day"])
        assert least <= len(list(Path(root).rglob("part-*.parquet"))) <= 3 * least + 3
        assert spark.read.parquet(root).count() == 3000
