"""Landing into the raw store: later fetches replace a day, reruns change nothing, untouched days stay."""

from __future__ import annotations

import datetime as dt
import tempfile

from stockyard.operators import reshape

BARS = ("ticker string, trade_date date, open double, high double, low double, close double, volume bigint, "
        "dividends double, stock_splits double, fetched_at timestamp")


def ts(day, hour=22):
    return dt.datetime(2026, 1, day, hour, 0, 0)


def test_quarantine_append_keeps_identical_rows_once(spark):
    from stockyard.sources.sinks import path_exists, read_store, write_quarantine

    schema = "ticker string, value double, failed_expectation string, failed_column string, source string, " \
             "quarantine_date date"
    day = dt.date(2026, 1, 2)
    first = spark.createDataFrame([("A", 1.0, "e", "c", "s", day), ("A", 1.0, "e", "c", "s", day)], schema)
    second = spark.createDataFrame([("A", 1.0, "e", "c", "s", day), ("B", 2.0, "e", "c", "s", day)], schema)
    root = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp") + "/q"
    write_quarantine(first.limit(0), root, first.schema)
    assert not path_exists(spark, root)
    write_quarantine(first, root, first.schema)
    write_quarantine(second, root, first.schema)
    write_quarantine(second, root, first.schema)
    rows = sorted((r.ticker, r.value) for r in read_store(spark, root, first.schema).collect())
    assert rows == [("A", 1.0), ("B", 2.0)]


def test_folders_in_a_store_are_read_alone(spark):
    from stockyard.sources.sinks import add_files, partition_folders
    from stockyard.sources.tables import read_small_files

    rows = spark.createDataFrame([(1, "s", "A"), (2, "s", "B"), (3, "t", "A"), (4, "s", None)], "value int, source string, ticker string")
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    add_files(rows, 1, root, ["source", "ticker"])
    wanted = spark.createDataFrame([("s", "B"), ("s", None), ("u", "A")], "source string, ticker string")
    found = read_small_files(spark, root, rows.schema, partition_folders(wanted, root, ["source", "ticker"]))
    assert sorted(r.value for r in found.collect()) == [2, 4]
    assert sorted(r.value for r in read_small_files(spark, root, rows.schema).collect()) == [1, 2, 3, 4]


def test_large_day_folders_are_dealt_out_to_several_writing_tasks(spark):
    from pathlib import Path

    from stockyard.sources.sinks import add_files

    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    add_files(spark.range(640).selectExpr("id", "cast(id % 64 as string) day"), 64 << 20, root, ["day"])
    files = [path.name for path in Path(root).rglob("part-*.parquet")]
    assert len(set(files)) == 4
    assert len(files) <= 64 + 3


def test_quarantine_without_rejects_is_empty(spark):
    from stockyard.plans.loads import quarantine_append_distinct

    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    schema = "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, " \
             "dividends double, stock_splits double, fetched_at timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{root}/price_bars.parquet")
    assert quarantine_append_distinct(spark, root).collect() == []
