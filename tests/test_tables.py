"""Reading tables and raw trees, and publishing them as views."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stockyard.sources import tables
from stockyard.sources.sinks import replace_table, write_partitions


def test_drifting_tree_is_read_by_name(spark):
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    day, time = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 22, tzinfo=dt.timezone.utc)
    files = {
        "ticker=0050/year=2024": {"trade_date": [day], "volume": pa.array([7], pa.int64())},
        "ticker=0050/year=2025": {"volume": pa.array([1.5, None], pa.float64()), "splits": pa.array([2.0, 1.0]), "trade_date": [day, None]},
        "ticker=A B/year=2025": {"volume": pa.array([3], pa.int32()), "at": pa.array([time], pa.timestamp("us", "UTC"))},
        "ticker=C/year=2025": {"volume": pa.array([], pa.int64())}}
    for folder, columns in files.items():
        os.makedirs(f"{root}/{folder}")
        pq.write_table(pa.table(columns), f"{root}/{folder}/bars.parquet")
    read = tables.read_drifting_tree(spark, root, ("ticker", "year"))
    assert dict(read.dtypes) == {"trade_date": "date", "volume": "double", "splits": "double", "at": "timestamp",
                                 "ticker": "string", "year": "string"}
    assert sorted(((r.ticker, r.year, r.volume, r.splits, r.trade_date) for r in read.collect()), key=str) == [
        ("0050", "2024", 7.0, None, day), ("0050", "2025", 1.5, 2.0, day), ("0050", "2025", None, 1.0, None),
        ("A B", "2025", 3.0, None, None)]
    few = tables.read_drifting_tree(spark, root, ("ticker", "year"), columns=["ticker", "splits"])
    assert few.columns == ["splits", "ticker"] and few.where("splits > 0").count() == 2


def test_partitioned_scan_keeps_text_keys_and_prunes(spark):
    root = tempfile.mkdtemp(prefix="scan-", dir="/tmp") + "/stock_prices"
    schema = StructType([StructField("value", IntegerType()), StructField("ticker", StringType())])
    write_partitions(spark.createDataFrame([(1, "0050"), (2, "A")], schema), root, ["ticker"])
    scan = tables.scan_partitioned(spark, root, schema).where("ticker = '0050'")
    assert [tuple(r) for r in scan.collect()] == [(1, "0050")]
    assert "PartitionFilters: [isnotnull(ticker" in scan._jdf.queryExecution().executedPlan().toString()
    views = tables.register_bronze_views(spark, root.rsplit("/", 1)[0], {"stock_prices": schema, "news": schema})
    assert views == ["stock_prices"] and spark.sql("SELECT max(ticker) FROM stock_prices").first()[0] == "A"


def test_replaced_table_keeps_no_old_rows(spark):
    path = tempfile.mkdtemp(prefix="mart-", dir="/tmp") + "/mart"
    for rows in ([(1,), (2,), (3,)], [(9,)], []):
        replace_table(spark.createDataFrame(rows, "value int"), path)
        assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == rows


def test_union_by_name(spark):
    one, two = spark.createDataFrame([(1, "x")], "a bigint, b string"), spark.createDataFrame([(2.5, None)], "a double, c string")
    both = tables.scan_union_by_name([one, two])
    assert sorted(tuple(r) for r in both.select("a", "b").fillna("").collect()) == [(1.0, "x"), (2.5, "")]
