"""Incremental loads: high-water marks, upserts, type-2 history and the replay of strict daily loads."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from stockyard.operators import incremental, staging
from stockyard.plans import queries
from tests.helpers import normalized

D = dt.date


def test_high_water_table_wide_and_per_ticker(spark):
    target = spark.createDataFrame([("A", D(2026, 1, 10))], "ticker string, trade_date date")
    src = spark.createDataFrame([("B", D(2026, 1, 9)), ("B", D(2026, 1, 10)), ("B", D(2026, 1, 11))],
                                "ticker string, trade_date date")
    wide = incremental.high_water_filter(src, target, "trade_date").collect()
    per = incremental.high_water_filter(src, target, "trade_date", per=["ticker"]).collect()
    assert [r.trade_date for r in wide] == [D(2026, 1, 11)]
    assert len(per) == 3
    assert len(incremental.high_water_filter(src, None, "trade_date").collect()) == 3
    empty = target.limit(0)
    assert len(incremental.high_water_filter(src, empty, "trade_date").collect()) == 3


def test_upsert_replaces_and_adds(spark):
    target = spark.createDataFrame([("A", 1, "old"), ("B", 1, "keep"), ("C", None, "nullkey")],
                                   "ticker string, k int, v string")
    delta = spark.createDataFrame([("A", 1, "new"), ("D", 2, "added"), ("C", None, "nullkey2")],
                                  "ticker string, k int, v string")
    out = {(r.ticker, r.k): r.v for r in incremental.upsert_by_key(target, delta, ["ticker", "k"]).collect()}
    assert out == {("A", 1): "new", ("B", 1): "keep", ("D", 2): "added", ("C", None): "nullkey2"}


HIST = "ticker string, snapshot_date date, company_name string, description string, sector string, " \
       "industry string, country string"


def test_scd2_runs(spark):
    day1 = [("U", D(2026, 1, 1), "u", "d", "Tech", "i", "US"), ("S", D(2026, 1, 1), "s", "d", "Tech", "i", "US"),
            ("N", D(2026, 1, 1), "n", "d", None, "i", "US"), ("V", D(2026, 1, 1), "v", "d", "Tech", "i", "US")]
    day2 = [("U", D(2026, 1, 2), "u", "d", "Tech", "i", "US"), ("S", D(2026, 1, 2), "s", "d", "Energy", "i", "US"),
            ("N", D(2026, 1, 2), "n", "d", "Tech", "i", "US"), ("W", D(2026, 1, 2), "w", "d", "Tech", "i", "US")]
    run1 = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    run2 = F.lit("2026-01-02 00:00:00").cast("timestamp_ntz")
    h1 = incremental.scd2_snapshot(None, spark.createDataFrame(day1, HIST), run1)
    h2 = incremental.scd2_snapshot(h1, spark.createDataFrame(day1 + day2, HIST), run2)
    versions = {}
    for r in h2.collect():
        versions.setdefault(r.ticker, []).append((r.sector, r.valid_to is None))
    assert sorted(versions["U"]) == [("Tech", True)]
    assert sorted(versions["S"], key=str) == [("Energy", True), ("Tech", False)]
    assert sorted(versions["N"], key=str) == [("Tech", True), (None, False)]
    assert versions["W"] == [("Tech", True)] and versions["V"] == [("Tech", True)]
    again = incremental.scd2_snapshot(h2, spark.createDataFrame(day1 + day2, HIST), run2)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, h2.collect()), key=str)
    # The one-pass history over the same snapshots equals the run-by-run result.
    one_pass = incremental.company_history(spark.createDataFrame(day1 + day2, HIST))
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, h2.collect()), key=str)


def test_history_one_open_version_per_ticker(spark, sf001):
    hist = queries.stage_company(spark, sf001)
    history = incremental.company_history(hist)
    open_counts = history.where(F.col("valid_to").isNull()).groupBy("ticker").count()
    assert open_counts.where(F.col("count") != 1).count() == 0
    assert open_counts.count() == hist.select("ticker").distinct().count()


def _replay_prices(bars: pd.DataFrame) -> pd.DataFrame:
    """Brute force: one strict table-wide high-water load per UTC fetch day."""
    cols = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
    bars = bars.copy()
    bars["fetch_day"] = bars["fetched_at"].dt.tz_convert("UTC").dt.date if bars["fetched_at"].dt.tz is not None \
        else bars["fetched_at"].dt.date

    def stage(rows):
        ordered = rows.sort_values(["fetched_at"] + cols, ascending=False, na_position="last", kind="mergesort")
        return ordered.drop_duplicates(["ticker", "trade_date"], keep="first").set_index(["ticker", "trade_date"])

    target = None
    for day in sorted(bars["fetch_day"].unique()):
        staged = stage(bars[bars["fetch_day"] <= day])
        if target is None:
            target = staged[cols]
            continue
        mark = target.index.get_level_values("trade_date").max()
        delta = staged[staged.index.get_level_values("trade_date") > mark][cols]
        target = pd.concat([target.drop(delta.index, errors="ignore"), delta])
    full = stage(bars)[cols]
    lost = {}
    for key, row in full.iterrows():
        if key not in target.index:
            lost[key] = "missing"
        else:
            kept = target.loc[key]
            same = all((pd.isna(a) and pd.isna(b)) or a == b for a, b in zip(row.values, kept.values))
            if not same:
                lost[key] = "outdated"
    return lost


def test_late_bars_match_brute_force_replay(spark, sf001):
    bars = spark.read.parquet(f"{sf001}/price_bars.parquet").toPandas()
    expected = _replay_prices(bars)
    got = {(r.ticker, r.trade_date): r.reason for r in queries.late_bars_lost_by_high_water(spark, sf001).collect()}
    assert got == expected


def test_incremental_price_load_rerun_changes_nothing(spark, sf001):
    from stockyard.plans.loads import incremental_load, month_of
    from stockyard.session import new_work_dir

    bars = spark.read.parquet(f"{sf001}/price_bars.parquet")
    staged = staging.stage_prices(bars)
    root = new_work_dir(spark, "rerun")
    first = incremental_load(spark, root, staged, staged, "trade_date", ["ticker", "trade_date"],
                             month_of("trade_date"))
    rows1 = normalized(first.collect())
    second = incremental_load(spark, root, staged, staged, "trade_date", ["ticker", "trade_date"],
                              month_of("trade_date"))
    assert normalized(second.collect()) == rows1
    assert sum(rows1.values()) == staged.count()


def test_repeated_history_run_replaces_its_version(spark):
    from stockyard.plans.loads import extend_history
    from stockyard.session import new_work_dir

    root = new_work_dir(spark, "history-runs")
    day = lambda n: dt.date(2026, 1, n)
    staged = lambda n, *rows: spark.createDataFrame([(t, day(n), name, None, sector, None, None) for t, name, sector in rows], HIST)
    versions = lambda df: [(r.ticker, r.company_name, r.sector, r.valid_from.day, r.valid_to and r.valid_to.day)
                           for r in df.orderBy("ticker", "valid_from").collect()]
    extend_history(spark, root, staged(5, ("A", "Alpha", "Tech"), ("B", "Beta", None)), day(5))
    wrong = extend_history(spark, root, staged(6, ("A", "Alhpa", "Tech"), ("C", "Gamma", "Energy")), day(6))
    assert versions(wrong) == [("A", "Alpha", "Tech", 5, 6), ("A", "Alhpa", "Tech", 6, None), ("B", "Beta", None, 5, None),
                               ("C", "Gamma", "Energy", 6, None)]
    # The corrected record is as before, so the version that closed is open again.
    for _ in range(2):
        right = extend_history(spark, root, staged(6, ("A", "Alpha", "Tech"), ("C", "Gamma", "Tech")), day(6))
        assert versions(right) == [("A", "Alpha", "Tech", 5, None), ("B", "Beta", None, 5, None), ("C", "Gamma", "Tech", 6, None)]
    later = extend_history(spark, root, staged(8, ("B", "Beta", "Energy")), day(8))
    assert versions(later) == [("A", "Alpha", "Tech", 5, None), ("B", "Beta", None, 5, 8), ("B", "Beta", "Energy", 8, None),
                               ("C", "Gamma", "Tech", 6, None)]


def test_news_after_a_mark_moves_only_keys_of_older_copies(spark, tmp_path):
    rows = [("A", "1", "2025-01-05", "2025-01-05"), ("A", "1", "2025-01-01", "2025-01-09"),  # an older copy arrived last
            ("A", "2", "2025-01-05", "2025-01-06"), ("A", "2", "2025-01-01", "2025-01-06"),  # arrived together
            (None, "3", "2025-01-05", "2025-01-05"), (None, "3", "2025-01-01", "2025-01-09"),
            (None, "4", "2025-01-06", None), ("B", "4", "2025-01-06", None), ("B", "4", "2025-01-01", None),
            ("B", "5", "2025-01-06", None), ("B", "5", "2025-01-01", "2025-01-02"), ("B", "6", "2025-01-03", "2025-01-03"),
            ("B", None, "2025-01-06", "2025-01-06"), ("B", "7", None, "2025-01-06")]
    texts = spark.createDataFrame(rows, "ticker string, id string, published string, fetched_at string")
    texts.selectExpr("ticker", "id", "id || published AS title", "'link' AS link", "'long text' AS summary",
                     "timestamp(published) AS published", "timestamp(fetched_at) AS fetched_at").write.parquet(f"{tmp_path}/news")
    items, mark = spark.read.parquet(f"{tmp_path}/news"), dt.datetime(2025, 1, 3)
    found = staging.stage_news_after(items, mark)
    expected = staging.stage_news(items).where(F.col("published_at") > F.lit(mark).cast("timestamp_ntz"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []
    assert staging.stage_news_after(items, None).count() == staging.stage_news(items).count()
    scans = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in x]
    assert {"summary" in x.split("ReadSchema")[1] for x in scans} == {False, True}
