"""Consecutive runs of the refresh chains: what they load, leave out, resume and report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard.operators import incremental, reshape, staging
from stockyard.plans import chains, loads
from stockyard.session import new_work_dir
from stockyard.sources.sinks import file_system, read_partitioned_table
from tests.helpers import normalized

CUTOFF = "2025-12-15 00:00:00"
RUN_TIME = dt.datetime(2026, 1, 2, 23)


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """Everything landed for a few tickers."""
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    universe = read("universe").where(F.col("ticker") == F.upper("ticker")).select("ticker").distinct().orderBy("ticker").limit(4)
    few = [r.ticker for r in universe.collect()]
    names = ("price_bars", "company_payloads", "statement_wide", "statement_lines", "news_items", "news_feeds", "universe")
    found = {name: read(name).where(F.col("ticker").isin(few)) for name in names}
    found["price_bars"] = found["price_bars"].where("trade_date >= '2025-12-01'")
    found["news_items"] = found["news_items"].where("published >= '2025-12-20' or published is null")
    return found


def log_of(frame):
    rows = frame.collect()
    assert rows[-1].step == "run"
    return {(r.step, r.table_name): r.note for r in rows}, rows[-1].note


def weekday_run(spark, warehouse, landed, day, before=None):
    seen = lambda name: landed[name] if before is None else landed[name].where(F.col("fetched_at") < F.lit(before).cast("timestamp"))
    pivot = reshape.pivot_financials(staging.stage_financials(landed["statement_lines"]))
    return log_of(chains.run_prices_company(spark, warehouse, seen("price_bars"), seen("company_payloads"), landed["universe"],
                                            pivot, day, RUN_TIME))


def test_weekday_runs_load_what_is_new_and_survive_a_misplaced_file(spark, landed):
    warehouse = new_work_dir(spark, "warehouse-test")
    weekday_run(spark, warehouse, landed, dt.date(2025, 12, 14), CUTOFF)
    misplaced = f"{warehouse}/bronze/stock_prices/year=2025/month=12"
    spark.range(1).coalesce(1).write.mode("append").parquet(misplaced)
    prices = lambda: read_partitioned_table(spark, f"{warehouse}/silver/stg_stock_prices", expected.schema)
    cutoff = F.lit(CUTOFF).cast("timestamp")
    expected = loads.incremental_load(
        spark, new_work_dir(spark, "expected"), staging.stage_prices(landed["price_bars"].where(F.col("fetched_at") < cutoff)),
        staging.stage_prices(landed["price_bars"]), "trade_date", ["ticker", "trade_date"], loads.month_of("trade_date"))
    stale = prices().count()

    log, outcome = weekday_run(spark, warehouse, landed, dt.date(2026, 1, 2))
    assert log["audit", "stock_prices"] == "blocked" and outcome.endswith(" without stock_prices")
    assert log["dataset", "company_info"] == "loaded" and ("assert", "assertion_report") in log
    assert prices().count() == stale
    newest = spark.read.parquet(f"{warehouse}/gold/mart_company").agg(F.max("snapshot_date")).first()[0]
    assert newest > dt.date(2025, 12, 15)

    # Once the file is gone, repeating the run loads prices only.
    fs, folder = file_system(spark, misplaced)
    for status in fs.listStatus(folder):
        if status.isFile():
            fs.delete(status.getPath(), False)
    log, _ = weekday_run(spark, warehouse, landed, dt.date(2026, 1, 2))
    assert log["audit", "stock_prices"] == "ok" and log["dataset", "stock_prices"] == log["dataset", "company_info"] == "loaded"
    assert normalized(prices().collect()) == normalized(expected.collect())
    history = loads.read_version(spark, f"{warehouse}/silver/company_scd", incremental.company_history(
        staging.stage_company(landed["company_payloads"])).schema)
    assert history.where("valid_to is null").groupBy("ticker").count().where("count > 1").isEmpty()


def test_weekly_runs(spark, landed):
    warehouse = new_work_dir(spark, "warehouse-test")
    metrics = staging.company_metrics(staging.stage_company(landed["company_payloads"]))
    run = lambda day: log_of(chains.run_financials(spark, warehouse, landed["statement_wide"], landed["statement_lines"],
                                                   landed["universe"], metrics, day, RUN_TIME))
    run(dt.date(2025, 12, 29))
    scores = lambda: normalized(spark.read.parquet(f"{warehouse}/gold/mart_health_score").collect())
    first = scores()
    log, _ = run(dt.date(2026, 1, 5))
    assert log["dataset", "financials"] == "loaded" and scores() == first


def test_news_runs_keep_one_row_per_article(spark, landed):
    warehouse = new_work_dir(spark, "warehouse-test")
    feeds, noon = landed["news_feeds"], F.lit("2026-01-01 12:00:00").cast("timestamp")
    run = lambda feeds, at: log_of(chains.run_news(spark, warehouse, feeds, landed["news_items"], landed["universe"], at))
    run(feeds.where(F.col("fetched_at") < noon), dt.datetime(2026, 1, 1, 12))
    log, outcome = run(feeds, RUN_TIME)
    assert log["dataset", "news"] == "loaded"
    assert (outcome == "failed") == (not log["assert", "assertion_report"].startswith("0 failing"))
    staged = read_partitioned_table(spark, f"{warehouse}/silver/stg_news", staging.stage_news(landed["news_items"]).schema)
    assert staged.groupBy("ticker", "article_id").count().where("count > 1").isEmpty()
    assert staged.where("ticker is null").isEmpty()
