"""Physical plans: no Python on the row path, top-1 per key pre-limited before its shuffle, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest

from stockyard.operators import marts, quality, ratios, reshape, staging
from stockyard.plans import queries

RUN_TIME = dt.datetime(2026, 1, 2, 23)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def table(spark, sf001):
    return lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")


@pytest.mark.parametrize("plan", [
    lambda t: staging.stage_prices(t("price_bars")), lambda t: staging.stage_company(t("company_payloads")),
    lambda t: staging.company_metrics(staging.stage_company(t("company_payloads"))),
    lambda t: staging.stage_financials(t("statement_lines")), lambda t: staging.stage_news(t("news_items")),
    lambda t: reshape.pivot_financials(staging.stage_financials(t("statement_lines"))),
    lambda t: reshape.unpivot_statement(t("statement_wide")), lambda t: ratios.filing_ratios(t("statement_lines")),
    lambda t: marts.health_score_mart(staging.company_metrics(staging.stage_company(t("company_payloads"))),
                                      reshape.pivot_financials(staging.stage_financials(t("statement_lines")))),
    lambda t: quality.price_bad_rows(t("price_bars"), RUN_TIME), lambda t: quality.news_bad_rows(t("news_items"), RUN_TIME),
    lambda t: quality.company_bad_rows(t("company_payloads"), RUN_TIME)])
def test_no_python_on_row_path(table, plan):
    text = plan_text(plan(table))
    assert "Scan parquet" in text or "FileScan parquet" in text
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("stage, source", [
    (staging.stage_prices, "price_bars"), (staging.stage_company, "company_payloads"),
    (staging.stage_financials, "statement_lines"), (staging.stage_news, "news_items")])
def test_top_one_per_key_is_limited_before_the_shuffle(table, stage, source):
    below_exchange = plan_text(stage(table(source))).split("Exchange", 1)[1]
    assert "WindowGroupLimit" in below_exchange and "Partial" in below_exchange


def test_scans_read_only_needed_columns(spark, sf001):
    df = queries.price_freshness(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ticker:string,trade_date:date,fetched_at:timestamp>" in text


def test_universe_filter_reaches_scan(spark, sf001):
    text = plan_text(queries.restrict_to_universe(spark, sf001))
    assert "PushedFilters: [IsNotNull(ticker)]" in text


def test_no_forced_broadcast(spark, sf001):
    for df in (queries.health_score_mart(spark, sf001), queries.price_bad_rows(spark, sf001)):
        logical = df._jdf.queryExecution().analyzed().toString()
        assert "broadcast" not in logical.lower()
