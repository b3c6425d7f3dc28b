"""Operators on small made-up tables whose results are written out by hand, with ties, NULLs and missing parts."""

from __future__ import annotations

import datetime as dt

from stockyard.operators import marts, monitoring, planning, ratios, reshape, staging

D, T = dt.date, dt.datetime
NAN = float("nan")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


LINES = ("ticker string, statement string, label string, section string, confidence double, fiscal_year string, value double, year int")


def test_staged_prices_take_the_latest_fetch(spark):
    bar = lambda ticker, close, volume, hour: (ticker, D(2026, 1, 5), 1.0, 2.0, 0.5, close, volume, 0.0, 0.0, T(2026, 1, 5, hour))
    data = [bar("A", 1.5, 10, 20), bar("A", 1.6, 11, 22), bar("A", 1.6, 12, 22), bar("A", 1.6, 12, 22), bar("B", None, None, 20), bar("a", NAN, 1, 1)]
    bars = spark.createDataFrame(data, "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, "
                                       "dividends double, stock_splits double, fetched_at timestamp")
    assert str(rows(staging.stage_prices(bars), "ticker", "close_price", "volume")) == "[('A', 1.6, 12), ('B', None, None), ('a', nan, 1)]"


def test_staged_companies(spark):
    data = [("A", T(2026, 1, 5, 9), '{"longName": "Old", "currentPrice": 1}'),
            ("A", T(2026, 1, 5, 10), '{"longName": "Alpha", "currentPrice": 2.5, "returnOnEquity": 0.125, "totalRevenue": 12}'),
            ("A", T(2026, 1, 5, 11), '{"longName": "Cut off'), ("A", T(2026, 1, 6, 9), '{"longName": null}'), ("B", T(2026, 1, 6, 9), "[]")]
    staged = staging.stage_company(spark.createDataFrame(data, "ticker string, fetched_at timestamp, payload string"))
    assert rows(staged, "ticker", "snapshot_date", "company_name", "current_price", "revenue") == [
        ("A", D(2026, 1, 5), "Alpha", 2.5, 12), ("A", D(2026, 1, 6), None, None, None)]
    metrics = staging.company_metrics(staged)
    assert rows(metrics, "snapshot_date", "return_on_equity_pct") == [(D(2026, 1, 5), 12.5), (D(2026, 1, 6), None)]
    assert rows(marts.company_mart(metrics), "ticker", "snapshot_date") == [("A", D(2026, 1, 6))]


def test_best_confidence_and_pivot(spark):
    revenue = lambda period, value, confidence, section="s": ("A", "income", "Total Revenue", section, confidence, period, value, 2024)
    lines = spark.createDataFrame([
        revenue("FY 2024", 100.0, 0.9), revenue("Mar 30, 2024 (Q1)", 20.0, 0.9), revenue("Jun 29, 2024 (Q2)", 25.0, 0.9),
        revenue("Jun 29, 2024 (Q2)", 26.0, 0.9), revenue("FY 2024", 500.0, None),
        ("A", "cash", "Net Cash Provided by (Used in) Operating Activities", None, 0.5, "FY 2024", 9.0, 2024),
        ("A", "cash", "Net Cash Provided by (Used in) Operating Activities", None, 0.4, "FY 2024", 99.0, 2024),
        ("A", "cash", "Payments to Acquire Property, Plant, and Equipment", None, 0.5, "FY 2024", 4.0, 2024),
        ("A", "cash", "Net Cash Provided by (Used in) Operating Activities", None, 0.5, "FY 2023", 7.0, 2023),
        ("B", "balance", "Something else", None, 0.5, "FY 2022", 1.0, 2022)], LINES)
    staged = staging.stage_financials(lines)
    assert rows(staged.where("label = 'Total Revenue'"), "fiscal_year", "value", "confidence_score") == [(2024, 26.0, 0.9)]
    pivot = reshape.pivot_financials(staged)
    assert rows(pivot, "ticker", "fiscal_year", "total_revenue", "operating_cash_flow", "capex", "free_cash_flow") == [
        ("A", 2023, None, 7.0, None, None), ("A", 2024, 26.0, 9.0, 4.0, 5.0), ("B", 2022, None, None, None, None)]
    companies = spark.createDataFrame([("A",), ("C",)], "ticker string")
    assert rows(marts.join_latest_financials(companies, pivot)) == [("A", 5.0), ("C", None)]


def test_filing_ratios(spark):
    item = lambda period, statement, label, value, confidence=0.9: ("A", statement, label, None, confidence, period, value, 2024)
    year = lambda n, revenue, eps: [item(f"FY {n}", "income", "Total Revenue", revenue),
                                    item(f"FY {n}", "income", "Earnings Per Share, Basic", eps)]
    lines = spark.createDataFrame([
        *year(2021, 50.0, 1.0), *year(2023, 100.0, -1.0), *year(2024, 150.0, 2.0),
        item("FY 2024", "income", "Total Revenue", 999.0, None), item("FY 2024", "income", "Total Revenue", NAN, 1.0),
        item("FY 2024", "income", "Net Income (Loss) Attributable to Parent", 15.0),
        item("FY 2024", "balance", "Stockholders' Equity", 0.0), item("FY 2024", "balance", "Long-Term Debt", 5.0),
        item("FY 2024", "balance", "Assets, Current", 30.0), item("FY 2024", "balance", "Liabilities, Current", 20.0),
        item("Mar 30, 2024 (Q1)", "income", "total revenue", 1.0)], LINES)
    assert rows(ratios.filing_ratios(lines)) == [
        ("A", "FY 2021", None, None, None, None, None, None, None), ("A", "FY 2023", None, None, None, None, None, None, None),
        ("A", "FY 2024", 10.0, None, None, 1.5, None, 50.0, None),
        ("A", "Mar 30, 2024 (Q1)", None, None, None, None, None, None, None)]


def test_refresh_plan(spark):
    universe = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), ("D",), (None,)], "ticker string")
    bars = spark.createDataFrame([("A", D(2025, 12, 30)), ("A", D(2025, 12, 29)), ("B", D(2026, 1, 1)), ("C", D(2026, 1, 4)), ("X", D(2025, 1, 1))],
                                 "ticker string, trade_date date")
    last = planning.last_loaded(bars)
    assert rows(last)[0] == ("A", D(2025, 12, 30))
    assert rows(planning.plan_price_refresh(universe, last, D(2026, 1, 2))) == [
        ("A", D(2025, 12, 30), "fetch", D(2025, 12, 31), D(2026, 1, 2)), ("B", D(2026, 1, 1), "skip", None, None),
        ("C", D(2026, 1, 4), "skip", None, None), ("D", None, "backfill", D(2024, 1, 2), D(2026, 1, 2))]


def test_latest_dates_and_summary(spark):
    bars = spark.createDataFrame([("A", D(2026, 1, 2)), ("A", D(2026, 1, 1))], "ticker string, trade_date date")
    news = spark.createDataFrame([("A", T(2026, 1, 2, 23, 30)), ("B", None)], "ticker string, published timestamp")
    long = spark.createDataFrame([("A", "income", "Mar 29, 2025 (Q2)"), ("A", "income", "Jun 28, 2025 (Q3)"), ("A", "cash", "Sep 27, 2025 (Q4)"),
                                  ("B", "income", "FY 2024")], "ticker string, statement string, fiscal_year string")
    wide = spark.createDataFrame([("A",), ("B",)], "ticker string")
    assert rows(monitoring.latest_data_date(bars, news, long, wide)) == [
        ("A", "rss_news", D(2026, 1, 2)), ("A", "sec_edgar", D(2025, 6, 28)), ("A", "yahoo_finance", D(2026, 1, 2)),
        ("B", "rss_news", None), ("B", "sec_edgar", None)]
    status = spark.createDataFrame([("A", "s", "succeeded"), ("B", "s", "errored"), ("C", "s", "quarantined"), ("D", "s", "errored")],
                                   "ticker string, source string, status string")
    assert rows(monitoring.ingestion_summary(status)) == [("s", 4, 1, 1, 2)]


def test_stock_pages(spark):
    company = spark.createDataFrame([(t, f"{t} Inc", "Tech", 5.0, 20.0, 7, 0.5) for t in ("A", "B", "C")],
                                    "ticker string, company_name string, sector string, current_price double, trailing_pe double, "
                                    "revenue bigint, trailing_eps double")
    scores = spark.createDataFrame([("A", 8, "Strong")], "ticker string, total_score int, health_label string")
    prices = spark.createDataFrame([("A", D(2026, 1, 2), 2.0), ("A", D(2025, 12, 1), 1.0), ("A", D(2026, 1, 1), None), ("A", D(2026, 1, 3), NAN)],
                                   "ticker string, trade_date date, close_price double")
    article = lambda name, day, hour=0: ("A", name, T(2026, 1, day, hour), f"news {name}", None, None, None)
    news = spark.createDataFrame([article("f", 1), article("e", 2), article("d", 2), article("c", 1, 5), article("b", 1, 4), article("a", 1, 3), article("x", 3)],
                                 "ticker string, article_id string, published_at timestamp_ntz, headline string, summary string, "
                                 "source_name string, source_link string")
    universe = spark.createDataFrame([("A",), ("A",), ("B",), ("Z",)], "ticker string")
    pages = {r.ticker: r for r in marts.stock_pages(universe, company, scores, prices, news, T(2026, 1, 3)).collect()}
    assert set(pages) == {"A", "B"} and pages["A"].health_label == "Strong"
    assert [tuple(x) for x in pages["A"].price_chart] == [(D(2025, 12, 1), 1.0), (D(2026, 1, 2), 2.0)]
    assert [x.headline for x in pages["A"].recent_news] == ["news d", "news e", "news c", "news b", "news a"]
    assert (pages["B"].total_score, pages["B"].price_chart, pages["B"].recent_news) == (None, [], [])
