"""Rule suites, bad rows and freshness on small hand-made batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockyard.operators import quality, reshape

T = dt.datetime(2026, 1, 2, 22, 0, 0)
QAT = dt.datetime(2026, 1, 2, 23, 0, 0)
BARS = ("ticker string, trade_date date, open double, high double, low double, close double, volume bigint, "
        "dividends double, stock_splits double, fetched_at timestamp")


def bar(ticker, day, o, h, lo, c, v, fetched=T):
    return (ticker, day, o, h, lo, c, v, 0.0, 0.0, fetched)


D = dt.date(2026, 1, 2)


def test_price_bounds_nulls_and_nan(spark):
    rows = [bar("A", D, 0.01, 1.0, 0.01, 0.5, 10),          # on the bound: passes
            bar("B", D, 0.009, 1.0, 0.005, 0.5, 10),         # open and low below 0.01
            bar("C", D, None, float("nan"), 0.5, 0.6, 10)]   # NULL open and NaN high: missing
    v = {r.ticker: r for r in quality.validate_price_batches(spark.createDataFrame(rows, BARS)).collect()}
    assert v["A"].passed and v["A"].failed_rules == []
    assert v["B"].failed_rules == ["expect_column_values_to_be_between:Open",
                                   "expect_column_values_to_be_between:Low"]
    assert v["C"].failed_rules == ["expect_column_values_to_not_be_null:Open"]


def test_bad_row_blamed_on_last_failed_rule(spark):
    rows = [bar("A", D, 1.0, 2.0, 0.5, None, -1), bar("A", dt.date(2026, 1, 1), 1.0, 2.0, 0.5, 1.5, 5)]
    bad = quality.price_bad_rows(spark.createDataFrame(rows, BARS), QAT).collect()
    assert len(bad) == 1
    assert (bad[0].failed_expectation, bad[0].failed_column) == ("expect_column_values_to_be_between", "Volume")
    assert bad[0].quarantined_at == QAT


def test_passing_batches_give_no_bad_rows(spark):
    rows = [bar("A", D, 1.0, 2.0, 0.5, 1.5, 5), bar("B", D, 1.0, 0.5, 0.7, 0.8, 5)]
    bad = quality.price_bad_rows(spark.createDataFrame(rows, BARS), QAT).collect()
    assert [(r.ticker, r.failed_column) for r in bad] == [("B", "multi-column")]


def test_ohlc_ignores_null_and_nan(spark):
    rows = [bar("A", D, float("nan"), 1.0, 2.0, None, 5), bar("B", D, 1.0, 0.9, 0.5, 0.8, 5)]
    out = quality.ohlc_violations(spark.createDataFrame(rows, BARS)).collect()
    assert [r.ticker for r in out] == ["B"]


def test_news_link_unique_within_batch_only(spark):
    schema = ("ticker string, id string, summary string, title string, link string, published timestamp, "
              "source string, fetched_at timestamp")
    # Made-up articles for the test.
    rows = [("A", "1", "s", "t", "L1", T, None, T), ("A", "2", "s", "t", "L1", T, None, T),
            ("A", "3", "s", None, "L2", T, None, T),
            ("B", "4", "s", "t", "L3", T, None, T), ("C", "5", "s", "t", "L3", T, None, T)]
    items = spark.createDataFrame(rows, schema)
    v = {r.ticker: r for r in quality.validate_news_batches(items).collect()}
    assert v["A"].failed_rules == ["expect_column_values_to_not_be_null:title",
                                   "expect_column_values_to_be_unique:link"]
    assert v["B"].passed and v["C"].passed
    bad = {r.id: r.failed_column for r in quality.news_bad_rows(items, QAT).collect()}
    assert bad == {"1": "link", "2": "link", "3": "title"}


def test_statement_mostly_rule(spark):
    schema = "ticker string, statement string, label string, confidence double, value double"
    base = [("A", "income", "x", 0.5, 1.0)] * 3
    one_missing = base + [("A", "income", "y", 0.5, None), ("A", "income", "z", 0.5, 2.0)]
    two_missing = base[:3] + [("A", "cash", "y", 0.5, None)] * 2 + [("A", "cash", "z", 0.5, 1.0)] * 3
    df = spark.createDataFrame(one_missing + two_missing, schema)
    rules = quality.statement_rules()
    v = {r.statement: r for r in quality.validate_suite(df, rules, quality.STATEMENT_BATCH).collect()}
    assert v["income"].passed  # 4 of 5 present: exactly 80%
    assert v["cash"].failed_rules == ["expect_column_values_to_not_be_null:value"]  # 3 of 5
    flagged = quality.flag_rows(df, rules, quality.STATEMENT_BATCH)
    verdict = quality.verdicts(flagged, rules, quality.STATEMENT_BATCH)
    bad = quality.bad_rows(flagged, verdict, rules, quality.STATEMENT_BATCH, ["ticker", "statement", "label"],
                           "source", "sec_edgar", QAT).collect()
    assert sorted(r.label for r in bad) == ["y", "y"]


def test_confidence_bounds_and_null_label(spark):
    schema = "ticker string, statement string, label string, confidence double, value double"
    rows = [("A", "income", None, 0.5, 1.0), ("A", "balance", "x", 1.2, 1.0), ("A", "cash", "x", None, 1.0)]
    v = {r.statement: r.failed_rules
         for r in quality.validate_suite(spark.createDataFrame(rows, schema), quality.statement_rules(),
                                         quality.STATEMENT_BATCH).collect()}
    assert v == {"income": ["expect_column_values_to_not_be_null:label"],
                 "balance": ["expect_column_values_to_be_between:confidence"], "cash": []}


def test_company_rules(spark):
    schema = "ticker string, fetched_at timestamp, payload string"
    # Made-up provider records for the test.
    good = '{"symbol": "AAA", "exchange": "X", "sector": "S", "industry": "I", "currentPrice": 5.0}'
    cheap = '{"symbol": "BBB", "exchange": "X", "sector": "S", "industry": "I", "currentPrice": 0}'
    text_price = '{"symbol": "CCC", "exchange": "X", "sector": "S", "industry": "I", "currentPrice": "5"}'
    rows = [("A", T, good), ("A", T, good), ("B", T, cheap), ("C", T, text_price), ("D", T, '{"symbol": '),
            ("E", T, "{}")]
    v = {r.ticker: r for r in quality.validate_company_batches(spark.createDataFrame(rows, schema)).collect()}
    assert v["A"].failed_rules == ["expect_column_values_to_be_unique:symbol"] and v["A"].row_count == 2
    assert v["B"].failed_rules == ["expect_column_values_to_be_between:currentPrice"]
    assert v["C"].passed
    assert v["D"].failed_rules[0] == "expect_column_values_to_not_be_null:symbol"
    assert len(v["E"].failed_rules) == 5  # every not-null rule; uniqueness and bounds pass when missing


def test_freshness_limits(spark):
    rows = [bar("A", dt.date(2025, 12, 30), 1.0, 2.0, 0.5, 1.5, 5),    # age 3: fresh
            bar("B", dt.date(2025, 12, 29), 1.0, 2.0, 0.5, 1.5, 5),    # age 4: stale
            bar("C", dt.date(2026, 1, 5), 1.0, 2.0, 0.5, 1.5, 5)]      # future: fresh
    f = {r.ticker: (r.age_days, r.stale) for r in quality.price_freshness(spark.createDataFrame(rows, BARS)).collect()}
    assert f == {"A": (3, False), "B": (4, True), "C": (-3, False)}


def test_unpivot_drops_null_and_nan(spark):
    schema = ("ticker string, statement string, label string, depth int, is_abstract boolean, is_total boolean, "
              "section string, confidence double, fy_2024 double, q2_2025_03_29 double, q1_2025_12_27 double, "
              "fetched_at timestamp")
    wide = spark.createDataFrame([("A", "income", "Revenue", 1, False, True, "R", 0.9, 5.0, None, float("nan"), T)],
                                 schema)
    rows = reshape.unpivot_statement(wide).collect()
    assert [(r.fiscal_year, r.value, r.year) for r in rows] == [("FY 2024", 5.0, 2024)]
    assert reshape.period_label("q2_2025_03_29") == ("Mar 29, 2025 (Q2)", 2025)
    assert reshape.period_label("q1_2025_12_07") == ("Dec 7, 2025 (Q1)", 2025)


def test_financials_freshness_uses_quarter_ends_only(spark):
    schema = ("ticker string, statement string, label string, depth int, is_abstract boolean, is_total boolean, "
              "section string, confidence double, fy_2025 double, q4_2025_08_01 double, fetched_at timestamp")
    wide = spark.createDataFrame([("A", "income", "x", 1, False, False, None, 0.9, 1.0, None, T),
                                  ("B", "income", "x", 1, False, False, None, 0.9, None, 1.0, T),
                                  ("C", "balance", "x", 1, False, False, None, 0.9, 1.0, None, T)], schema)
    long = reshape.unpivot_statement(wide)
    f = {r.ticker: (r.latest_period_end, r.stale)
         for r in quality.financials_freshness(long, wide, dt.date(2026, 1, 2)).collect()}
    assert f == {"A": (None, None), "B": (dt.date(2025, 8, 1), True), "C": (None, None)}


def test_stale_batches_are_rejected_whole_and_skip_their_suite(spark):
    old_fetch = dt.datetime(2026, 1, 2, 22, 0, 0)
    rows = [bar("S", dt.date(2025, 12, 20), 1.0, 2.0, 0.5, None, 5, old_fetch),      # stale batch, NULL close
            bar("S", dt.date(2025, 12, 19), 1.0, 2.0, 0.5, 1.5, 5, old_fetch),
            bar("F", dt.date(2026, 1, 2), 1.0, 2.0, 0.5, None, 5, old_fetch),        # fresh batch, NULL close
            bar("F", dt.date(2026, 1, 1), 1.0, 2.0, 0.5, 1.5, 5, old_fetch)]
    out = quality.price_quarantine(spark.createDataFrame(rows, BARS), QAT).collect()
    got = sorted((r.ticker, r.trade_date.day, r.failed_expectation, r.failed_column, r.quarantine_date.day)
                 for r in out)
    assert got == [("F", 2, "expect_column_values_to_not_be_null", "Close", 2),
                   ("S", 19, "freshness", "index", 20), ("S", 20, "freshness", "index", 20)]
