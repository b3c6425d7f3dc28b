"""Every table assertion finds the faults put into small tables, and the report and verdict say so."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from stockyard.operators import assertions

DAY = dt.date(2026, 1, 5)


@pytest.fixture(scope="module")
def faulty(spark):
    """Tables with a known number of violations each."""
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    return {
        "stage_prices": frame([("A", DAY, 1.0), ("A", DAY, 2.0), ("A", None, float("nan")), (None, DAY, None), (None, DAY, None)],
                              "ticker string, trade_date date, close_price double"),
        "stage_company": frame([("A", DAY, None, "Alpha"), ("B", DAY, "Tech", None), ("C", DAY, None, "Gamma")],
                               "ticker string, snapshot_date date, sector string, company_name string"),
        "stage_financials": frame([("A", 2024, "income", None)] * 3, "ticker string, fiscal_year int, statement string, label string"),
        "stage_news": frame([("A", "1", None), ("B", "1", None)], "ticker string, article_id string, published_at timestamp_ntz"),
        "company_metrics": frame([("A", DAY, "Tech", 600.0, 500.0), ("B", DAY, "Tech", -500.1, float("nan")), ("C", DAY, "Tech", None, None)],
                                 "ticker string, snapshot_date date, sector string, return_on_equity_pct double, profit_margin_pct double"),
        "financials_pivot": frame([], "ticker string, fiscal_year int"),
        "company_mart": frame([("A", "Tech"), ("A", "Tech"), (None, "Tech"), (None, "Tech")], "ticker string, sector string"),
        "health_score_mart": frame([("A", 10, "Strong"), ("B", 7, "Moderate"), ("C", 3, "Good"), ("D", None, "Weak"), ("E", 4, "Moderate")],
                                   "ticker string, total_score int, health_label string")}


VIOLATIONS = {
    ("not_null", "stage_prices", "ticker"): 2, ("not_null", "stage_prices", "trade_date"): 1, ("not_null", "stage_prices", "close_price"): 2,
    ("unique_combination", "stage_prices", "ticker,trade_date"): 2,
    ("not_null", "stage_company", "sector"): 2, ("not_null", "stage_company", "company_name"): 1,
    ("not_null", "stage_financials", "label"): 3, ("unique_combination", "stage_financials", "ticker,fiscal_year,statement,label"): 1,
    ("not_null", "stage_news", "published_at"): 2,
    ("accepted_range", "company_metrics", "return_on_equity_pct"): 2, ("accepted_range", "company_metrics", "profit_margin_pct"): 1,
    ("not_null", "company_mart", "ticker"): 2, ("unique", "company_mart", "ticker"): 1,
    ("not_null", "health_score_mart", "total_score"): 1, ("accepted_range", "health_score_mart", "total_score"): 1,
    ("accepted_values", "health_score_mart", "health_label"): 1, ("label_matches_score", "health_score_mart", "health_label"): 2}


def test_report_finds_every_fault(faulty):
    report = assertions.assertion_report(faulty)
    rows = report.collect()
    assert len(rows) == 36
    assert {(r.assertion, r.table_name, r.column_name): r.violations for r in rows if r.violations} == VIOLATIONS
    assert all(r.status == (r.severity if r.violations else "pass") for r in rows)
    assert {r.table_name for r in rows if r.severity == "warn"} == {"company_metrics", "health_score_mart"}
    verdict = assertions.verdict(report)
    assert (verdict.errors, verdict.warnings, verdict.failed) == (14, 3, True)
    assert not assertions.verdict(report.where("severity = 'warn'")).failed


def test_counts_observed_while_writing_are_the_same(spark, faulty):
    counted, expected = {}, assertions.assertion_report(faulty).collect()
    for name, table in faulty.items():
        watched, counted[name] = assertions.observed(table, name)
        watched.write.parquet(tempfile.mkdtemp(prefix="observed-", dir="/tmp") + "/table")
    assert sorted(assertions.assertion_report(faulty, counted).collect()) == sorted(expected)


def test_single_reports(faulty):
    found = lambda report: sum(r.violations for r in report.collect())
    of = lambda kind: sum(n for (assertion, *_), n in VIOLATIONS.items() if assertion.startswith(kind))
    assert found(assertions.not_null_violations(faulty)) == of("not_null")
    assert found(assertions.key_uniqueness_violations(faulty)) == of("unique")
    assert found(assertions.range_warnings(faulty)) == of("accepted_range")
    labels = assertions.health_label_violations(faulty["health_score_mart"]).collect()
    assert sorted((r.ticker, r.assertion) for r in labels) == [
        ("B", "label_matches_score"), ("C", "accepted_values"), ("C", "label_matches_score")]
