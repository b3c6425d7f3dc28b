"""Health score edge cases: thresholds, NULLs, sector rules and the rounding of k / n * 9."""

from __future__ import annotations

import pytest

from stockyard.operators.scoring import score_rows

COLUMNS = ("ticker string, sector string, profit_margin_pct double, return_on_equity_pct double, "
           "trailing_pe double, debt_to_equity double, quick_ratio double, dividend_yield double, "
           "revenue_growth_pct double, earnings_growth_pct double, free_cash_flow double")

PASS_ALL = (11.0, 16.0, 20.0, 50.0, 1.5, 2.0, 6.0, 6.0, 10.0)
ON_THRESHOLD = (10.0, 15.0, 25.0, 100.0, 1.0, 1.0, 5.0, 5.0, 0.0)
NONE = (None,) * 9


def score(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS)
    return {r.ticker: (r.total_score, r.health_label) for r in score_rows(df).collect()}


def test_all_pass_and_all_on_threshold(spark):
    out = score(spark, [("A", "Technology", *PASS_ALL), ("B", "Technology", *ON_THRESHOLD),
                        ("C", "Technology", *NONE), ("D", None, *PASS_ALL)])
    assert out == {"A": (9, "Strong"), "B": (0, "Weak"), "C": (0, "Weak"), "D": (9, "Strong")}


def test_missing_financials_scores_cash_zero(spark):
    out = score(spark, [("A", "Technology", *PASS_ALL[:8], None)])
    assert out["A"] == (8, "Strong")


@pytest.mark.parametrize("k,expected", [(1, (2, "Weak")), (3, (5, "Moderate")), (5, (8, "Strong"))])
def test_financial_services_counts_six(spark, k, expected):
    # The six counted tests are margin, return on equity, valuation, dividend and both growth rates.
    counted = [11.0, 16.0, 20.0, None, None, 2.0, 6.0, 6.0, None]
    idx = [0, 1, 2, 5, 6, 7]
    values = [None] * 9
    for i in idx[:k]:
        values[i] = counted[i]
    values[3], values[4], values[8] = 50.0, 1.5, 10.0  # not counted for this sector
    out = score(spark, [("F", "Financial Services", *values)])
    assert out["F"] == expected


@pytest.mark.parametrize("k,expected", [(2, (3, "Weak")), (3, (4, "Moderate")), (6, (8, "Strong"))])
def test_energy_counts_seven(spark, k, expected):
    counted_idx = [0, 1, 2, 5, 6, 7, 8]
    values = [None] * 9
    for i in counted_idx[:k]:
        values[i] = PASS_ALL[i]
    values[3], values[4] = 50.0, 1.5  # debt and liquidity are not counted for energy
    out = score(spark, [("E", "Energy", *values)])
    assert out["E"] == expected


def test_negative_pe_earns_its_point(spark):
    values = [None] * 9
    values[2] = -4.0
    assert score(spark, [("N", "Technology", *values)])["N"] == (1, "Weak")


def test_halves_round_up_in_double_precision(spark):
    # 5 of 6 counted flags: 5 / 6 * 9 = 7.5 in doubles, which rounds to 8.
    values = [11.0, 16.0, 20.0, None, None, 2.0, 6.0, None, None]
    assert score(spark, [("H", "Financial Services", *values)])["H"] == (8, "Strong")


def test_sector_match_is_exact(spark):
    # A lower-case sector name is an "other" sector and counts all nine tests.
    values = [11.0, 16.0, 20.0, None, None, 2.0, 6.0, 6.0, None]
    assert score(spark, [("L", "financial services", *values)])["L"] == (6, "Moderate")
