"""Ratios computed from filed statements, per company and reporting period.

Only the line items that the ratios need leave the scan. Where a period holds one of them several times, the most confident
row counts. Growth compares a fiscal year with the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import not_missing
from stockyard.operators.windows import latest_per_key

# Line items as they are labelled in the named statement.
LINE_ITEMS = (
    ("revenue", "income", "Total Revenue"),
    ("net_income", "income", "Net Income (Loss) Attributable to Parent"),
    ("eps", "income", "Earnings Per Share, Basic"),
    ("equity", "balance", "Stockholders' Equity"),
    ("debt", "balance", "Long-Term Debt"),
    ("current_assets", "balance", "Assets, Current"),
    ("current_liabilities", "balance", "Liabilities, Current"),
    ("operating_cash", "cash", "Net Cash Provided by (Used in) Operating Activities"),
    ("capex", "cash", "Payments to Acquire Property, Plant, and Equipment"),
)

RATIO_COLUMNS = ("ticker", "period", "net_margin_pct", "return_on_equity_pct", "debt_to_equity_pct", "current_ratio",
                 "free_cash_flow", "revenue_growth_pct", "eps_growth_pct")


def line_items(lines: DataFrame) -> DataFrame:
    """One row per ticker and period, with the value of each line item or NULL."""
    wanted = [(F.col("statement") == statement) & (F.col("label") == label) for _, statement, label in LINE_ITEMS]
    known = lines.where(not_missing("value")).where(F.col("label").isin(*(label for *_, label in LINE_ITEMS)))
    best = latest_per_key(known, ["ticker", "fiscal_year", "statement", "label"],
                          [F.desc_nulls_last("confidence"), F.desc("value")])
    items = best.groupBy("ticker", "fiscal_year").agg(*[
        F.max(F.when(is_item, F.col("value"))).alias(name) for is_item, (name, *_) in zip(wanted, LINE_ITEMS)])
    periods = lines.select("ticker", "fiscal_year").distinct()
    return periods.join(items, ["ticker", "fiscal_year"], "left").withColumnRenamed("fiscal_year", "period")


def filing_ratios(lines: DataFrame) -> DataFrame:
    """Margin, return on equity, debt, liquidity, free cash flow and growth of every ticker and period.

    A missing operand or a divisor of zero gives NULL. Growth is known for a fiscal year (``FY 2024``) whose year before is
    there too, with a figure above zero.
    """
    year = F.regexp_extract("period", r"^FY (\d{4})$", 1).try_cast("int")
    by_year = Window.partitionBy("ticker").orderBy("year")
    share = lambda part, whole: F.try_divide(100 * F.col(part), F.col(whole))

    def growth(name: str) -> Column:
        base = F.lag(name).over(by_year)
        return F.when((F.lag("year").over(by_year) == F.col("year") - 1) & (base > 0), 100 * (F.col(name) - base) / base)

    return line_items(lines).withColumn("year", year).select(
        "ticker", "period", share("net_income", "revenue").alias("net_margin_pct"),
        share("net_income", "equity").alias("return_on_equity_pct"), share("debt", "equity").alias("debt_to_equity_pct"),
        F.try_divide("current_assets", "current_liabilities").alias("current_ratio"),
        (F.col("operating_cash") - F.col("capex")).alias("free_cash_flow"),
        growth("revenue").alias("revenue_growth_pct"), growth("eps").alias("eps_growth_pct"))
