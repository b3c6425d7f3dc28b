"""Reshaping statements: wide-by-period to long, and long to one row per ticker and fiscal year.

The melt is a single projection plus ``inline`` over an array of (label, year, value) structs, built from the
column names of the wide table; no shuffle. The pivot is one grouped aggregation of conditional maxima, which
Spark computes with a partial aggregation before its only shuffle.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import not_missing

STATEMENT_ID_COLUMNS = ("ticker", "statement", "label", "depth", "is_abstract", "is_total", "section",
                        "confidence")

LONG_STATEMENT_COLUMNS = STATEMENT_ID_COLUMNS + ("fiscal_year", "value", "year")

_ANNUAL = re.compile(r"^fy_(\d{4})$")
_QUARTER = re.compile(r"^q(\d)_(\d{4})_(\d{2})_(\d{2})$")
_YEAR = re.compile(r"(\d{4})")


def period_label(column: str) -> tuple[str, int | None]:
    """Period label and year named by a wide column: fy_2024 is 'FY 2024'; q2_2025_03_29 is
    'Mar 29, 2025 (Q2)'. Other names are kept as the label, with the first four-digit run as year."""
    m = _ANNUAL.match(column)
    if m:
        return f"FY {m.group(1)}", int(m.group(1))
    m = _QUARTER.match(column)
    if m:
        quarter, year, month, day = m.groups()
        return f"{calendar.month_abbr[int(month)]} {int(day)}, {year} (Q{quarter})", int(year)
    m = _YEAR.search(column)
    return column, (int(m.group(1)) if m else None)


def period_columns(wide: DataFrame, after: str = "confidence", exclude: Sequence[str] = ("fetched_at",)) -> list[str]:
    """The period columns of a wide statement: every column after ``after`` except ``exclude``."""
    names = wide.columns
    start = names.index(after) + 1
    return [c for c in names[start:] if c not in exclude]


def unpivot_statement(wide: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line item and period whose value is neither NULL nor NaN."""
    periods = period_columns(wide)
    cells = F.array(*[
        F.struct(F.lit(label).alias("fiscal_year"), F.col(c).cast("double").alias("value"),
                 F.lit(year).cast("int").alias("year"))
        for c, (label, year) in ((c, period_label(c)) for c in periods)])
    extra = [k for k in keep if k not in STATEMENT_ID_COLUMNS]
    long = wide.select(*STATEMENT_ID_COLUMNS, *extra, F.inline(cells))
    return long.where(not_missing("value")).select(*LONG_STATEMENT_COLUMNS, *extra)


# Pivot columns and the exact (case- and space-sensitive) statement labels they take their value from.
PIVOT_LABELS = (
    ("total_revenue", "Total Revenue"),
    ("net_income", "Net Income (Loss) Attributable to Parent"),
    ("operating_cash_flow", "Net Cash Provided by (Used in) Operating Activities"),
    ("capex", "Payments to Acquire Property, Plant, and Equipment"),
    ("total_assets", "Assets"),
    ("total_liabilities", "Liabilities"),
)

PIVOT_COLUMNS = ("ticker", "fiscal_year", "total_revenue", "net_income", "operating_cash_flow", "capex",
                 "free_cash_flow", "total_assets", "total_liabilities")


def pivot_financials(staged: DataFrame, labels: Sequence[tuple[str, str]] = PIVOT_LABELS) -> DataFrame:
    """Per ticker and fiscal year the greatest value of each pivot label, across all statements; a year with no
    matching label still gives a row. Free cash flow is operating cash flow minus capex."""
    aggs = [F.max(F.when(F.col("label") == F.lit(text), F.col("value"))).alias(name) for name, text in labels]
    pivot = staged.groupBy("ticker", "fiscal_year").agg(*aggs)
    pivot = pivot.withColumn("free_cash_flow", F.col("operating_cash_flow") - F.col("capex"))
    return pivot.select(*PIVOT_COLUMNS)
