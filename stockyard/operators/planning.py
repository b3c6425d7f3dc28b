"""Planning the next fetch: which date range each configured ticker needs, from what is already stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.monitoring import configured

BACKFILL_MONTHS = 24


def last_loaded(bars: DataFrame) -> DataFrame:
    """Latest stored trade date per ticker."""
    return bars.groupBy("ticker").agg(F.max("trade_date").alias("last_date"))


def plan_price_refresh(universe: DataFrame, last: DataFrame, as_of: dt.date,
                       backfill_months: int = BACKFILL_MONTHS) -> DataFrame:
    """Per configured ticker: 'backfill' two years without history; else fetch from the day after the last
    stored bar up to ``as_of``, or 'skip' when that day is on or after ``as_of``."""
    today = F.lit(as_of)
    start = F.date_add(F.col("last_date"), 1)
    plan = configured(universe).join(last, on="ticker", how="left")
    action = (F.when(F.col("last_date").isNull(), F.lit("backfill"))
               .when(start >= today, F.lit("skip"))
               .otherwise(F.lit("fetch")))
    start_date = (F.when(F.col("last_date").isNull(), F.add_months(today, -backfill_months))
                   .when(start < today, start))
    end_date = F.when(F.col("last_date").isNull() | (start < today), today)
    return plan.select("ticker", "last_date", action.alias("action"), start_date.alias("start_date"),
                       end_date.alias("end_date"))
