"""Marts: the latest company view, the health score and the serving projections.

Both sides of the health-score join are reduced to one row per ticker before joining (latest snapshot, latest
fiscal year), so the join is one-to-one on ticker. No broadcast is forced: adaptive execution broadcasts the
financial side at run time when it is small and keeps a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import not_missing
from stockyard.operators.scoring import health_checks, score_rows
from stockyard.operators.windows import latest_per_key


def company_mart(metrics: DataFrame) -> DataFrame:
    """The latest company metrics row of every ticker, all columns unchanged."""
    return latest_per_key(metrics, ["ticker"], [F.col("snapshot_date").desc()]).select(*metrics.columns)


def latest_financials(pivot: DataFrame) -> DataFrame:
    """The pivot row of each ticker's greatest fiscal year."""
    dated = pivot.where(F.col("fiscal_year").isNotNull())
    return latest_per_key(dated, ["ticker"], [F.col("fiscal_year").desc()])


def join_latest_financials(company: DataFrame, pivot: DataFrame) -> DataFrame:
    """Left join of company rows to their ticker's latest fiscal year; companies without financials stay."""
    fin = latest_financials(pivot).select("ticker", "free_cash_flow")
    return company.join(fin, on="ticker", how="left")


HEALTH_COLUMNS = ("ticker", "total_score", "health_label")


def health_score_mart(metrics: DataFrame, pivot: DataFrame) -> DataFrame:
    """Sector-adjusted 0-9 health score and label per ticker."""
    scored = score_rows(join_latest_financials(company_mart(metrics), pivot))
    return scored.select(*HEALTH_COLUMNS)


def health_check_report(metrics: DataFrame, pivot: DataFrame) -> DataFrame:
    """Nine rows per ticker: each test of the health score with its value, its result and whether it counts."""
    return health_checks(join_latest_financials(company_mart(metrics), pivot))


def health_score_history(metrics: DataFrame, pivot: DataFrame) -> DataFrame:
    """The health score of every ticker and snapshot day, against the ticker's latest fiscal year."""
    scored = score_rows(join_latest_financials(metrics, pivot))
    return scored.select("ticker", "snapshot_date", "total_score", "health_label")


def price_history_mart(staged_prices: DataFrame) -> DataFrame:
    """Staged daily bars of every ticker, for serving."""
    return staged_prices.select("ticker", "trade_date", "open_price", "high_price", "low_price", "close_price",
                                "volume")


def news_mart(staged_news: DataFrame) -> DataFrame:
    """Staged articles per ticker, for serving."""
    return staged_news.select("ticker", "article_id", "published_at", "headline", "source_name", "source_link")


def screen_companies(mart: DataFrame, scores: DataFrame, sector: str, name_term: str,
                     budget: float) -> DataFrame:
    """Companies of one sector whose name contains a term (ignoring case) and whose share price is within
    budget, with their health score."""
    picked = mart.where((F.col("sector") == F.lit(sector))
                        & F.lower(F.col("company_name")).contains(F.lower(F.lit(name_term)))
                        & (F.col("current_price") <= F.lit(float(budget))))
    return (picked.join(scores, on="ticker", how="left")
                  .select("ticker", "company_name", "sector", "current_price", "market_cap", "total_score",
                          "health_label"))


def sector_health_summary(mart: DataFrame, scores: DataFrame) -> DataFrame:
    """Tickers and mean score per sector and health label (a NULL sector is one group)."""
    joined = mart.select("ticker", "sector").join(scores, on="ticker", how="inner")
    return (joined.groupBy("sector", "health_label")
                  .agg(F.count(F.lit(1)).alias("tickers"),
                       F.avg(F.col("total_score").cast("double")).alias("mean_score")))


RECENT_ARTICLES = 5
PAGE_COLUMNS = ("ticker", "company_name", "sector", "current_price", "trailing_pe", "revenue", "trailing_eps",
                "total_score", "health_label", "price_chart", "recent_news")


def stock_pages(universe: DataFrame, company: DataFrame, scores: DataFrame, staged_prices: DataFrame, staged_news: DataFrame,
                news_before: dt.datetime) -> DataFrame:
    """One row per configured ticker with everything its page shows: header, key figures, score, price chart and news.

    The chart lists all closing prices by date; a ticker has one a trading day, which bounds the list. The news are the
    newest articles published before ``news_before``, newest first. Both lists are empty, not NULL, without entries.
    """
    tracked = company.join(universe.select("ticker").distinct(), "ticker", "left_semi")
    charts = (staged_prices.where(not_missing("close_price")).groupBy("ticker")
              .agg(F.sort_array(F.collect_list(F.struct("trade_date", "close_price"))).alias("price_chart")))
    newest = Window.partitionBy("ticker").orderBy(F.desc("published_at"), "article_id")
    article = F.struct("published_at", "headline", "summary", "source_name", "source_link").alias("article")
    recent = (staged_news.where(F.col("published_at") < F.lit(news_before).cast("timestamp_ntz"))
              .withColumn("place", F.row_number().over(newest)).where(F.col("place") <= RECENT_ARTICLES)
              .groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("place", article))).alias("ranked")))
    news = recent.select("ticker", F.transform("ranked", lambda x: x["article"]).alias("recent_news"))
    pages = tracked.join(scores, "ticker", "left").join(charts, "ticker", "left").join(news, "ticker", "left")
    empty = {c: F.coalesce(c, F.array().cast(pages.schema[c].dataType)) for c in ("price_chart", "recent_news")}
    return pages.withColumns(empty).select(*PAGE_COLUMNS)
