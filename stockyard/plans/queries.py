"""Named jobs over the landed tables under one root folder.

Every job takes ``(spark, root)``, reads the landed tables it needs from ``root`` and returns a DataFrame. Jobs
that stand for a table (staged tables, marts, incremental loads, landing, streaming) write it under a fresh folder
below the session's checkpoint root and return the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import marts, peers, quality, ratios, reshape, sentiment, staging, stories, trends
from stockyard.session import configure, new_work_dir
from stockyard.sources.payloads import parse_company_payload as parse_payloads
from stockyard.sources.sinks import replace_table
from stockyard.sources.tables import read_table
from stockyard.sources.tables import restrict_to_universe as semi_join_universe

# The run the jobs describe: the last daily run of the landed period.
AS_OF = dt.date(2026, 1, 2)
QUARANTINED_AT = dt.datetime(2026, 1, 2, 23, 0, 0)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def _stored(table: DataFrame, name: str) -> DataFrame:
    """Write a job's table in full and return it read back."""
    path = new_work_dir(table.sparkSession, name)
    replace_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# ---- staged tables -------------------------------------------------------------------------------------------

def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Staged daily prices: one row per ticker and trade day, the latest fetch winning."""
    return _stored(staging.stage_prices(_t(spark, root, "price_bars")), "stg_stock_prices")


def stage_company(spark: SparkSession, root: str) -> DataFrame:
    """Staged company rows: one typed row per ticker and UTC fetch day from the JSON records."""
    return _stored(staging.stage_company(_t(spark, root, "company_payloads")), "stg_company_info")


def stage_financials(spark: SparkSession, root: str) -> DataFrame:
    """Staged statements: the best-confidence row per ticker, statement, line item and fiscal year."""
    return _stored(staging.stage_financials(_t(spark, root, "statement_lines")), "stg_financials")


def stage_news(spark: SparkSession, root: str) -> DataFrame:
    """Staged news: one row per ticker and article (id, else link), the latest-arrived copy winning."""
    return _stored(staging.stage_news(_t(spark, root, "news_items")), "stg_news")


def company_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Staged company rows with margins, returns and growth rescaled to percentages."""
    return _stored(staging.company_metrics(stage_company(spark, root)), "int_company_metrics")


def financials_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Six line items and free cash flow per ticker and fiscal year."""
    return _stored(reshape.pivot_financials(stage_financials(spark, root)), "int_financials_pivot")


# ---- marts ---------------------------------------------------------------------------------------------------

def company_mart(spark: SparkSession, root: str) -> DataFrame:
    """The latest company metrics row of every ticker."""
    return _stored(marts.company_mart(company_metrics(spark, root)), "mart_company")


def health_score_mart(spark: SparkSession, root: str) -> DataFrame:
    """Sector-adjusted 0-9 health score and label per ticker."""
    return _stored(marts.health_score_mart(company_metrics(spark, root), financials_pivot(spark, root)), "mart_health_score")


def health_score_history(spark: SparkSession, root: str) -> DataFrame:
    """The health score of every ticker and snapshot day, to follow how it moves."""
    return marts.health_score_history(company_metrics(spark, root), financials_pivot(spark, root))


def health_check_report(spark: SparkSession, root: str) -> DataFrame:
    """The nine checks behind every ticker's health score: value, result and whether the sector counts it."""
    return marts.health_check_report(company_metrics(spark, root), financials_pivot(spark, root))


def filing_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Profitability, liquidity, debt, cash flow and growth per company and period, from its filings."""
    return ratios.filing_ratios(_t(spark, root, "statement_lines"))


def stock_pages(spark: SparkSession, root: str) -> DataFrame:
    """The serving table behind the stock pages: header, figures, score, price chart and news per configured ticker."""
    metrics = company_metrics(spark, root)
    pages = marts.stock_pages(
        _t(spark, root, "universe"), marts.company_mart(metrics), marts.health_score_mart(metrics, financials_pivot(spark, root)),
        staging.stage_prices(_t(spark, root, "price_bars")), staging.stage_news(_t(spark, root, "news_items")),
        dt.datetime.combine(AS_OF + dt.timedelta(days=1), dt.time()))
    return _stored(pages, "mart_stock_pages")


def price_history_mart(spark: SparkSession, root: str) -> DataFrame:
    """Staged daily bars of every ticker, for serving."""
    return _stored(marts.price_history_mart(stage_prices(spark, root)), "mart_price_history")


def news_mart(spark: SparkSession, root: str) -> DataFrame:
    """Staged articles per ticker, for serving."""
    return _stored(marts.news_mart(stage_news(spark, root)), "mart_news")


def price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, 52-week range and 52-week change behind every bar of the price chart."""
    return trends.price_trends(staging.stage_prices(_t(spark, root, "price_bars")))


def news_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """How the share price moved around each article."""
    return trends.news_price_reaction(staging.stage_news(_t(spark, root, "news_items")),
                                      staging.stage_prices(_t(spark, root, "price_bars")))


def news_stories(spark: SparkSession, root: str) -> DataFrame:
    """Articles grouped into stories, each with all companies concerned."""
    return stories.news_stories(spark, stage_news(spark, root), new_work_dir(spark, "stories"))


def news_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every article rated as good, neutral or bad news for its company."""
    return sentiment.rate_news(staging.stage_news(_t(spark, root, "news_items")))


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every company's valuation, profitability, debt, yield and growth beside its sector's."""
    return peers.peer_comparison(marts.company_mart(company_metrics(spark, root)))


SCREEN_SECTOR = "Technology"
SCREEN_NAME_TERM = "vor"
SCREEN_BUDGET = 50.0


def screen_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies of one sector whose name contains a term and whose price fits a budget, with score."""
    metrics = company_metrics(spark, root)
    return marts.screen_companies(marts.company_mart(metrics),
                                  marts.health_score_mart(metrics, financials_pivot(spark, root)),
                                  SCREEN_SECTOR, SCREEN_NAME_TERM, SCREEN_BUDGET)


def sector_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ticker counts and mean score per sector and health label."""
    metrics = company_metrics(spark, root)
    return marts.sector_health_summary(marts.company_mart(metrics),
                                       marts.health_score_mart(metrics, financials_pivot(spark, root)))


# ---- parsing and reshaping -----------------------------------------------------------------------------------

def restrict_to_universe(spark: SparkSession, root: str) -> DataFrame:
    """Landed price bars of configured tickers only (exact ticker text)."""
    return semi_join_universe(_t(spark, root, "price_bars"), _t(spark, root, "universe"))


def parse_company_payload(spark: SparkSession, root: str) -> DataFrame:
    """One typed row of identifying and validated keys per fetched company record."""
    return parse_payloads(_t(spark, root, "company_payloads"))


def unpivot_statement(spark: SparkSession, root: str) -> DataFrame:
    """Wide statements melted to one row per line item and period with a value."""
    return reshape.unpivot_statement(_t(spark, root, "statement_wide"))


# ---- quality -------------------------------------------------------------------------------------------------

def validate_price_batches(spark: SparkSession, root: str) -> DataFrame:
    """Price rule suite per ticker and fetch day: failing rules and verdict."""
    return quality.validate_price_batches(_t(spark, root, "price_bars"))


def validate_company_batches(spark: SparkSession, root: str) -> DataFrame:
    """Company rule suite per fetched record: failing rules and verdict."""
    return quality.validate_company_batches(_t(spark, root, "company_payloads"))


def validate_news_batches(spark: SparkSession, root: str) -> DataFrame:
    """News rule suite per ticker and fetch day: failing rules and verdict."""
    return quality.validate_news_batches(_t(spark, root, "news_items"))


def validate_statement_batches(spark: SparkSession, root: str) -> DataFrame:
    """Statement rule suite per ticker and statement over the melted rows."""
    wide = _t(spark, root, "statement_wide")
    return quality.validate_statement_batches(reshape.unpivot_statement(wide), wide)


def price_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Price rows of failed batches that break a failed rule, ready for quarantine."""
    return quality.price_bad_rows(_t(spark, root, "price_bars"), QUARANTINED_AT)


def company_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Company records that break a failed rule, ready for quarantine."""
    return quality.company_bad_rows(_t(spark, root, "company_payloads"), QUARANTINED_AT)


def news_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """News rows that break a failed rule, ready for quarantine."""
    return quality.news_bad_rows(_t(spark, root, "news_items"), QUARANTINED_AT)


def statement_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Melted statement rows that break a failed rule, ready for quarantine."""
    return quality.statement_bad_rows(reshape.unpivot_statement(_t(spark, root, "statement_wide")),
                                      QUARANTINED_AT)


def ohlc_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every bar whose low or high contradicts its open or close."""
    return quality.ohlc_violations(_t(spark, root, "price_bars"))


def price_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest bar per ticker and fetch day, and whether it is older than three days."""
    return quality.price_freshness(_t(spark, root, "price_bars")).drop("row_count")


def news_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest publication day per ticker and fetch day, and whether it is older than three days."""
    return quality.news_freshness(_t(spark, root, "news_items")).drop("row_count")


def financials_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest income quarter end per ticker, and whether it is older than 120 days."""
    wide = _t(spark, root, "statement_wide")
    return quality.financials_freshness(reshape.unpivot_statement(wide), wide, AS_OF).drop("income_rows")


def quarantine_stale_batches(spark: SparkSession, root: str) -> DataFrame:
    """Whole batches rejected as stale, with their labels and quarantine dates."""
    wide = _t(spark, root, "statement_wide")
    return _stored(quality.quarantine_stale_batches(_t(spark, root, "price_bars"), _t(spark, root, "news_items"),
                                            reshape.unpivot_statement(wide), wide, AS_OF), "quarantine_stale")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined row and ticker counts by source and failed rule."""
    parts = [price_bad_rows(spark, root).select("ticker", "source", "failed_expectation", "failed_column"),
             company_bad_rows(spark, root).select("ticker", "source", "failed_expectation", "failed_column"),
             statement_bad_rows(spark, root).select("ticker", "source", "failed_expectation", "failed_column"),
             news_bad_rows(spark, root).select("ticker", F.col("quarantine_source").alias("source"),
                                               "failed_expectation", "failed_column")]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return (rows.groupBy("source", "failed_expectation", "failed_column")
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers")))


def latest_data_date(spark: SparkSession, root: str) -> DataFrame:
    """Newest data date per ticker and source."""
    from stockyard.operators.monitoring import latest_data_date as latest

    wide = _t(spark, root, "statement_wide")
    return latest(_t(spark, root, "price_bars"), _t(spark, root, "news_items"),
                  reshape.unpivot_statement(wide), wide)



# ---- planning, layout and monitoring -------------------------------------------------------------------------

def price_refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    """Next price fetch per configured ticker: backfill, skip or fetch from the day after the last bar."""
    from stockyard.operators.planning import last_loaded, plan_price_refresh

    return plan_price_refresh(_t(spark, root, "universe"), last_loaded(_t(spark, root, "price_bars")), AS_OF)


def _status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per configured ticker and source."""
    from stockyard.operators.monitoring import source_status

    wide = _t(spark, root, "statement_wide")
    return source_status(_t(spark, root, "universe"), _t(spark, root, "price_bars"),
                         _t(spark, root, "company_payloads"), _t(spark, root, "news_items"),
                         reshape.unpivot_statement(wide), wide, AS_OF)


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source, how many configured tickers succeeded, were quarantined or errored."""
    from stockyard.operators.monitoring import ingestion_summary as summary

    return summary(_status(spark, root))


def universe_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Landed tickers that are not configured, and configured tickers that never landed."""
    from stockyard.operators.monitoring import LANDED_SOURCES, universe_mismatch as mismatch

    return mismatch(_t(spark, root, "universe"), {n: _t(spark, root, n) for n in LANDED_SOURCES})


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars that landed more than once with different values."""
    from stockyard.operators.monitoring import price_revisions as revisions

    return revisions(_t(spark, root, "price_bars"))


def news_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Articles, outlets and first and last publication per ticker and publication day."""
    from stockyard.operators.monitoring import news_coverage_daily as coverage

    return coverage(stage_news(spark, root))


def late_bars_lost_by_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Bars that daily strict high-water loads miss or hold outdated."""
    from stockyard.operators.replay import first_fetch, high_water_losses

    bars = _t(spark, root, "price_bars")
    order = [F.col("fetched_at").desc()] + [F.col(c).desc_nulls_last() for c in staging.PRICE_VALUES]
    staged_cols = [F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                   F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume", "dividends",
                   "stock_splits", "ticker", "trade_date"]
    lost = high_water_losses(bars, ["ticker", "trade_date"], "trade_date", order, staged_cols)
    return (lost.join(first_fetch(bars, ["ticker", "trade_date"]), on=["ticker", "trade_date"], how="left")
                .select("ticker", "trade_date", "first_fetched_at", "reason"))


def late_news_lost_by_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Articles that daily strict high-water loads miss or hold outdated."""
    from stockyard.operators.replay import first_fetch, high_water_losses

    items = _t(spark, root, "news_items")
    keyed = staging.news_keyed(items)
    order = ([F.col("fetched_at").desc(), F.col("published").desc()]
             + [F.col(c).desc_nulls_last() for c in staging.NEWS_VALUES])
    staged_cols = ["ticker", F.col("title").alias("headline"), F.col("link").alias("source_link"),
                   F.col("published").cast("timestamp_ntz").alias("published_at"),
                   F.col("source").alias("source_name"), "article_id", "summary"]
    lost = high_water_losses(keyed, ["ticker", "article_id"], "published_at", order, staged_cols)
    all_rows = items.withColumn("article_id", F.coalesce("id", "link"))
    return (lost.join(first_fetch(all_rows, ["ticker", "article_id"]), on=["ticker", "article_id"], how="left")
                .select("ticker", "article_id", "published_at", "first_fetched_at", "reason"))


# ---- table assertions ----------------------------------------------------------------------------------------

def asserted_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The staged, intermediate and mart tables the table assertions run over."""
    metrics = company_metrics(spark, root)
    pivot = financials_pivot(spark, root)
    return {
        "stage_prices": stage_prices(spark, root), "stage_company": stage_company(spark, root),
        "stage_financials": stage_financials(spark, root), "stage_news": stage_news(spark, root),
        "company_metrics": metrics, "financials_pivot": pivot,
        "company_mart": marts.company_mart(metrics), "health_score_mart": marts.health_score_mart(metrics, pivot),
    }


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """The not-null table assertions with NULL counts and verdicts."""
    from stockyard.operators.assertions import not_null_violations as check

    return check(asserted_tables(spark, root))


def key_uniqueness_violations(spark: SparkSession, root: str) -> DataFrame:
    """The key assertions of staged and intermediate tables and of both marts."""
    from stockyard.operators.assertions import key_uniqueness_violations as check

    return check(asserted_tables(spark, root))


def range_warnings(spark: SparkSession, root: str) -> DataFrame:
    """The range assertions that only warn."""
    from stockyard.operators.assertions import range_warnings as check

    return check(asserted_tables(spark, root))


def health_label_violations(spark: SparkSession, root: str) -> DataFrame:
    """Health score rows whose label is not accepted or contradicts the score band."""
    from stockyard.operators.assertions import health_label_violations as check

    return check(health_score_mart(spark, root))


def table_assertions_report(spark: SparkSession, root: str) -> DataFrame:
    """Every table assertion with violations, severity and status."""
    from stockyard.operators.assertions import assertion_report

    return assertion_report(asserted_tables(spark, root))
