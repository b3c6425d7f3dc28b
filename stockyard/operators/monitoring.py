"""Run monitoring: newest data per source, completeness of fetches, per-source outcomes and universe drift.

Everything is expressed per ticker with grouped aggregations and joins on ticker; the universe is joined with
its exact text, so a lower-case or padded configuration entry matches nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import utc_date
from stockyard.operators import quality

SOURCES = ("yahoo_finance", "rss_news", "sec_edgar")
STATEMENTS = ("income", "balance", "cash")


def configured(universe: DataFrame) -> DataFrame:
    """Distinct configured tickers, exact text."""
    return universe.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def latest_data_date(bars: DataFrame, items: DataFrame, long: DataFrame, wide: DataFrame) -> DataFrame:
    """Per ticker and source the newest data date: last bar, last publication day, last income period end."""
    prices = bars.groupBy("ticker").agg(F.max("trade_date").alias("latest_date"))
    news = items.groupBy("ticker").agg(F.max(utc_date("published")).alias("latest_date"))
    fin = quality.income_period_ends(long, wide).select("ticker", F.col("latest_period_end").alias("latest_date"))
    return (prices.select("ticker", F.lit("yahoo_finance").alias("source"), "latest_date")
            .unionByName(news.select("ticker", F.lit("rss_news").alias("source"), "latest_date"))
            .unionByName(fin.select("ticker", F.lit("sec_edgar").alias("source"), "latest_date")))


def missing_statements(universe: DataFrame, wide: DataFrame) -> DataFrame:
    """Configured tickers lacking one of the three statements, one row per missing statement."""
    expected = configured(universe).select(
        "ticker", F.explode(F.array(*[F.lit(s) for s in STATEMENTS])).alias("missing"))
    present = wide.select("ticker", F.col("statement").alias("missing")).distinct()
    return (expected.join(present, on=["ticker", "missing"], how="left_anti")
                    .select("ticker", F.lit("sec_edgar").alias("source"), "missing"))


def completeness_check(universe: DataFrame, wide: DataFrame, feed_items: DataFrame, bars: DataFrame) -> DataFrame:
    """Configured tickers whose fetch came back incomplete: a missing statement, a feed without items, or no
    price bars at all."""
    tickers = configured(universe)
    feeds = (tickers.join(feed_items.select("ticker").distinct(), on="ticker", how="left_anti")
                    .select("ticker", F.lit("rss_news").alias("source"), F.lit("items").alias("missing")))
    prices = (tickers.join(bars.select("ticker").distinct(), on="ticker", how="left_anti")
                     .select("ticker", F.lit("yahoo_finance").alias("source"), F.lit("bars").alias("missing")))
    return missing_statements(universe, wide).unionByName(feeds).unionByName(prices)


def _any_failed(verdict: DataFrame, freshness: DataFrame | None = None) -> DataFrame:
    """Tickers with any failed batch (or any stale batch)."""
    bad = verdict.where(~F.col("passed")).select("ticker")
    if freshness is not None:
        bad = bad.unionByName(freshness.where(F.col("stale")).select("ticker"))
    return bad.distinct().withColumn("__bad", F.lit(True))


def source_status(universe: DataFrame, bars: DataFrame, payloads: DataFrame, items: DataFrame, long: DataFrame,
                  wide: DataFrame, as_of: dt.date) -> DataFrame:
    """Per configured ticker and source: succeeded, quarantined or errored."""
    tickers = configured(universe)

    def status(errored: DataFrame, bad: DataFrame, source: str) -> DataFrame:
        err = errored.select("ticker").distinct().withColumn("__err", F.lit(True))
        out = tickers.join(err, on="ticker", how="left").join(bad, on="ticker", how="left")
        label = (F.when(F.col("__err"), F.lit("errored"))
                  .when(F.col("__bad"), F.lit("quarantined"))
                  .otherwise(F.lit("succeeded")))
        return out.select("ticker", F.lit(source).alias("source"), label.alias("status"))

    price_bad = (_any_failed(quality.validate_price_batches(bars), quality.price_freshness(bars))
                 .unionByName(_any_failed(quality.validate_company_batches(payloads)))
                 .select("ticker").distinct().withColumn("__bad", F.lit(True)))
    price_err = tickers.join(bars.select("ticker").distinct(), on="ticker", how="left_anti")
    news_bad = _any_failed(quality.validate_news_batches(items), quality.news_freshness(items))
    news_err = tickers.join(items.select("ticker").distinct(), on="ticker", how="left_anti")
    fin_err = missing_statements(universe, wide).select("ticker")
    fin_bad = _any_failed(quality.validate_statement_batches(long, wide),
                          quality.financials_freshness(long, wide, as_of))
    return (status(price_err, price_bad, "yahoo_finance")
            .unionByName(status(news_err, news_bad, "rss_news"))
            .unionByName(status(fin_err, fin_bad, "sec_edgar")))


def ingestion_summary(status: DataFrame) -> DataFrame:
    """Per source: configured tickers, and how many succeeded, were quarantined or errored."""
    return (status.groupBy("source")
                  .agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("status") == "succeeded").alias("succeeded"),
                       F.count_if(F.col("status") == "quarantined").alias("quarantined"),
                       F.count_if(F.col("status") == "errored").alias("errored")))


def ticker_run_metadata(status: DataFrame, bars: DataFrame, items: DataFrame, wide: DataFrame,
                        latest: DataFrame) -> DataFrame:
    """Per configured ticker and source: last fetch, rows fetched, newest data date and outcome."""
    fetched = (bars.groupBy("ticker").agg(F.max("fetched_at").alias("last_fetched_at"),
                                          F.count(F.lit(1)).alias("rows_fetched"))
               .withColumn("source", F.lit("yahoo_finance"))
               .unionByName(items.groupBy("ticker").agg(F.max("fetched_at").alias("last_fetched_at"),
                                                       F.count(F.lit(1)).alias("rows_fetched"))
                            .withColumn("source", F.lit("rss_news")))
               .unionByName(wide.groupBy("ticker").agg(F.max("fetched_at").alias("last_fetched_at"),
                                                      F.count(F.lit(1)).alias("rows_fetched"))
                            .withColumn("source", F.lit("sec_edgar"))))
    out = (status.join(fetched, on=["ticker", "source"], how="left")
                 .join(latest.withColumnRenamed("latest_date", "latest_data_date"), on=["ticker", "source"],
                       how="left"))
    return out.select("ticker", "source", "last_fetched_at",
                      F.coalesce("rows_fetched", F.lit(0)).cast("long").alias("rows_fetched"),
                      "latest_data_date", "status")


LANDED_SOURCES = ("price_bars", "company_payloads", "news_items", "statement_wide")


def universe_mismatch(universe: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Landed tickers that are not configured (with the tables they appear in, in a fixed order), and
    configured tickers that never landed anything."""
    marks = None
    for i, name in enumerate(LANDED_SOURCES):
        t = landed[name].select("ticker").where(F.col("ticker").isNotNull()).distinct()
        t = t.select("ticker", F.lit(i).alias("__order"), F.lit(name).alias("__table"))
        marks = t if marks is None else marks.unionByName(t)
    seen = (marks.groupBy("ticker")
                 .agg(F.array_sort(F.collect_list(F.struct("__order", "__table"))).alias("__tables")))
    seen = seen.withColumn("sources", F.transform("__tables", lambda s: s["__table"])).drop("__tables")
    tickers = configured(universe)
    unconfigured = (seen.join(tickers, on="ticker", how="left_anti")
                        .select("ticker", F.lit("unconfigured").alias("kind"), "sources"))
    never = (tickers.join(seen.select("ticker"), on="ticker", how="left_anti")
                    .select("ticker", F.lit("never_landed").alias("kind"),
                            F.array().cast("array<string>").alias("sources")))
    return unconfigured.unionByName(never)


def price_revisions(bars: DataFrame) -> DataFrame:
    """Bars that landed more than once with different values: version count, first and last close and fetch."""
    values = F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "volume", "dividends", "stock_splits")])
    # Rows tied on fetch time resolve to a present close, then the larger one.
    close0 = F.coalesce(F.col("close"), F.lit(0.0))
    return (bars.groupBy("ticker", "trade_date")
                .agg(F.count_distinct(values).alias("versions"),
                     F.min_by("close", F.struct("fetched_at", F.col("close").isNull(), close0)).alias("first_close"),
                     F.max_by("close", F.struct("fetched_at", F.col("close").isNotNull(), close0))
                      .alias("last_close"),
                     F.min("fetched_at").alias("first_fetched_at"),
                     F.max("fetched_at").alias("last_fetched_at"))
                .where(F.col("versions") >= 2))


def news_coverage_daily(staged_news: DataFrame) -> DataFrame:
    """Articles per ticker and publication day, distinct outlets, first and last publication times."""
    return (staged_news.groupBy("ticker", F.to_date("published_at").alias("day"))
                       .agg(F.count(F.lit(1)).alias("articles"),
                            F.count_distinct("source_name").alias("sources"),
                            F.min("published_at").alias("first_published"),
                            F.max("published_at").alias("last_published")))
