"""Prices in context: the trend behind every bar, and the move around every news article.

Staged prices hold one bar per ticker and day, so a window over one ticker is bounded by the calendar. News is not: the
days on which a ticker had news are looked up once each, and articles then join by ticker and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import not_missing

YEAR_DAYS = 364
SHORT_AVERAGE, LONG_AVERAGE = 50, 200


def change_pct(new: Column, old: Column) -> Column:
    """Change from ``old`` to ``new`` in percent; NULL where either is missing or ``old`` is 0."""
    return F.when(old != 0, 100 * (new / F.nullif(old, F.lit(0.0)) - 1))


def price_trends(staged_prices: DataFrame) -> DataFrame:
    """Moving averages, 52-week range and 52-week change for every bar with a close.

    An average is NULL until enough bars exist, and the change until there is a bar 52 weeks back. Closes are taken as
    stored, so a split shows as a jump.
    """
    bars = staged_prices.where(not_missing("close_price")).withColumn("day", F.unix_date("trade_date"))
    by_bar, by_day = (Window.partitionBy("ticker").orderBy(c) for c in ("trade_date", "day"))
    last_year = by_day.rangeBetween(1 - YEAR_DAYS, 0)

    def average(count: int) -> Column:
        own = F.avg("close_price").over(by_bar.rowsBetween(1 - count, 0))
        return F.when(F.row_number().over(by_bar) >= count, own).alias(f"average_{count}")

    base = F.last("close_price").over(by_day.rangeBetween(Window.unboundedPreceding, -YEAR_DAYS))
    return (bars.select("ticker", "trade_date", "close_price", average(SHORT_AVERAGE), average(LONG_AVERAGE),
                        F.max("close_price").over(last_year).alias("high_52w"),
                        F.min("close_price").over(last_year).alias("low_52w"), base.alias("base"))
            .withColumn("change_52w_pct", change_pct(F.col("close_price"), F.col("base"))).drop("base"))


def news_price_reaction(staged_news: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """For every article, its ticker's last close before the publication day and the first close from that day on.

    Both are NULL where there is no such bar, however far away it may be otherwise; so articles of a weekend or holiday
    compare the trading days around it.
    """
    news = staged_news.select("ticker", "article_id", "published_at", F.to_date("published_at").alias("day"))
    bar = F.struct(F.col("trade_date").alias("date"), F.col("close_price").alias("close"))
    bars = staged_prices.where(not_missing("close_price")).select("ticker", F.col("trade_date").alias("day"), bar.alias("bar"))
    points = (bars.unionByName(news.select("ticker", "day").distinct(), allowMissingColumns=True)
              .withColumn("number", F.unix_date("day")))
    earlier = Window.partitionBy("ticker").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    # Read backwards, the first bar from a day on is the last one seen.
    later = Window.partitionBy("ticker").orderBy(F.desc("number")).rangeBetween(Window.unboundedPreceding, 0)
    around = (points.withColumn("before", F.last("bar", ignorenulls=True).over(earlier))
              .withColumn("after", F.last("bar", ignorenulls=True).over(later))
              .where("bar is null").select("ticker", "day", "before", "after"))
    return (news.join(around, ["ticker", "day"], "left")
            .select("ticker", "article_id", "published_at",
                    F.col("before.date").alias("date_before"), F.col("before.close").alias("close_before"),
                    F.col("after.date").alias("date_after"), F.col("after.close").alias("close_after"),
                    change_pct(F.col("after.close"), F.col("before.close")).alias("change_pct")))
