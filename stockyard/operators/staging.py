"""Staged tables: one typed, renamed row per business key, built from everything landed.

Each staging function is a full build; the incremental forms in ``stockyard.operators.incremental`` filter and
upsert their output. The survivor per key is chosen with ``latest_per_key``; value columns break remaining ties
so that a full build and any sequence of incremental loads pick the same row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import first_year, period_end, utc_date
from stockyard.operators.windows import latest_per_key, value_tiebreak
from stockyard.sources.payloads import PARSED, STAGED_COMPANY_FIELDS, field, with_parsed

PRICE_VALUES = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")

STAGED_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume", "dividends",
                        "stock_splits", "ticker", "trade_date")


def latest_bars(bars: DataFrame) -> DataFrame:
    """The latest fetch of every ticker and trade day (raw column names, fetched_at kept)."""
    order = [F.col("fetched_at").desc()] + value_tiebreak(PRICE_VALUES)
    return latest_per_key(bars, ["ticker", "trade_date"], order)


def rename_bars(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged price columns; ``keep`` carries further raw columns along."""
    return bars.select(
        F.col("open").alias("open_price"), F.col("high").alias("high_price"),
        F.col("low").alias("low_price"), F.col("close").alias("close_price"),
        "volume", "dividends", "stock_splits", "ticker", "trade_date", *keep)


def stage_prices(bars: DataFrame) -> DataFrame:
    """One row per ticker and trade date with the values of its latest fetch; NaN and NULL stay as landed."""
    return rename_bars(latest_bars(bars))


STAGED_COMPANY_COLUMNS = tuple(name for name, _, _ in STAGED_COMPANY_FIELDS[:21]) + (
    "snapshot_date", "currency", "ticker")


def latest_snapshots(payloads: DataFrame) -> DataFrame:
    """Per ticker and UTC fetch day, the latest record that is a JSON object (parsed record kept)."""
    records = with_parsed(payloads).withColumn("snapshot_date", utc_date("fetched_at"))
    order = [F.col("fetched_at").desc(), F.col("payload").desc()]
    return latest_per_key(records, ["ticker", "snapshot_date"], order)


def company_columns(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staged company columns of parsed records; ``keep`` carries further columns along."""
    rec = F.col(PARSED)
    cols = [field(rec, key, kind).alias(name) for name, key, kind in STAGED_COMPANY_FIELDS]
    cols += [F.col("snapshot_date"), field(rec, "currency", "text").alias("currency"), F.col("ticker")]
    return records.select(*cols, *keep)


def stage_company(payloads: DataFrame) -> DataFrame:
    """One typed row per ticker and snapshot day from the landed company records."""
    return company_columns(latest_snapshots(payloads))


STAGED_FINANCIAL_COLUMNS = ("label", "section", "confidence_score", "fiscal_year", "value", "ingestion_year",
                            "statement", "ticker")


def with_fiscal_year(lines: DataFrame) -> DataFrame:
    """Add ``fiscal_int``, the first four-digit run of the period label, and the period end helper."""
    return (lines.withColumn("fiscal_int", first_year("fiscal_year"))
                 .withColumn("period_end", period_end("fiscal_year")))


def best_confidence(lines: DataFrame) -> DataFrame:
    """Per ticker, statement, label and fiscal year the best row: highest confidence, then the later period
    end (annual labels last), then the greater value, then the greater section; NULLs last throughout."""
    order = [F.col("confidence").desc_nulls_last(), F.col("period_end").desc_nulls_last(),
             F.col("value").desc_nulls_last(), F.col("section").desc_nulls_last()]
    best = latest_per_key(lines, ["ticker", "statement", "label", "fiscal_int"], order)
    return best.select(
        "label", "section", F.col("confidence").alias("confidence_score"),
        F.col("fiscal_int").alias("fiscal_year"), "value", F.col("year").cast("int").alias("ingestion_year"),
        "statement", "ticker")


def stage_financials(lines: DataFrame) -> DataFrame:
    """One best-confidence row per ticker, statement, line item and fiscal year."""
    return best_confidence(with_fiscal_year(lines))


STAGED_NEWS_COLUMNS = ("ticker", "headline", "source_link", "published_at", "source_name", "article_id",
                       "summary")

NEWS_VALUES = ("title", "link", "source", "summary", "id")


def news_keyed(items: DataFrame) -> DataFrame:
    """Articles with their key (id, else link); rows without a key or a publication time are dropped."""
    source = F.col("source") if "source" in items.columns else F.lit(None).cast("string")
    return (items.withColumn("source", source)
                 .withColumn("article_id", F.coalesce("id", "link"))
                 .where(F.col("article_id").isNotNull() & F.col("published").isNotNull()))


def latest_articles(keyed: DataFrame) -> DataFrame:
    order = ([F.col("fetched_at").desc(), F.col("published").desc()] + value_tiebreak(NEWS_VALUES))
    return latest_per_key(keyed, ["ticker", "article_id"], order)


def rename_news(articles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged news columns; ``keep`` carries further raw columns along."""
    return articles.select(
        "ticker", F.col("title").alias("headline"), F.col("link").alias("source_link"),
        F.col("published").cast("timestamp_ntz").alias("published_at"),
        F.col("source").alias("source_name"), "article_id", "summary", *keep)


def stage_news(items: DataFrame) -> DataFrame:
    """One row per ticker and article: the latest-arrived copy, then the latest published."""
    return rename_news(latest_articles(news_keyed(items)))


def stage_news_after(items: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """The rows of ``stage_news`` published after ``mark``; all of them without one.

    An older copy that arrived later keeps an article out. Of older copies only keys and arrival times are shuffled.
    """
    if mark is None:
        return stage_news(items)
    keyed, later = news_keyed(items), F.col("published").cast("timestamp_ntz") > F.lit(mark).cast("timestamp_ntz")
    older = (keyed.where(~later).groupBy(F.col("ticker").alias("__ticker"), F.col("article_id").alias("__article"))
             .agg(F.max("fetched_at").alias("__arrived")))
    overtaken = (F.col("ticker").eqNullSafe(F.col("__ticker")) & (F.col("article_id") == F.col("__article"))
                 & F.col("__arrived").isNotNull() & F.coalesce(F.col("__arrived") > F.col("fetched_at"), F.lit(True)))
    return rename_news(latest_articles(keyed.where(later)).join(older, overtaken, "left_anti"))


# Margins, returns and growth arrive as fractions and are staged as percentages; debt-to-equity and dividend
# yield are already percentages.
PERCENT_COLUMNS = ("profit_margin", "return_on_equity", "return_on_assets", "revenue_growth", "earnings_growth")

METRIC_COLUMNS = tuple(f"{c}_pct" if c in PERCENT_COLUMNS else c for c in STAGED_COMPANY_COLUMNS)


def company_metrics(staged: DataFrame) -> DataFrame:
    """Staged company rows with margins, returns and growth times 100."""
    cols = [(F.col(c).cast("double") * F.lit(100.0)).alias(f"{c}_pct") if c in PERCENT_COLUMNS else F.col(c)
            for c in STAGED_COMPANY_COLUMNS]
    return staged.select(*cols)
