"""Rule suites evaluated per batch, the rows that break failed rules, and freshness checks.

A suite is an ordered list of rules. Every rule flags rows in one projection; one grouped aggregation per batch
key turns the flags into verdicts (partial aggregation first, so a hot batch is pre-reduced on the map side);
offending rows are found by joining the verdicts back on the batch key. Uniqueness is counted with a grouped
aggregation on (batch, value) joined back, never with a window over the batch, so a batch holding a large
share of the rows is never gathered into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions import not_missing, period_end, safe_gt, utc_date


@dataclass(frozen=True)
class Rule:
    """One expectation: ``kind`` names the check, ``column`` the column it blames.

    ``fails`` flags a failing row. ``unique_on`` makes it a uniqueness rule over that expression within the
    batch. ``mostly`` is the least share of passing rows a batch needs (1.0: every row must pass).
    """

    kind: str
    column: str
    fails: Column | None = None
    unique_on: Column | None = None
    mostly: float = 1.0

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
UNIQUE = "expect_column_values_to_be_unique"
OHLC = "expect_ohlc_consistency"


def not_null(column: str, value: Column, numeric: bool = False, mostly: float = 1.0) -> Rule:
    return Rule(NOT_NULL, column, ~not_missing(value, numeric), mostly=mostly)


def at_least(column: str, value: Column, low: float, high: float | None = None) -> Rule:
    """Inclusive bounds; a missing value (NULL or NaN) passes."""
    present = not_missing(value)
    fails = present & (value < F.lit(low))
    if high is not None:
        fails = fails | (present & (value > F.lit(high)))
    return Rule(BETWEEN, column, F.coalesce(fails, F.lit(False)))


def unique(column: str, value: Column) -> Rule:
    return Rule(UNIQUE, column, unique_on=value)


# ---- the four suites -----------------------------------------------------------------------------------------

def price_rules() -> list[Rule]:
    """Price bars: positive prices, open and close present, volume not negative, then OHLC consistency."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    ohlc = safe_gt(lo, o) | safe_gt(lo, c) | safe_gt(o, h) | safe_gt(c, h)
    return [
        at_least("Open", o, 0.01), at_least("High", h, 0.01), at_least("Low", lo, 0.01),
        at_least("Close", c, 0.01),
        not_null("Open", o, numeric=True), not_null("Close", c, numeric=True),
        at_least("Volume", v.cast("double"), 0.0),
        Rule(OHLC, "multi-column", ohlc),
    ]


def company_rules(rec: Column) -> list[Rule]:
    """Company records: symbol present and unique, exchange, sector, industry and price present, price positive."""
    from stockyard.functions import json_double, json_present

    def present(key: str) -> Column:
        return json_present(rec, key)

    symbol_value = F.when(present("symbol"), F.to_json(F.try_variant_get(rec, "$.symbol", "variant")))
    price = json_double(rec, "currentPrice")
    return [
        Rule(NOT_NULL, "symbol", ~present("symbol")),
        unique("symbol", symbol_value),
        Rule(NOT_NULL, "exchange", ~present("exchange")),
        Rule(NOT_NULL, "sector", ~present("sector")),
        Rule(NOT_NULL, "industry", ~present("industry")),
        Rule(NOT_NULL, "currentPrice", ~present("currentPrice")),
        at_least("currentPrice", price, 0.01),
    ]


def statement_rules() -> list[Rule]:
    """Melted statement rows: label present, confidence within [0, 1], values present for 80% of rows."""
    return [
        not_null("label", F.col("label")),
        at_least("confidence", F.col("confidence"), 0.0, 1.0),
        not_null("value", F.col("value"), numeric=True, mostly=0.8),
    ]


def news_rules() -> list[Rule]:
    """Fetched articles: title and publication time present, link unique within the batch."""
    return [
        not_null("title", F.col("title")),
        not_null("published", F.col("published")),
        unique("link", F.col("link")),
    ]


# ---- evaluation ----------------------------------------------------------------------------------------------

def _flag(i: int) -> str:
    return f"__fails_{i}"


def _failed(i: int) -> str:
    return f"__failed_{i}"


def flag_rows(df: DataFrame, rules: Sequence[Rule], batch: Sequence[str]) -> DataFrame:
    """Add one boolean column per rule: does this row fail it."""
    out = df
    for i, rule in enumerate(rules):
        if rule.unique_on is not None:
            value = f"__unique_{i}"
            keyed = out.withColumn(value, rule.unique_on)
            repeated = (keyed.where(F.col(value).isNotNull())
                             .groupBy(*batch, value).agg(F.count(F.lit(1)).alias("__n"))
                             .where(F.col("__n") > 1)
                             .select(*batch, value, F.lit(True).alias(_flag(i))))
            out = (keyed.join(repeated, on=[*batch, value], how="left")
                        .withColumn(_flag(i), F.coalesce(F.col(_flag(i)), F.lit(False)))
                        .drop(value))
        else:
            out = out.withColumn(_flag(i), F.coalesce(rule.fails, F.lit(False)))
    return out


def verdicts(flagged: DataFrame, rules: Sequence[Rule], batch: Sequence[str]) -> DataFrame:
    """One row per batch: row_count, one ``__failed_i`` column per rule, failed_rules and passed."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, rule in enumerate(rules):
        bad = F.sum(F.col(_flag(i)).cast("long"))
        if rule.mostly >= 1.0:
            aggs.append((bad > 0).alias(_failed(i)))
        else:
            aggs.append(((F.count(F.lit(1)) - bad).cast("double") < F.lit(rule.mostly) * F.count(F.lit(1)))
                        .alias(_failed(i)))
    out = flagged.groupBy(*batch).agg(*aggs)
    return _with_summary(out, rules)


def _with_summary(out: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    names = F.array(*[F.when(F.col(_failed(i)), F.lit(r.name)) for i, r in enumerate(rules)])
    failed = F.filter(names, lambda x: x.isNotNull())
    return out.withColumn("failed_rules", failed).withColumn("passed", F.size("failed_rules") == 0)


def validate_suite(df: DataFrame, rules: Sequence[Rule], batch: Sequence[str]) -> DataFrame:
    """Verdict per batch: batch keys, row_count, failed_rules (in rule order) and passed."""
    v = verdicts(flag_rows(df, rules, batch), rules, batch)
    return v.select(*batch, "row_count", "failed_rules", "passed")


def with_batches(verdict: DataFrame, batches: DataFrame, rules: Sequence[Rule], batch: Sequence[str]) -> DataFrame:
    """Verdicts for every batch in ``batches``; a batch without rows passes with row_count 0."""
    joined = batches.join(verdict, on=list(batch), how="left")
    cols = [F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count")]
    cols += [F.coalesce(F.col(_failed(i)), F.lit(False)).alias(_failed(i)) for i in range(len(rules))]
    return _with_summary(joined.select(*batch, *cols), rules)


def bad_rows(flagged: DataFrame, verdict: DataFrame, rules: Sequence[Rule], batch: Sequence[str],
             columns: Sequence[str], source_column: str, source: str,
             quarantined_at: dt.datetime) -> DataFrame:
    """Rows that break at least one rule that failed for their batch, each once, blamed on the last such rule.

    Adds failed_expectation, failed_column, the source label and quarantined_at (timestamp without zone).
    """
    failed_only = verdict.where(~F.col("passed")).select(*batch, *[_failed(i) for i in range(len(rules))])
    joined = flagged.join(failed_only, on=list(batch), how="inner")
    hits = [(F.col(_flag(i)) & F.col(_failed(i))) for i in range(len(rules))]
    last_kind = F.coalesce(*[F.when(h, F.lit(r.kind)) for h, r in reversed(list(zip(hits, rules)))])
    last_col = F.coalesce(*[F.when(h, F.lit(r.column)) for h, r in reversed(list(zip(hits, rules)))])
    stamp = F.lit(quarantined_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (joined.where(last_kind.isNotNull())
                  .select(*columns, last_kind.alias("failed_expectation"), last_col.alias("failed_column"),
                          F.lit(source).alias(source_column), stamp.alias("quarantined_at")))


# ---- suites bound to their tables ----------------------------------------------------------------------------

PRICE_COLUMNS = ("ticker", "trade_date", "open", "high", "low", "close", "volume", "dividends", "stock_splits",
                 "fetched_at")
NEWS_COLUMNS = ("ticker", "id", "summary", "title", "link", "published", "source", "fetched_at")
COMPANY_COLUMNS = ("ticker", "fetched_at", "payload")


def price_batches(bars: DataFrame) -> DataFrame:
    """Price bars with their batch: a ticker and the UTC day of the fetch."""
    return bars.withColumn("batch_date", utc_date("fetched_at"))


def news_batches(items: DataFrame, per_fetch: bool = False) -> DataFrame:
    """Items with their batch: the fetch day, or the single fetch for feeds that repeat their items every few hours."""
    return items.withColumn("batch_date", F.col("fetched_at") if per_fetch else utc_date("fetched_at"))


def company_records(payloads: DataFrame) -> DataFrame:
    """Company records with their parsed payload; a payload that is not a JSON object has every key missing."""
    from stockyard.functions import json_is_object, parse_json

    parsed = parse_json(F.col("payload"))
    return payloads.withColumn("__rec", F.when(json_is_object(F.col("payload"), parsed), parsed))


PRICE_BATCH = ("ticker", "batch_date")
NEWS_BATCH = ("ticker", "batch_date")
COMPANY_BATCH = ("ticker", "fetched_at")
STATEMENT_BATCH = ("ticker", "statement")


def validate_price_batches(bars: DataFrame) -> DataFrame:
    return validate_suite(price_batches(bars), price_rules(), PRICE_BATCH)


def validate_news_batches(items: DataFrame) -> DataFrame:
    return validate_suite(news_batches(items), news_rules(), NEWS_BATCH)


def validate_company_batches(payloads: DataFrame) -> DataFrame:
    return validate_suite(company_records(payloads), company_rules(F.col("__rec")), COMPANY_BATCH)


def validate_statement_batches(long: DataFrame, wide: DataFrame) -> DataFrame:
    """Verdict per ticker and statement present in the wide table, over its melted rows."""
    rules = statement_rules()
    v = verdicts(flag_rows(long, rules, STATEMENT_BATCH), rules, STATEMENT_BATCH)
    batches = wide.select(*STATEMENT_BATCH).distinct()
    return with_batches(v, batches, rules, STATEMENT_BATCH).select(*STATEMENT_BATCH, "row_count",
                                                                   "failed_rules", "passed")


def _bad(df: DataFrame, rules: list[Rule], batch: Sequence[str], columns: Sequence[str], source_column: str,
         source: str, quarantined_at: dt.datetime) -> DataFrame:
    flagged = flag_rows(df, rules, batch)
    v = verdicts(flagged, rules, batch)
    return bad_rows(flagged, v, rules, batch, columns, source_column, source, quarantined_at)


def price_bad_rows(bars: DataFrame, quarantined_at: dt.datetime) -> DataFrame:
    return _bad(price_batches(bars), price_rules(), PRICE_BATCH, PRICE_COLUMNS, "source", "yahoo_finance",
                quarantined_at)


def news_bad_rows(items: DataFrame, quarantined_at: dt.datetime, per_fetch: bool = False) -> DataFrame:
    return _bad(news_batches(items, per_fetch), news_rules(), NEWS_BATCH, NEWS_COLUMNS, "quarantine_source", "rss_news",
                quarantined_at)


def company_bad_rows(payloads: DataFrame, quarantined_at: dt.datetime) -> DataFrame:
    return _bad(company_records(payloads), company_rules(F.col("__rec")), COMPANY_BATCH, COMPANY_COLUMNS,
                "source", "company_info", quarantined_at)


def statement_bad_rows(long: DataFrame, quarantined_at: dt.datetime) -> DataFrame:
    from stockyard.operators.reshape import LONG_STATEMENT_COLUMNS

    return _bad(long, statement_rules(), STATEMENT_BATCH, LONG_STATEMENT_COLUMNS, "source", "sec_edgar",
                quarantined_at)


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Every bar whose low or high contradicts its open or close; NULL and NaN never flag."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return bars.where(safe_gt(lo, o) | safe_gt(lo, c) | safe_gt(o, h) | safe_gt(c, h))


# ---- freshness -----------------------------------------------------------------------------------------------

PRICE_MAX_AGE_DAYS = 3
NEWS_MAX_AGE_DAYS = 3
FINANCIALS_MAX_AGE_DAYS = 120


def check_freshness(latest: Column, as_of_day: Column, max_age_days: int) -> tuple[Column, Column]:
    """Age in calendar days and staleness: stale only when the age is strictly above the limit; a future date
    is fresh and an unknown date gives NULL."""
    age = F.datediff(as_of_day, latest)
    return age.cast("int"), (age > F.lit(max_age_days))


def price_freshness(bars: DataFrame, max_age_days: int = PRICE_MAX_AGE_DAYS) -> DataFrame:
    per = (price_batches(bars).groupBy(*PRICE_BATCH)
                              .agg(F.max("trade_date").alias("latest_date"), F.count(F.lit(1)).alias("row_count")))
    age, stale = check_freshness(F.col("latest_date"), F.col("batch_date"), max_age_days)
    return per.select(*PRICE_BATCH, "latest_date", age.alias("age_days"), stale.alias("stale"), "row_count")


def news_freshness(items: DataFrame, max_age_days: int = NEWS_MAX_AGE_DAYS, per_fetch: bool = False) -> DataFrame:
    per = (news_batches(items, per_fetch).groupBy(*NEWS_BATCH)
                              .agg(F.max(utc_date("published")).alias("latest_date"),
                                   F.count(F.lit(1)).alias("row_count")))
    age, stale = check_freshness(F.col("latest_date"), F.col("batch_date"), max_age_days)
    return per.select(*NEWS_BATCH, "latest_date", age.alias("age_days"), stale.alias("stale"), "row_count")


def income_period_ends(long: DataFrame, wide: DataFrame) -> DataFrame:
    """Per ticker of the wide table: the newest parseable income period end and the melted income row count."""
    income = (long.where(F.col("statement") == "income")
                  .groupBy("ticker")
                  .agg(F.max(period_end("fiscal_year")).alias("latest_period_end"),
                       F.count(F.lit(1)).alias("income_rows")))
    tickers = wide.select("ticker").distinct()
    return (tickers.join(income, on="ticker", how="left")
                   .withColumn("income_rows", F.coalesce("income_rows", F.lit(0))))


def financials_freshness(long: DataFrame, wide: DataFrame, as_of: dt.date,
                         max_age_days: int = FINANCIALS_MAX_AGE_DAYS) -> DataFrame:
    per = income_period_ends(long, wide)
    age, stale = check_freshness(F.col("latest_period_end"), F.lit(as_of), max_age_days)
    return per.select("ticker", "latest_period_end", age.alias("age_days"), stale.alias("stale"), "income_rows")


STALE_COLUMNS = ("source", "ticker", "batch", "row_count", "failed_expectation", "failed_column",
                 "quarantine_date")


def quarantine_stale_batches(bars: DataFrame, items: DataFrame, long: DataFrame, wide: DataFrame,
                             as_of: dt.date) -> DataFrame:
    """Whole batches rejected as stale: price and news fetch days, and tickers with old income statements."""
    prices = (price_freshness(bars).where(F.col("stale"))
              .select(F.lit("yahoo_finance").alias("source"), "ticker",
                      F.date_format("batch_date", "yyyy-MM-dd").alias("batch"), "row_count",
                      F.lit("index").alias("failed_column"), F.col("latest_date").alias("quarantine_date")))
    news = (news_freshness(items).where(F.col("stale"))
            .select(F.lit("rss_news").alias("source"), "ticker",
                    F.date_format("batch_date", "yyyy-MM-dd").alias("batch"), "row_count",
                    F.lit("published").alias("failed_column"), F.col("latest_date").alias("quarantine_date")))
    fin = (financials_freshness(long, wide, as_of).where(F.col("stale"))
           .select(F.lit("sec_edgar").alias("source"), "ticker", F.lit("income").alias("batch"),
                   F.col("income_rows").cast("long").alias("row_count"), F.lit("year").alias("failed_column"),
                   F.lit(as_of).alias("quarantine_date")))
    out = prices.unionByName(news).unionByName(fin)
    return out.withColumn("failed_expectation", F.lit("freshness")).select(*STALE_COLUMNS)


# ---- gating --------------------------------------------------------------------------------------------------

def gate_batches(df: DataFrame, verdict: DataFrame, batch: Sequence[str], mode: str = "observe") -> DataFrame:
    """Rows allowed to land. ``enforce`` keeps only rows of passing batches; ``observe`` keeps every row (the
    rejects are copied to quarantine separately). One batch's failure never holds back another batch."""
    if mode == "observe":
        return df
    if mode != "enforce":
        raise ValueError(f"unknown gating mode {mode!r}")
    passed = verdict.where(F.col("passed")).select(*batch)
    return df.join(passed, on=list(batch), how="left_semi")


def stale_batch_rows(df: DataFrame, freshness: DataFrame, batch: Sequence[str], column: str, source: str,
                     quarantined_at: dt.datetime, source_column: str = "source") -> DataFrame:
    """Every row of a stale batch, rejected whole as 'freshness' and blamed on ``column``; the source label
    goes to ``source_column``."""
    stale = freshness.where(F.col("stale")).select(*batch)
    stamp = F.lit(quarantined_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (df.join(stale, on=list(batch), how="left_semi")
              .withColumn("failed_expectation", F.lit("freshness"))
              .withColumn("failed_column", F.lit(column))
              .withColumn(source_column, F.lit(source))
              .withColumn("quarantined_at", stamp))


def fresh_batch_rows(df: DataFrame, freshness: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Rows of batches that are not stale; only these go through the rule suite."""
    stale = freshness.where(F.col("stale")).select(*batch)
    return df.join(stale, on=list(batch), how="left_anti")


def with_quarantine_date(rejects: DataFrame, rows: DataFrame, batch: Sequence[str], date_expr: Column) -> DataFrame:
    """Add each reject's quarantine date: ``date_expr`` aggregated (max) over its batch's rows."""
    newest = rows.groupBy(*batch).agg(F.max(date_expr).alias("quarantine_date"))
    return rejects.join(newest, on=list(batch), how="left")


def price_quarantine(bars: DataFrame, quarantined_at: dt.datetime) -> DataFrame:
    """Everything a price run quarantines: stale batches whole (as freshness, blamed on 'index'), and the bad
    rows of the other batches; each row dated by the newest bar of its batch."""
    batches = price_batches(bars)
    freshness = price_freshness(bars)
    stale = stale_batch_rows(batches, freshness, PRICE_BATCH, "index", "yahoo_finance", quarantined_at)
    fresh = fresh_batch_rows(batches, freshness, PRICE_BATCH).drop("batch_date")
    bad = price_bad_rows(fresh, quarantined_at).withColumn("batch_date", utc_date("fetched_at"))
    rejects = stale.select(*PRICE_COLUMNS, "batch_date", "failed_expectation", "failed_column", "source",
                           "quarantined_at").unionByName(bad)
    return with_quarantine_date(rejects, batches, PRICE_BATCH, F.col("trade_date")).drop("batch_date")


def news_quarantine(items: DataFrame, quarantined_at: dt.datetime, per_fetch: bool = False) -> DataFrame:
    """Everything a news run quarantines: stale batches whole (as freshness, blamed on 'published'), and the
    bad rows of the other batches; each row dated by the newest publication day of its batch (the fetch day
    when none is known)."""
    batches = news_batches(items, per_fetch)
    freshness = news_freshness(items, per_fetch=per_fetch)
    stale = stale_batch_rows(batches, freshness, NEWS_BATCH, "published", "rss_news", quarantined_at,
                             source_column="quarantine_source")
    fresh = fresh_batch_rows(batches, freshness, NEWS_BATCH).drop("batch_date")
    bad = news_batches(news_bad_rows(fresh, quarantined_at, per_fetch), per_fetch)
    rejects = stale.select(*NEWS_COLUMNS, "batch_date", "failed_expectation", "failed_column",
                           "quarantine_source", "quarantined_at").unionByName(bad)
    dated = with_quarantine_date(rejects, batches, NEWS_BATCH, utc_date("published"))
    return (dated.withColumn("quarantine_date", F.coalesce("quarantine_date", utc_date("fetched_at")))
                 .drop("batch_date"))
