"""Jobs that load stored tables: incremental staging loads, landing into the raw store, quarantine appends,
company history and the run metadata table.

Each job writes under a fresh folder below the session's checkpoint root, runs its load the way a scheduled
run would (a first run that builds state, then the run being described), and returns the stored table read
back. Partitioned tables are rewritten only where a run touches them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import incremental, landing, quality, reshape, staging
from stockyard.operators.monitoring import latest_data_date as latest_dates
from stockyard.operators.monitoring import source_status, ticker_run_metadata as run_metadata
from stockyard.plans.queries import AS_OF, QUARANTINED_AT, _t
from stockyard.session import new_work_dir
from stockyard.sources.sinks import (
    PART, finish_writes, read_partitioned_table, read_quarantine, read_version, upsert_partitions, write_quarantine,
    write_table, write_version,
)

# The first run of every two-run load sees what was fetched before this instant.
FIRST_RUN_CUTOFF = "2025-12-15 00:00:00"
# The first statement load sees fiscal years up to this one.
FIRST_RUN_LAST_YEAR = 2024


def _before_cutoff(df: DataFrame) -> DataFrame:
    return df.where(F.col("fetched_at") < F.lit(FIRST_RUN_CUTOFF).cast("timestamp"))


def month_of(column: str) -> Column:
    return F.date_format(F.col(column), "yyyy-MM")


def year_of(column: str) -> Column:
    return F.col(column).cast("string")


def incremental_load(spark: SparkSession, root: str, staged_first: DataFrame, staged_all: DataFrame,
                     mark: str, keys: list[str], part: Column, per: list[str] | None = None,
                     keys_may_move: bool = False) -> DataFrame:
    """Build the target from ``staged_first``, then run one incremental load of ``staged_all``: the high-water
    filter on ``mark`` (table-wide, or per key with ``per``) and an upsert by ``keys``."""
    schema = staged_first.schema
    finish_writes(spark, root, [PART])
    upsert_partitions(staged_first, root, part, keys, schema)
    target = read_partitioned_table(spark, root, schema)
    delta = incremental.high_water_filter(staged_all, target, mark, per=per)
    if not delta.isEmpty():
        upsert_partitions(delta, root, part, keys, schema, keys_may_move)
    return read_partitioned_table(spark, root, schema)


def incremental_prices_load(spark: SparkSession, root: str) -> DataFrame:
    """Staged prices after a second strict table-wide high-water load."""
    bars = _t(spark, root, "price_bars")
    return incremental_load(spark, new_work_dir(spark, "stg_stock_prices"),
                            staging.stage_prices(_before_cutoff(bars)), staging.stage_prices(bars),
                            "trade_date", ["ticker", "trade_date"], month_of("trade_date"))


def incremental_prices_load_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Staged prices after a second load with a per-ticker high-water mark."""
    bars = _t(spark, root, "price_bars")
    return incremental_load(spark, new_work_dir(spark, "stg_stock_prices"),
                            staging.stage_prices(_before_cutoff(bars)), staging.stage_prices(bars),
                            "trade_date", ["ticker", "trade_date"], month_of("trade_date"), per=["ticker"])


def incremental_news_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Staged news after a second strict high-water load on publication time."""
    items = _t(spark, root, "news_items")
    return incremental_load(spark, new_work_dir(spark, "stg_news"),
                            staging.stage_news(_before_cutoff(items)), staging.stage_news(items),
                            "published_at", ["ticker", "article_id"], month_of("published_at"), keys_may_move=True)


def incremental_company_load(spark: SparkSession, root: str) -> DataFrame:
    """Staged company rows after a second strict high-water load on snapshot day."""
    payloads = _t(spark, root, "company_payloads")
    return incremental_load(spark, new_work_dir(spark, "stg_company_info"),
                            staging.stage_company(_before_cutoff(payloads)), staging.stage_company(payloads),
                            "snapshot_date", ["ticker", "snapshot_date"], month_of("snapshot_date"))


def incremental_financials_load(spark: SparkSession, root: str) -> DataFrame:
    """Statements: the high-water filter on fiscal year runs on the raw rows, the best-confidence choice after."""
    lines = _t(spark, root, "statement_lines")
    first = staging.stage_financials(lines.where(F.col("year") <= FIRST_RUN_LAST_YEAR))
    keys = ["ticker", "fiscal_year", "statement", "label"]
    work = new_work_dir(spark, "stg_financials")
    schema = first.schema
    upsert_partitions(first, work, year_of("fiscal_year"), keys, schema)
    target = read_partitioned_table(spark, work, schema)
    raw = staging.with_fiscal_year(lines)
    fresh = incremental.high_water_filter(raw, target, "fiscal_int", target_column="fiscal_year")
    delta = staging.best_confidence(fresh)
    if not delta.isEmpty():
        upsert_partitions(delta, work, year_of("fiscal_year"), keys, schema)
    return read_partitioned_table(spark, work, schema)


def incremental_pivot_load(spark: SparkSession, root: str) -> DataFrame:
    """The financials pivot after a second strict fiscal-year high-water load."""
    lines = _t(spark, root, "statement_lines")
    first = reshape.pivot_financials(staging.stage_financials(lines.where(F.col("year") <= FIRST_RUN_LAST_YEAR)))
    full = reshape.pivot_financials(staging.stage_financials(lines))
    return incremental_load(spark, new_work_dir(spark, "int_financials_pivot"), first, full, "fiscal_year",
                            ["ticker", "fiscal_year"], year_of("fiscal_year"))


# ---- quarantine ----------------------------------------------------------------------------------------------

def price_quarantine_rows(bars: DataFrame, quarantined_at: dt.datetime) -> DataFrame:
    """Price rejects with their quarantine date: the newest trade date of the row's batch."""
    bad = quality.price_bad_rows(bars, quarantined_at)
    newest = (quality.price_batches(bars).groupBy(*quality.PRICE_BATCH)
              .agg(F.max("trade_date").alias("quarantine_date")))
    keyed = bad.withColumn("batch_date", F.to_date("fetched_at"))
    return keyed.join(newest, on=list(quality.PRICE_BATCH), how="left").drop("batch_date")


def quarantine_append_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The price quarantine after two writes, identical rows kept once."""
    bars = _t(spark, root, "price_bars")
    store = new_work_dir(spark, "quarantine")
    first = price_quarantine_rows(_before_cutoff(bars), QUARANTINED_AT)
    schema = first.schema
    write_quarantine(first, store, schema)
    write_quarantine(price_quarantine_rows(bars, QUARANTINED_AT), store, schema)
    return read_quarantine(spark, store, schema)


# ---- landing -------------------------------------------------------------------------------------------------

def _quarantine_root(work: str) -> str:
    return f"{work}/quarantine"


def land_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Audit the store's layout, land bars by ticker and trade day, quarantine rejects and stale batches."""
    bars, universe = _t(spark, root, "price_bars"), _t(spark, root, "universe")
    work = new_work_dir(spark, "bronze")
    store = f"{work}/stock_prices"
    landing.land_price_bars(bars, universe, store)
    rejects = quality.price_quarantine(landing.restrict_to_universe(bars, universe), QUARANTINED_AT)
    write_quarantine(rejects, _quarantine_root(work), rejects.schema)
    return landing.read_landed_prices(spark, store)


def price_landing_day_layout(spark: SparkSession, root: str) -> DataFrame:
    """Land bars in two loads into one folder per calendar day for all tickers; quarantine rejects and stale batches."""
    bars, universe = _t(spark, root, "price_bars"), _t(spark, root, "universe")
    work = new_work_dir(spark, "bronze")
    store = f"{work}/stock_prices"
    for fetched in (_before_cutoff(bars), bars.where(F.col("fetched_at") >= F.lit(FIRST_RUN_CUTOFF).cast("timestamp"))):
        landing.land_price_bars(fetched, universe, store, "day")
        rejects = quality.price_quarantine(landing.restrict_to_universe(fetched, universe), QUARANTINED_AT)
        write_quarantine(rejects, _quarantine_root(work), rejects.schema)
    return landing.read_landed_prices(spark, store)


def land_company_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land each company record as its ticker's snapshot for the fetch day."""
    payloads, universe = _t(spark, root, "company_payloads"), _t(spark, root, "universe")
    work = new_work_dir(spark, "bronze")
    store = f"{work}/company_info"
    landing.land_company_snapshots(payloads, universe, store)
    rejects = (quality.company_bad_rows(landing.restrict_to_universe(payloads, universe), QUARANTINED_AT)
               .withColumn("quarantine_date", F.lit(AS_OF)))
    write_quarantine(rejects, _quarantine_root(work), rejects.schema)
    return landing.read_landed_company(spark, store)


def land_statements(spark: SparkSession, root: str) -> DataFrame:
    """Melt, freshness-check and validate statements, landing only passing ones."""
    wide, universe = _t(spark, root, "statement_wide"), _t(spark, root, "universe")
    long = reshape.unpivot_statement(wide)
    work = new_work_dir(spark, "bronze")
    store = f"{work}/financials"
    landing.land_statements(long, universe, wide, store, AS_OF)
    configured = landing.restrict_to_universe(long, universe)
    stale = (quality.financials_freshness(long, wide, AS_OF).where(F.col("stale")).select("ticker"))
    fresh = configured.join(stale, on="ticker", how="left_anti")
    rejects = quality.statement_bad_rows(fresh, QUARANTINED_AT).withColumn("quarantine_date", F.lit(AS_OF))
    write_quarantine(rejects, _quarantine_root(work), rejects.schema)
    stale_rows = (configured.where(F.col("statement") == "income").join(stale, on="ticker", how="left_semi")
                  .withColumn("failed_expectation", F.lit("freshness")).withColumn("failed_column", F.lit("year"))
                  .withColumn("source", F.lit("sec_edgar"))
                  .withColumn("quarantined_at", F.lit(QUARANTINED_AT.isoformat(" ")).cast("timestamp_ntz"))
                  .withColumn("quarantine_date", F.lit(AS_OF)))
    write_quarantine(stale_rows, f"{work}/quarantine_freshness", stale_rows.schema)
    landed = landing.read_landed_statements(spark, store)
    if landed is None:
        return spark.createDataFrame([], long.schema)
    return landed


def land_news_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Parse feeds and merge the items into ticker and publication-day partitions."""
    from stockyard.sources.feeds import feeds_without_items, parse_news_feed
    feeds, universe = _t(spark, root, "news_feeds"), _t(spark, root, "universe")
    items = parse_news_feed(feeds)
    work = new_work_dir(spark, "bronze")
    store = f"{work}/news"
    landing.land_news_items(items, universe, store)
    fetched = (landing.restrict_to_universe(items, universe).withColumn("source", F.lit(None).cast("string"))
               .select(*quality.NEWS_COLUMNS))
    rejects = quality.news_quarantine(fetched, QUARANTINED_AT, per_fetch=True)
    write_quarantine(rejects, _quarantine_root(work), rejects.schema,
                     partition_cols=("quarantine_source", "ticker", "quarantine_date"))
    write_table(feeds_without_items(landing.restrict_to_universe(feeds, universe), items), f"{work}/failed_feeds")
    return landing.read_landed_news(spark, store)


# ---- history and metadata ------------------------------------------------------------------------------------

def company_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 company history as left by one snapshot run per snapshot day, written as a table."""
    history = incremental.company_history(staging.stage_company(_t(spark, root, "company_payloads")))
    return write_table(history, new_work_dir(spark, "company_scd"))


def extend_history(spark: SparkSession, root: str, staged: DataFrame, day: dt.date) -> DataFrame:
    """One history run for ``day``: from the version that the run before left and the day's staged rows to its own."""
    schema = incremental.company_history(staged.limit(0)).schema
    before = read_version(spark, root, schema, before=day.isoformat())
    history = incremental.scd2_snapshot(before, staged, F.lit(day.isoformat()).cast("timestamp_ntz"))
    return write_version(history, root, day.isoformat())


def company_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Company history after one stored run per snapshot day; fails if it differs from the one-pass history."""
    work = new_work_dir(spark, "company_runs")
    staged = staging.stage_company(_t(spark, root, "company_payloads"))
    staged = write_table(staged.select("ticker", "snapshot_date", *incremental.HISTORY_ATTRIBUTES)
                         .repartitionByRange("snapshot_date").sortWithinPartitions("snapshot_date"), f"{work}/staged")
    history = incremental.company_history(staged)
    days = [r[0] for r in staged.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    stored = spark.createDataFrame([], history.schema)
    for day in days:
        stored = extend_history(spark, f"{work}/history", staged.where(F.col("snapshot_date") == day), day)
    different = incremental.table_differences(stored, history).first()
    if different:
        raise ValueError(f"the stored history and the one-pass history differ: {different}")
    return stored


def company_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each company history version started and which attributes changed."""
    history = incremental.company_history(staging.stage_company(_t(spark, root, "company_payloads")))
    return incremental.attribute_changes(history)


def ticker_run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Per configured ticker and source: last fetch, rows, newest data date and outcome, upserted into the
    metadata table by ticker and source."""
    universe, bars = _t(spark, root, "universe"), _t(spark, root, "price_bars")
    payloads, items, wide = (_t(spark, root, "company_payloads"), _t(spark, root, "news_items"),
                             _t(spark, root, "statement_wide"))
    long = reshape.unpivot_statement(wide)
    status = source_status(universe, bars, payloads, items, long, wide, AS_OF)
    meta = run_metadata(status, bars, items, wide, latest_dates(bars, items, long, wide))
    work = new_work_dir(spark, "pipeline_metadata")
    upsert_partitions(meta, work, F.col("source"), ["ticker", "source"], meta.schema)
    return read_partitioned_table(spark, work, meta.schema)


# ---- streaming -----------------------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    work = new_work_dir(spark, label)
    return f"{work}/table", f"{work}/checkpoint"


def price_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged prices kept current from a stream of landed bars."""
    from stockyard.sources.tables import table_path
    from stockyard.streaming.ingest import ingest_prices

    target, ckpt = _stream_paths(spark, "stream_prices")
    return ingest_prices(spark, table_path(root, "price_bars"), _t(spark, root, "price_bars").schema, target, ckpt)


def news_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged news kept current from a stream of landed articles."""
    from stockyard.sources.tables import table_path
    from stockyard.streaming.ingest import ingest_news

    target, ckpt = _stream_paths(spark, "stream_news")
    return ingest_news(spark, table_path(root, "news_items"), _t(spark, root, "news_items").schema, target, ckpt)


def company_stream_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Staged company rows kept current from a stream of fetched records."""
    from stockyard.sources.tables import table_path
    from stockyard.streaming.ingest import ingest_company

    target, ckpt = _stream_paths(spark, "stream_company")
    return ingest_company(spark, table_path(root, "company_payloads"), _t(spark, root, "company_payloads").schema,
                          target, ckpt)


def feed_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Fetched RSS documents landed from a stream into ticker and publication-day partitions."""
    from stockyard.sources.tables import table_path
    from stockyard.streaming.ingest import land_feeds

    store, ckpt = _stream_paths(spark, "stream_feeds")
    return land_feeds(spark, table_path(root, "news_feeds"), _t(spark, root, "news_feeds").schema,
                      _t(spark, root, "universe"), store, ckpt)


def price_quarantine_stream(spark: SparkSession, root: str) -> DataFrame:
    """Price rejects emitted once per completed ticker fetch-day batch from a stream."""
    from stockyard.sources.tables import table_path
    from stockyard.streaming.ingest import validate_price_stream

    work, ckpt = _stream_paths(spark, "stream_price_quarantine")
    return validate_price_stream(spark, table_path(root, "price_bars"), _t(spark, root, "price_bars").schema,
                                 work, ckpt, QUARANTINED_AT)
