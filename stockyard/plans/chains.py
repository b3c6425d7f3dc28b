"""The three scheduled refresh chains, each one Spark application over one warehouse folder.

* ``refresh_prices_company`` (weekdays): land fetched bars and company records, validate and quarantine, stage
  both incrementally, rebuild the company and health marts, extend the company history, run the assertions.
* ``refresh_financials`` (weekly): melt fetched statements, check freshness, validate per statement, land the
  passing ones, stage with the best-confidence choice, pivot, rescore health, run the assertions.
* ``refresh_news`` (every four hours): parse fetched feeds, merge them into day partitions, validate and
  quarantine, stage news incrementally, assert its keys.

A chain runs in a warehouse folder with ``bronze``, ``silver``, ``gold``, ``quarantine`` and ``runs`` areas. The layout
of a raw store is audited before anything lands; a dataset with misplaced files is left out, and what depends on it works
from its staged table. Landed stores are published as SQL views of the same name. Staged tables are loaded incrementally
with the table-wide high-water mark, which also limits the raw day folders that are read, and a keyed upsert into month
or year partitions; marts are replaced in full. Every chain returns its run log: one row per step with the table it wrote,
its row count and a note. Repeating a run that stopped goes on where it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.operators import assertions, incremental, landing, marts, quality, reshape, staging
from stockyard.plans.loads import extend_history
from stockyard.plans.queries import AS_OF, QUARANTINED_AT, _t
from stockyard.plans.runs import Blocked, ChainRun
from stockyard.session import new_work_dir
from stockyard.sources.feeds import feeds_without_items, parse_news_feed
from stockyard.sources.paths import audit_partition_layout, misplaced_files
from stockyard.sources.sinks import (
    PART, finish_writes, path_exists, read_partitioned_table, read_store, replace_table, upsert_partitions,
    write_partitions, write_quarantine, write_table,
)
from stockyard.sources.tables import register_bronze_views

# The chains keep their raw stores in the day layout: one folder per calendar day, or statement and year, for all tickers.
STORE_LAYOUT = "day"


def _month(column: str) -> Column:
    return F.date_format(F.col(column), "yyyy-MM")


def _year(column: str) -> Column:
    return F.col(column).cast("string")


def check_layout(run: ChainRun, store: str, dataset: str) -> None:
    """Audit a raw store before landing into it; a missing store is a first run."""
    if not path_exists(run.spark, store):
        run.add("audit", dataset, 0, "first run")
        return
    keys = (landing.LAYOUTS if dataset != "financials" else landing.STATEMENT_LAYOUTS)[STORE_LAYOUT]
    violations = misplaced_files(run.spark, store, keys).count()
    run.add("audit", dataset, violations, "blocked" if violations else "ok")
    if violations:
        raise Blocked(f"{violations} files outside the partition layout")


def audit_raw_tree(run: ChainRun, files: DataFrame | None, datasets: tuple[str, ...]) -> None:
    """Log the misplaced files that a listing of the shared raw tree shows for the chain's datasets."""
    if files is not None:
        for r in audit_partition_layout(files).where(F.col("dataset").isin(*datasets)).groupBy("dataset").count().collect():
            run.add("audit", f"raw tree {r['dataset']}", r["count"], "files outside the partition layout")


def publish(run: ChainRun, bronze: str, dataset: str, schema: StructType) -> DataFrame:
    """Refresh the SQL view of a raw store that has just been landed into, and return its rows."""
    register_bronze_views(run.spark, bronze, {dataset: schema})
    run.add("view", dataset, None, "refreshed")
    return run.spark.table(dataset)


def load_incremental(run: ChainRun, stage: Callable[[object], DataFrame], path: str, mark: str, keys: list[str], part: Column,
                     table: str, keys_may_move: bool = False) -> DataFrame:
    """Upsert what lies above the stored table's high-water mark, and return the stored table.

    ``stage`` gets the mark (None on a first run) and returns staged rows. It may leave out raw data that can't hold rows
    above the mark.
    """
    spark, schema = run.spark, stage(None).schema
    finish_writes(spark, path, [PART])
    target = read_partitioned_table(spark, path, schema)
    newest = None if target is None else target.agg(F.max(mark)).first()[0]
    delta, loaded = stage(newest), Observation()
    if newest is not None:
        delta = delta.where(F.col(mark) > F.lit(newest).cast(schema[mark].dataType))
    upsert_partitions(delta.observe(loaded, F.count(F.lit(1)).alias("rows")), path, part, keys, schema, keys_may_move)
    run.add("stage", table, loaded.get["rows"], "rows loaded")
    return read_partitioned_table(spark, path, schema)


def staged_table(run: ChainRun, path: str, template: DataFrame) -> DataFrame:
    """A staged table as earlier steps or runs left it; empty when it was never loaded."""
    stored = read_partitioned_table(run.spark, path, template.schema)
    return run.spark.createDataFrame([], template.schema) if stored is None else stored


def quarantine(run: ChainRun, bad: DataFrame, root: str, source: str, **kwargs) -> None:
    rejected = Observation()
    write_quarantine(bad.observe(rejected, F.count(F.lit(1)).alias("rows")), root, bad.schema, **kwargs)
    run.add("quarantine", source, rejected.get["rows"], "rows rejected")


def check_tables(run: ChainRun, tables: dict[str, DataFrame], gold: str, as_of: dt.date) -> None:
    """Store the report of all assertions on the tables at hand; failing errors fail the run, warnings do not."""
    report = write_table(assertions.assertion_report(tables), f"{gold}/assertion_report/{as_of.isoformat()}-{uuid.uuid4().hex[:8]}")
    verdict = assertions.verdict(report)
    run.errors += verdict.errors
    run.add("assert", "assertion_report", report.count(), f"{verdict.errors} failing errors, {verdict.warnings} warnings")


# ---- prices and company --------------------------------------------------------------------------------------

def run_prices_company(spark: SparkSession, warehouse: str, bars: DataFrame, payloads: DataFrame,
                       universe: DataFrame, pivot: DataFrame, as_of: dt.date, quarantined_at: dt.datetime,
                       raw_files: DataFrame | None = None) -> DataFrame:
    """One weekday run. ``pivot`` holds the statements' figures per year, for the health score."""
    bronze, silver, gold, qroot = (f"{warehouse}/{a}" for a in ("bronze", "silver", "gold", "quarantine"))
    run = ChainRun(spark, warehouse, "prices_company", as_of.isoformat())
    price_path, company_path, metrics_path = (f"{silver}/{t}" for t in ("stg_stock_prices", "stg_company_info", "int_company_metrics"))
    after = lambda landed, mark: landed if mark is None else landed.where(incremental.day_folders_after(mark))
    by_day = (["ticker", "snapshot_date"], _month("snapshot_date"))

    def prices() -> None:
        store = f"{bronze}/stock_prices"
        check_layout(run, store, "stock_prices")
        landing.land_price_bars(bars, universe, store, STORE_LAYOUT)
        run.add("land", "stock_prices", None, "bars landed by trade day")
        quarantine(run, quality.price_quarantine(landing.restrict_to_universe(bars, universe), quarantined_at), qroot,
                   "yahoo_finance")
        landed = publish(run, bronze, "stock_prices", landing.PRICE_STORE)
        load_incremental(run, lambda mark: staging.stage_prices(after(landed, mark)), price_path, "trade_date",
                         ["ticker", "trade_date"], _month("trade_date"), "stg_stock_prices")

    def company() -> None:
        store = f"{bronze}/company_info"
        check_layout(run, store, "company_info")
        landing.land_company_snapshots(payloads, universe, store, STORE_LAYOUT)
        run.add("land", "company_info", None, "records landed by fetch day")
        bad = quality.company_bad_rows(landing.restrict_to_universe(payloads, universe), quarantined_at)
        quarantine(run, bad.withColumn("quarantine_date", F.lit(as_of)), qroot, "company_info")
        landed = publish(run, bronze, "company_info", landing.COMPANY_STORE)
        staged = load_incremental(run, lambda mark: staging.stage_company(after(landed, mark)), company_path, "snapshot_date",
                                  *by_day, "stg_company_info")
        load_incremental(run, lambda mark: staging.company_metrics(staged), metrics_path, "snapshot_date", *by_day,
                         "int_company_metrics")

    staged_company = lambda: staged_table(run, company_path, staging.stage_company(payloads))
    metrics = lambda: staged_table(run, metrics_path, staging.company_metrics(staging.stage_company(payloads)))

    def tables() -> None:
        replace_table(marts.company_mart(metrics()), f"{gold}/mart_company")
        run.add("mart", "mart_company", None, "replaced")
        replace_table(marts.health_score_mart(metrics(), pivot), f"{gold}/mart_health_score")
        run.add("mart", "mart_health_score", None, "replaced")

    def history() -> None:
        versions = extend_history(spark, f"{silver}/company_scd", staged_company(), as_of)
        run.add("history", "company_scd", versions.count(), "versions stored")

    audit_raw_tree(run, raw_files, ("stock_prices", "company_info"))
    run.dataset("stock_prices", prices)
    run.dataset("company_info", company)
    run.dataset("marts", tables)
    run.dataset("company_history", history)
    check_tables(run, {
        "stage_prices": staged_table(run, price_path, staging.stage_prices(bars)), "stage_company": staged_company(),
        "company_metrics": metrics(), "company_mart": spark.read.parquet(f"{gold}/mart_company"),
        "health_score_mart": spark.read.parquet(f"{gold}/mart_health_score"), "financials_pivot": pivot}, gold, as_of)
    return run.end()


def refresh_prices_company(spark: SparkSession, root: str) -> DataFrame:
    """Weekday chain over the landed inputs under ``root``; returns the run log."""
    pivot = reshape.pivot_financials(staging.stage_financials(_t(spark, root, "statement_lines")))
    return run_prices_company(spark, new_work_dir(spark, "warehouse"), _t(spark, root, "price_bars"),
                              _t(spark, root, "company_payloads"), _t(spark, root, "universe"), pivot, AS_OF, QUARANTINED_AT,
                              _t(spark, root, "bronze_files"))


# ---- financials ----------------------------------------------------------------------------------------------

def run_financials(spark: SparkSession, warehouse: str, wide: DataFrame, landed_lines: DataFrame,
                   universe: DataFrame, metrics: DataFrame, as_of: dt.date, quarantined_at: dt.datetime,
                   raw_files: DataFrame | None = None) -> DataFrame:
    """One weekly run. ``landed_lines`` holds statements of earlier runs, which seed a new warehouse."""
    bronze, silver, gold, qroot = (f"{warehouse}/{a}" for a in ("bronze", "silver", "gold", "quarantine"))
    run = ChainRun(spark, warehouse, "financials", as_of.isoformat())
    store, staged_path, pivot_path = f"{bronze}/financials", f"{silver}/stg_financials", f"{silver}/int_financials_pivot"

    def financials() -> None:
        if not path_exists(spark, store):
            seed = landing.restrict_to_universe(landed_lines, universe).select(*(f.name for f in landing.STATEMENT_STORE.fields))
            write_partitions(seed, store, landing.STATEMENT_LAYOUTS[STORE_LAYOUT])
            run.add("land", "financials", None, "earlier statements seeded")
        check_layout(run, store, "financials")
        long = reshape.unpivot_statement(wide)
        configured = landing.restrict_to_universe(long, universe)
        freshness = quality.financials_freshness(long, wide, as_of)
        stale = quality.stale_batch_rows(configured.where(F.col("statement") == "income"), freshness, ["ticker"], "year",
                                         "sec_edgar", quarantined_at)
        quarantine(run, stale.withColumn("quarantine_date", F.lit(as_of)), qroot, "sec_edgar freshness")
        bad = quality.statement_bad_rows(quality.fresh_batch_rows(configured, freshness, ["ticker"]), quarantined_at)
        quarantine(run, bad.withColumn("quarantine_date", F.lit(as_of)), qroot, "sec_edgar")
        landing.land_statements(long, universe, wide, store, as_of, STORE_LAYOUT)
        run.add("land", "financials", None, "passing statements landed by ticker, statement and year")
        publish(run, bronze, "financials", landing.STATEMENT_STORE)
        landed = landing.read_landed_statements(spark, store)
        staged = load_incremental(run, lambda mark: staging.stage_financials(landed), staged_path, "fiscal_year",
                                  ["ticker", "fiscal_year", "statement", "label"], _year("fiscal_year"), "stg_financials")
        load_incremental(run, lambda mark: reshape.pivot_financials(staged), pivot_path, "fiscal_year",
                         ["ticker", "fiscal_year"], _year("fiscal_year"), "int_financials_pivot")

    staged = lambda: staged_table(run, staged_path, staging.stage_financials(landed_lines))
    pivot = lambda: staged_table(run, pivot_path, reshape.pivot_financials(staging.stage_financials(landed_lines)))

    def tables() -> None:
        replace_table(marts.health_score_mart(metrics, pivot()), f"{gold}/mart_health_score")
        run.add("mart", "mart_health_score", None, "replaced")

    audit_raw_tree(run, raw_files, ("financials",))
    run.dataset("financials", financials)
    run.dataset("marts", tables)
    check_tables(run, {
        "stage_financials": staged(), "financials_pivot": pivot(), "company_metrics": metrics,
        "health_score_mart": spark.read.parquet(f"{gold}/mart_health_score")}, gold, as_of)
    return run.end()


def refresh_financials(spark: SparkSession, root: str) -> DataFrame:
    """Weekly chain over the landed inputs under ``root``; returns the run log."""
    warehouse = new_work_dir(spark, "warehouse")
    metrics = write_table(staging.company_metrics(staging.stage_company(_t(spark, root, "company_payloads"))),
                          f"{warehouse}/silver/int_company_metrics")
    return run_financials(spark, warehouse, _t(spark, root, "statement_wide"), _t(spark, root, "statement_lines"),
                          _t(spark, root, "universe"), metrics, AS_OF, QUARANTINED_AT, _t(spark, root, "bronze_files"))


# ---- news ----------------------------------------------------------------------------------------------------

def run_news(spark: SparkSession, warehouse: str, feeds: DataFrame, landed_items: DataFrame, universe: DataFrame,
             run_time: dt.datetime, raw_files: DataFrame | None = None) -> DataFrame:
    """One four-hourly run. ``landed_items`` holds articles of earlier runs, which seed a new warehouse."""
    bronze, silver, gold, qroot = (f"{warehouse}/{a}" for a in ("bronze", "silver", "gold", "quarantine"))
    run = ChainRun(spark, warehouse, "news", run_time.strftime("%Y-%m-%dT%H%M%S"))
    store, staged_path, keys = f"{bronze}/news", f"{silver}/stg_news", ["ticker", "article_id"]

    def news() -> None:
        if not path_exists(spark, store):
            seed = landing.restrict_to_universe(landed_items, universe)
            landing.land_news_items(seed.drop("source"), universe, store, STORE_LAYOUT)
            staged = staging.stage_news(seed)
            upsert_partitions(staged, staged_path, _month("published_at"), keys, staged.schema)
            run.add("land", "news", None, "earlier articles seeded")
        check_layout(run, store, "news")
        items = parse_news_feed(feeds)
        empty = feeds_without_items(landing.restrict_to_universe(feeds, universe), items)
        run.add("fetch", "news_feeds", empty.count(), "fetched feeds without items")
        landing.land_news_items(items, universe, store, STORE_LAYOUT)
        run.add("land", "news", None, "items merged into publication-day partitions")
        fetched = (landing.restrict_to_universe(items, universe).withColumn("source", F.lit(None).cast("string"))
                   .select(*quality.NEWS_COLUMNS))
        quarantine(run, quality.news_quarantine(fetched, run_time, per_fetch=True), qroot, "rss_news",
                   partition_cols=("quarantine_source", "ticker", "quarantine_date"))
        stale = quality.news_freshness(fetched, per_fetch=True).where(F.col("stale"))
        run.add("freshness", "rss_news", stale.count(), "stale fetch batches")
        publish(run, bronze, "news", landing.NEWS_STORE)
        # An article's newest copy may lie in any day folder, so all of them are read.
        landed = landing.read_landed_news(spark, store).withColumn("source", F.lit(None).cast("string"))
        load_incremental(run, lambda mark: staging.stage_news_after(landed, mark), staged_path, "published_at", keys,
                         _month("published_at"), "stg_news", keys_may_move=True)

    audit_raw_tree(run, raw_files, ("news",))
    run.dataset("news", news)
    check_tables(run, {"stage_news": staged_table(run, staged_path, staging.stage_news(landed_items))}, gold, run_time.date())
    return run.end()


def refresh_news(spark: SparkSession, root: str) -> DataFrame:
    """Four-hourly chain over the landed inputs under ``root``; returns the run log."""
    return run_news(spark, new_work_dir(spark, "warehouse"), _t(spark, root, "news_feeds"), _t(spark, root, "news_items"),
                    _t(spark, root, "universe"), QUARANTINED_AT, _t(spark, root, "bronze_files"))
