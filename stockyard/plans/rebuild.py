"""Rebuild the whole warehouse from everything landed.

Incremental loads skip late rows for good, as a high-water mark never goes back. A rebuild replaces every table in full, so
nothing of what the tables held before matters. Assertions on single rows are counted while the tables are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import assertions, incremental, marts, reshape, staging
from stockyard.plans.queries import _t
from stockyard.session import new_work_dir
from stockyard.sources.sinks import replace_table

# The day of a row, for tables that have one.
DAY_COLUMNS = ("trade_date", "snapshot_date", "published_at", "valid_from")


def rebuild_warehouse(spark: SparkSession, root: str, warehouse: str) -> tuple[dict[str, DataFrame], assertions.RunVerdict]:
    """Replace all staged, intermediate, mart and history tables below ``warehouse``; returns them and the run's verdict.

    The report of all assertions is stored beside the tables. The run failed if an assertion of severity error is violated;
    the tables are in place all the same, for someone to look at.
    """
    tables: dict[str, DataFrame] = {}
    counted = {}

    def build(name: str, table: DataFrame) -> DataFrame:
        path = f"{warehouse}/{name}"
        if assertions.row_assertions(name):
            table, counted[name] = assertions.observed(table, name)
        replace_table(table, path)
        tables[name] = spark.read.schema(table.schema).parquet(path)
        return tables[name]

    prices = build("stage_prices", staging.stage_prices(_t(spark, root, "price_bars")))
    company = build("stage_company", staging.stage_company(_t(spark, root, "company_payloads")))
    financials = build("stage_financials", staging.stage_financials(_t(spark, root, "statement_lines")))
    news = build("stage_news", staging.stage_news(_t(spark, root, "news_items")))
    metrics = build("company_metrics", staging.company_metrics(company))
    pivot = build("financials_pivot", reshape.pivot_financials(financials))
    build("company_mart", marts.company_mart(metrics))
    build("health_score_mart", marts.health_score_mart(metrics, pivot))
    build("price_history_mart", marts.price_history_mart(prices))
    build("news_mart", marts.news_mart(news))
    build("company_history_scd2", incremental.company_history(company))
    replace_table(assertions.assertion_report({name: tables[name] for name in counted}, counted), f"{warehouse}/assertion_report")
    return tables, assertions.verdict(spark.read.parquet(f"{warehouse}/assertion_report"))


def table_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """What each table holds: rows, distinct tickers, first and last day (NULL for a table without days)."""
    def contents(name: str, table: DataFrame) -> DataFrame:
        day = next((F.to_date(c) for c in DAY_COLUMNS if c in table.columns), F.lit(None).cast("date"))
        return table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers"),
                         F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, (contents(*x) for x in tables.items()))


def warehouse_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all tables from everything landed and report what each holds."""
    tables, verdict = rebuild_warehouse(spark, root, new_work_dir(spark, "warehouse"))
    return table_contents(tables)
