"""Table assertions over staged, intermediate and mart tables.

Each assertion counts violations with one aggregation over its table (not-null counts for all columns of a
table share one pass); uniqueness groups by the key with partial aggregation. A report row carries the count,
the severity and the status: 'pass' with no violations, else the severity ('warn' or 'error'). Only errors
fail a run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockyard.operators.scoring import HEALTH_LABELS, MODERATE_MIN, STRONG_MIN

# Not-null assertions: table, then the columns that must never be NULL.
NOT_NULL_ASSERTIONS = (
    ("stage_prices", ("ticker", "trade_date", "close_price")),
    ("stage_company", ("ticker", "snapshot_date", "sector", "company_name")),
    ("stage_financials", ("ticker", "fiscal_year", "statement", "label")),
    ("stage_news", ("article_id", "ticker", "published_at")),
    ("company_metrics", ("ticker", "sector")),
    ("financials_pivot", ("ticker", "fiscal_year")),
    ("company_mart", ("ticker", "sector")),
    ("health_score_mart", ("ticker", "total_score", "health_label")),
)

# Key assertions: table, key columns, and whether NULLs group together (composite keys) or are ignored
# (single unique columns).
KEY_ASSERTIONS = (
    ("stage_prices", ("ticker", "trade_date"), True),
    ("stage_company", ("ticker", "snapshot_date"), True),
    ("stage_financials", ("ticker", "fiscal_year", "statement", "label"), True),
    ("stage_news", ("ticker", "article_id"), True),
    ("company_metrics", ("ticker", "snapshot_date"), True),
    ("financials_pivot", ("ticker", "fiscal_year"), True),
    ("company_mart", ("ticker",), False),
    ("health_score_mart", ("ticker",), False),
)

# Range assertions (inclusive, NULL passes, NaN is outside); all of them only warn.
RANGE_ASSERTIONS = (
    ("company_metrics", "return_on_equity_pct", -500.0, 500.0),
    ("company_metrics", "profit_margin_pct", -500.0, 500.0),
    ("health_score_mart", "total_score", 0.0, 9.0),
)

REPORT_COLUMNS = ("assertion", "table_name", "column_name", "violations", "severity", "status")


def _status(violations, severity: str):
    return F.when(violations == 0, F.lit("pass")).otherwise(F.lit(severity))


def not_null_violations(tables: Mapping[str, DataFrame],
                        assertions: Sequence[tuple[str, Sequence[str]]] = NOT_NULL_ASSERTIONS) -> DataFrame:
    """One row per asserted column: table_name, column_name, NULL count (NaN is not NULL) and status."""
    parts = []
    for table, columns in assertions:
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations"))
            for c in columns])).alias("a"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "a.column_name", "a.violations"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("status", _status(F.col("violations"), "error"))


def key_uniqueness_violations(tables: Mapping[str, DataFrame],
                              assertions: Sequence[tuple[str, Sequence[str], bool]] = KEY_ASSERTIONS) -> DataFrame:
    """One row per key assertion: the number of distinct key values occurring more than once."""
    parts = []
    for table, keys, nulls_group in assertions:
        df = tables[table]
        if not nulls_group:
            df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
        parts.append(repeated.agg(F.count(F.lit(1)).cast("long").alias("violations"))
                             .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                                     "violations"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("status", _status(F.col("violations"), "error"))


def range_warnings(tables: Mapping[str, DataFrame],
                   assertions: Sequence[tuple[str, str, float, float]] = RANGE_ASSERTIONS) -> DataFrame:
    """One row per range assertion: rows outside the inclusive range (NULL passes, NaN is outside)."""
    parts = []
    for table, column, low, high in assertions:
        c = F.col(column).cast("double")
        outside = c.isNotNull() & (F.isnan(c) | (c < F.lit(low)) | (c > F.lit(high)))
        parts.append(tables[table].agg(F.count_if(outside).cast("long").alias("violations"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("status", _status(F.col("violations"), "warn"))


def health_label_violations(scores: DataFrame) -> DataFrame:
    """Rows whose label is not an accepted value, or contradicts the score band."""
    cols = ("ticker", "total_score", "health_label")
    return (scores.where(_accepted_fail()).select(*cols, F.lit("accepted_values").alias("assertion"))
            .unionByName(scores.where(_band_fail()).select(*cols, F.lit("label_matches_score").alias("assertion"))))


def _accepted_fail() -> Column:
    label = F.col("health_label")
    return label.isNotNull() & ~label.isin(*HEALTH_LABELS)


def _band_fail() -> Column:
    label, score = F.col("health_label"), F.col("total_score")
    band = (F.when(score >= STRONG_MIN, F.lit("Strong")).when(score >= MODERATE_MIN, F.lit("Moderate"))
             .otherwise(F.lit("Weak")))
    return label.isNotNull() & score.isNotNull() & (label != band)


def row_assertions(table: str) -> list[tuple[str, str, str, Column]]:
    """Assertions on single rows of a table: assertion, column, severity, and the condition of a violation."""
    found = [("not_null", c, "error", F.col(c).isNull()) for t, columns in NOT_NULL_ASSERTIONS if t == table for c in columns]
    for t, column, low, high in RANGE_ASSERTIONS:
        if t == table:
            c = F.col(column).cast("double")
            found.append(("accepted_range", column, "warn", c.isNotNull() & (F.isnan(c) | (c < F.lit(low)) | (c > F.lit(high)))))
    if table == "health_score_mart":
        found += [("accepted_values", "health_label", "error", _accepted_fail()),
                  ("label_matches_score", "health_label", "error", _band_fail())]
    return found


def observed(df: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """``df`` with its row assertions counted on the way when it is written, so that the report needs no scan for them."""
    counts = Observation()
    return df.observe(counts, *[F.count_if(fails).alias(f"a{i}") for i, (*_, fails) in enumerate(row_assertions(table))]), counts


def assertion_report(tables: Mapping[str, DataFrame], counted: Mapping[str, Observation] | None = None) -> DataFrame:
    """The assertions on the given tables in one report: assertion, table, column(s), violations, severity and status.

    Each table is scanned once for its not-null, range and label counts, unless ``counted`` holds what was observed while it
    was written, and once per key assertion (a grouped count).
    """
    parts, counted = [], counted or {}
    for table, df in tables.items():
        specs = row_assertions(table)
        if not specs:
            continue
        if table in counted:
            violations = [F.lit(counted[table].get[f"a{i}"]) for i in range(len(specs))]
            df = df.sparkSession.range(1)
        else:
            violations = [F.col(f"a{i}") for i in range(len(specs))]
            df = df.agg(*[F.count_if(fails).alias(f"a{i}") for i, (*_, fails) in enumerate(specs)])
        rows = F.array(*[F.struct(F.lit(assertion).alias("assertion"), F.lit(column).alias("column_name"),
                                  n.cast("long").alias("violations"), F.lit(severity).alias("severity"))
                         for n, (assertion, column, severity, _) in zip(violations, specs)])
        parts.append(df.select(F.inline(rows)).withColumn("table_name", F.lit(table)))
    keys = key_uniqueness_violations(tables, [x for x in KEY_ASSERTIONS if x[0] in tables]).select(
        F.when(F.col("key_columns").contains(","), F.lit("unique_combination")).otherwise(F.lit("unique"))
         .alias("assertion"), F.col("key_columns").alias("column_name"), "violations",
        F.lit("error").alias("severity"), "table_name")
    out = reduce(lambda a, b: a.unionByName(b), parts + [keys])
    return out.withColumn("status", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))).select(*REPORT_COLUMNS)


@dataclass(frozen=True)
class RunVerdict:
    """Outcome of an assertion report: the run fails when any error-severity assertion has violations."""

    errors: int
    warnings: int

    @property
    def failed(self) -> bool:
        return self.errors > 0


def verdict(report: DataFrame) -> RunVerdict:
    """Count failing error and warning assertions of a report (a single-row aggregate)."""
    row = report.agg(F.count_if(F.col("status") == "error").alias("e"),
                     F.count_if(F.col("status") == "warn").alias("w")).first()
    return RunVerdict(int(row["e"]), int(row["w"]))
