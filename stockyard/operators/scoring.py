"""The sector-adjusted 0-9 financial health score.

Nine threshold tests give 0/1 flags (a NULL metric scores 0). Financial Services counts six of them (no debt,
liquidity or cash test), Energy and Industrials seven (no debt or liquidity test), every other or NULL sector
all nine. With k of n counted flags set, the score is round(k / n * 9) in double precision, halves up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Health tests: flag name, metric column, comparison and threshold. Strict comparisons throughout.
HEALTH_TESTS = (
    ("profit_margin_flag", "profit_margin_pct", ">", 10.0),
    ("return_on_equity_flag", "return_on_equity_pct", ">", 15.0),
    ("valuation_flag", "trailing_pe", "<", 25.0),
    ("debt_flag", "debt_to_equity", "<", 100.0),
    ("liquidity_flag", "quick_ratio", ">", 1.0),
    ("dividend_flag", "dividend_yield", ">", 1.0),
    ("revenue_growth_flag", "revenue_growth_pct", ">", 5.0),
    ("earnings_growth_flag", "earnings_growth_pct", ">", 5.0),
    ("cash_flag", "free_cash_flow", ">", 0.0),
)

# Flags a sector does not count, by exact sector name.
SECTOR_EXCLUDED_FLAGS = {
    "Financial Services": ("debt_flag", "liquidity_flag", "cash_flag"),
    "Energy": ("debt_flag", "liquidity_flag"),
    "Industrials": ("debt_flag", "liquidity_flag"),
}

# Score bands of the label: at least 7 is Strong, at least 4 Moderate, otherwise Weak.
STRONG_MIN = 7
MODERATE_MIN = 4
HEALTH_LABELS = ("Strong", "Moderate", "Weak")

FLAG_NAMES = tuple(name for name, _, _, _ in HEALTH_TESTS)


def _test(metric: Column, op: str, threshold: float) -> Column:
    return metric > F.lit(threshold) if op == ">" else metric < F.lit(threshold)


def health_flags(joined: DataFrame) -> DataFrame:
    """Add the nine 0/1 flags; a NULL metric (or NaN, which has no meaning as a ratio) scores 0."""
    flags = []
    for name, metric, op, threshold in HEALTH_TESTS:
        m = F.col(metric).cast("double")
        flags.append(F.when(m.isNotNull() & ~F.isnan(m) & _test(m, op, threshold), 1).otherwise(0)
                     .cast("int").alias(name))
    return joined.select("*", *flags)


def _counted(flag: str, sector: Column) -> Column:
    excluded_in = [s for s, names in SECTOR_EXCLUDED_FLAGS.items() if flag in names]
    if not excluded_in:
        return F.lit(True)
    return F.coalesce(~sector.isin(*excluded_in), F.lit(True))


def sector_score(flags: DataFrame, sector: str = "sector") -> DataFrame:
    """Add ``total_score``: the share of counted flags that are set, rescaled to 0-9."""
    s = F.col(sector)
    k = sum((F.when(_counted(f, s), F.col(f)).otherwise(0) for f in FLAG_NAMES), F.lit(0))
    n = sum((F.when(_counted(f, s), 1).otherwise(0) for f in FLAG_NAMES), F.lit(0))
    score = F.round(k.cast("double") / n.cast("double") * F.lit(9.0), 0).cast("int")
    return flags.withColumn("total_score", score)


CHECK_COLUMNS = ("ticker", "check_name", "value", "passed", "counted")


def health_checks(joined: DataFrame, sector: str = "sector") -> DataFrame:
    """The nine tests of each row spelled out, one row each, so that a score can be explained.

    ``value`` is the tested metric, ``passed`` whether it meets the test (never for a missing one), and ``counted`` whether
    the row's sector counts the test in its score.
    """
    checks = F.array(*[
        F.struct(F.lit(metric).alias("check_name"), F.col(metric).cast("double").alias("value"),
                 (F.col(flag) == 1).alias("passed"), _counted(flag, F.col(sector)).alias("counted"))
        for flag, metric, _, _ in HEALTH_TESTS])
    return health_flags(joined).select("ticker", F.inline(checks)).select(*CHECK_COLUMNS)


def label_for(score: Column) -> Column:
    return (F.when(score >= STRONG_MIN, F.lit("Strong"))
             .when(score >= MODERATE_MIN, F.lit("Moderate"))
             .when(score.isNotNull(), F.lit("Weak")))


def health_label(scores: DataFrame) -> DataFrame:
    """Add ``health_label`` from ``total_score``."""
    return scores.withColumn("health_label", label_for(F.col("total_score")))


def score_rows(joined: DataFrame) -> DataFrame:
    """Flags, score and label of rows holding company metrics and a free cash flow column."""
    return health_label(sector_score(health_flags(joined)))
