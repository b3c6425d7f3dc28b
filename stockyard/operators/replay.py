"""What a history of daily incremental loads with a strict table-wide high-water mark leaves behind.

Replaying one run per fetch day would take one Spark job per day. The same final table follows in one plan:

* A key's staged row at run ``d`` is its latest-fetched row among rows fetched up to day ``d``, so it changes
  only on the key's own fetch days. Call the row staged on fetch day ``f`` the version ``v(k, f)``.
* The target's mark before run ``d`` is ``P(d)``, the greatest high-water value among versions staged on fetch
  days before ``d`` (NULL before the first run, which keeps everything).
* Within the days a version is staged, ``P`` only grows, so the version is loaded at all exactly when
  ``P(f) < value(v(k, f))``. The final target row of a key is the version of its last fetch day that passes.

Versions are one row per key and fetch day (bounded by the rows); the marks are one row per fetch day (bounded
by the calendar, so the running maximum over days is a small single-partition window).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import utc_date
from stockyard.operators.windows import latest_per_key

FETCH_DAY = "__fetch_day"


def replayed_target(rows: DataFrame, keys: Sequence[str], mark_col: str, order: Sequence[Column],
                    staged_columns: Sequence[Column]) -> DataFrame:
    """The target after one strict high-water load per fetch day, in one plan.

    ``rows`` are the eligible raw rows, carrying the key columns and ``fetched_at``; ``order`` picks the
    staged row per key (latest fetch first); ``staged_columns`` project a raw row to the staged table (they
    must produce ``keys`` and ``mark_col``).
    """
    dated = rows.withColumn(FETCH_DAY, utc_date("fetched_at"))
    versions = latest_per_key(dated, [*keys, FETCH_DAY], order).select(*staged_columns, FETCH_DAY)
    day_max = versions.groupBy(FETCH_DAY).agg(F.max(mark_col).alias("__day_max"))
    before = Window.orderBy(FETCH_DAY).rowsBetween(Window.unboundedPreceding, -1)
    marks = day_max.select(FETCH_DAY, F.max("__day_max").over(before).alias("__mark"))
    loaded = (versions.join(marks, on=FETCH_DAY, how="inner")
                      .where(F.col("__mark").isNull() | (F.col(mark_col) > F.col("__mark"))))
    return latest_per_key(loaded, list(keys), [F.col(FETCH_DAY).desc()]).drop(FETCH_DAY, "__mark")


def high_water_losses(rows: DataFrame, keys: Sequence[str], mark_col: str, order: Sequence[Column],
                      staged_columns: Sequence[Column]) -> DataFrame:
    """Keys of the full build that the replayed target misses ('missing') or holds with other values
    ('outdated'); values compare NULL-safe, and NaN equals NaN."""
    kept = replayed_target(rows, keys, mark_col, order, staged_columns).withColumn("__present", F.lit(True))
    full = latest_per_key(rows, list(keys), order).select(*staged_columns)
    values = [c for c in full.columns if c not in keys]
    same = reduce(lambda a, b: a & b, [F.col(f"f.{c}").eqNullSafe(F.col(f"k.{c}")) for c in values])
    joined = full.alias("f").join(kept.alias("k"), on=list(keys), how="left")
    reason = (F.when(F.col("k.__present").isNull(), F.lit("missing"))
               .when(~same, F.lit("outdated")))
    return (joined.select(*keys, *[F.col(f"f.{c}").alias(c) for c in values], reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def first_fetch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least fetched_at per key."""
    return rows.groupBy(*keys).agg(F.min("fetched_at").alias("first_fetched_at"))
