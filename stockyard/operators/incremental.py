"""Incremental loads: high-water filters, keyed upserts and type-2 company history.

The table-wide high-water mark is a scalar subquery (``DataFrame.scalar()``), so the filter stays one lazy
plan; when the column is a partition column Spark turns it into a partition filter. The per-key mark is a join
to a one-row-per-key aggregate. An upsert is an anti join of the target against the delta's keys plus a union;
NULL key values match each other, so reloading a NULL-keyed row replaces it instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.windows import latest_per_key


def high_water_filter(src: DataFrame, target: DataFrame | None, column: str, per: Sequence[str] | None = None,
                      inclusive: bool = False, target_column: str | None = None) -> DataFrame:
    """Rows of ``src`` above the target's maximum of ``column``.

    A missing or empty target keeps everything (a first run). With ``per`` the maximum is taken per key and
    keys absent from the target keep all their rows. ``inclusive`` also keeps rows equal to the maximum.
    ``target_column`` names the target's column when it differs from the source's.
    """
    if target is None:
        return src
    c = F.col(column)
    tcol = target_column or column
    if per:
        marks = target.groupBy(*per).agg(F.max(tcol).alias("__mark"))
        joined = src.join(marks, on=list(per), how="left")
        above = (c >= F.col("__mark")) if inclusive else (c > F.col("__mark"))
        return joined.where(F.col("__mark").isNull() | above).drop("__mark")
    mark = target.agg(F.max(tcol)).scalar()
    above = (c >= mark) if inclusive else (c > mark)
    return src.where(mark.isNull() | above)


def day_folders_after(day: dt.date) -> Column:
    """Rows in ``year``/``month``/``date`` folders later than ``day``.

    It compares folder names only, so a scan never lists or opens the folders that an earlier load has covered.
    """
    year, month, date = (F.lit(day.strftime(part)) for part in ("%Y", "%m", "%d"))
    same_year, same_month = F.col("year") == year, F.col("month") == month
    return (F.col("year") > year) | (same_year & ((F.col("month") > month) | (same_month & (F.col("date") > date))))


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def key_semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df`` (NULL key values match each other)."""
    k = keys_df.select(*keys).distinct()
    return df.join(k, on=_key_match(df, k, keys), how="left_semi")


def upsert_by_key(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the delta, plus every delta row (delta rows replace, new keys add)."""
    if target is None:
        return delta
    delta_keys = delta.select(*keys).distinct()
    kept = target.join(delta_keys, on=_key_match(target, delta_keys, keys), how="left_anti")
    return kept.unionByName(delta.select(*target.columns))


# ---- type-2 history ------------------------------------------------------------------------------------------

HISTORY_ATTRIBUTES = ("company_name", "description", "sector", "industry", "country")


def scd2_snapshot(history: DataFrame | None, current: DataFrame, run_time: Column, key: str = "ticker",
                  order: str = "snapshot_date", check: Sequence[str] = HISTORY_ATTRIBUTES) -> DataFrame:
    """The whole history after one run at ``run_time``.

    Each key's latest current row is compared with its open version (NULL equals NULL): a difference closes that
    version at the run time and opens another, a new key opens its first. Keys that are equal or absent from
    ``current`` stay as they are. A run repeats cleanly: versions opened at its time or later are dropped first and
    those it closed are open again, so corrected rows replace what the first attempt wrote.
    """
    at = run_time.cast("timestamp_ntz")
    versions = current.select(key, *check, at.alias("valid_from"), F.col(order).alias("__order"))
    if history is not None:
        before = history.where(F.col("valid_from") < at).select(key, *check, "valid_from")
        versions = before.unionByName(versions, allowMissingColumns=True)
    # Dealt out by key once, which serves all windows below.
    versions = latest_per_key(versions.repartition(key), [key, "valid_from"], [F.col("__order").desc()])
    return _closed(versions, "valid_from", key, check)


def _closed(rows: DataFrame, start: str, key: str, check: Sequence[str]) -> DataFrame:
    """One version per run of consecutive rows with equal attributes, each closed where the next one starts.

    The window is per key over its versions or snapshot days, so its size is bounded by the calendar.
    """
    w = Window.partitionBy(key).orderBy(start)
    changed = reduce(or_, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in check], F.row_number().over(w) == 1)
    starts = rows.select(key, start, *check).withColumn("__start", changed).where(F.col("__start"))
    return starts.withColumn("__next", F.lead(start).over(w)).select(
        key, *check, F.col(start).cast("timestamp_ntz").alias("valid_from"),
        F.col("__next").cast("timestamp_ntz").alias("valid_to"))


def company_history(staged: DataFrame, key: str = "ticker", order: str = "snapshot_date",
                    check: Sequence[str] = HISTORY_ATTRIBUTES) -> DataFrame:
    """The history left by one snapshot run per snapshot day (run time: that day at 00:00), in one pass."""
    return _closed(staged, order, key, check)


def table_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that only one of two tables holds (or holds more often), with ``side`` 'left' or 'right'."""
    columns = left.columns
    only = lambda a, b, side: a.select(*columns).exceptAll(b.select(*columns)).withColumn("side", F.lit(side))
    return only(left, right, "left").unionByName(only(right, left, "right"))


def attribute_changes(history: DataFrame, key: str = "ticker", check: Sequence[str] = HISTORY_ATTRIBUTES) -> DataFrame:
    """Per version that is not a key's first: when it started and which attributes differ from the previous."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in check}
    names = F.array(*[F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in check])
    out = (history.withColumn("__n", F.row_number().over(w))
                  .withColumn("changed_columns", F.filter(names, lambda x: x.isNotNull())))
    return out.where(F.col("__n") > 1).select(key, F.col("valid_from").alias("changed_at"), "changed_columns")
