"""Top-1 per group.

``row_number() = 1`` over a partitioned window lets Spark insert a partial ``WindowGroupLimit`` before the
shuffle, so every map task forwards at most one row per key: a key holding a large share of the rows (a hot
ticker, a group of exact copies) is reduced before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (sort expressions such as ``F.col('x').desc()``).

    NULL key values form one group, as in SQL window partitions.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def value_tiebreak(columns: Sequence[str]) -> list[Column]:
    """Descending sort on every value column, so rows tied on the real order resolve the same way every time."""
    return [F.col(c).desc_nulls_last() for c in columns]
