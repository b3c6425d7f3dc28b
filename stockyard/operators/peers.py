"""How a company's figures compare with those of its sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import not_missing

METRICS = ("trailing_pe", "profit_margin_pct", "return_on_equity_pct", "debt_to_equity", "quick_ratio", "dividend_yield",
           "revenue_growth_pct", "earnings_growth_pct")


def peer_comparison(company: DataFrame) -> DataFrame:
    """One row per company and metric it has a value for: the value, the sector's median and the share of peers below it.

    ``company`` holds one row per ticker. Peers are the companies of the same sector with a value, the company included;
    ``lower_pct`` leaves it out and is NULL where it has no others. Companies without a sector have no peers and no rows.
    """
    values = (company.where("sector is not null")
              .unpivot(["ticker", "sector"], list(METRICS), "metric", "value").where(not_missing("value")))
    peers = Window.partitionBy("sector", "metric")
    lower = F.rank().over(peers.orderBy("value")) - 1
    count = F.count("*").over(peers)
    return values.select("ticker", "metric", "sector", "value", count.alias("peers"),
                         F.median("value").over(peers).alias("sector_median"),
                         F.when(count > 1, 100.0 * lower / F.greatest(count - 1, F.lit(1))).alias("lower_pct"))
