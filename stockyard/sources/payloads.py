"""Company records as fetched: one JSON object per fetch, keyed by the provider's field names.

Records are parsed once into a VARIANT. A field is read only when its JSON type fits: a number for numeric
columns, a string for text. A missing key, JSON null or a value of another type gives NULL, so the string
"Infinity" never becomes a price ratio and an object never becomes a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions import (
    json_array_size, json_double, json_is_object, json_long_rounded, json_text, parse_json,
)

PARSED = "__record"

# Staged company columns and the provider keys they come from, in the staged table's column order.
# Kinds: text (JSON string), double (JSON number), long (JSON number rounded to bigint).
STAGED_COMPANY_FIELDS = (
    ("company_name", "longName", "text"),
    ("description", "longBusinessSummary", "text"),
    ("sector", "sectorDisp", "text"),
    ("industry", "industryDisp", "text"),
    ("country", "country", "text"),
    ("current_price", "currentPrice", "double"),
    ("trailing_pe", "trailingPE", "double"),
    ("forward_pe", "forwardPE", "double"),
    ("revenue", "totalRevenue", "long"),
    ("trailing_eps", "trailingEPS", "double"),
    ("forward_eps", "forwardEPS", "double"),
    ("profit_margin", "profitMargins", "double"),
    ("return_on_equity", "returnOnEquity", "double"),
    ("return_on_assets", "returnOnAssets", "double"),
    ("revenue_growth", "revenueGrowth", "double"),
    ("earnings_growth", "earningsGrowth", "double"),
    ("debt_to_equity", "debtToEquity", "double"),
    ("quick_ratio", "quickRatio", "double"),
    ("dividend_yield", "dividendYield", "double"),
    ("market_cap", "marketCap", "long"),
    ("beta", "beta", "double"),
)

# Identifying and validated keys of a record, as parsed for inspection.
PARSED_COMPANY_FIELDS = (
    ("symbol", "symbol", "text"),
    ("exchange", "exchange", "text"),
    ("sector", "sector", "text"),
    ("sector_disp", "sectorDisp", "text"),
    ("industry", "industry", "text"),
    ("industry_disp", "industryDisp", "text"),
    ("long_name", "longName", "text"),
    ("current_price", "currentPrice", "double"),
    ("trailing_pe", "trailingPE", "double"),
    ("market_cap", "marketCap", "long"),
)

_READERS = {"text": json_text, "double": json_double, "long": json_long_rounded}


def field(parsed: Column, key: str, kind: str) -> Column:
    """Typed read of one record key."""
    return _READERS[kind](parsed, key)


def with_parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed record and keep only payloads that are JSON objects ('{}' included)."""
    parsed = parse_json(F.col(payload))
    return (df.withColumn(PARSED, parsed)
              .where(json_is_object(F.col(payload), F.col(PARSED))))


def parse_company_payload(payloads: DataFrame) -> DataFrame:
    """One typed row per record that is a JSON object: identifying keys, price, officer and key counts."""
    parsed = with_parsed(payloads)
    rec = F.col(PARSED)
    cols = [F.col("ticker"), F.col("fetched_at")]
    cols += [field(rec, key, kind).alias(name) for name, key, kind in PARSED_COMPANY_FIELDS]
    cols += [json_array_size(rec, "companyOfficers").cast("int").alias("officer_count"),
             F.size(F.json_object_keys(F.col("payload"))).cast("int").alias("key_count")]
    return parsed.select(*cols)
