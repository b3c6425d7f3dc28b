"""Feed and record parsers against independent parses in plain Python (ElementTree, json) of the same payloads."""

from __future__ import annotations

import datetime as dt
import email.utils
import json
import math
import xml.etree.ElementTree as ET
from collections import Counter
from stockyard.sources.payloads import parse_company_payload


def _instant(text):
    if text is None:
        return None
    raw = text.strip()
    try:
        if "T" in raw and raw.endswith("Z"):
            return dt.datetime.fromisoformat(raw.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        parsed = email.utils.parsedate_to_datetime(raw)
        if parsed.tzinfo is None:
            return None
        return parsed.astimezone(dt.timezone.utc)
    except (TypeError, ValueError):
        return None


def _utc(value):
    if value is None:
        return None
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def expected_items(rows):
    out = Counter()
    for ticker, fetched_at, payload in rows:
        try:
            root = ET.fromstring(payload)
        except ET.ParseError:
            continue
        channel = root.find("channel")
        if channel is None:
            continue
        for position, item in enumerate(channel.findall("item"), start=1):
            def text(tag):
                node = item.find(tag)
                return None if node is None else node.text
            out[(ticker, position, text("guid"), text("title"), text("link"), text("description"),
                 _instant(text("pubDate")))] += 1
    return out


def _typed(record, key, kind):
    value = record.get(key)
    if kind == "text":
        return value if isinstance(value, str) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    if kind == "double":
        return float(value)
    if isinstance(value, int):
        return value
    return int(math.floor(abs(value) + 0.5)) * (1 if value >= 0 else -1)


def test_company_records_match_json(spark, sf001, odd):
    for root in (sf001, odd):
        check_company_records(spark, root)


def check_company_records(spark, root):
    payloads = spark.read.parquet(f"{root}/company_payloads.parquet")
    want = Counter()
    for r in payloads.collect():
        try:
            record = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(record, dict):
            continue
        officers = record.get("companyOfficers")
        want[(r.ticker, _typed(record, "symbol", "text"), _typed(record, "exchange", "text"),
              _typed(record, "sector", "text"), _typed(record, "sectorDisp", "text"),
              _typed(record, "longName", "text"), _typed(record, "currentPrice", "double"),
              _typed(record, "trailingPE", "double"), _typed(record, "marketCap", "long"),
              len(officers) if isinstance(officers, list) else None, len(record))] += 1
    got = Counter((r.ticker, r.symbol, r.exchange, r.sector, r.sector_disp, r.long_name, r.current_price,
                   r.trailing_pe, r.market_cap, r.officer_count, r.key_count)
                  for r in parse_company_payload(payloads).collect())
    assert got == want
