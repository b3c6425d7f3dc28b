"""Jobs without cross-check SQL against brute-force versions in plain Python over the same sample."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd

from stockyard.plans import loads, queries
from tests.test_parsers import expected_items


def _utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def _as_utc(ts):
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def test_feed_landing_matches_brute_force(spark, sf001):
    feeds = spark.read.parquet(f"{sf001}/news_feeds.parquet").collect()
    universe = {r.ticker for r in spark.read.parquet(f"{sf001}/universe.parquet").collect()}
    survivors = {}
    for r in sorted(feeds, key=lambda r: _as_utc(r.fetched_at)):
        if r.ticker not in universe:
            continue
        for (ticker, _pos, gid, title, link, summary, published), n in expected_items(
                [(r.ticker, r.fetched_at, r.payload)]).items():
            if published is None:
                continue
            # A later fetch replaces earlier copies of the id on the same publication day; copies in one fetch
            # are settled by publication time, then title, link and summary (greater wins).
            row = (ticker, gid, title, link, summary, published, _as_utc(r.fetched_at))
            key = (ticker, published.date(), gid)
            rank = (row[6], published, title or "", link or "", summary or "")
            held = survivors.get(key)
            if held is None or rank > held[0]:
                survivors[key] = (rank, row)
    got = Counter((r.ticker, r.id, r.title, r.link, r.summary, _as_utc(r.published), _as_utc(r.fetched_at))
                  for r in loads.land_news_feeds(spark, sf001).collect())
    assert got == Counter(row for _, row in survivors.values())


def _stage_news(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.assign(article_id=df["id"].fillna(df["link"]))
    keyed = keyed[keyed["article_id"].notna() & keyed["published"].notna()]
    order = ["fetched_at", "published", "title", "link", "source", "summary", "id"]
    ranked = keyed.sort_values(order, ascending=False, na_position="last", kind="mergesort")
    return ranked.drop_duplicates(["ticker", "article_id"], keep="first")


def test_late_news_matches_brute_force_replay(spark, sf001):
    items = spark.read.parquet(f"{sf001}/news_items.parquet").toPandas()
    items["fetch_day"] = items["fetched_at"].map(_utc_day)
    cols = ["title", "link", "published", "source", "summary"]
    target = None
    for day in sorted(items["fetch_day"].unique()):
        staged = _stage_news(items[items["fetch_day"] <= day]).set_index(["ticker", "article_id"])[cols]
        if target is None:
            target = staged
            continue
        delta = staged[staged["published"] > target["published"].max()]
        target = pd.concat([target.drop(delta.index, errors="ignore"), delta])
    full = _stage_news(items).set_index(["ticker", "article_id"])[cols]
    want = {}
    for key, row in full.iterrows():
        if key not in target.index:
            want[key] = "missing"
        elif any(not ((pd.isna(a) and pd.isna(b)) or a == b) for a, b in zip(row.values, target.loc[key].values)):
            want[key] = "outdated"
    got = {(r.ticker, r.article_id): r.reason for r in queries.late_news_lost_by_high_water(spark, sf001).collect()}
    assert got == want
