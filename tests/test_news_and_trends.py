"""Stories, ratings, price trends and reactions on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stockyard.operators.peers import METRICS, peer_comparison
from stockyard.operators.sentiment import rate_news
from stockyard.operators.stories import news_stories
from stockyard.operators.trends import news_price_reaction, price_trends

NEWS = "ticker string, article_id string, source_link string, published_at timestamp_ntz, headline string, summary string"
BARS = "ticker string, trade_date date, close_price double"
DAY = dt.date(2026, 1, 5)


def article(ticker, article_id, link, hour=0, headline="h", summary=None):
    return ticker, article_id, link, dt.datetime(2026, 1, 5) + dt.timedelta(hours=hour), headline, summary


def stories(spark, rows, tmp_path):
    return news_stories(spark, spark.createDataFrame(rows, NEWS), f"{tmp_path}/turns").collect()


def test_story_rows(spark, tmp_path):
    found = stories(spark, [
        article("B", "2", "x", 1, "first"), article("A", "1", "x", 3, None), article("A", "2", "y", 2, "second"),
        article("C", "3", "y", 2, "also second"), article("A", "4", None), article("A", "5", None), article("A", "6", ""),
        article("B", "7", "", headline=None)], tmp_path)
    assert {(r.story_id, tuple(r.tickers), r.articles, r.first_published.hour, r.last_published.hour, r.headline) for r in found} == {
        ("1", ("A", "B", "C"), 4, 1, 3, "second"), ("4", ("A",), 1, 0, 0, "h"), ("5", ("A",), 1, 0, 0, "h"),
        ("6", ("A",), 1, 0, 0, "h"), ("7", ("B",), 1, 0, 0, None)}


def test_long_chains_and_hot_links_make_one_story_each(spark, tmp_path):
    ids = [f"c{i:03}" for i in range(150)]
    random.Random(1).shuffle(ids)
    # Neighbours in the shuffled order share a link; 300 more articles share a single one.
    chain = [article(f"T{i}", x, f"link{i + side}") for i, x in enumerate(ids) for side in (0, 1)]
    found = stories(spark, chain + [article("H", f"h{i:03}", "hot") for i in range(300)], tmp_path)
    assert {(r.story_id, r.articles, len(r.tickers)) for r in found} == {("c000", 300, 150), ("h000", 300, 1)}


def test_no_news_makes_no_stories(spark, tmp_path):
    assert stories(spark, [], tmp_path) == []


@pytest.mark.parametrize("headline, summary, expected", [
    ("Acme shares surge after earnings beat", None, "good"), ("Acme slides despite strong growth", None, "bad"),
    ("Analysts trim ACME price target to $12", None, "bad"), ("Bank raises its ACME price target", None, "good"),
    ("Acme sued in lawsuit over recall", "Shares gained and rose.", "bad"), ("Acme wins new contract", None, "good"),
    ("Acme avoids recall", None, "good"), ("Acme does not miss its target", None, "good"), ("Acme holds annual meeting", None, "neutral"),
    ("Acme holds annual meeting", "Losses widened, and the company warned of layoffs.", "bad"),
    ("Acme holds annual meeting", "One recall, one partnership.", "neutral"), (None, None, "neutral"), ("", "", "neutral"),
    ("Acmefall opens in Uprising Street", None, "neutral")])
def test_ratings(spark, headline, summary, expected):
    news = spark.createDataFrame([article("A", "1", None, 0, headline, summary)], NEWS)
    assert [r.sentiment for r in rate_news(news).collect()] == [expected]


def test_trends_against_loops_over_all_bars(spark):
    draw = random.Random(3)
    days = sorted(draw.sample(range(900), 500))
    bars = [("A", DAY + dt.timedelta(days=d), draw.choice([0.0, 1.0, 2.5, 4.0, None, float("nan"), 9.0])) for d in days]
    found = {r.trade_date: r for r in price_trends(spark.createDataFrame(bars, BARS)).collect()}
    valid = [(day, close) for _, day, close in bars if close is not None and close == close]
    assert sorted(found) == [day for day, _ in valid]
    for i, (day, close) in enumerate(valid):
        r, year = found[day], [c for d, c in valid if 0 <= (day - d).days <= 363]
        base = [c for d, c in valid if (day - d).days >= 364]
        assert (r.high_52w, r.low_52w) == (max(year), min(year))
        assert r.change_52w_pct == (pytest.approx(100 * (close / base[-1] - 1)) if base and base[-1] else None)
        for count, average in ((50, r.average_50), (200, r.average_200)):
            assert average == (pytest.approx(sum(c for _, c in valid[i + 1 - count:i + 1]) / count) if i + 1 >= count else None)


def test_reaction_around_weekends_and_missing_bars(spark):
    friday, monday, tuesday = dt.date(2026, 1, 2), DAY, dt.date(2026, 1, 6)
    bars = spark.createDataFrame([("A", friday, 10.0), ("A", monday, 12.0), ("A", tuesday, None), ("Z", monday, 0.0), ("Z", tuesday, 1.0)], BARS)
    news = spark.createDataFrame([article("A", "sat", None, -40), article("A", "mon", None, 9), article("A", "mon2", None, 9),
                                  article("A", "tue", None, 30), article("A", "old", None, -90), article("B", "none", None),
                                  article("Z", "zero", None, 24)], NEWS)
    assert {r.article_id: tuple(r)[3:] for r in news_price_reaction(news, bars).collect()} == {
        "sat": (friday, 10.0, monday, 12.0, pytest.approx(20)), "mon": (friday, 10.0, monday, 12.0, pytest.approx(20)),
        "mon2": (friday, 10.0, monday, 12.0, pytest.approx(20)), "tue": (monday, 12.0, None, None, None),
        "old": (None, None, friday, 10.0, None), "none": (None, None, None, None, None),
        "zero": (monday, 0.0, tuesday, 1.0, None)}


def test_peers_with_ties_and_missing_values(spark):
    values = [("A", "Tech", 1.0), ("B", "Tech", 1.0), ("C", "Tech", 4.0), ("D", "Tech", 8.0), ("E", "Tech", None),
              ("F", "Tech", float("nan")), ("G", "Food", 3.0), ("H", None, 5.0)]
    company = spark.createDataFrame([(t, s, *[v if m == "quick_ratio" else None for m in METRICS]) for t, s, v in values],
                                    "ticker string, sector string, " + ", ".join(f"{m} double" for m in METRICS))
    assert {tuple(r) for r in peer_comparison(company).collect()} == {
        ("A", "quick_ratio", "Tech", 1.0, 4, 2.5, 0.0), ("B", "quick_ratio", "Tech", 1.0, 4, 2.5, 0.0),
        ("C", "quick_ratio", "Tech", 4.0, 4, 2.5, 100 * 2 / 3), ("D", "quick_ratio", "Tech", 8.0, 4, 2.5, 100.0),
        ("G", "quick_ratio", "Food", 3.0, 1, 3.0, None)}
