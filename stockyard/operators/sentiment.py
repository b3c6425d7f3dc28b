"""Rate news as good, neutral or bad for a company, from the words of headline and summary.

A headline says first how the share or its rating moved, then why; the move counts more than the reason. A word after a
negation counts for the other side. The summary decides only where the headline says nothing, and only when it leans
clearly to one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of whole words, in lower case: moves of a share, its price target or rating.
MOVES_UP = ("climb(s|ed|ing)?|edge[sd]? (up|higher)|gain(s|ed|ing)?|jump(s|ed|ing)?|lift(s|ed|ing)?|outperform(s|ed)?|rall(y|ies|ied)|"
            "rebound(s|ed)?|record high|rise[sn]?|rising|rose|soar(s|ed|ing)?|surge[sd]?|surging|upgrade[sd]?|raise[sd]? .{0,40}price target")
MOVES_DOWN = ("crash(es|ed)?|decline[sd]?|downgrade[sd]?|drop(s|ped|ping)?|edge[sd]? (down|lower)|fall(s|en|ing)?|fell|plunge[sd]?|"
              "record low|sink(s|ing)?|sank|slide[sd]?|slid|slip(s|ped|ping)?|slump(s|ed)?|trim(s|med)?|tumble[sd]?|underperform(s|ed)?|"
              "cuts? .{0,40}price target")
# Events that are good or bad news in themselves.
GOOD_EVENTS = ("approval|beat(s|ing)?|buyback|dividend (increase|raise)|expansion|growth|guidance raise|(raise[sd]?|lifts?) (guidance|outlook)|"
               "new contract|partnership|profit(s|able)?|strong(er)?|tops? (estimates|expectations)|wins?|won")
BAD_EVENTS = ("bankruptcy|breach|(cut[s]?|lower(s|ed)?) (guidance|outlook|dividend)|default(s|ed)?|delay(s|ed)?|fraud|guidance cut|investigation|"
              "lawsuit|layoffs|loss(es)?|miss(es|ed)?|probe|recall(s|ed)?|shortfall|warning|warn(s|ed)?|weak(er)?")
NEGATION = "(no|not|never|without|avoid(s|ed)?|den(y|ies|ied)|isn't|doesn't|won't)"

MOVE_WEIGHT = 3
# A summary leans to one side when that side leads by this many words and has at least twice as many.
CLEAR_LEAD = 2


def _count(text: Column, words: str) -> tuple[Column, Column]:
    """How often the words occur, and how often within three words after a negation."""
    return F.regexp_count(text, F.lit(rf"\b({words})\b")), F.regexp_count(text, F.lit(rf"\b{NEGATION} (\w+ ){{0,2}}({words})\b"))


def _sides(text: Column, good: str, bad: str) -> tuple[Column, Column]:
    """Number of words for and against; a negated word changes sides."""
    (up, not_up), (down, not_down) = _count(text, good), _count(text, bad)
    return up - not_up + not_down, down - not_down + not_up


def rate_news(staged_news: DataFrame) -> DataFrame:
    """``ticker``, ``article_id``, ``published_at``, ``score`` and ``sentiment`` (good, neutral or bad) of every article.

    ``score`` is positive for good news. An article without headline and summary is neutral.
    """
    headline, summary = (F.lower(F.coalesce(c, F.lit(""))) for c in ("headline", "summary"))
    up, down = _sides(headline, MOVES_UP, MOVES_DOWN)
    good, bad = _sides(headline, GOOD_EVENTS, BAD_EVENTS)
    pros, cons = _sides(summary, f"{MOVES_UP}|{GOOD_EVENTS}", f"{MOVES_DOWN}|{BAD_EVENTS}")
    counted = staged_news.select("ticker", "article_id", "published_at",
                                 (MOVE_WEIGHT * F.signum(up - down) + F.signum(good - bad)).cast("int").alias("headline_score"),
                                 pros.alias("pros"), cons.alias("cons"))
    clear = (F.abs(F.col("pros") - F.col("cons")) >= CLEAR_LEAD) & (
        F.greatest("pros", "cons") >= 2 * F.least("pros", "cons"))
    score = (F.when(F.col("headline_score") != 0, F.col("headline_score"))
             .when(clear, F.signum(F.col("pros") - F.col("cons")).cast("int")).otherwise(0))
    return (counted.withColumn("score", score)
            .withColumn("sentiment", F.when(F.col("score") > 0, "good").when(F.col("score") < 0, "bad").otherwise("neutral"))
            .select("ticker", "article_id", "published_at", "score", "sentiment"))
