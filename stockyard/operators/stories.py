"""Articles that tell one story: the same article under several tickers, ids or links.

Articles and links form a graph whose connected parts are the stories. Its edges are rewired in turns until every article
points straight at the smallest id of its part; a turn never adds edges, and no part has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_TURNS = 200


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` (``b`` smaller) after joining all smaller neighbours of an article to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct()


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Edges after joining all larger neighbours of an article to the smallest article around it, itself included."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def smallest_connected(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """``a`` and ``b``, the smallest node it is connected with, for every node of ``edges`` but the smallest ones.

    ``edges`` has ``a`` and a smaller ``b``. Every turn is written below ``folder``, which ends its lineage.
    """
    for turn in range(MOST_TURNS):
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        targets = edges.select(F.col("b").alias("a")).distinct()
        if edges.join(targets, "a", "left_semi").isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges
        edges = _to_smallest(_larger_to_smallest(edges))
    raise RuntimeError(f"stories still change after {MOST_TURNS} turns")


def news_stories(spark: SparkSession, staged_news: DataFrame, folder: str) -> DataFrame:
    """One row per story: its tickers, number of articles, first and last publication, and latest headline.

    Rows with the same ``article_id`` or ``source_link`` belong together, and so do rows connected through others. NULL
    and empty links connect nothing. ``story_id`` is the smallest article id; ``folder`` holds intermediate tables.
    """
    linked = staged_news.where("source_link <> ''").select("article_id", "source_link").distinct()
    first = linked.groupBy("source_link").agg(F.min("article_id").alias("b"))
    edges = linked.join(first, "source_link").where("article_id > b").select(F.col("article_id").alias("a"), "b").distinct()
    story = smallest_connected(spark, edges, folder).select(F.col("a").alias("article_id"), F.col("b").alias("first_article"))
    newest = F.struct(-F.unix_micros(F.col("published_at").cast("timestamp")), "article_id", "ticker")
    return (staged_news.join(story, "article_id", "left")
            .groupBy(F.coalesce("first_article", "article_id").alias("story_id"))
            .agg(F.array_sort(F.collect_set("ticker")).alias("tickers"), F.count("*").alias("articles"),
                 F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"),
                 F.min_by("headline", F.when(F.col("headline").isNotNull(), newest)).alias("headline")))
