"""Allow or block web addresses: explicit rules first, then a classifier on character n-grams.

The classifier is a logistic regression over hashed character n-grams of host and path, trained from a small table
of labelled addresses. Scoring runs inside the JVM, without shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources.tables import read_table

LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")
NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 15
BLOCK_ABOVE = 0.5

# (host, path, verdict): a rule holds for its host and all subdomains, where the path starts with the rule's.
STANDARD_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A-Z only)."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path; those of the path are marked, so both have their own weights."""
    def grams(text: Column, mark: str, size: int) -> Column:
        last = F.greatest(F.length(text) - (size - 1), F.lit(0))
        starts = F.filter(F.sequence(F.lit(0), last), lambda i: i > 0)
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))

    framed = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*(grams(text, mark, size) for text, mark in ((framed, "h"), (path, "p")) for size in NGRAM_SIZES))


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``url`` and ``blocked`` (0 or 1). Rows without either are left out."""
    rows = (labelled.where("url is not null and blocked is not null")
            .select(ngrams(url_host(F.col("url")), url_path(F.col("url"))).alias("ngrams"),
                    F.col("blocked").cast("double").alias("label")))
    counts = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True)
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(counts.transform(rows))
    return PipelineModel([counts, model])


def apply_rules(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (``rule``, ``verdict``), else NULL.

    Rules are part of the expression: meant for a list that a person keeps, not for millions of hosts.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def filter_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = STANDARD_RULES,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_probability`` of every address.

    A rule's verdict stands; all other addresses are judged by the classifier. An address that is NULL or has no
    ``://`` has an empty host and path, which says nothing against it: it is allowed.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    scored = model.transform(parts.withColumn("ngrams", ngrams(F.col("host"), F.col("path"))))
    blocked = vector_to_array("probability")[1]
    judged = F.when((blocked > BLOCK_ABOVE) & (F.col("host") != ""), "block").otherwise("allow")
    return (scored.withColumn("fitting", apply_rules(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("fitting.rule").alias("rule"),
                    F.coalesce("fitting.verdict", judged).alias("verdict"), blocked.alias("blocked_probability")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses that come with the library."""
    lines = LABELLED_URLS.read_text(encoding="utf-8").splitlines()[1:]
    return spark.createDataFrame([(url, int(blocked)) for blocked, url in (x.split(",", 1) for x in lines)],
                                 "url string, blocked int")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages of a crawl to keep, judged by their addresses."""
    return filter_urls(read_table(spark, root, "pages"), train_url_classifier(labelled_urls(spark)))
