"""Hosts, paths and rules against plain Python, and the classifier on addresses it was not trained on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stockyard.llm.urls import STANDARD_RULES, filter_urls, labelled_urls, page_verdicts, train_url_classifier


def plain_parts(url: str | None) -> tuple[str, str, str | None]:
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [h + p for h, p, _ in STANDARD_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fitting, key=len, default=None)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_classifier(labelled_urls(spark))


def test_sample_pages(spark, data_root):
    root = f"{data_root}/sf0.01"
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect()}
    verdicts = {h + p: v for h, p, v in STANDARD_RULES}
    rows = page_verdicts(spark, root).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == plain_parts(urls[r.page_id])
        assert r.verdict == verdicts.get(r.rule, r.verdict) and r.verdict in ("allow", "block")


def test_odd_addresses(spark, model):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET", "http://example.net/en/x?y=/#", "x://net/", "a://b://c/d?e",
            "http://example.com/de/", "http://notexample.com/de/", "http://x.org/fr/\n1", "http://?q", "http://" + "a" * 5000]
    rows = filter_urls(spark.createDataFrame(enumerate(urls), "page_id int, url string"), model).collect()
    assert [(r.host, r.path, r.rule) for r in sorted(rows, key=lambda r: r.page_id)] == [plain_parts(x) for x in urls]
    assert all(r.verdict == "allow" for r in rows if r.host == "")


def test_held_out_accuracy(spark):
    host = F.regexp_extract("url", r"://(?:www\.|m\.|blog\.)?([^/.]+)", 1)
    rows = labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64(host), F.lit(5)))
    scored = filter_urls(rows.where("fold = 0").select(F.col("blocked").alias("page_id"), "url"),
                         train_url_classifier(rows.where("fold <> 0")), rules=()).collect()
    right = sum((r.verdict == "block") == bool(r.page_id) for r in scored)
    assert right / len(scored) >= 0.7
