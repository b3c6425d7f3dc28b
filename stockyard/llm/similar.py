"""Group documents whose word shingles are nearly the same, with a prefix join.

Two sets with a Jaccard similarity of t share a shingle among the first few of each, whatever the order. Documents that
share none of them need no comparison; the others are compared exactly. Only what joins different components is compared:
once documents are linked through others, further links between them change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.texts import (find_words, mixed, text_bytes, text_slices, window_hashes, with_rows, word_hashes)
from stockyard.session import new_work_dir
from stockyard.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 4, 85
# So many of the most common shingles are ordered last. This steers how many pairs are compared, not which are found.
COMMON_SHINGLES = 100_000
# Tasks count so many shingles at once, or those of one slice of texts.
COUNTED_AT_ONCE = 1 << 21
STAR_ROUNDS = 1


def shingle_sets(part: pa.RecordBatch, words_each: int) -> Iterator[np.ndarray]:
    """For each text of a slice, its distinct shingles as sorted 64-bit hashes; A-Z counts as a-z."""
    data, offsets = text_bytes(part["text"])
    words = find_words(data, offsets)
    hashes = word_hashes(data, words, fold_case=True)
    shingles, _ = window_hashes(hashes, words.rows, words_each)
    edges = np.searchsorted(words.rows, np.arange(part.num_rows + 1))
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start >= words_each:
            yield np.unique(shingles[start:end - words_each + 1])
        elif end > start:
            yield mixed(window_hashes(hashes[start:end], words.rows[start:end], end - start)[0])
        else:
            yield np.zeros(0, dtype=np.uint64)


def list_array(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def common_shingles(texts: DataFrame, words_each: int) -> np.ndarray:
    """The shingles found in most texts, at most COMMON_SHINGLES; those a task sees once at a time are not counted."""
    def tally(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(sets), return_counts=True)
        often = times > 1
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])],
                                          names=["shingle", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for part in text_slices(batches):
            sets += shingle_sets(part, words_each)
            held += sum(map(len, sets[-part.num_rows:]))
            if held >= COUNTED_AT_ONCE:
                yield tally(sets)
                sets, held = [], 0
        if sets:
            yield tally(sets)

    counted = texts.select("text").mapInArrow(with_rows(count), "shingle bigint, times bigint")
    top = (counted.groupBy("shingle").agg(F.sum("times").alias("times")).where("times > 8")
           .orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).select("shingle").collect())
    return np.sort(np.array([x[0] for x in top], dtype=np.int64).view(np.uint64))


def connected(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b``.

    Every round a node takes the smallest label around it, and then that label's own label. Labels are written as tables
    in ``folder``, which ends the lineage; the loop stops when no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    for number in range(1_000):
        labels.write.parquet(f"{folder}/{number}")
        labels = spark.read.parquet(f"{folder}/{number}")
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step = step.join(jump, "next", "left").select("node", "component", F.least("next", "far").alias("next"))
        if step.where("next < component").isEmpty():
            return labels
        labels = step.select("node", F.col("next").alias("component"))
    raise RuntimeError("labels still change")


def similar_documents(spark: SparkSession, docs: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable over links, itself included.

    Documents link when ``100 * common >= percent * all`` over their sets of distinct shingles. A text with fewer than
    ``words_each`` words is one shingle; a text without words, or NULL, has none and links with nothing. Rows that repeat
    an id give one row each. A NULL id is left alone: its component is NULL.
    """
    folder = new_work_dir(spark, "similar")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    common = common_shingles(texts, words_each)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, prints, prefixes = [], [], []
            for own in shingle_sets(part, words_each):
                last = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own \
                    if len(common) else np.zeros(len(own), dtype=bool)
                first = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                prefixes.append(np.concatenate([own[~last], own[last]])[:first])
                sizes.append(len(own))
                prints.append(int(np.bitwise_xor.reduce(own)) ^ int(mixed(own).sum(dtype=np.uint64)) if len(own) else 0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(prints, dtype=np.uint64).view(np.int64)),
                 list_array(prefixes)], names=["doc_id", "n_shingles", "print", "prefix"])

    (texts.mapInArrow(with_rows(describe), "doc_id bigint, n_shingles bigint, print bigint, prefix array<bigint>")
     .write.parquet(f"{folder}/described"))
    described = spark.read.parquet(f"{folder}/described")

    # One document stands for all with the same set.
    (described.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "print")
     .agg(F.min("doc_id").alias("node")).write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    # First shingles are most of what is moved here, so they are shuffled once; those of one set only are left out.
    same = Window.partitionBy("shingle")
    (described.withColumn("node", F.col("doc_id")).join(sets, ["node", "n_shingles", "print"], "left_semi")
     .select("node", "n_shingles", F.explode("prefix").alias("shingle"))
     .withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same)).where("low < high")
     .select("shingle", "node", "n_shingles").write.parquet(f"{folder}/postings"))
    postings = spark.read.parquet(f"{folder}/postings")

    # Bucketed by node, so that joins with pairs of nodes move the pairs and not this table.
    table = f"shingles_{uuid.uuid4().hex}"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part["node"], list_array(list(shingle_sets(part, words_each)))],
                                             names=["node", "shingles"])

    (texts.join(postings.select(F.col("node").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
     .select(F.col("doc_id").alias("node"), "text")
     .mapInArrow(with_rows(gather), "node bigint, shingles array<bigint>")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "node").option("path", f"{folder}/shingles")
     .saveAsTable(table))
    shingles = spark.table(table)

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a``, ``b`` whose documents link."""
        one = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
        two = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
        both = F.size(F.array_intersect("of_a", "of_b"))
        return (pairs.join(one, "a").join(two, "b")
                .select("a", "b", both.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
                .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))

    fits = lambda a, b: (100 * F.least(a, b) >= percent * F.greatest(a, b))
    links, labelled = None, postings.withColumn("component", F.col("node"))
    for number in range(STAR_ROUNDS + 1):
        # Shingles whose documents are not all in one component yet.
        open_shingles = (labelled.groupBy("shingle").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(F.xxhash64("node", F.lit(number)).alias("draw"), "node", "n_shingles", "component")).alias("centre"))
            .where("low < high").select("shingle", "centre"))
        rest = labelled.join(open_shingles, "shingle")
        if number < STAR_ROUNDS:
            # Compare every document with one of those that share the shingle: links groups of any size.
            pairs = rest.select("node", "n_shingles", "component", F.col("centre.node").alias("other"),
                                F.col("centre.n_shingles").alias("other_size"), F.col("centre.component").alias("other_component"))
        else:
            # Compare what is still apart in full.
            other = rest.select("shingle", F.col("node").alias("other"), F.col("n_shingles").alias("other_size"),
                                F.col("component").alias("other_component"))
            pairs = rest.join(other, "shingle").where("node < other")
        pairs = (pairs.where("component <> other_component").where(fits(F.col("n_shingles"), F.col("other_size")))
                 .groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
                 .agg(F.count("*").alias("common"), F.first(F.greatest("n_shingles", "other_size")).alias("larger"),
                      F.first(F.col("n_shingles") + F.col("other_size")).alias("total")))
        if number == STAR_ROUNDS:
            # Beyond the first shingles, no more can be common than the larger document has left.
            most = F.col("common") + F.ceil(percent * F.col("larger") / 100) - 1
            pairs = pairs.where((100 + percent) * most >= percent * F.col("total"))
        pairs = pairs.select("a", "b")
        verified(pairs).write.parquet(f"{folder}/links/round={number}")
        links = spark.read.parquet(f"{folder}/links").select("a", "b")
        components = connected(spark, links, f"{folder}/components-{number}")
        labelled = postings.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    spark.sql(f"DROP TABLE {table}")
    named = (sets.join(components, "node", "left")
             .select("n_shingles", "print", F.coalesce("component", "node").alias("component_id")))
    return (described.join(named, ["n_shingles", "print"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id; columns stay as they are.

    Of rows that repeat both id and text, one stays. Different texts under one id go or stay together. Documents without
    words or without an id have no copies.
    """
    copies = (similar_documents(spark, docs, words_each, percent).where("doc_id <> component_id")
              .select("doc_id").distinct())
    kept = without_ids(docs, copies)
    repeated = (docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1 and doc_id is not null")
                .select("doc_id").distinct())
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without_ids(kept, repeated).unionByName(once)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among ``ids``; rows without one stay."""
    return docs.alias("own").join(ids.alias("gone"), F.col("own.doc_id") == F.col("gone.doc_id"), "left_anti")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many shingles it has, and the group of near copies it belongs to."""
    return similar_documents(spark, read_table(spark, root, "documents"))
