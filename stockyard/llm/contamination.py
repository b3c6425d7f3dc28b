"""Find documents that hold items of a benchmark, so that they can be left out of training data.

Windows of a document as long as an item get a SimHash fingerprint over their word shingles. A multi-index over blocks
of the fingerprint finds every item fingerprint within the radius, and the exact weighted similarity of the shingles
decides. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.columns import let, window_hashes, words
from stockyard.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Fingerprints of 64 bits that differ in at most RADIUS bits agree in one of RADIUS + 1 blocks at least.
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)


def shingles(text: str) -> Column:
    """A hash of every five consecutive words in lower case; fewer words make one shingle, no words none."""
    return window_hashes(words(F.lower(F.coalesce(text, F.lit("")))), SHINGLE_WORDS, short=True)


def simhash(hashes: Column) -> Column:
    """64-bit SimHash of an array of hashes: each bit is what most of the hashes have there."""
    def bit(own: Column, number: Column) -> Column:
        votes = F.aggregate(own, F.lit(0), lambda n, h: n + F.when(F.getbit(h, number) == 1, 1).otherwise(-1))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), number)).otherwise(0)

    return let(hashes, lambda own: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"),
                                               lambda bits, number: bits.bitwiseOR(bit(own, number))))


def blocks(fingerprint: str) -> Column:
    """(``block``, ``value``) for each block of a fingerprint."""
    mask = (1 << BLOCK_BITS) - 1
    return let(F.col(fingerprint), lambda own: F.array(*(
        F.struct(F.lit(k).alias("block"), F.shiftright(own, k * BLOCK_BITS).bitwiseAND(mask).alias("value"))
        for k in range(RADIUS + 1))))


def weighted_similarity(a: str, b: str) -> Column:
    """Common over all shingles of two arrays, each shingle weighted by how often it occurs."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return let(common, lambda own: own / (F.size(a) + F.size(b) - own))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where the document holds the item, with the best ``similarity`` (0.8 or more).

    A window is fingerprinted where an item would begin, judged by the place of a shared shingle within the item, so
    that every verbatim item has its own window. For changed passages, windows that begin or end where a document
    begins or ends to share shingles are added. A window without a common shingle has similarity 0. Documents and items that are NULL, empty or
    (for a document) shorter than every item match nothing; rows that repeat an id count as one document.
    """
    items = (benchmark.select(F.col(item_col).alias("item_id"), shingles(item_text_col).alias("shingles"))
             .withColumn("length", F.size("shingles")))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        shingles(text_col).alias("shingles"))
    known = (items.select(F.posexplode_outer("shingles").alias("offset", "shingle"), "length")
             .groupBy("shingle", "length").agg(F.collect_set("offset").alias("offsets")))
    shared = (texts.select("doc_id", "text_key", F.posexplode_outer("shingles").alias("place", "shingle"))
              .join(known, "shingle").groupBy("doc_id", "text_key", "length")
              .agg(F.sort_array(F.collect_set("place")).alias("places"),
                   F.array_distinct(F.flatten(F.collect_list(F.transform(
                       "offsets", lambda o: F.greatest(F.col("place") - o, F.lit(0)))))).alias("aligned")))
    # Runs of shared shingles: a window may begin where a run begins, or end where a run ends.
    begins = F.filter("places", lambda p, i: (i == 0) | (F.get("places", F.greatest(i - 1, F.lit(0))) < p - 1))
    ends = F.filter("places", lambda p, i: F.coalesce(F.get("places", i + 1) > p + 1, F.lit(True)))
    edges = F.array_union(begins, F.transform(ends, lambda p: F.greatest(p - F.col("length") + 1, F.lit(0))))
    starts = F.array_union("aligned", edges)
    wanted = shared.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "length", starts.alias("starts"))
    windows = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
               .select("doc_id", "length", F.explode_outer(let(F.col("shingles"), lambda own: F.transform(
                   "starts", lambda s: F.slice(own, s + 1, F.col("length"))))).alias("window")).distinct()
               .withColumn("fingerprint", simhash(F.col("window"))))
    indexed = (items.withColumn("item_fingerprint", simhash(F.col("shingles")))
               .select("item_id", "length", "shingles", "item_fingerprint", F.explode_outer(blocks("item_fingerprint")).alias("x"))
               .select("*", "x.*").drop("x"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    return (windows.select("doc_id", "length", "window", "fingerprint", F.explode_outer(blocks("fingerprint")).alias("x"))
            .select("*", "x.*").drop("x")
            .join(indexed, ["length", "block", "value"]).where(near)
            .select("doc_id", "item_id", "window", "shingles").distinct()
            .select("doc_id", "item_id", weighted_similarity("window", "shingles").alias("similarity"))
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
            .where(F.col("similarity") >= MIN_SIMILARITY))


def leave_out_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark; columns stay as they are."""
    found = find_benchmark_items(docs, benchmark).select("doc_id").distinct()
    return docs.alias("own").join(found.alias("found"), F.col("own.doc_id").eqNullSafe(F.col("found.doc_id")), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the similarity of the passage."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
