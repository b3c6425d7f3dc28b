"""Quality rules for documents: measures of each text, and lines that too many documents of a host share.

Everything is built from SQL functions. Lines are normalised and hashed, the documents of a host that hold a line are
counted, lines above the limit are removed, and a document that loses most of its words that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.columns import let, window_hashes, words
from stockyard.sources.tables import read_table

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# A line may stand in this many different documents of one host.
LINE_LIMIT = 20
# A document is rejected when more than this share of its words stood in removed lines.
MAX_REMOVED_PERCENT = 50


def normal_lines(text: Column) -> Column:
    """The lines of a text as they are compared: lower case, one space between words, any digit as 0."""
    flat = F.regexp_replace(F.translate(F.lower(text), "123456789", "000000000"), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(flat, "\n"), lambda line: F.trim(line))


def line_hash(line: Column) -> Column:
    """A hash for a normal line; 0 for a line without words."""
    return F.when(line == "", F.lit(0)).otherwise(F.xxhash64(line))


def line_hashes(text: Column) -> Column:
    """A hash for each line of a text."""
    return F.transform(normal_lines(text), line_hash)


def repeated_words(windows: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more, from the windows' hashes.

    Windows are sorted by hash, so that equal ones are neighbours; their places, sorted again, tell how many words they
    cover together.
    """
    def places(own: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(own, i)["hash"] == x["hash"], F.lit(False))
        repeated = F.filter(own, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(repeated, lambda x: x["place"]))

    def covered(own: Column) -> Column:
        step = lambda place, i: F.least(F.coalesce(F.get(own, i + 1) - place, F.lit(3)), F.lit(3))
        return F.aggregate(F.transform(own, step), F.lit(0), lambda a, b: a + b)

    def count(own: Column) -> Column:
        by_hash = F.sort_array(F.transform(own, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(let(let(by_hash, places), covered))

    return let(windows, count)


def measured(docs: DataFrame) -> DataFrame:
    """The measures of ``text`` beside ``doc_id`` and ``text_key``."""
    has_word = lambda line: F.trim(F.translate(line, "\t\n\x0b\x0c\r", "     ")) != ""
    repeated_lines = let(F.filter(F.split("text", "\n"), has_word), lambda own: F.size(own) - F.size(F.array_distinct(own)))
    by_words = let(words(F.col("text")), lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"), F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
        repeated_words(window_hashes(own, 3)).cast("long").alias("n_repeat_words")))
    return (docs.select("doc_id", "text_key", by_words.alias("by_words"),
                        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                        repeated_lines.cast("long").alias("n_dup_lines"))
            .select("*", "by_words.*").drop("by_words"))


def frequent_lines(docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """Lines that stand in more than ``limit`` different documents of their host: ``host``, ``line`` (its hash).

    Documents with equal texts count once. Both counts combine before their shuffle, so a host or a line that most
    documents share costs one row per task.
    """
    return (docs.select("host", F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
            .where("line <> 0").distinct()
            .groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > limit).select("host", "line"))


def rate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                   line_limit: int = LINE_LIMIT) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive), ``removed_lines`` (hashes), ``n_removed_words`` and
    ``kept``. A NULL text counts as empty and fails; documents with a NULL host are counted as one host; rows that
    repeat an id and text get the same verdict.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(host_col), F.lit("")).alias("host"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    described = F.transform(normal_lines(F.col("text")), lambda line, i: F.struct(
        line_hash(line).alias("line"), F.size(F.split(line, " ")).alias("size"), i.alias("number")))
    own_lines = (keyed.select("doc_id", "text_key", "host", F.explode_outer(described).alias("x"))
                 .select("doc_id", "text_key", "host", "x.*").where("line <> 0"))
    removed = (own_lines.join(frequent_lines(docs, line_limit), ["host", "line"])
               .groupBy(F.col("doc_id").alias("removed_id"), F.col("text_key").alias("removed_key"))
               .agg(F.collect_set(F.struct("number", "line", "size")).alias("removed")))
    measures = measured(keyed)
    same_row = F.col("doc_id").eqNullSafe(F.col("removed_id")) & (F.col("text_key") == F.col("removed_key"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = 100 * F.col("n_removed_words") > MAX_REMOVED_PERCENT * F.col("n_words")
    return (measures.join(removed, same_row, "left")
            .withColumn("n_removed_words", F.coalesce(F.aggregate(
                "removed", F.lit(0), lambda total, x: total + x["size"]), F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .select("doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", F.coalesce(F.array_distinct(F.transform("removed", lambda x: x["line"])),
                                              F.array().cast("array<bigint>")).alias("removed_lines"),
                    "n_removed_words", (~F.col("base_failed") & ~depleted).alias("kept")))


def keep_good_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """The documents that pass the rules, without the lines that too many documents share; columns stay as they are."""
    verdicts = (rate_documents(docs, host_col=host_col).where("kept").dropDuplicates(["doc_id", "text_key"])
                .select("doc_id", "text_key", "removed_lines"))
    same_row = F.col("own.doc_id").eqNullSafe(F.col("verdict.doc_id")) & (F.xxhash64("own.text") == F.col("verdict.text_key"))
    removed, text = F.col("verdict.removed_lines"), F.col("own.text")
    lines = F.arrays_zip(F.split(text, "\n").alias("line"), line_hashes(text).alias("hash"))
    left = F.transform(F.filter(lines, lambda x: ~F.array_contains(removed, x["hash"])), lambda x: x["line"])
    changed = F.when(F.size(removed) > 0, F.array_join(left, "\n")).otherwise(text).alias("text")
    return (docs.alias("own").join(verdicts.alias("verdict"), same_row)
            .select(*(changed if c == "text" else F.col(f"own.`{c}`") for c in docs.columns)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return rate_documents(read_table(spark, root, "documents")).drop("text_key", "removed_lines")
