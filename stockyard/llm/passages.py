"""Remove passages that a corpus already holds: every run of 20 words or more that occurred earlier.

A Rabin-Karp hash stands for each window of 20 words. Spark finds the first text of every repeated window; windows in
later texts merge into the intervals of words to remove. Repeats within a text are found where the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.llm import columns
from stockyard.llm.anchors import KEY, shared_stretches, with_shared_anchors
from stockyard.llm.texts import (LAST_ID, copy_groups, distinct_texts, find_words, join_words, later_copies, text_array,
                                 text_bytes, text_key, text_slices, window_hashes, with_rows, with_text_key, word_hashes)
from stockyard.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
SPANS = "array<struct<first:int,words:int>>"


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(data, offsets)
    return word_hashes(data, words), words.rows


def repeats_in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks every hash that its row holds further up."""
    order = np.lexsort((hashes, rows))
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    return again


def later_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``text_key``, ``size`` and ``starts``: windows of each distinct text that a text with a smaller ``first_id`` holds."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            _, _, units, rows, places, _ = shared_stretches(part, word_values, window, ANCHOR_WORDS)
            hashes, _ = window_hashes(units, rows, window)
            first_word = np.searchsorted(rows, np.arange(part.num_rows))
            places = places[~repeats_in_row(hashes[places], rows[places])]
            owner = rows[places]
            yield pa.RecordBatch.from_arrays(
                [part["text_key"].take(pa.array(owner)), part["size"].take(pa.array(owner)),
                 part["first_id"].take(pa.array(owner)), pa.array((places - first_word[owner]).astype(np.int32)),
                 pa.array(hashes[places].view(np.int64))], names=[*KEY, "first_id", "start", "hash"])

    windows = (with_shared_anchors(texts, word_values, window, ANCHOR_WORDS)
               .mapInArrow(with_rows(hashed), "text_key bigint, size int, first_id bigint, start int, hash bigint"))
    repeated = (windows.groupBy("hash").agg(F.min("first_id").alias("least"), F.max("first_id").alias("last"))
                .where("least < last").select("hash", "least"))
    return (windows.join(repeated, "hash").where("first_id > least")
            .groupBy(*KEY).agg(F.collect_list("start").alias("starts")))


def cut_windows(texts: DataFrame, window: int) -> DataFrame:
    """Cuts the windows at ``starts``, and those a text repeats itself, out of ``text``; joins the other words by one space.

    Adds ``n_words``, ``n_removed`` and ``spans`` (first word and number of words of each removed interval) to the other columns.
    """
    others = [c for c in texts.columns if c not in ("text", "starts")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part["text"])
            words = find_words(data, offsets)
            first_word = np.searchsorted(words.rows, np.arange(part.num_rows + 1))
            starts = part["starts"]
            begin = starts.flatten().to_numpy() + np.repeat(
                first_word[:-1], starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            hashes, inside = window_hashes(word_hashes(data, words), words.rows, window)
            whole = np.flatnonzero(inside)
            own = whole[repeats_in_row(hashes[whole], words.rows[whole])]
            edges = np.zeros(len(words.rows) + 1, dtype=np.int64)
            for places in (begin, own):
                np.add.at(edges, places, 1)
                np.add.at(edges, places + window, -1)
            removed = np.cumsum(edges[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(removed)])
            change = np.concatenate([[True], (removed[1:] != removed[:-1]) | (words.rows[1:] != words.rows[:-1])]) \
                if len(removed) else np.zeros(0, dtype=bool)
            run = np.flatnonzero(change)
            length = np.diff(np.append(run, len(removed)))[removed[run]]
            run = run[removed[run]]
            owner = words.rows[run]
            spans = pa.StructArray.from_arrays([pa.array((run - first_word[owner]).astype(np.int32)),
                                                pa.array(length.astype(np.int32))], names=["first", "words"])
            ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in others), pa.array(np.diff(first_word)), pa.array(np.diff(before[first_word])),
                 pa.ListArray.from_arrays(ends, spans), text_array(*join_words(data, offsets, words, ~removed))],
                names=[*others, "n_words", "n_removed", "spans", "text"])

    added = StructType.fromDDL(f"n_words bigint, n_removed bigint, spans {SPANS}, text string")
    schema = StructType(texts.select(*others).schema.fields + added.fields)
    return texts.select(*others, "text", "starts").mapInArrow(with_rows(cut), schema)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every document without the words that lie in a window of ``window`` words which starts earlier in the corpus.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_words``, ``n_removed``, ``spans`` (first word and number
    of words of each removed interval) and ``text`` (what is left, joined by one space). Windows are judged on the input.
    Copies of a text are handled once: all but the one with the smallest id lose every window. A NULL text is empty; NULL
    ids come last; rows that share an id leave each other alone.
    """
    texts, groups = distinct_texts(docs, id_col, text_col), copy_groups(docs, id_col, text_col)
    first = (cut_windows(texts.join(later_windows(texts, window), KEY, "left").join(groups.select(*KEY, "first_rows"), KEY), window)
             .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("first_rows").cast("int")))))
    # A copy has no words left, or too few to hold a window, so its text need not follow it to the first one.
    words = columns.words(F.col("text"))
    copies = (later_copies(with_text_key(docs, id_col, text_col).select(
                  "doc_id", *KEY, F.size(words).cast("long").alias("n_words"),
                  F.when(F.size(words) < window, F.array_join(words, " ")).otherwise("").alias("text")), groups)
              .withColumn("n_removed", F.when(F.col("n_words") < window, 0).otherwise(F.col("n_words")))
              .withColumn("spans", F.when(F.col("n_removed") == 0, F.array().cast(SPANS)).otherwise(F.array(F.struct(
                  F.lit(0).alias("first"), F.col("n_words").cast("int").alias("words"))))))
    names = ["text_key", "n_words", "n_removed", "spans", "text"]
    return (first.select(F.col("first_id").alias("doc_id"), *names).unionByName(copies.select("doc_id", *names))
            .withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID))))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without repeated passages; texts that lose nothing stay as they are, and so do other columns.

    Documents of which nothing is left are dropped. Only the places to cut travel to the documents. NULL and empty texts
    stay, and so do rows that share an id and a text.
    """
    texts = distinct_texts(docs)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    keyed = docs.select(others, "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("own_id"), *text_key(F.col("text")))
    places = copy_groups(docs).select(*KEY, "first_id").join(later_windows(texts, window), KEY, "left")
    cut = cut_windows(keyed.join(places, KEY).withColumn("whole", F.col("text")), window)
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("whole"))
    return (cut.where((F.col("own_id") == F.col("first_id")) | (F.col("n_words") < window))
            .where("n_removed = 0 or text <> ''")
            .select(*(text.alias("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns)))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words repeat earlier passages, and a digest of the text that is left."""
    return (remove_repeated_passages(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
