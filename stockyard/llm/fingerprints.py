"""Group documents whose SimHash fingerprints differ in few bits, with a hierarchical index in Gray order.

Two fingerprints within ``radius`` bits of each other agree on at least one of ``radius + 1`` parts of their bits, so every
fingerprint is dealt out once for each part, to the node that stands for those bits. A node with too many members is dealt
out again by parts of the bits still free, which bounds a node whatever the data. Inside a node the members are sorted by
Gray rank, which puts similar ones side by side; runs of them form upper nodes that hold the bits all members share. Two
upper nodes that differ in too many shared bits rule out all pairs below them at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.similar import connected
from stockyard.llm.texts import find_words, join_words, text_bytes, text_slices, with_rows
from stockyard.session import new_work_dir
from stockyard.sources.tables import read_table

BITS = 64
SHINGLE_WORDS, SEED, RADIUS = 3, 42, 2
# A node with more members than this is dealt out again. 2**14 is also what 14 free bits can hold.
NODE_MEMBERS = 1 << 14
# Children of an upper node, and how many members or shingles, and pairs of nodes, are looked at together.
FANOUT, AT_ONCE, PAIRS_AT_ONCE = 8, 1 << 16, 1 << 13


def simhashes(part: pa.RecordBatch, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of each text of a slice: a bit is set if more than half of the shingles' XXH64 values have it."""
    data, offsets = text_bytes(part["text"])
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data).astype(np.uint8)
    words = find_words(data, offsets)
    data, offsets = join_words(data, offsets, words, np.ones(len(words.rows), dtype=bool))
    words = find_words(data, offsets)
    text, counts = data.tobytes(), np.bincount(words.rows, minlength=part.num_rows)
    # A shingle begins at every word that has enough words after it, and at the first word of a short text.
    place = np.arange(len(words.rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    size = np.minimum(counts, words_each)[words.rows]
    first = np.flatnonzero(place + size <= counts[words.rows])
    rows, starts, ends = words.rows[first], words.starts[first], words.ends[first + size[first] - 1]
    with_bit = np.zeros((part.num_rows, BITS), dtype=np.int64)
    for i in range(0, len(first), AT_ONCE):
        own = rows[i:i + AT_ONCE]
        values = np.array([xxhash.xxh64_intdigest(text[start:end], SEED) for start, end in zip(
            starts[i:i + AT_ONCE].tolist(), ends[i:i + AT_ONCE].tolist())], dtype="<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.flatnonzero(np.diff(own, prepend=-1))
        with_bit[own[edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int64)
    shingles = np.bincount(rows, minlength=part.num_rows)
    return np.packbits(2 * with_bit > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row; 0 for a text without words, or NULL."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(simhashes(part, words_each).view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(with_rows(describe), "doc_id bigint, fingerprint bigint"))


def gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def narrower(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal shares of its free bits added to each result."""
    free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    edges = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(free[start:end]) for start, end in zip(edges, edges[1:])]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members the same label, the smallest of their groups."""
    while len(a):
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(labels, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while not np.array_equal(labels, further := labels[labels]):
            labels[:] = further


def neighbours(node: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the place of the smallest one linked with it inside its node, directly or over others.

    ``prints`` are sorted by node and then by Gray rank. ``levels`` holds, from single fingerprints up to one node each,
    where the children begin, the bits that all members share, and their values.
    """
    starts = np.arange(len(prints))
    levels = [(starts, np.full(len(prints), ~np.uint64(0)), prints)]
    while len(starts) > 1:
        own = node[starts]
        first = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
        place = np.arange(len(own)) - np.repeat(first, np.diff(first, append=len(own)))
        children = np.flatnonzero(place % FANOUT == 0)
        if len(children) == len(starts):
            break
        _, shared, values = levels[-1]
        low, high = np.bitwise_and.reduceat(values, children), np.bitwise_or.reduceat(values, children)
        shared = np.bitwise_and.reduceat(shared, children) & ~(low ^ high)
        levels.append((children, shared, low & shared))
        starts = starts[children]
    labels = np.arange(len(prints))

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Follow those pairs of nodes whose shared bits differ in at most ``radius`` places."""
        for i in range(0, len(a), PAIRS_AT_ONCE):
            own, other = a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]
            children, shared, values = levels[level]
            near = np.bitwise_count((values[own] ^ values[other]) & shared[own] & shared[other]) <= radius
            own, other = own[near], other[near]
            if level == 0:
                merge_labels(labels, own, other)
                continue
            sizes = np.diff(children, append=len(levels[level - 1][0]))
            pairs = sizes[own] * sizes[other]
            number = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            width = np.repeat(sizes[other], pairs)
            below = np.repeat(children[own], pairs) + number // width
            beside = np.repeat(children[other], pairs) + number % width
            once = below <= beside
            descend(level - 1, below[once], beside[once])

    tops = np.arange(len(starts))
    descend(len(levels) - 1, tops, tops)
    return labels


def near_links(spark: SparkSession, prints: DataFrame, radius: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits; ``prints`` holds each one once."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nodes arrive one after the other; the last of a batch may go on in the next one."""
        rest = np.zeros((0, 3), dtype=np.int64)
        for batch in with_end(batches):
            if batch is not None:
                rest = np.concatenate([rest, np.column_stack([batch[c].to_numpy() for c in ("mask", "bits", "print")])])
            change = np.concatenate([[0], np.flatnonzero((rest[1:, :2] != rest[:-1, :2]).any(axis=1)) + 1])
            whole = len(rest) if batch is None else change[-1]
            if whole and (batch is None or whole >= AT_ONCE):
                node = np.zeros(whole, dtype=np.int64)
                node[change[(change > 0) & (change < whole)]] = 1
                own = rest[:whole, 2]
                labels = neighbours(np.cumsum(node), np.ascontiguousarray(own).view(np.uint64), radius)
                linked = labels != np.arange(whole)
                yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[labels[linked]])], names=["a", "b"])
                rest = rest[whole:]

    nodes, masks = prints.select("print", F.lit(0).cast("long").alias("mask")), [0]
    for depth in range(BITS):
        below = {mask: narrower(mask, radius + 1) for mask in masks}
        choices = F.coalesce(*(F.when(F.col("mask") == signed(mask), F.array(*(F.lit(signed(x)).cast("long") for x in own)))
                               for mask, own in below.items()))
        dealt = (nodes.select("print", F.explode(choices).alias("mask"))
                 .withColumn("bits", F.col("print").bitwiseAND(F.col("mask"))))
        (dealt.groupBy("mask", "bits").agg(F.count("*").alias("members")).where(F.col("members") > NODE_MEMBERS)
         .write.parquet(f"{folder}/large-{depth}"))
        large = spark.read.parquet(f"{folder}/large-{depth}")
        (dealt.join(large, ["mask", "bits"], "left_anti").repartition("mask", "bits")
         .sortWithinPartitions("mask", "bits", gray_rank(F.col("print")))
         .mapInArrow(search, "a bigint, b bigint").write.parquet(f"{folder}/links/depth={depth}"))
        if large.isEmpty():
            return spark.read.parquet(f"{folder}/links").select("a", "b").distinct()
        nodes, masks = dealt.join(large, ["mask", "bits"], "left_semi").select("print", "mask"), sum(below.values(), [])
    raise AssertionError("a node without free bits has one member")


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, and then None."""
    yield from batches
    yield None


def near_copies(spark: SparkSession, docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest id reachable over links.

    Documents link when their fingerprints differ in at most ``radius`` bits. Texts without words, and NULL, have the
    fingerprint 0 and link like any other. Every input row gives one row, also where ids repeat; a row with a NULL id gets
    the smallest id of its group, and NULL where the group has none.
    """
    folder = new_work_dir(spark, "fingerprints")
    fingerprints(docs, words_each, id_col, text_col).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    prints = described.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id"))
    labels = connected(spark, near_links(spark, prints.select("print"), radius, folder), f"{folder}/components")
    named = (prints.join(labels, F.col("print") == F.col("node"), "left")
             .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return (described.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint, and the group of near copies it belongs to."""
    return near_copies(spark, read_table(spark, root, "documents"))
