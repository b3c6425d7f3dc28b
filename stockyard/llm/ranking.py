"""Rank all documents for many queries at once, adding up what queries have in common only once.

Queries share terms. Terms that stand together in several queries are merged into shared sets, sets into larger sets, and
every query becomes a short list of them. For each document, the partial score of a shared set is worked out once and used
by all queries that hold it. Tasks keep only the best documents of each query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stockyard.llm.texts import text_slices, with_rows
from stockyard.session import new_work_dir
from stockyard.sources.tables import read_table

TOP = 10
# Queries are worked on in blocks of about so much text; the terms of one block go to all tasks.
BLOCK_BYTES = 1 << 20
# Numbers held at once while scoring, and how much of a text is split into terms at once.
CELLS, PIECE_BYTES = 1 << 22, 1 << 20

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_NO_ID = (1 << 63) - 1


@dataclass
class SharedSums:
    """How to score a block of queries from the scores of its terms.

    Each level adds pairs of earlier sums to make new ones, numbered on from the terms. ``parts`` lists the sums that make
    up each query, and ``starts`` where its list begins.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray
    size: int


def term_counts(text: bytes) -> Counter:
    """How often each term stands in a text; only A-Z are lower-cased."""
    counts, start, text = Counter(), 0, text.lower()
    while start < len(text):
        cut = _BETWEEN.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        counts.update(TERM.findall(text, start, end))
        start = end
    return counts


def shared_sums(queries: list[list[int]], terms: int) -> SharedSums:
    """Mine the sets of terms that queries share.

    The terms of each query are put in the order of how many queries hold them, so that what queries share stands side by
    side. Then neighbours that stand together in several queries are merged, the most common first, until none is left.
    """
    parts = np.array([x for query in queries for x in query], dtype=np.int64)
    owner = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    held = np.bincount(parts, minlength=terms)
    order = np.lexsort((parts, -held[parts], owner))
    parts, owner, levels, size = parts[order], owner[order], [], terms
    while len(parts) > 1:
        pairs, which, times = np.unique(parts[:-1] * size + parts[1:], return_inverse=True, return_counts=True)
        times = np.bincount(which, weights=owner[:-1] == owner[1:], minlength=len(pairs))
        rank = np.empty(len(pairs), dtype=np.int64)
        rank[np.argsort(times, kind="stable")] = np.arange(1, len(pairs) + 1)
        weight = np.where((owner[:-1] == owner[1:]) & (times[which] > 1), rank[which], 0)
        around = np.concatenate([[0], weight, [0]])
        merged = np.flatnonzero((weight > 0) & (weight > around[:-2]) & (weight > around[2:]))
        if not len(merged):
            break
        made, which = np.unique(which[merged], return_inverse=True)
        levels.append((pairs[made] // size, pairs[made] % size))
        parts[merged] = size + which
        size += len(made)
        parts, owner = np.delete(parts, merged + 1), np.delete(owner, merged + 1)
    return SharedSums(levels, parts, np.searchsorted(owner, np.arange(len(queries))), size)


def add_shared(plan: SharedSums, scores: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) for some documents (columns), from the scores of the terms."""
    sums, size = np.zeros((plan.size, scores.shape[1]), dtype=np.int64), len(scores)
    sums[:size] = scores
    for left, right in plan.levels:
        sums[size:size + len(left)] = sums[left] + sums[right]
        size += len(left)
    return np.add.reduceat(sums[plan.parts], plan.starts, axis=0)


def best(rows: np.ndarray, top: int) -> np.ndarray:
    """Of ``rows`` (query, document, score), the ``top`` of each query: highest score first, then smallest id."""
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
    return rows[:, place < top]


def rank_block(spark: SparkSession, docs: DataFrame, queries: list[tuple[object, set[bytes]]], id_type: DataType, top: int,
               folder: str) -> DataFrame:
    """``item_id``, ``doc_id``, ``score``: the best documents that each task found for each query."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, terms, times = [], [], []
            for text in part["text"].cast(pa.binary()).to_pylist():
                counts = term_counts(text or b"")
                own = {vocabulary[term]: n for term, n in counts.items() if term in vocabulary}
                sizes.append(counts.total())
                terms.append(list(own))
                times.append(list(own.values()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], names=["doc_id", "size", "terms", "times"])

    (docs.mapInArrow(with_rows(count), "doc_id bigint, size bigint, terms array<int>, times array<int>")
     .write.parquet(folder))
    counted = spark.read.parquet(folder)
    texts, length = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    plan = shared_sums([[vocabulary[term] for term in terms] for _, terms in queries], len(vocabulary))
    ids, at_once = [item_id for item_id, _ in queries], max(1, CELLS // (plan.size + len(plan.parts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((3, 0), dtype=np.int64)
        least = np.ones(len(ids), dtype=np.int64)
        for batch in (batch.slice(i, at_once) for batch in batches for i in range(0, batch.num_rows, at_once)):
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))
            term, times = (batch[x].flatten().to_numpy().astype(np.int64) for x in ("terms", "times"))
            size = 10 + 90 * batch["size"].to_numpy() * texts // max(length, 1)
            scores = np.zeros((len(vocabulary), batch.num_rows), dtype=np.int64)
            scores[term, rows] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size[rows]))
            scores = add_shared(plan, scores)
            query, place = np.nonzero(scores >= least[:, None])
            doc_id = batch["doc_id"].fill_null(_NO_ID).to_numpy()[place]
            found = best(np.concatenate([found, [query, doc_id, scores[query, place]]], axis=1), top)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == top)
            least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
        query, doc_id, scores = found
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in query], item_type), pa.array(doc_id, mask=doc_id == _NO_ID), pa.array(scores)],
            names=["item_id", "doc_id", "score"])

    item_type = to_arrow_type(id_type)
    return (counted.where(F.size("terms") > 0)
            .mapInArrow(with_rows(score), f"item_id {id_type.simpleString()}, doc_id bigint, score bigint"))


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``top`` documents for each item.

    A rare term weighs more than a common one, and its occurrences count for less in a long document. Equal scores are ranked
    by id. A document without a term of the item, or with only terms that weigh nothing, isn't returned; so a NULL or empty
    text never is, and an item without terms has no rows. Items that repeat an id are one query with the terms of all; their
    id may be NULL. Documents that repeat are ranked one by one; those with a NULL id come last among equals.
    """
    folder = new_work_dir(spark, "ranking")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    id_type = items.schema["item_id"].dataType
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranked = size // BLOCK_BYTES + 1, []
    for number in range(blocks):
        terms: dict[object, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect():
            terms.setdefault(item_id, set()).update(term_counts((text or "").encode()))
        queries = [(item_id, own) for item_id, own in terms.items() if own]
        if queries:
            ranked.append(rank_block(spark, docs, queries, id_type, top, f"{folder}/{number}"))
    if not ranked:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, ranked).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item, the documents that match its terms best."""
    return rank_documents(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
