"""Ranked documents against a plain score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from stockyard.llm import ranking
from stockyard.llm.ranking import add_shared, rank_documents, shared_sums


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs: list[tuple], items: dict, top: int = 10) -> set[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, length = sum(1 for _, x in counts if x), sum(x.total() for _, x in counts)
    held = Counter(term for _, x in counts for term in x)
    found = set()
    for item_id, text in items.items():
        scores = []
        for doc_id, own in counts:
            size = 10 + 90 * own.total() * total // max(length, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                                * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * size)) for t in set(terms(text)) if t in own),
                           doc_id))
        found |= {(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(x for x in scores if x[0])[:top])}
    return found


def test_sample(spark, data_root, sample_docs):
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    expected = brute_force([(r.doc_id, r.text) for r in sample_docs.collect()], {r.item_id: r.text for r in items.collect()})
    rows = rank_documents(spark, sample_docs.repartition(7), items).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_odd_rows_and_several_blocks(spark, odd_docs, no_docs, odd_texts, monkeypatch):
    docs = [(100 - i, x) for i, x in enumerate(odd_texts)]
    items = {1: odd_texts[5], 2: "one TWO x", 3: "nowhere", 5: "漢字 É same", 7: odd_texts[11]}
    rows = [*items.items(), (2, "two one"), (9, None), (10, " .. ")]
    table = spark.createDataFrame([(*row, 0) for row in rows], "item_id int, text string, score int")
    for block, piece in ((1 << 20, 1 << 20), (80_000, 10)):
        monkeypatch.setattr(ranking, "BLOCK_BYTES", block)
        monkeypatch.setattr(ranking, "PIECE_BYTES", piece)
        assert {tuple(r) for r in rank_documents(spark, odd_docs, table).collect()} == brute_force(docs, items)
    assert rank_documents(spark, no_docs, table).collect() == []
    assert rank_documents(spark, odd_docs, table.where("false")).collect() == []


def test_ties_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b")] + [(i, "a b") for i in range(15, 0, -1)] + [(50, "c")] * 40, "doc_id int, text string")
    items = spark.createDataFrame([(None, "a"), ("x", "b a")], "item_id string, text string")
    found = rank_documents(spark, docs, items).collect()
    assert sorted(((r.item_id or "", r.rank, r.doc_id) for r in found)) == [(i, n, n) for i in ("", "x") for n in range(1, 11)]
    few = rank_documents(spark, docs.where("doc_id is null or doc_id in (3, 50)"), items).collect()
    assert sorted(((r.item_id or "", r.rank, r.doc_id) for r in few)) == [("", 1, 3), ("", 2, None), ("x", 1, 3), ("x", 2, None)]


def test_shared_sets_are_added_once():
    draw = random.Random(3)
    common = [draw.sample(range(200), 12) for _ in range(5)]
    queries = [sorted({*draw.choice(common), *draw.choice(common), *draw.sample(range(200), 5)}) for _ in range(80)] + [[7]]
    plan = shared_sums(queries, 200)
    scores = np.random.default_rng(1).integers(0, 1 << 40, (200, 9))
    assert np.array_equal(add_shared(plan, scores), [scores[query].sum(axis=0) for query in queries])
    assert plan.size - 200 + len(plan.parts) < 0.7 * sum(map(len, queries))
