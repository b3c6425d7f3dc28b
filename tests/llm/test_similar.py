"""Groups of near copies against all pairs of sets."""

from __future__ import annotations

import re
from collections import defaultdict

from stockyard.llm import similar
from stockyard.llm.similar import keep_one_of_each, similar_documents
from tests.llm.conftest import prose


def brute_force(texts: dict[int, str | None], size: int = 4, percent: int = 85) -> dict[int, tuple[int, int]]:
    sets, holders, parent = {}, defaultdict(set), {x: x for x in texts}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].add(doc_id)

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, own in sets.items():
        for b in {b for shingle in own for b in holders[shingle] if b > a}:
            if 100 * len(own & sets[b]) >= percent * len(own | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {x: (len(sets[x]), top(x)) for x in texts}


def check(rows, texts):
    expected = brute_force(texts)
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    return expected


def test_sample(spark, sample_docs):
    expected = check(similar_documents(spark, sample_docs).collect(), {r.doc_id: r.text for r in sample_docs.collect()})
    assert sum(x != component for x, (_, component) in expected.items()) > 10


def test_chains_of_near_copies_and_shared_passages(spark):
    words, texts = prose(1, 120).split(), {}
    for i in range(40):  # each differs a little from the one before: linked step by step only
        texts[500 - i] = " ".join(words)
        words[i * 3] = f"new{i}"
    shared = prose(2, 40)
    texts |= {i: f"{prose(1000 + i, 30)} {shared}" for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    check(similar_documents(spark, docs).collect(), texts)
    assert keep_one_of_each(spark, docs).count() < len(texts)


def test_first_shingles_are_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similar, "new_work_dir", lambda *_: str(tmp_path))
    texts = {i: " ".join(f"w{i}x{j}" for j in range(2000)) for i in range(200)}
    check(similar_documents(spark, spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect(), texts)
    stored = {x.name: sum(f.stat().st_size for f in x.rglob("*.parquet")) for x in tmp_path.iterdir()}
    assert sum(stored.values()) < 1.5 * stored["described"]


def test_odd_rows(spark, odd_docs, no_docs, odd_texts):
    check(similar_documents(spark, odd_docs).collect(), {100 - i: x for i, x in enumerate(odd_texts)})
    assert similar_documents(spark, no_docs).collect() == []
    repeated = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_documents(spark, repeated).collect()) == [(0, 0), (1, 1), (1, 1)]


def test_repeated_rows_and_copies_leave_one_document(spark):
    text, other = prose(1, 30), prose(2, 30)
    rows = [(2, text, "a"), (2, text, "b"), (5, text, "c"), (3, None, "d"), (3, None, "e"), (None, other, "f"), (None, other, "g"),
            (7, other, "h"), (7, "one two", "i")]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert kept.columns == ["doc_id", "text", "source"]
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == sorted([(2, text), (3, ""), (0, other), (0, other), (7, other), (7, "one two")])
