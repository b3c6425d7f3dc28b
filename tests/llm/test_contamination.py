"""Documents that hold benchmark items, against a plain search for verbatim and slightly changed passages."""

from __future__ import annotations

from stockyard.llm.contamination import find_benchmark_items, leave_out_benchmark
from tests.llm.conftest import prose


def test_sample(spark, data_root, sample_docs):
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(sample_docs, items).collect()}
    texts = {r.item_id: r.text for r in items.collect()}
    verbatim = {(d.doc_id, i) for d in sample_docs.collect() for i, text in texts.items() if text in (d.text or "")}
    assert verbatim and verbatim <= found
    clean = sample_docs.count() - len({d for d, _ in found})
    assert leave_out_benchmark(sample_docs, items).count() == clean


def test_changed_passages_and_odd_rows(spark, odd_docs, no_docs):
    item = prose(70, 60)
    words = item.split()
    changed = " ".join([*words[:30], "other", *words[31:]])  # 51 of 61 shingles in common: 0.84
    broken = " ".join("other" if i % 10 == 5 else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, f"{prose(71, 200)}\n{item.upper()} {prose(72, 50)}"), (2, f"{prose(73, 9)} {changed}"),
                                  (3, f"{broken} {prose(74, 9)}"), (4, prose(75, 300)), (None, item), (6, None)],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "only three words")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_items(docs, items).collect()}
    assert set(found) == {(1, 10), (2, 10), (None, 10)} and found[1, 10] == 1.0
    assert {r.doc_id for r in leave_out_benchmark(docs, items).collect()} == {3, 4, 6}
    assert find_benchmark_items(odd_docs, items).count() == find_benchmark_items(no_docs, items).count() == 0


def test_items_that_overlap_are_found_inside_a_longer_quote(spark):
    source = prose(75, 120).split()
    items = spark.createDataFrame([(i, " ".join(source[i:i + 60])) for i in (0, 30, 60)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"{prose(76, 80)} {' '.join(source[20:100])} {prose(77, 80)}"), (2, prose(78, 200))],
                                 "doc_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.similarity) for r in find_benchmark_items(docs, items).collect()] == [(1, 30, 1.0)]
