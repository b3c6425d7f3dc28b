"""Removed passages against a brute-force search over all windows in order."""

from __future__ import annotations

import re

from stockyard.llm.passages import remove_repeated_passages, repeated_passages, without_repeated_passages
from tests.llm.conftest import prose


def brute_force(texts: dict[int, str | None], window: int = 20) -> dict[int, tuple[int, int, str]]:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        removed = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                removed.update(range(i, i + window))
            seen.add(key)
        found[doc_id] = (len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed))
    return found


def check(rows, expected):
    assert len(rows) == len(expected)
    for r in rows:
        assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id], r.doc_id
        assert sum(x.words for x in r.spans) == r.n_removed


def test_sample(spark, data_root, sample_docs):
    expected = brute_force({r.doc_id: r.text for r in sample_docs.collect()})
    assert sum(x[1] for x in expected.values()) > 0
    check(remove_repeated_passages(sample_docs).collect(), expected)
    assert repeated_passages(spark, f"{data_root}/sf0.01").columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]


def test_odd_rows(odd_docs, no_docs, odd_texts):
    check(remove_repeated_passages(odd_docs).collect(), brute_force({100 - i: x for i, x in enumerate(odd_texts)}))
    assert remove_repeated_passages(no_docs).collect() == []


def test_periodic_text_null_ids_and_repeated_rows(spark):
    texts = {1: "x y z " * 30, 2: prose(1, 19), 3: prose(1, 20), 4: "q " + prose(1, 20), 5: "y z x " * 9}
    rows = [*texts.items(), (3, texts[3]), (None, texts[4]), (None, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = brute_force(texts)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id]
    assert sorted((r.n_words, r.n_removed) for r in found if r.doc_id is None) == [(0, 0), (21, 21)]


def test_documents_keep_their_columns_and_untouched_layout(spark, odd_docs, no_docs, odd_texts):
    expected = {}
    for doc_id, (n_words, n_removed, text) in brute_force({100 - i: x for i, x in enumerate(odd_texts)}).items():
        if n_removed == 0 or text:
            expected[doc_id] = text if n_removed else odd_texts[100 - doc_id]
    kept = without_repeated_passages(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == expected
    assert {(r.doc_id, r.source, r.text_key) for r in kept.collect()} == {
        (r.doc_id, r.source, r.text_key) for r in odd_docs.collect() if r.doc_id in expected}
    assert without_repeated_passages(no_docs).collect() == []
