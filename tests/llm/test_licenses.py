"""Licence notices against a plain search, and licence expressions against hand-made values."""

from __future__ import annotations

import re

import pytest

from stockyard.llm.licenses import license_label, STANDARD_NOTICES, evaluate, license_report, postfix, scan_licenses, scan_text


def plain_search(text: str | None):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = sorted((i, label) for phrase, label in STANDARD_NOTICES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    return len(words), places


def test_report_matches_a_plain_search(spark, data_root):
    root = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = license_report(spark, root).collect()
    assert len(rows) == len(texts)
    assert sum(r.n_base for r in rows) > 0
    for r in rows:
        n_words, places = plain_search(texts[r.doc_id])
        assert (r.n_words, r.n_base) == (n_words, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_notices_at_text_edges_and_with_odd_characters():
    words, notices, _, _ = scan_text("MIT-License; see É cc/by. GNU General\nPublic License")
    assert words == 10
    assert [(x["label"], x["word"]) for x in notices] == [("mit", 0), ("cc-by", 4), ("gpl", 6)]


@pytest.mark.parametrize("expression, order", [
    ("MIT OR Apache-2.0 AND BSD-3-Clause", ["mit", "apache-2.0", "bsd-3-clause", "and", "or"]),
    ("(MIT OR ISC) AND GPL-2.0", ["mit", "isc", "or", "gpl-2.0", "and"]),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR MIT", ["gpl-2.0", "classpath-exception-2.0", "with", "mit", "or"]),
    ("MIT This file is free", ["mit"]), ("((", []), ("", []), ("MIT)", ["mit"]),
])
def test_postfix(expression, order):
    assert postfix(expression) == order


def test_expression_values():
    assert evaluate("MIT AND GPL-3.0-only") == (0.4, {"mit", "gpl"})
    assert evaluate("MIT OR GPL-3.0-only")[0] == 1.0
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0")[0] == pytest.approx(0.6)
    assert evaluate("and or")[0] is None


def test_tags_add_labels():
    _, notices, labels, score = scan_text("/* SPDX-License-Identifier: MPL-2.0 OR MIT */ code")
    assert (notices, labels, score) == ([], ["mit", "mpl"], 1.0)


def test_odd_rows(odd_docs, no_docs, odd_texts):
    rows = {r.doc_id: r for r in scan_licenses(odd_docs).collect()}
    assert len(rows) == len(odd_texts)
    assert rows[100].n_words == rows[99].n_words == 0 and rows[100].notices == []
    assert scan_licenses(no_docs).collect() == []


def test_families_of_identifiers():
    families = {"cc0-1.0": "cc0", "gpl-3.0-or-later": "gpl", "cc-by-4.0": "cc-by", "apache-2.0": "apache", "bsd-3-clause": "bsd"}
    assert {x: license_label(x) for x in families} == families
