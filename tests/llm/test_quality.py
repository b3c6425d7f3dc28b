"""Document measures against plain Python, and lines that many documents of a host share."""

from __future__ import annotations

import random
import re

import pytest

from stockyard.llm.quality import document_quality, keep_good_documents, rate_documents
from tests.llm.conftest import prose


def measures(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen: dict = {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def verdicts(docs: list[tuple[int, str | None, str | None]], limit: int = 20) -> dict[int, tuple[int, bool]]:
    """Removed words and verdict of each document: lines in more than ``limit`` different texts of a host go."""
    normal = lambda line: " ".join(re.sub("[0-9]", "0", line.lower()).split())
    held: dict = {}
    for _, text, host in docs:
        for line in filter(None, map(normal, (text or "").split("\n"))):
            held.setdefault((host or "", line), set()).add(text)
    found = {}
    for doc_id, text, host in docs:
        removed = sum(len(x.split()) for x in map(normal, (text or "").split("\n")) if len(held.get((host or "", x), ())) > limit)
        words, failed = measures(text)[0], measures(text)[-1]
        found[doc_id] = (removed, not failed and 100 * removed <= 50 * words)
    return found


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == measures(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_measures_of_the_sample(spark, data_root):
    root = f"{data_root}/sf0.01"
    check(document_quality(spark, root).collect(),
          {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()})


def test_measures_of_odd_rows(odd_docs, no_docs, odd_texts):
    check(rate_documents(odd_docs).collect(), {100 - i: x for i, x in enumerate(odd_texts)})
    assert rate_documents(no_docs).collect() == []


@pytest.fixture(scope="module")
def hosted(spark):
    """30 documents that share a line, 300 made mostly of common lines, 30 near copies, and 30 of another host."""
    menu = [prose(900 + i, 12) for i in range(24)]
    article = prose(500, 200).split()
    near = [" ".join(article[:i * 6] + [f"changed{i}"] + article[i * 6 + 1:]) for i in range(30)]
    near = ["\n".join(" ".join(x.split()[k:k + 20]) for k in range(0, 200, 20)) for x in near]
    rows = [(i, f"{prose(i, 80)}\nAll  rights RESERVED {i % 10}\n{prose(i + 50, 20)}", "a") for i in range(30)]
    rows += [(1000 + i, "\n".join([prose(1000 + i, 55), *random.Random(i).sample(menu, 8)]), "a") for i in range(300)]
    rows += [(200 + i, text, "a") for i, text in enumerate(near)]
    rows += [(300 + i, f"{prose(300 + i, 80)}\nonly here {'b' * i}", "b") for i in range(30)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_shared_lines_and_depleted_documents(hosted):
    expected = verdicts([tuple(r) for r in hosted.collect()])
    assert {r.doc_id: (r.n_removed_words, r.kept) for r in rate_documents(hosted).collect()} == expected
    assert all(expected[i] == (4, True) for i in range(30)) and not any(expected[1000 + i][1] for i in range(300))
    assert all(expected[i] == (0, True) for i in range(300, 330))


def test_kept_documents_lose_shared_lines_only(hosted):
    texts = {r.doc_id: r.text for r in hosted.collect()}
    kept = keep_good_documents(hosted.withColumn("_id", hosted["doc_id"]))
    assert kept.columns == [*hosted.columns, "_id"]
    rows = {r.doc_id: r.text for r in kept.collect()}
    assert {*range(30), *range(300, 330)} <= set(rows) and not {*range(1000, 1300)} & set(rows)
    assert all(rows[i] == "\n".join(x for x in texts[i].split("\n") if "RESERVED" not in x) for i in range(30))
    repeated = keep_good_documents(hosted.where("doc_id in (300, 301)").union(hosted.where("doc_id = 300")))
    assert sorted(r.doc_id for r in repeated.collect()) == [300, 300, 301]


def test_pages_made_of_a_template_are_rejected(spark):
    """100 pages hold four lines and a page number; 40 are nine tenths template; copies of one text count once."""
    lines = lambda own, size: "\n".join(" ".join(own[k:k + size]) for k in range(0, len(own), size))
    page, template = lines(prose(3, 80).split(), 20), lines(prose(1, 360).split(), 20)
    rows = [(i, f"{page}\npage {i} {'x' * i}", "a") for i in range(100)]
    rows += [(200 + i, f"{template}\n{prose(100 + i, 40)}", "a") for i in range(40)]
    rows += [(1000 + i, f"{prose(1000 + min(i, 15), 80)}\nPrinted on paper", None) for i in range(230)]
    found = {r.doc_id: (r.n_removed_words, r.kept) for r in rate_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert found == verdicts(rows)
    assert not any(found[i][1] for i in [*range(100), *range(200, 240)]) and found[1229] == (0, True)
