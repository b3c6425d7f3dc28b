"""Fingerprints and their groups against a plain computation over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from stockyard.llm import fingerprints
from stockyard.llm.fingerprints import near_copies, near_links
from stockyard.session import new_work_dir
from tests.llm.conftest import prose


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in values) > len(values))


def groups(prints: dict[int, int], radius: int = 2) -> dict[int, int]:
    """The smallest key reachable from each key over values that differ in at most ``radius`` bits."""
    found, left = {}, sorted(prints)
    while left:
        start, reached = left[0], [left[0]]
        left = left[1:]
        for x in reached:
            near = {y for y in left if (prints[x] ^ prints[y]).bit_count() <= radius}
            reached += near
            left = [y for y in left if y not in near]
        found |= dict.fromkeys(reached, start)
    return found


def check(rows, texts):
    prints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    expected = groups(prints)
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        x: (f"{prints[x]:016x}", expected[x]) for x in texts}
    return expected


def test_sample(spark, sample_docs):
    expected = check(near_copies(spark, sample_docs).collect(), {r.doc_id: r.text for r in sample_docs.collect()})
    assert sum(x != component for x, component in expected.items()) > 10


def test_odd_rows(spark, odd_docs, no_docs, odd_texts):
    check(near_copies(spark, odd_docs).collect(), {100 - i: x for i, x in enumerate(odd_texts)})
    assert near_copies(spark, no_docs).collect() == []
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, prose(5, 9))]
    repeated = near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in repeated) == [(0, 0), (0, 3), (3, 3), (3, 3)]


def test_crowded_nodes_are_dealt_out_again(spark, monkeypatch):
    """Random walks of one to three changed bits: some steps link and some do not."""
    draw, prints = random.Random(7), []
    for _ in range(12):
        own = draw.getrandbits(64)
        for _ in range(60):
            prints.append(own)
            for bit in draw.sample(range(64), draw.choice([1, 2, 2, 3])):
                own ^= 1 << bit
    prints = sorted(set(prints))
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    expected = groups(dict(enumerate(prints)))
    for members in (40, 1 << 14):
        monkeypatch.setattr(fingerprints, "NODE_MEMBERS", members)
        folder = new_work_dir(spark, "links")
        links = near_links(spark, spark.createDataFrame(signed, "print bigint"), 2, folder).collect()
        place = {x[0]: i for i, x in enumerate(signed)}
        parent = list(range(len(prints)))

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            low, high = sorted((top(place[a]), top(place[b])))
            parent[high] = low
        assert {x: top(x) for x in range(len(prints))} == expected
    assert len(set(expected.values())) > 12
