"""The permutation is one-to-one, and the written files give back every document's tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stockyard.llm.training_order import feistel_slots, read_slots, shard_shares, write_training_order
from stockyard.session import new_work_dir


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1000, 70_001])
def test_slots_are_a_permutation(count):
    slots = feistel_slots(np.arange(count), count, 7)
    assert np.array_equal(np.sort(slots), np.arange(count))
    if count > 100:
        assert not np.array_equal(slots, feistel_slots(np.arange(count), count, 8))


def test_files_hold_all_tokens(spark):
    texts = {i: [i % 50 + 1] * (i * 7 % 90) for i in range(200)}
    encoded = spark.createDataFrame(list(texts.items()), "doc_id bigint, ids array<int>").repartition(3)
    folder = new_work_dir(spark, "order-test")
    rows = write_training_order(spark, encoded, folder, end_token=0, length=16, shard_sequences=50).collect()
    slots = sorted(r.slot for r in rows)
    assert slots == list(range(len(rows)))
    stored = list(read_slots(folder, 0, len(rows) + 10, length=16, shard_sequences=50))
    assert len(stored) == len(rows) and all(len(x) == 16 for x in stored)
    assert sorted(t for x in stored for t in x if t) == sorted(t for ids in texts.values() for t in ids)
    assert {d for r in rows for d in r.doc_ids} == {i for i, ids in texts.items() if ids}
    later = list(read_slots(folder, 47, 10, length=16, shard_sequences=50))
    assert all(np.array_equal(a, b) for a, b in zip(later, stored[47:57])) and len(later) == 10
    for r in rows:
        assert (r.shard, r.position) == (r.slot // 50, r.slot % 50 * 32)
        # A document may reach into a sequence with nothing but the end token behind it.
        assert {d % 50 + 1 for d in r.doc_ids} >= set(stored[r.slot]) - {0}


def test_no_tokens(spark):
    empty = spark.createDataFrame([(1, []), (2, None)], "doc_id bigint, ids array<int>")
    assert write_training_order(spark, empty, new_work_dir(spark, "order-test"), 0).collect() == []


def test_sequences_of_a_shard_travel_together_and_small():
    phrase = np.random.default_rng(3).integers(0, 50_000, 1024).astype("<u2").tobytes()
    slots = np.random.default_rng(4).permutation(60)
    shares = shard_shares(slots, pa.array([phrase] * 60), pa.array([[int(x)] for x in slots]), 20)
    assert shares["shard"].to_pylist() == [0, 1, 2]
    assert shares["slots"].to_pylist() == [list(range(a, a + 20)) for a in (0, 20, 40)]
    assert shares["doc_ids"].to_pylist() == [[[x] for x in own] for own in shares["slots"].to_pylist()]
    assert sum(map(len, shares["tokens"].to_pylist())) < 60 * len(phrase) / 5
