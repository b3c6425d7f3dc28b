"""Whitened vectors against a plain double-precision computation."""

from __future__ import annotations

import numpy as np
import pytest

from stockyard.llm.whitening import refined_eigenvectors, whiten


@pytest.mark.parametrize("values", [
    np.linspace(1, 40, 40), 2.0 ** -np.arange(30), np.r_[np.full(9, 5.0), 1 + 1e-9 * np.arange(9), np.full(8, 1e-7)],
    np.zeros(6), np.r_[1e12, 3.0, 3.0 + 1e-7, 2.0]])
def test_eigenvectors_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    size = np.abs(values).max()
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size


def expected(vectors: np.ndarray, components: int):
    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (x - 1_000_000) - (sums - n * 1_000_000) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return ((n * x - sums) ** 2).sum(axis=1), centred @ axes[:, :components] / np.sqrt(values[:components]), values / values.sum()


def check(rows, ids, vectors, components=32):
    deviation, whitened, explained = expected(vectors, components)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(ids) * whitened.shape[1]
    sign = np.sign([got[ids[np.abs(whitened[:, c]).argmax()], c + 1].whitened * whitened[np.abs(whitened[:, c]).argmax(), c]
                    for c in range(whitened.shape[1])])
    for i, vec_id in enumerate(ids):
        for c in range(whitened.shape[1]):
            r = got[vec_id, c + 1]
            assert (r.n, r.deviation) == (len(ids), deviation[i])
            assert r.whitened == pytest.approx(sign[c] * whitened[i, c], abs=1e-8)
            assert r.explained == pytest.approx(explained[c], rel=1e-9)
            assert r.identity_error < 1e-9


def test_sample(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = table.collect()
    check(whiten(table.repartition(5)).collect(), [r.vec_id for r in rows], np.array([r.embedding for r in rows], np.float32))


def test_odd_rows(spark):
    good = np.random.default_rng(5).normal(size=(30, 3)).astype(np.float32)
    rows = [(i, x.tolist(), "a") for i, x in enumerate(good)]
    bad = [(100, None, "b"), (101, [1.0, None, 2.0], "b"), (102, [1.0, float("nan"), 2.0], "b"),
           (103, [float("inf"), 0.0, 2.0], "b"), (104, [], "b"), (105, [1.0], "b")]
    schema = "vec_id bigint, embedding array<float>, whitened string"
    check(whiten(spark.createDataFrame(rows + bad, schema)).collect(), list(range(30)), good)
    assert whiten(spark.createDataFrame(bad[:5], schema)).collect() == []
    assert whiten(spark.createDataFrame([], schema)).collect() == []


def test_components_without_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0]), (None, [1.0, 2.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted((r.component, abs(r.whitened) if r.whitened is not None else None, r.explained) for r in found) == (
        [(1, 1.0, 1.0)] * 4 + [(2, None, 0.0)] * 4)
    same = whiten(spark.createDataFrame([(1, [1.0])] * 3, "vec_id bigint, embedding array<double>")).collect()
    assert [(r.whitened, r.explained, r.identity_error, r.deviation) for r in same] == [(None, None, None, 0)] * 3
