"""Whitened embeddings against numpy.  All vectors are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ledgerscore.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, index int, steps string"


def test_whitened_vectors_equal_numpy_on_each_different_vector_once(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, [3, 1, 2, 0.5, 0.1], (300, 5)).round(3).tolist()
    rows = [(i, v, 0, "x") for i, v in enumerate(vectors)] + [(i, vectors[0], None, None) for i in range(200)] + [(None, vectors[1], 1, "y")]
    broken = [(900, None, 1, ""), (901, [1.0, None, 0.0, 0.0, 0.0], 1, ""), (902, [float("nan")] * 5, 1, ""), (903, [float("-inf")] * 5, 1, "")]
    found = whiten(spark.createDataFrame(rows + broken, SCHEMA), components=3, scale=10).collect()

    steps = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 10).astype(int)
    fit = np.unique(steps, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = np.abs((steps - fit.mean(0)) @ axes[:, :-4:-1]) / np.sqrt(variances[:-4:-1])
    deviation = ((len(fit) * steps - fit.sum(0)) ** 2).sum(1)
    shown = lambda i, d, values: (i, int(d), *np.abs(values).round(6))
    assert Counter(shown(r.vec_id, r.deviation, r.whitened) for r in found) == Counter(shown(r[0], d, v) for r, d, v in zip(rows, deviation, expected))
    assert {r.n for r in found} == {len(fit)}
    assert found[0].explained == pytest.approx((variances[::-1] / variances.sum())[:3])
    assert found[0].identity_error < 1e-9


def test_many_blocks_give_the_same_as_one(spark, monkeypatch):
    rng = np.random.default_rng(4)
    table = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(rng.normal(size=(400, 4)).tolist())], SCHEMA)
    whole = {r.vec_id: r for r in whiten(table).collect()}
    monkeypatch.setattr("ledgerscore.llm.whitening.BLOCK_VALUES", 64)
    for r in whiten(table).collect():
        assert np.abs(r.whitened) == pytest.approx(np.abs(whole[r.vec_id].whitened))


def test_tables_without_variance_rows_or_equal_lengths(spark):
    table = lambda *vectors: spark.createDataFrame([(i, list(v), 0, "") for i, v in enumerate(vectors)], SCHEMA)
    flat = whiten(table((1.0, 2.0), (1.0, 3.0), (1.0, 2.0))).collect()
    assert len(flat) == 3 and all(abs(r.whitened[0]) == pytest.approx(1) and r.whitened[1] is None for r in flat)
    assert [r.whitened for r in whiten(table((1.0, 2.0))).collect()] == [[None, None]]
    assert whiten(table()).collect() == []
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whiten(table((1.0,), (1.0, 2.0)))
