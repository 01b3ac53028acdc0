"""Trimmed k-means and the sweep over k against plain NumPy.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerscore.operators.robust import cut_off, fit_trimmed_kmeans, trimmed_segments

CENTRES = np.array([[0.0, 0.0], [0.0, 20.0], [20.0, 0.0], [20.0, 20.0], [40.0, 10.0]])
DIMS = ["a", "b"]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Five clusters of 79 wallets and five far outliers, among them three at one place."""
    rng = np.random.default_rng(2)
    points = np.vstack([c + rng.normal(0, 1, (79, 2)) for c in CENTRES] + [[[900.0, 0.0]] * 3, [[-700.0, 5.0], [0.0, 5000.0]]])
    path = str(tmp_path_factory.mktemp("vectors") / "table")
    spark.createDataFrame([(f"w{i}", *map(float, p)) for i, p in enumerate(points)], "walletaddress string, a double, b double").write.parquet(path)
    return spark.read.parquet(path), points


@pytest.mark.parametrize("task_rows", [100_000, 20])
def test_planted_outliers_have_no_part_in_the_planted_clusters(planted, task_rows):
    vectors, points = planted
    centers, cut = fit_trimmed_kmeans(vectors, DIMS, trimmed=0.0125, task_rows=task_rows)
    found = {int(r.walletaddress[1:]): r for r in trimmed_segments(vectors, DIMS, centers, cut).collect()}
    assert {i for i, r in found.items() if r.is_outlier} == set(range(395, 400))
    assert all(r.cluster_id is None for i, r in found.items() if i >= 395)
    assert centers == sorted(centers)
    for i, r in found.items():
        apart = ((np.array(centers) - points[i]) ** 2).sum(1)
        assert r.sq_distance == pytest.approx(apart.min())
        assert i >= 395 or r.cluster_id == apart.argmin()
    for j, center in enumerate(centers):
        members = [points[i] for i, r in found.items() if r.cluster_id == j]
        assert len(members) == 79 and center == pytest.approx(np.mean(members, 0))


def test_the_cut_leaves_exactly_as_many_rows_beyond_even_with_ties(spark):
    rows = spark.range(1000).selectExpr("double(least(id, 600)) _best", "xxhash64(id) _tie")
    for farthest in (1, 250, 399, 400, 900):
        cut = cut_off(rows, farthest, task_rows=30)
        assert rows.where(cut.beyond(rows["_best"], rows["_tie"])).count() == farthest
    assert cut_off(rows, 0) is None


def test_equal_vectors_are_not_clustered(spark):
    same = spark.createDataFrame([("x", 1.0, 1.0), ("y", 1.0, 1.0)], "walletaddress string, a double, b double")
    centers, cut = fit_trimmed_kmeans(same, DIMS)
    assert {tuple(r)[1:] for r in trimmed_segments(same, DIMS, centers, cut).collect()} == {(None, False, None)}


def _plain_silhouette(points, clusters):
    distances = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    values = []
    for i, own in enumerate(clusters):
        inner = distances[i][(clusters == own) & (np.arange(len(points)) != i)]
        a, b = inner.mean() if len(inner) else None, min(distances[i][clusters == k].mean() for k in set(clusters) - {own})
        values.append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(values))
