"""K-means that sets the farthest wallets aside.

A few wallets of enormous amounts can take whole clusters for themselves.  Each
pass therefore leaves out the given share of wallets that are farthest from
their centroid, and moves the centroids to the mean of the others, until
neither changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ledgerscore.operators.training import CONVERGENCE_TOLERANCE, DEFAULT_K, DEFAULT_SEED, has_two_distinct_vectors, nearest


@dataclass(frozen=True)
class Cut:
    """The nearest row that is still set aside, by its distance and then the hash of its wallet."""

    distance: float
    tie: int

    def beyond(self, distance: Column, tie: Column) -> Column:
        return (distance > self.distance) | ((distance == self.distance) & (tie >= self.tie))


def cut_off(rows: DataFrame, farthest: int, task_rows: int = 100_000) -> Cut | None:
    """Where to cut ``rows`` (_best double, _tie long) so that ``farthest`` of them lie beyond.

    The place is first narrowed down by approximate quantiles, one aggregate
    each, until the rows around it fit a task; there it is found exactly.
    """
    if farthest <= 0:
        return None
    key, around = "_best", rows
    while (count := around.count()) > task_rows:
        place = 1 - farthest / count
        around_place = [max(place - 2e-4, 0.0), min(place + 1 / count + 2e-4, 1.0)]
        low, high = (F.lit(v) for v in around.agg(F.percentile_approx(key, around_place, 10_000)).first()[0])
        above, at = around.agg(F.count_if(F.col(key) > high), F.count_if(F.col(key) == high)).first()
        farthest -= above
        if farthest > at:
            farthest, around = farthest - at, around.where((F.col(key) >= low) & (F.col(key) < high))
        else:
            around = around.where(F.col(key) == high)
            if key == "_tie":
                break
            key = "_tie"  # rows at the same distance are told apart by their hash
    last = around.orderBy(F.desc("_best"), F.desc("_tie")).limit(farthest).agg(F.min(F.struct("_best", "_tie"))).first()[0]
    return Cut(last["_best"], last["_tie"])


def _labelled(vectors: DataFrame, dims: list[str], centers: list[list[float]], keep: list[str]) -> DataFrame:
    """``keep`` columns, _label (nearest centroid, lowest index on ties) and _best (its squared distance)."""
    source, centroids = vectors.select(*keep, *[F.col(c).alias(f"_at{i}") for i, c in enumerate(dims)]), np.array(centers, float)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[len(keep) :]])
            near = nearest(points, centroids)
            best = ((points - centroids[near]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(near.astype(np.int32)), pa.array(best)], [*keep, "_label", "_best"])

    return source.mapInArrow(label, StructType([*source.schema.fields[: len(keep)], StructField("_label", IntegerType()), StructField("_best", DoubleType())]))


def fit_trimmed_kmeans(
    vectors: DataFrame, dims: list[str], k: int = DEFAULT_K, trimmed: float = 0.01, seed: int = DEFAULT_SEED, max_iter: int = 200, task_rows: int = 100_000
) -> tuple[list[list[float]], Cut | None]:
    """Converged centroids in lexicographic order and where the wallets that were set aside begin.

    Exactly ``floor(trimmed * n)`` of the n rows are set aside.  ``vectors`` is
    a stored table with ``walletaddress`` and ``dims``.  Returns no centroids
    when there are fewer than two distinct vectors.
    """
    if not has_two_distinct_vectors(vectors, dims):
        return [], None
    tied = vectors.select(*dims, F.xxhash64("walletaddress").alias("_tie"))
    farthest = int(vectors.count() * trimmed)

    def passed(centers: list[list[float]]) -> tuple[DataFrame, Cut | None]:
        labelled = _labelled(tied, dims, centers, [*dims, "_tie"])
        cut = cut_off(labelled.select("_best", "_tie"), farthest, task_rows)
        return (labelled.where(~cut.beyond(F.col("_best"), F.col("_tie"))) if cut else labelled), cut

    middle = vectors.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in dims]).first()
    near, _ = passed([[float(middle[c]) for c in dims]])
    assembled = VectorAssembler(inputCols=dims, outputCol="_features").transform(near.select(*dims))
    centers = [list(map(float, c)) for c in KMeans(k=k, seed=seed, featuresCol="_features").fit(assembled).clusterCenters()]
    centers += [centers[0]] * (k - len(centers))
    for _ in range(max_iter):
        kept, cut = passed(centers)
        found = {r["_label"]: r for r in kept.groupBy("_label").agg(*[F.avg(c).alias(c) for c in dims]).collect()}
        new = [[float(found[j][c]) for c in dims] if j in found else centers[j] for j in range(k)]
        empty = [j for j in range(k) if j not in found]
        if empty:  # one at a time: the farthest wallet that was kept begins a cluster
            far = kept.orderBy(F.desc("_best"), "_tie").first()
            if far["_best"] > 0:
                new[empty[0]] = [float(far[c]) for c in dims]
        moved = max(abs(a - b) / (1.0 + abs(b)) for old, at in zip(centers, new) for a, b in zip(at, old))
        if moved <= CONVERGENCE_TOLERANCE:
            used = sorted(centers[j] for j in found)
            return used, cut
        centers = new
    raise RuntimeError(f"trimmed k-means has not converged after {max_iter} passes; raise max_iter")


def trimmed_segments(vectors: DataFrame, dims: list[str], centers: list[list[float]], cut: Cut | None) -> DataFrame:
    """walletaddress, cluster_id (null for wallets set aside), is_outlier and sq_distance to the nearest centroid."""
    if not centers:
        return vectors.select("walletaddress", F.lit(None).cast("int").alias("cluster_id"), F.lit(False).alias("is_outlier"), F.lit(None).cast("double").alias("sq_distance"))
    labelled = _labelled(vectors, dims, centers, ["walletaddress"])
    outlier = cut.beyond(F.col("_best"), F.xxhash64("walletaddress")) if cut else F.lit(False)
    return labelled.select("walletaddress", F.when(~outlier, F.col("_label")).alias("cluster_id"), outlier.alias("is_outlier"), F.col("_best").alias("sq_distance"))
