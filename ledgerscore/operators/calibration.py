"""Goodness weights and score bands learned from later liquidations.

Both start from the training table of ``supervised``: each wallet's features
before a point in time, and whether it was liquidated after it (``label``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.operators.scoring import _z, with_aligned, with_scaled
from ledgerscore.operators.segments import band_scores
from ledgerscore.operators.training import covariance_of_scaled, fit_scaler
from ledgerscore.sources.model_store import FrozenModel

#: Keeps the fit unique where features depend on each other; far below what moves its error.
_RIDGE = 1e-10


def nonnegative_fit(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises x'Gx - 2 t'x, by the active-set method of Lawson and Hanson."""
    gram = gram + _RIDGE * np.eye(len(gram))
    x, free = np.zeros(len(target)), np.zeros(len(target), bool)
    while not free.all():
        slope = np.where(free, -np.inf, target - gram @ x)
        entering = int(np.argmax(slope))
        if slope[entering] <= 1e-10:
            break
        free[entering] = True
        while True:
            aim = np.zeros(len(target))
            aim[free] = np.linalg.solve(gram[np.ix_(free, free)], target[free])
            falling = free & (aim <= 0)
            if not falling.any():
                x = aim
                break
            step = np.min(x[falling] / (x[falling] - aim[falling]))
            x = x + step * (aim - x)
            free &= x > 1e-15
            x[~free] = 0.0
        if not free[entering]:  # only rounding made it look useful
            break
    return x


def learn_score_weights(table: DataFrame, weights: DataFrame, model: FrozenModel) -> DataFrame:
    """feature, default_weight, weight: the weights that best tell safe wallets from liquidated ones.

    A least-squares fit of 1 for safe and 0 for liquidated wallets on the scaled
    features, in which no weight may change its sign.  Features that the model
    lacks, and those equal for all wallets, get 0.  One aggregate over the table
    gives all sums of products; the fit itself only sees those.
    """
    scale = dict(zip(model.features, model.scales))
    known = weights.where(F.col("feature").isin(list(scale)) & (F.col("weight") != 0) & F.col("feature").isin(table.columns))
    signs = {r.feature: float(np.sign(r.weight)) for r in known.collect()}  # at most one for each model feature
    fitted = fit_scaler(table, [*signs, "label"])
    _, cov, _ = covariance_of_scaled(table, fitted)
    sign = np.array(list(signs.values()))
    best = nonnegative_fit(cov[:-1, :-1] * np.outer(sign, sign), -cov[:-1, -1] * sign) * sign
    # From the table's own units of deviation to those of the model.
    learned = [(name, float(b * fitted.scales[-1] * scale[name] / s) + 0.0) for name, b, s in zip(signs, best, fitted.scales)]
    found = table.sparkSession.createDataFrame(learned, "_feature string, _learned double")
    return weights.join(found, F.col("feature") == F.col("_feature"), "left").select(
        "feature", F.col("weight").alias("default_weight"), F.coalesce("_learned", F.lit(0.0)).alias("weight")
    )


def wallet_goodness(table: DataFrame, weights: DataFrame, model: FrozenModel) -> DataFrame:
    """goodness (weighted sum of the scaled features) and label of every wallet."""
    position = {name: i for i, name in enumerate(model.features)}
    known = {r.feature: r.weight for r in weights.where(F.col("feature").isin(list(position))).collect()}
    terms = [F.lit(known[name]) * F.col(_z(i)) for name, i in position.items() if name in known]
    scaled = with_scaled(with_aligned(table, model, ["label"]), model)
    return scaled.select(sum(terms, F.lit(0.0)).alias("goodness"), "label")


_BLOCK = "goodness_min double, goodness_max double, n_wallets long, n_liquidated long"


def _pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pools neighbours, in ascending goodness, until the rate falls from block to block."""
    blocks: list[tuple[float, float, int, int]] = []
    for batch in batches:
        for low, high, n, hits in zip(*(c.to_pylist() for c in batch.columns)):
            while blocks and blocks[-1][3] * n <= hits * blocks[-1][2]:
                before = blocks.pop()
                low, n, hits = before[0], n + before[2], hits + before[3]
            blocks.append((low, high, n, hits))
    if blocks:
        types = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
        names = ["goodness_min", "goodness_max", "n_wallets", "n_liquidated"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), types)], names)


def calibrated_bands(wallets: DataFrame) -> DataFrame:
    """Score bands whose liquidation rate falls strictly as goodness rises.

    The least-squares fit of a falling rate, by pooling adjacent violators.
    Wallets of equal goodness are counted first, each range of goodness is pooled
    by itself, and what is left of all ranges is pooled once more, which gives the
    same bands.  That rest is small: m wallets have at most about m^(2/3)
    different rates in strict order.  No wallets give no bands.
    """
    counts = wallets.groupBy("goodness").agg(F.count(F.lit(1)).alias("n_wallets"), F.count_if(F.col("label") > 0).alias("n_liquidated"))
    ranges = counts.repartitionByRange("goodness").sortWithinPartitions("goodness")
    parts = ranges.select("goodness", F.col("goodness").alias("goodness_max"), "n_wallets", "n_liquidated").mapInArrow(_pooled, _BLOCK)
    bands = parts.repartition(1).sortWithinPartitions("goodness_min").mapInArrow(_pooled, _BLOCK)
    everything = Window.partitionBy(F.lit(1))
    ranked = bands.select(
        (F.row_number().over(everything.orderBy("goodness_min")) - 1).cast("int").alias("band"),
        "*",
        (F.col("n_liquidated") / F.col("n_wallets")).alias("liquidation_rate"),
        F.count(F.lit(1)).over(everything).alias("_k"),
    )
    return band_scores(ranked, F.col("band"), F.col("_k")).drop("_k")
