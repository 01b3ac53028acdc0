"""Weights and bands learned from liquidations, against plain Python and NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerscore.operators import calibration, scoring
from ledgerscore.plans import queries as q
from ledgerscore.sources import ledger as src
from ledgerscore.sources.model_store import load_model


def _pooled(points):
    """(goodness, liquidated) pairs to blocks of falling rate: [lowest, highest, wallets, liquidated]."""
    blocks = []
    for goodness, hit in sorted(points):
        if blocks and blocks[-1][1] == goodness:
            blocks[-1] = [blocks[-1][0], goodness, blocks[-1][2] + 1, blocks[-1][3] + hit]
        else:
            blocks.append([goodness, goodness, 1, hit])
    while True:
        for i in range(len(blocks) - 1):
            a, b = blocks[i], blocks[i + 1]
            if a[3] * b[2] <= b[3] * a[2]:
                blocks[i : i + 2] = [[a[0], b[1], a[2] + b[2], a[3] + b[3]]]
                break
        else:
            return blocks


def test_bands_equal_plain_pooling(spark):
    random = np.random.default_rng(3)
    goodness = np.round(random.normal(size=3000), 2)
    hits = random.random(3000) < 1 / (3 + np.exp(goodness))
    points = [(float(g), int(h)) for g, h in zip(goodness, hits)]
    wallets = spark.createDataFrame(points, "goodness double, label int").repartition(7)
    bands = calibration.calibrated_bands(wallets).orderBy("band").collect()
    assert [[b.goodness_min, b.goodness_max, b.n_wallets, b.n_liquidated] for b in bands] == _pooled(points)
    rates = [b.liquidation_rate for b in bands]
    assert len(rates) > 3 and all(a > b for a, b in zip(rates, rates[1:]))
    assert (bands[0].score_min, bands[-1].score_max) == (0, 1000)


def test_no_wallets_give_no_bands(spark):
    assert calibration.calibrated_bands(spark.createDataFrame([], "goodness double, label double")).count() == 0


def test_bands_cover_all_wallets(spark, sf001):
    table = q._liquidation_table(spark, sf001)
    bands = q.calibrated_score_bands(spark, sf001)
    total = bands.agg(F.sum("n_wallets"), F.sum("n_liquidated")).first()
    assert tuple(total) == tuple(table.agg(F.count("*"), F.sum("label").cast("long")).first())


def test_nonnegative_fit_is_the_best_of_all_subsets():
    random = np.random.default_rng(5)
    for _ in range(20):
        x = random.normal(size=(50, 6))
        x[:, 5] = x[:, 0] + x[:, 1]  # features can depend on each other
        y = random.normal(size=50)
        cost = lambda w: np.sum((y - x @ w) ** 2)
        best = cost(np.zeros(6))
        for subset in range(1, 64):
            columns = [i for i in range(6) if subset >> i & 1]
            part = np.linalg.lstsq(x[:, columns], y, rcond=None)[0]
            if (part >= 0).all():
                best = min(best, np.sum((y - x[:, columns] @ part) ** 2))
        found = calibration.nonnegative_fit(x.T @ x, x.T @ y)
        assert (found >= 0).all() and cost(found) <= best + 1e-6


def test_learned_weights_keep_signs_and_beat_the_default(spark, sf001):
    model = load_model(spark, sf001)
    learned = q.learn_score_weights(spark, sf001).toPandas()
    default = src.read_score_weights(spark, sf001).toPandas()
    assert sorted(learned.feature) == sorted(default.feature)
    assert (learned.weight * learned.default_weight >= 0).all() and (learned.weight != 0).any()
    table = q._liquidation_table(spark, sf001)
    z = scoring.standardized_features(table, model).join(table.select("walletaddress", "label"), "walletaddress").toPandas()
    x, safe = np.array(z.z.tolist()), 1 - z.label.to_numpy()
    weight = lambda column: learned.set_index("feature")[column].reindex(model.features).fillna(0.0).to_numpy()
    error = lambda w: np.var(safe - x @ w)  # with the best constant
    best = error(weight("weight"))
    assert best < np.var(safe) and best <= error(weight("default_weight"))
    for i, sign in enumerate(np.sign(weight("default_weight"))):  # no small step that keeps the signs is better
        for step in (1e-3, -1e-3):
            near = weight("weight") + step * np.eye(len(x[0]))[i] / max(1.0, x[:, i].std())
            if sign * near[i] > 0:
                assert error(near) >= best - 1e-12
