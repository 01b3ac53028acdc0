"""Approximate queries within their error bounds; the learned score beats
chance on wallets the fit never saw."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerscore.operators.features import FEATURE_COLUMNS
from ledgerscore.plans import queries as q
from tests.conftest import data_root


def test_approx_feature_quantiles_rank_error(spark, sf001):
    got = q.approx_feature_quantiles(spark, sf001).toPandas()
    feats = q._features(spark, sf001).toPandas()
    n = len(feats)
    for c in FEATURE_COLUMNS:
        values = np.sort(feats[c].to_numpy(dtype=float))
        rows = got[got.feature == c].sort_values("quantile")
        assert rows.value.is_monotonic_increasing
        for qv, v in zip(rows["quantile"], rows["value"]):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            # some rank of v among the sorted values lies within 1% of n of q * n
            assert lo <= (qv + 0.01) * n and hi >= (qv - 0.01) * n, (c, qv, v)


def test_learned_score_beats_chance_on_held_out_wallets(spark):
    tables = os.path.join(data_root(), "sf0.1")
    df = q.supervised_score_model(spark, tables)
    rows = df.agg(F.count("*"), F.first("holdout_auc"), F.min("score"), F.max("score")).collect()[0]
    assert rows[0] > 0
    assert rows[1] is not None and rows[1] > 0.6
    assert 0 <= rows[2] <= rows[3] <= 1000
