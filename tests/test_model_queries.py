"""Queries that apply or train a model, against NumPy over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from ledgerscore.plans import queries as q


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_features_are_aligned_scaled_and_projected_by_the_stored_model(spark, tables):
    read = lambda name: pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
    stored = read("model_features").sort_values("position")
    loadings = np.stack(read("model_components").sort_values("component").loadings)
    features = q.build_wallet_features(spark, tables).toPandas().set_index("walletaddress")
    x = features.reindex(columns=stored.feature, fill_value=0.0).astype(float)
    z = (x.to_numpy() - stored["mean"].to_numpy()) / stored["scale"].to_numpy()
    p = (z - stored.pca_mean.to_numpy()) @ loadings.T
    for query, column, expected in ((q.model_aligned_features, "x", x.to_numpy()), (q.standardize_features, "z", z), (q.pca_projection, "p", p)):
        found = query(spark, tables).toPandas().set_index("walletaddress")[column].reindex(features.index)
        assert np.allclose(np.stack(found), expected, rtol=1e-9, atol=1e-9 * np.abs(expected).max())


def test_event_times_are_utc(spark, sf001):
    found = q.event_time_and_date(spark, sf001).selectExpr("ts_ms", "unix_millis(event_time) ms", "unix_date(date) day").where("ts_ms is not null").toPandas()
    assert (found.ts_ms == found.ms).all() and (found.ts_ms // 86_400_000 == found.day).all()
