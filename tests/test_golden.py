"""Hand-computed features, scores and bands on ledgers built in the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators.features import FEATURE_COLUMNS, build_wallet_features
from ledgerscore.operators.normalize import normalize_ledger, payload_checks
from ledgerscore.operators.scoring import score_features
from ledgerscore.sources.model_store import FrozenModel, ModelError, model_from_tables, model_to_tables
from tests.helpers import GOLDEN_ROWS, ledger

EXPECTED = {
    "total_transactions": [5, 2, 1, 3],
    "active_days": [4, 2, 1, 1],
    "duration_days": [5, 2, 1, 1],
    "unique_tokens_interacted": [2, 2, 1, 2],
    "transactions_per_day": [1, 1, 1, 3],
    "avg_time_between_tx_hours": [24, 2, 0, 4],
    "last_transaction_recency_days": [1, 4, 0, 2],
    "total_deposit_amount": [400, 0, 1.6e23, 10],
    "total_borrow_amount": [200, 5, 0, 0],
    "total_repay_amount": [50, 0, 0, 0],
    "total_redeem_amount": [100, 0, 0, 0],
    "total_liquidation_call_amount": [0, 0, 0, 0],
    "count_deposit": [2, 0, 1, 2],
    "count_borrow": [1, 1, 0, 0],
    "count_repay": [1, 0, 0, 0],
    "count_redeemunderlying": [1, 0, 0, 0],
    "count_liquidationcall": [0, 1, 0, 0],
    "avg_deposit_amount": [200, 0, 1.6e23, 5],
    "avg_borrow_amount": [200, 5, 0, 0],
    "avg_repay_amount": [50, 0, 0, 0],
    "avg_redeem_amount": [100, 0, 0, 0],
    "borrow_to_deposit_ratio": [0.49999999999875, 5e9, 0, 0],
    "repay_to_borrow_ratio": [0.24999999999875, 0, 0, 0],
    "redeem_to_deposit_ratio": [0.249999999999375, 0, 0, 0],
    "net_borrow_repay": [150, 5, 0, 0],
    "std_deposit_amount": [141.4214, 0, 0, 7.0711],
    "std_borrow_amount": [0, 0, 0, 0],
    "std_repay_amount": [0, 0, 0, 0],
}


@pytest.fixture(scope="module")
def golden_features(spark):
    rows = build_wallet_features(normalize_ledger(ledger(spark, GOLDEN_ROWS))).orderBy("walletaddress").collect()
    return rows


def test_golden_features(golden_features):
    assert [r.walletaddress for r in golden_features] == ["a", "b", "c", "d"]
    assert golden_features[0].__fields__[1:] == FEATURE_COLUMNS
    for name, want in EXPECTED.items():
        got = [r[name] for r in golden_features]
        if name.startswith("std_"):
            assert [round(v, 4) for v in got] == want, name
        else:
            assert all(math.isclose(g, w, rel_tol=1e-12, abs_tol=0) or g == w for g, w in zip(got, want)), (name, got)


def test_feature_laws(golden_features):
    for r in golden_features:
        assert 1 <= r.active_days <= r.duration_days
        counts = sum(r[c] for c in FEATURE_COLUMNS if c.startswith("count_"))
        assert counts <= r.total_transactions
        assert all(math.isfinite(r[c]) for c in FEATURE_COLUMNS)


def test_results_do_not_depend_on_partitioning_or_zone(spark):
    raw = ledger(spark, GOLDEN_ROWS)
    base = build_wallet_features(normalize_ledger(raw)).orderBy("walletaddress").collect()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shuffled = raw.repartition(5).orderBy(F.rand(7))
        other = build_wallet_features(normalize_ledger(shuffled)).orderBy("walletaddress").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert base == other


def test_mean_gap_equals_lag_form(spark):
    from pyspark.sql import Window

    tx = normalize_ledger(ledger(spark, GOLDEN_ROWS)).filter(F.col("walletaddress").isNotNull())
    w = Window.partitionBy("walletaddress").orderBy("ts_ms")
    lagged = tx.withColumn("gap", F.col("ts_ms") - F.lag("ts_ms").over(w))
    oracle = dict(lagged.groupBy("walletaddress").agg(F.coalesce(F.avg("gap") / 3600000, F.lit(0.0))).collect())
    feats = dict(build_wallet_features(tx).select("walletaddress", "avg_time_between_tx_hours").collect())
    assert {k: round(v, 9) for k, v in feats.items()} == {k: round(v, 9) for k, v in oracle.items()}


TOY = FrozenModel(
    features=["total_transactions", "count_borrow"],
    means=[2.0, 0.5],
    scales=[2.0, 0.5],
    pca_means=[0.0, 0.0],
    components=[[0.6, 0.8], [-0.8, 0.6]],
    cluster_ids=[0, 1, 2],
    centers=[[1.7, -0.6], [-1.0, 0.0], [0.5, 0.5]],
    bands={0: (800, 1000), 1: (200, 399)},
)


def test_toy_model_scores(spark):
    feats = build_wallet_features(normalize_ledger(ledger(spark, GOLDEN_ROWS)))
    got = {r.walletaddress: (r.cluster_id, r.score, r.is_fallback) for r in score_features(feats, TOY).collect()}
    assert got == {"a": (0, 900, False), "b": (2, 500, True), "c": (1, 300, False), "d": (1, 300, False)}


def test_neutral_models_score_500(spark):
    feats = build_wallet_features(normalize_ledger(ledger(spark, GOLDEN_ROWS)))
    for neutral in [
        FrozenModel(TOY.features, TOY.means, TOY.scales, TOY.pca_means, [], [0], [[]], {0: (0, 10)}),
        FrozenModel(TOY.features, TOY.means, TOY.scales, TOY.pca_means, TOY.components, [], [], {}),
    ]:
        rows = score_features(feats, neutral).collect()
        assert {(r.cluster_id, r.score, r.is_fallback) for r in rows} == {(None, 500, True)}


def test_one_component_and_unknown_feature(spark):
    feats = build_wallet_features(normalize_ledger(ledger(spark, GOLDEN_ROWS)))
    model = FrozenModel(
        ["total_transactions", "not_a_feature"], [2.0, 0.0], [2.0, 1.0], [0.0, 0.0],
        [[1.0, 0.0]], [0, 1], [[-1.0], [1.0]], {0: (100, 101), 1: (0, 199)},
    )
    got = {r.walletaddress: (r.cluster_id, r.score) for r in score_features(feats, model).collect()}
    # p = z of total_transactions: a 1.5, b 0 (a tie, so the lower id), c -0.5, d 0.5;
    # band 100-101 rounds half to even to 100.
    assert got == {"a": (1, 100), "b": (0, 100), "c": (0, 100), "d": (1, 100)}


# Payload edge cases; amounts are invented for the test.
PAYLOADS = [
    (None, 0.0, "UNKNOWN"),
    ("[1,2]", 0.0, "UNKNOWN"),
    ('"{\\"amount\\":\\"5\\"}"', 0.0, "UNKNOWN"),
    ('{"amount":""}', 0.0, "UNKNOWN"),
    ('{"amount":"1,000"}', 0.0, "UNKNOWN"),
    ('{"amount":"0x10"}', 0.0, "UNKNOWN"),
    ('{"amount":"1d"}', 0.0, "UNKNOWN"),
    ('{"amount":"NaN"}', 0.0, "UNKNOWN"),
    ('{"amount":" 12 "}', 12.0, "UNKNOWN"),
    ('{"amount":"-5"}', -5.0, "UNKNOWN"),
    ('{"amount":"inf"}', math.inf, "UNKNOWN"),
    ('{"amount":"-Infinity"}', -math.inf, "UNKNOWN"),
    ('{"amount":9e18,"assetSymbol":"usdq"}', 9e18, "usdq"),
    ('{"amount":"7","assetSymbol":null}', 7.0, None),
    ('not json at all', 0.0, "UNKNOWN"),
]


def test_payload_edge_cases(spark):
    rows = [("w", 1704067200000, "deposit", p) for p, _, _ in PAYLOADS]
    got = normalize_ledger(ledger(spark, rows)).orderBy("record_id").collect()
    assert [(r.amount, r.token) for r in got] == [(a, t) for _, a, t in PAYLOADS]


def test_infinite_amount_zeroes_that_action_only(spark):
    rows = [
        ("w", 1704067200000, "deposit", '{"amount":"inf"}'),
        ("w", 1704067200001, "deposit", '{"amount":"3"}'),
        ("w", 1704067200002, "borrow", '{"amount":"4"}'),
        ("w", 1704067200003, "deposit", '{"amount":9e18}'),
        ("v", 1704067200004, "deposit", '{"amount":9e18}'),
        ("v", 1704067200005, "deposit", '{"amount":9e18}'),
    ]
    r = {x.walletaddress: x for x in build_wallet_features(normalize_ledger(ledger(spark, rows))).collect()}
    assert r["w"].total_deposit_amount == 0.0 and r["w"].avg_deposit_amount == 0.0 and r["w"].std_deposit_amount == 0.0
    assert r["w"].count_deposit == 3 and r["w"].total_borrow_amount == 4.0
    assert r["v"].total_deposit_amount == 1.8e19


def test_quarantine_reasons(spark):
    rows = [
        (None, 1704067200000, "deposit", '{"amount":"1"}'),
        ("w", None, "deposit", '{"amount":"1"}'),
        ("w", 1704067200, "deposit", '{"amount":"1"}'),
        ("w", 1704067200000, "deposit", "[1]"),
        ("w", 1704067200000, "deposit", '{"assetSymbol":"X"}'),
        ("w", 1704067200000, "deposit", '{"amount":"n/a"}'),
        ("w", 1704067200000, "swap", '{"amount":"1"}'),
        ("w", 1704067200000, "deposit", '{"amount":0}'),
    ]
    got = [r.reason for r in payload_checks(ledger(spark, rows)).orderBy("record_id").collect()]
    assert got == [
        "null_wallet", "null_time", "time_not_ms", "payload_not_object",
        "amount_missing", "amount_unparseable", "unknown_action", None,
    ]


def test_model_validation(spark):
    tables = model_to_tables(spark, TOY)
    assert model_from_tables(tables).bands == TOY.bands
    bad = dict(tables)
    bad["model_components"] = spark.createDataFrame([(0, [1.0])], "component int, loadings array<double>")
    with pytest.raises(ModelError, match="model_components"):
        model_from_tables(bad)
    bad = dict(tables)
    bad["model_bands"] = spark.createDataFrame([(0, 10, 5)], "cluster_id int, score_min int, score_max int")
    with pytest.raises(ModelError, match="model_bands"):
        model_from_tables(bad)
