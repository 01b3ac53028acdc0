"""Named queries over a folder of tables (``<tables_dir>/<table>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame computed
over the whole of its input tables.  Queries that define an output table
(features, scores, model tables, quarantine) also write it under the
session's shared checkpoint folder and return the table as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.time import event_date, event_time
from ledgerscore.operators import features as feat
from ledgerscore.operators import calibration, robust, scoring, supervised, timeseries, valuation
from ledgerscore.operators.normalize import (
    normalize_ledger as _normalize,
    payload_fields,
    rejected_rows,
    resolved_keys,
    union_protocol_ledgers as _union,
    with_unit_amounts,
)
from ledgerscore.plans.jobs import materialize, score_ledger_table, train_model
from ledgerscore.sources import ledger as src
from ledgerscore.sources.model_store import (
    load_model,
    model_table_summary,
    model_to_tables,
    read_model_tables,
    save_model_tables,
)
from ledgerscore.sources.schemas import SCORES_SCHEMA
from ledgerscore.sources.storage import fresh_dir


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize(src.read_lending_tx(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.build_wallet_features(_tx(spark, tables_dir))


def _feature_slice(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return _features(spark, tables_dir).select("walletaddress", *cols)


# ---------------------------------------------------------------- normalising


def normalize_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger rows, written as the normalised table."""
    return materialize(_tx(spark, tables_dir), fresh_dir(spark, "normalized-ledger"))


def event_time_and_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = src.read_lending_tx(spark, tables_dir)
    ts = F.col("timestamp")
    return raw.select("record_id", ts.alias("ts_ms"), event_time(ts).alias("event_time"), event_date(ts).alias("date"))


def payload_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_fields(src.read_lending_tx(spark, tables_dir)).select("record_id", "has_amount", "amount")


def payload_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_fields(src.read_lending_tx(spark, tables_dir)).select("record_id", "token")


def resolve_wallet_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    lending = src.read_lending_tx(spark, tables_dir)
    pool = src.read_pool_events(spark, tables_dir)
    return resolved_keys(lending, "lending_tx", F.col("record_id")).unionByName(
        resolved_keys(pool, "pool_events", F.col("event_id"))
    )


def union_protocol_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union(src.read_lending_tx(spark, tables_dir), src.read_pool_events(spark, tables_dir))


def normalize_asset_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = with_unit_amounts(_tx(spark, tables_dir), src.read_asset_units(spark, tables_dir))
    return units.select("record_id", "walletaddress", "action", "token", "amount", "listed", "unit_amount")


def quarantine_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scoring would silently drop, zero or misread, with the first reason,
    written to a side table (the ledger itself is left as it is)."""
    return materialize(rejected_rows(src.read_lending_tx(spark, tables_dir)), fresh_dir(spark, "quarantined-ledger-rows"))


def deduplicate_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per on-chain event, written as a clean copy of the ledger."""
    return materialize(valuation.newest_records(src.read_lending_tx(spark, tables_dir)), fresh_dir(spark, "clean-ledger"))


def value_transactions_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both protocols' transactions at the market price of their time."""
    lending, pool = src.read_lending_tx(spark, tables_dir), src.read_pool_events(spark, tables_dir)
    return valuation.value_transactions(lending, pool, src.read_asset_units(spark, tables_dir))


def liquidation_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What liquidations cost each wallet."""
    return valuation.liquidation_losses(src.read_lending_tx(spark, tables_dir), src.read_asset_units(spark, tables_dir))


# ------------------------------------------------------------ wallet features


def build_wallet_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28-column feature table, written keyed by wallet in model order."""
    return materialize(_features(spark, tables_dir), fresh_dir(spark, "wallet-features"))


def wallet_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, *feat.ACTIVITY_COLUMNS)


def wallet_transaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "total_transactions")


def wallet_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "active_days")


def wallet_duration_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "duration_days")


def wallet_unique_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "unique_tokens_interacted")


def wallet_tx_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "transactions_per_day")


def wallet_avg_gap_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "avg_time_between_tx_hours")


def wallet_recency_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "last_transaction_recency_days")


def wallet_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.wallet_first_last_seen(_tx(spark, tables_dir))


def wallet_action_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, *feat.TOTAL_COLUMNS.values())


def wallet_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, *feat.COUNT_COLUMNS.values())


def wallet_action_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, *feat.AVERAGE_COLUMNS.values())


def wallet_action_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, *feat.STDDEV_COLUMNS.values())


def wallet_flow_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, *feat.RATIO_COLUMNS)


def wallet_net_borrow_repay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_slice(spark, tables_dir, "net_borrow_repay")


def _report_feature(spark: SparkSession, tables_dir: str, col: str) -> DataFrame:
    return feat.wallet_report_features(_tx(spark, tables_dir)).select("walletaddress", col)


def wallet_net_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report_feature(spark, tables_dir, "net_value_change")


def wallet_deposit_to_borrow_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report_feature(spark, tables_dir, "deposit_to_borrow_ratio")


def wallet_avg_transaction_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report_feature(spark, tables_dir, "avg_transaction_value")


def wallet_liquidation_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report_feature(spark, tables_dir, "liquidation_flag")


def features_in_common_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = with_unit_amounts(_tx(spark, tables_dir), src.read_asset_units(spark, tables_dir))
    return feat.features_in_common_units(units)


# ----------------------------------------------------------------- time series


def wallet_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.wallet_daily_flows(_tx(spark, tables_dir))


def wallet_deposit_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.deposit_moving_average(timeseries.wallet_daily_flows(_tx(spark, tables_dir)))


def wallet_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.wallet_sessions(src.read_lending_tx(spark, tables_dir))


def wallet_net_flow_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.net_flow_volatility(timeseries.wallet_daily_flows(_tx(spark, tables_dir)))


# -------------------------------------------------------------- ledger reports


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.approx_feature_quantiles(_features(spark, tables_dir))


# ------------------------------------------------------- frozen model scoring


def load_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_table_summary(spark, load_model(spark, tables_dir))


def save_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the model tables to a new folder, check the copy equals the original
    and return model_features as read back."""
    original = read_model_tables(spark, tables_dir)
    target = fresh_dir(spark, "model-bundle")
    save_model_tables(original, target)
    copy = read_model_tables(spark, target)
    for name, df in original.items():
        if df.exceptAll(copy[name]).count() or copy[name].exceptAll(df).count():
            raise RuntimeError(f"{name}: saved copy differs from the original")
    return copy["model_features"]


def model_aligned_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.aligned_features(_features(spark, tables_dir), load_model(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.standardized_features(_features(spark, tables_dir), load_model(spark, tables_dir))


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.projected_features(_features(spark, tables_dir), load_model(spark, tables_dir))


def wallet_cluster_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.cluster_distances(_features(spark, tables_dir), load_model(spark, tables_dir))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.assign_clusters(_features(spark, tables_dir), load_model(spark, tables_dir))


def wallet_cluster_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.wallet_cluster_band(_features(spark, tables_dir), load_model(spark, tables_dir))


def band_midpoint_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    bands = read_model_tables(spark, tables_dir)["model_bands"]
    mid = F.bround((F.col("score_min") + F.col("score_max")) / 2.0, 0).cast("int")
    return bands.select("cluster_id", mid.alias("score"))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_ledger_table(_tx(spark, tables_dir), load_model(spark, tables_dir))


def split_wallet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings that share an address: the score of each, and that of their joint history."""
    return scoring.split_wallet_scores(_tx(spark, tables_dir), load_model(spark, tables_dir))


def neutral_fallback_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_model(spark, tables_dir)
    return scoring.fallback_wallets(score_ledger_table(_tx(spark, tables_dir), model), model)


def wallet_score_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_explanations(_features(spark, tables_dir), load_model(spark, tables_dir))


def rescore_review_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of reviewed wallets, from their own rows and the whole ledger's latest time."""
    review = src.read_review_wallets(spark, tables_dir).groupBy("wallet").agg(F.count(F.lit(1)).alias("n_reasons"))
    tx = _tx(spark, tables_dir)
    listed = tx.join(review, tx["walletaddress"] == review["wallet"], "left_semi")
    features = feat.finalize_features(feat.wallet_partials(listed), feat.latest_event_time(tx))
    scores = scoring.score_features(features, load_model(spark, tables_dir))
    joined = review.join(scores, review["wallet"] == scores["walletaddress"], "left")
    return joined.select("wallet", "n_reasons", "cluster_id", "score", "is_fallback")


def liquidated_wallet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_model(spark, tables_dir)
    features = _features(spark, tables_dir)
    liquidated = features.filter(F.col("count_liquidationcall") > 0)
    keep = ["count_liquidationcall", "total_borrow_amount", "total_repay_amount"]
    scored = scoring.score_features(liquidated, model, keep)
    return scored.select("walletaddress", *keep, "score", "cluster_id")


def score_two_protocols(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _union(src.read_lending_tx(spark, tables_dir), src.read_pool_events(spark, tables_dir))
    scores = score_ledger_table(tx, load_model(spark, tables_dir))
    return materialize(scores, fresh_dir(spark, "two-protocol-scores"))


# --------------------------------------------------------------------- training


def _fitted_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(_features(spark, tables_dir), fresh_dir(spark, "training-features"))


def train_scoring_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a new model on the whole ledger, save its four tables, and
    summarise each new cluster with its size, band and score."""
    work = fresh_dir(spark, "training")
    trained = train_model(_tx(spark, tables_dir), src.read_score_weights(spark, tables_dir), work)
    model_dir = os.path.join(work, "model")
    save_model_tables(model_to_tables(spark, trained.model), model_dir)
    return model_table_summary(spark, load_model(spark, model_dir))


def train_and_score_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a fresh model, save it, then score every wallet of the same ledger with it."""
    work = fresh_dir(spark, "train-and-score")
    trained = train_model(_tx(spark, tables_dir), src.read_score_weights(spark, tables_dir), work)
    model_dir = os.path.join(work, "model")
    save_model_tables(model_to_tables(spark, trained.model), model_dir)
    scores = scoring.score_features(trained.features, load_model(spark, model_dir))
    return materialize(scores, os.path.join(work, "scores"))


def _liquidation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(supervised.liquidation_training_table(_tx(spark, tables_dir)), fresh_dir(spark, "liquidation-training"))


def learn_score_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goodness weights learned from later liquidations, written as a score_weights table."""
    weights, model = src.read_score_weights(spark, tables_dir), load_model(spark, tables_dir)
    learned = calibration.learn_score_weights(_liquidation_table(spark, tables_dir), weights, model)
    learned = materialize(learned, fresh_dir(spark, "learned-weights"))
    target = fresh_dir(spark, "score-weights")
    learned.select("feature", "weight").coalesce(1).write.parquet(os.path.join(target, "score_weights.parquet"))
    return learned


def calibrated_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score bands cut where the liquidation rate falls, written as a table."""
    weights, model = src.read_score_weights(spark, tables_dir), load_model(spark, tables_dir)
    wallets = calibration.wallet_goodness(_liquidation_table(spark, tables_dir), weights, model)
    return materialize(calibration.calibrated_bands(wallets), fresh_dir(spark, "calibrated-bands"))


def supervised_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquidation-risk score learned from features before a time cut, with the
    held-out area under ROC as a column."""
    table = _liquidation_table(spark, tables_dir)
    scored, auc = supervised.fit_liquidation_score(table)
    return scored.withColumn("holdout_auc", F.lit(auc).cast("double"))
