"""Declared schemas for every table the jobs read or write.

Reading with a declared schema keeps jobs from depending on schema inference
and makes a file with the wrong layout fail at scan time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LENDING_TX_SCHEMA = StructType(
    [
        StructField("record_id", StringType()),
        StructField("userWallet", StringType()),
        StructField("network", StringType()),
        StructField("protocol", StringType()),
        StructField("txHash", StringType()),
        StructField("logId", StringType()),
        StructField("timestamp", LongType()),
        StructField("blockNumber", LongType()),
        StructField("action", StringType()),
        StructField("actionData", StringType()),
        StructField("createdAt", TimestampType()),
    ]
)

POOL_EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("from", StringType()),
        StructField("to", StringType()),
        StructField("value", StringType()),
        StructField("asset", StringType()),
        StructField("actionType", StringType()),
        StructField("timestamp", LongType()),
        StructField("actionData", StringType()),
    ]
)

ASSET_UNITS_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("decimals", IntegerType()),
        StructField("usd_rate", DoubleType()),
        StructField("pool_id", StringType()),
    ]
)

SCORE_WEIGHTS_SCHEMA = StructType(
    [StructField("feature", StringType()), StructField("weight", DoubleType())]
)

REVIEW_WALLETS_SCHEMA = StructType(
    [
        StructField("wallet", StringType()),
        StructField("reason", StringType()),
        StructField("added_at", TimestampType()),
    ]
)

MODEL_FEATURES_SCHEMA = StructType(
    [
        StructField("position", IntegerType()),
        StructField("feature", StringType()),
        StructField("mean", DoubleType()),
        StructField("scale", DoubleType()),
        StructField("pca_mean", DoubleType()),
    ]
)

MODEL_COMPONENTS_SCHEMA = StructType(
    [StructField("component", IntegerType()), StructField("loadings", ArrayType(DoubleType()))]
)

MODEL_CENTROIDS_SCHEMA = StructType(
    [StructField("cluster_id", IntegerType()), StructField("center", ArrayType(DoubleType()))]
)

MODEL_BANDS_SCHEMA = StructType(
    [
        StructField("cluster_id", IntegerType()),
        StructField("score_min", IntegerType()),
        StructField("score_max", IntegerType()),
    ]
)

MODEL_TABLE_SCHEMAS = {
    "model_features": MODEL_FEATURES_SCHEMA,
    "model_components": MODEL_COMPONENTS_SCHEMA,
    "model_centroids": MODEL_CENTROIDS_SCHEMA,
    "model_bands": MODEL_BANDS_SCHEMA,
}

# One row per scored wallet.
SCORES_SCHEMA = StructType(
    [
        StructField("walletaddress", StringType()),
        StructField("cluster_id", IntegerType()),
        StructField("score", IntegerType()),
        StructField("is_fallback", BooleanType()),
    ]
)
