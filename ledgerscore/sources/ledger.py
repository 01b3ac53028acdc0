"""Ledger readers.

Parquet is the production layout: it splits, prunes columns and pushes
filters into the scan.  JSON arrays (the format scoring files are often
exchanged in) and JSON Lines are read with the same declared schema and
FAILFAST, so a truncated or malformed file fails the job instead of
silently yielding a partial ledger.  A JSON array file cannot be split, so
large inputs should be many files, JSON Lines or Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from ledgerscore.sources.schemas import (
    ASSET_UNITS_SCHEMA,
    LENDING_TX_SCHEMA,
    POOL_EVENTS_SCHEMA,
    REVIEW_WALLETS_SCHEMA,
    SCORE_WEIGHTS_SCHEMA,
)


#: Names a ledger's wallet column can have; the first that exists is taken.
WALLET_KEYS = ("walletaddress", "userWallet", "from")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared ``schema`` in ``fmt`` (parquet, json or jsonl)."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("multiLine", True).option("mode", "FAILFAST").json(path)
    if fmt == "jsonl":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported ledger format {fmt!r}; use parquet, json or jsonl")


def read_transactions(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType = LENDING_TX_SCHEMA
) -> DataFrame:
    """Read a transaction ledger keyed by walletaddress, userWallet or from.

    The file's own column names decide which wallet columns are read; the types
    are declared.  JSON sources keep ``actionData`` as VARIANT, so that an object
    and a string that holds one stay different.
    """
    reader = spark.read.option("multiLine", fmt == "json").option("mode", "FAILFAST")
    names = (reader.parquet(path) if fmt == "parquet" else reader.json(path)).columns
    keys = [name for name in WALLET_KEYS if name in names]
    if names and not keys:
        raise KeyError(f"no wallet key column: the ledger needs one of {WALLET_KEYS}; found {names}")
    fields = [StructField(name, StringType()) for name in keys or WALLET_KEYS[:1]]
    for field in schema.fields:
        if field.name == "actionData" and fmt != "parquet":
            field = StructField(field.name, VariantType())
        if field.name not in WALLET_KEYS:
            fields.append(field)
    return read_table(spark, path, StructType(fields), fmt)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_lending_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "lending_tx"), LENDING_TX_SCHEMA)


def read_pool_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "pool_events"), POOL_EVENTS_SCHEMA)


def read_asset_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "asset_units"), ASSET_UNITS_SCHEMA)


def read_score_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "score_weights"), SCORE_WEIGHTS_SCHEMA)


def read_review_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "review_wallets"), REVIEW_WALLETS_SCHEMA)
