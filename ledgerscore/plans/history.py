"""Scores as of each month's end, and how well they foretold liquidations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.functions.time import MS_PER_DAY, event_date
from ledgerscore.operators.features import merge_partials, partial_aggregates
from ledgerscore.operators.normalize import normalize_ledger
from ledgerscore.plans.incremental import _ingest_day, scores_from_partials
from ledgerscore.plans.jobs import materialize
from ledgerscore.sources import ledger as src
from ledgerscore.sources.model_store import FrozenModel, load_model
from ledgerscore.sources.storage import fresh_dir

#: Days after a snapshot's month in which a liquidation counts against its scores.
HORIZON_DAYS = 30


def score_history(raw: DataFrame, model: FrozenModel, work_dir: str) -> DataFrame:
    """Every wallet's score at the end of each month of ingestion, with the one before.

    The ledger is aggregated once by month and wallet; each month is then merged
    onto the state of the months before it, so no row is read for two snapshots.
    """
    month = F.trunc(_ingest_day(), "month").alias("month")
    grouped = normalize_ledger(raw, also=[month]).groupBy("month", "walletaddress").agg(*partial_aggregates())
    monthly, state, snapshots = materialize(grouped, os.path.join(work_dir, "monthly")), None, None
    for (first,) in sorted(monthly.select("month").distinct().collect()):
        new = monthly.where(F.col("month") == F.lit(first)).drop("month")
        state = materialize(merge_partials(state, new) if state else new, os.path.join(work_dir, f"state-{first}"))
        scores = scores_from_partials(state, model).select(F.lit(first).alias("month"), "*")
        snapshots = snapshots.unionByName(scores) if snapshots else scores
    if snapshots is None:
        snapshots = scores_from_partials(monthly.drop("month"), model).select(F.lit(None).cast("date").alias("month"), "*")
    before = F.lag("score").over(Window.partitionBy("walletaddress").orderBy("month"))
    return materialize(snapshots.withColumn("previous_score", before), os.path.join(work_dir, "history"))


def backtest(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Per month and score: the wallets, and those liquidated in the days after the month."""
    first = lambda months: F.add_months(F.trunc("date", "month"), months).cast("date")
    ends = F.date_add(F.add_months("month", 1), HORIZON_DAYS)
    calls = raw.where((F.col("action") == "liquidationcall") & F.col("userWallet").isNotNull())
    # A day can follow two snapshots: the horizon of a January snapshot ends in March.
    hit = (
        calls.select("userWallet", event_date(F.col("timestamp")).alias("date"))
        .select("userWallet", "date", F.explode(F.array(first(-1), first(-2))).alias("month"))
        .where(F.col("date") < ends)
        .select(F.col("month").alias("_month"), "userWallet")
        .distinct()
    )
    joined = history.join(hit, (F.col("month") == F.col("_month")) & (F.col("walletaddress") == F.col("userWallet")), "left")
    counts = joined.groupBy("month", "score").agg(F.count(F.lit(1)).alias("n_wallets"), F.count("userWallet").alias("n_liquidated"))
    latest = raw.select(F.max("timestamp")).scalar()
    return counts.select(
        "*",
        (F.col("n_liquidated") / F.col("n_wallets")).alias("liquidation_rate"),
        F.coalesce(latest >= F.unix_date(ends).cast("long") * MS_PER_DAY, F.lit(False)).alias("is_complete"),
    )


def wallet_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scores of every wallet of the ledger, written as the history table."""
    return score_history(src.read_lending_tx(spark, tables_dir), load_model(spark, tables_dir), fresh_dir(spark, "score-history"))


def backtest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often wallets with each monthly score were liquidated in the 30 days after."""
    return backtest(wallet_score_history(spark, tables_dir), src.read_lending_tx(spark, tables_dir))
