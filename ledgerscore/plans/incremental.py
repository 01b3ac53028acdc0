"""Incremental daily scoring: merge each ingestion day into a maintained
wallet state and rewrite the scores, instead of rebuilding from the ledger.

Days are merged in blocks, one job each, however few rows a day has.  State
layout under ``state_dir``, one ``run=<id>`` folder per attempt:

* ``block=<n>/run=<id>/days``      the ingestion days that the block merged, each
  with the latest event time up to it, from which recency is measured
* ``block=<n>/run=<id>/partials``  wallet partial aggregates, a row for each time
  that a wallet's changed, which held from day ``since`` to day ``as_of`` (the null
  wallet is kept, since its latest time still moves the recency anchor of every
  wallet)
* ``block=<n>/run=<id>/scores``    the scores table as of each day; its
  ``_SUCCESS`` file, written when the job commits, marks the block merged

A block is merged onto the last committed one, so a day that arrives after
later days still adds to all that came before it.  Merged days are skipped:
re-running never counts rows twice.  Attempts never overwrite each other: an
abandoned attempt's folder is simply never read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.operators.features import finalize_features, partial_aggregates, recency_days, running_partials
from ledgerscore.operators.normalize import normalize_ledger
from ledgerscore.operators.scoring import score_features
from ledgerscore.sources import ledger as src
from ledgerscore.sources.model_store import FrozenModel, load_model
from ledgerscore.sources.schemas import SCORES_SCHEMA
from ledgerscore.sources.storage import child_names, fresh_dir, new_run_dir, path_exists, remove_made

#: Ingestion days merged by one job; it changes the number of jobs, not the results.
BLOCK_DAYS = 64

#: Spark runs a plan as one method up to this size.  The scoring plan is larger than what
#: HotSpot compiles (8000 bytes); run as one method, each wallet and day takes three times as long.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def _ingest_day() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros("createdAt") / F.lit(86_400_000_000)).cast("int"))


def ingestion_days(raw: DataFrame) -> list[tuple[dt.date, int | None]]:
    """Each UTC ingestion day of the ledger with its latest event time, oldest first."""
    per_day = raw.groupBy(_ingest_day().alias("d")).agg(F.max("timestamp").alias("m")).collect()
    return sorted(((r["d"], r["m"]) for r in per_day if r["d"] is not None), key=lambda r: r[0])


def committed_blocks(spark: SparkSession, state_dir: str) -> list[str]:
    """The committed attempt of every merged block, in the order of merging."""
    blocks = []
    for name in sorted((n for n in child_names(spark, state_dir) if n.startswith("block=")), key=lambda n: int(n[6:])):
        runs = [os.path.join(state_dir, name, run) for run in child_names(spark, os.path.join(state_dir, name))]
        blocks += [run for run in runs if path_exists(spark, os.path.join(run, "scores", "_SUCCESS"))][:1]
    return blocks


def _merged_days(spark: SparkSession, run: str) -> list[dt.date]:
    return sorted(r[0] for r in spark.read.schema("day date").parquet(os.path.join(run, "days")).collect())


def _as_of(run: str, table: str, day: dt.date) -> str:
    return os.path.join(run, table, f"as_of={day.isoformat()}")


def scores_from_partials(partials: DataFrame, model: FrozenModel) -> DataFrame:
    """Scores of every non-null wallet in a partials table that includes the null wallet."""
    anchor = partials.select(F.max("last_ts")).scalar()
    keyed = partials.filter(F.col("walletaddress").isNotNull())
    return score_features(finalize_features(keyed, anchor), model)


def merge_block(
    spark: SparkSession, raw: DataFrame, model: FrozenModel, state_dir: str, days: list[tuple[dt.date, int | None]], previous: str | None
) -> str:
    """Merge ingestion days (with their latest event times) onto the committed attempt ``previous``.

    Ledger rows are aggregated once, by wallet and day.  A wallet gets a new
    state only on days that bring rows for it, and its features are made once
    for each state; only the recency depends on the day that is scored.
    """
    number = int(previous.split("block=")[1].split("/")[0]) + 1 if previous else 0
    run = new_run_dir(os.path.join(state_dir, f"block={number}"))
    tx = normalize_ledger(raw.filter(_ingest_day().isin([d for d, _ in days])), also=[_ingest_day().alias("since")])
    changes, anchor = tx.groupBy("walletaddress", "since").agg(*partial_aggregates()), None
    if previous:
        old = spark.read.parquet(os.path.join(previous, "partials")).where(F.col("as_of") == F.lit(_merged_days(spark, previous)[-1]))
        anchor = old.agg(F.max("last_ts")).first()[0]
        changes = changes.unionByName(old.withColumn("since", F.lit(None).cast("date")).select(*changes.columns))
    anchors = []
    for day, latest in days:
        anchor = max((t for t in (anchor, latest) if t is not None), default=None)
        anchors.append((day, anchor))
    merged = os.path.join(run, "days")
    spark.createDataFrame(anchors, "day date, anchor long").coalesce(1).write.parquet(merged)
    next_change = F.lead("since").over(Window.partitionBy("walletaddress").orderBy("since"))
    states = running_partials(changes, "since").withColumns(
        {"as_of": F.coalesce(F.date_sub(next_change, 1), F.lit(days[-1][0])), "since": F.coalesce("since", F.lit(days[0][0]))}
    )
    partials = os.path.join(run, "partials")
    states.where(F.col("since") <= F.col("as_of")).write.parquet(partials)
    keyed = spark.read.parquet(partials).filter(F.col("walletaddress").isNotNull())
    features = finalize_features(keyed.withColumn("_last", F.col("last_ts")), F.lit(None).cast("long"), ["_last", "since", "as_of"])
    daily = features.join(F.broadcast(spark.read.parquet(merged)), F.col("day").between(F.col("since"), F.col("as_of"))).drop("as_of")
    daily = daily.withColumns({"last_transaction_recency_days": recency_days(F.col("anchor"), F.col("_last")), "as_of": F.col("day")})
    score_features(daily, model, ["as_of"]).write.partitionBy("as_of").parquet(os.path.join(run, "scores"))
    return run


def run_upsert(spark: SparkSession, raw: DataFrame, model: FrozenModel, state_dir: str, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Merge every ingestion day that no committed block has, oldest first; return the current scores.

    Once a block is committed, the partials it replaces go if this call wrote
    them; those of earlier calls stay for their owner to remove.
    """
    blocks = committed_blocks(spark, state_dir)
    done, previous, made = {d for run in blocks for d in _merged_days(spark, run)}, blocks[-1] if blocks else None, None
    pending = [d for d in ingestion_days(raw) if d[0] not in done]
    limit = spark.conf.get(_METHOD_LIMIT)
    spark.conf.set(_METHOD_LIMIT, "8000")
    try:
        for i in range(0, len(pending), block_days):
            previous = merge_block(spark, raw, model, state_dir, pending[i : i + block_days], previous)
            if made:
                remove_made(spark, os.path.join(made, "partials"))
            made = previous
    finally:
        spark.conf.set(_METHOD_LIMIT, limit)
    latest = _as_of(previous, "scores", _merged_days(spark, previous)[-1]) if previous else None
    if latest is None or not path_exists(spark, latest):
        return spark.createDataFrame([], SCORES_SCHEMA)
    return spark.read.schema(SCORES_SCHEMA).parquet(latest)


def upsert_wallet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ledger day by day into a fresh state folder; return the final table."""
    raw = src.read_lending_tx(spark, tables_dir)
    return run_upsert(spark, raw, load_model(spark, tables_dir), fresh_dir(spark, "wallet-score-state"))
