"""Streaming wallet scores.

The ledger is read as a file stream with a declared schema.  A streaming
aggregation keyed by wallet keeps the mergeable partials in Spark's state
store (checkpointed, so a restart resumes without double counting), and
emits, per micro-batch, the wallets whose partials changed (update mode).

Recency depends on the latest time seen anywhere, so every wallet's score
can change when new rows arrive, even for idle wallets.  ``foreachBatch``
therefore keeps a snapshot of all wallet partials (previous snapshot with
the changed wallets replaced) and rewrites the scores table from it.
Snapshots and scores are written per batch id into a fresh ``run=<id>``
folder, and a batch is committed by its scores' ``_SUCCESS`` file, so a
replayed batch recomputes the same state from the same predecessor without
overwriting anything.  The folders of the last two batches stay, one to start a
replay from; a stream removes those it wrote before, so disk use keeps level.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.operators.features import partial_aggregates
from ledgerscore.operators.normalize import normalize_ledger
from ledgerscore.plans.incremental import scores_from_partials
from ledgerscore.sources.model_store import FrozenModel, load_model
from ledgerscore.sources.schemas import LENDING_TX_SCHEMA, SCORES_SCHEMA
from ledgerscore.sources.ledger import table_path
from ledgerscore.sources.storage import child_names, fresh_dir, is_folder, new_run_dir, path_exists, remove_made


def _committed_runs(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """batch id -> folder of its committed attempt."""
    out = {}
    for name in child_names(spark, state_dir):
        if not name.startswith("batch="):
            continue
        batch_dir = os.path.join(state_dir, name)
        for run in child_names(spark, batch_dir):
            path = os.path.join(batch_dir, run)
            if run.startswith("run=") and path_exists(spark, os.path.join(path, "scores", "_SUCCESS")):
                out[int(name.split("=", 1)[1])] = path
                break
    return out


def _apply_batch(spark: SparkSession, model: FrozenModel, state_dir: str, changed: DataFrame, batch_id: int) -> str:
    """Bring snapshot and scores up to date with a micro-batch; returns the folder written."""
    runs = _committed_runs(spark, state_dir)
    earlier = sorted(b for b in runs if b < batch_id)
    run = new_run_dir(os.path.join(state_dir, f"batch={batch_id}"))
    # The micro-batch is stored first: each use of it would run its aggregation again.
    changed_path = os.path.join(run, "changed")
    changed.write.parquet(changed_path)
    changed = spark.read.parquet(changed_path)
    if earlier:
        old = spark.read.parquet(os.path.join(runs[earlier[-1]], "snapshot"))
        key = old["walletaddress"].eqNullSafe(changed["walletaddress"])
        snapshot = old.join(changed, key, "left_anti").unionByName(changed)
    else:
        snapshot = changed
    snap_path = os.path.join(run, "snapshot")
    snapshot.write.parquet(snap_path)
    current = spark.read.parquet(snap_path)
    scores_from_partials(current, model).write.parquet(os.path.join(run, "scores"))
    remove_made(spark, changed_path)
    return run


def start_wallet_score_stream(
    spark: SparkSession,
    ledger_dir: str,
    model: FrozenModel,
    state_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring stream over the Parquet files arriving in ``ledger_dir``."""
    reader = spark.readStream.schema(LENDING_TX_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = normalize_ledger(reader.parquet(ledger_dir))
    partials = stream.groupBy("walletaddress").agg(*partial_aggregates())
    made: list[str] = []

    def apply(df: DataFrame, batch_id: int) -> None:
        made.append(_apply_batch(spark, model, state_dir, df, batch_id))
        if len(made) > 2:
            remove_made(spark, made.pop(0))

    writer = (
        partials.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """The scores table after the last committed micro-batch."""
    runs = _committed_runs(spark, state_dir)
    if not runs:
        return spark.createDataFrame([], SCORES_SCHEMA)
    return spark.read.schema(SCORES_SCHEMA).parquet(os.path.join(runs[max(runs)], "scores"))


def stream_wallet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring stream over the ledger table until all of it has arrived."""
    state_dir = fresh_dir(spark, "wallet-score-stream")
    table, model = table_path(tables_dir, "lending_tx"), load_model(spark, tables_dir)
    # A stream reads a folder: the table's own when it has part files, else the one that holds its file.
    if is_folder(spark, table):
        query = start_wallet_score_stream(spark, table, model, state_dir)
    else:
        query = start_wallet_score_stream(spark, tables_dir, model, state_dir, file_pattern=os.path.basename(table))
    query.awaitTermination()
    return latest_scores(spark, state_dir)
