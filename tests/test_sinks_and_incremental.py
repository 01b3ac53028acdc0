"""Round trips of the sinks and model store; incremental and streaming
scores equal batch scores, survive re-runs and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators.features import build_wallet_features
from ledgerscore.operators.normalize import normalize_ledger
from ledgerscore.operators.scoring import score_features
from ledgerscore.plans import incremental
from ledgerscore.plans.cli import main
from ledgerscore.plans.jobs import run_score_ledger
from ledgerscore.sources.ledger import read_transactions
from ledgerscore.sources.model_store import ModelError, load_model, model_to_tables, save_model_tables
from ledgerscore.sources.storage import published
from ledgerscore.streaming.scores import latest_scores, start_wallet_score_stream, stream_wallet_scores
from tests.helpers import GOLDEN_ROWS, ledger
from tests.test_golden import TOY


def _batch_scores(raw):
    return score_features(build_wallet_features(normalize_ledger(raw)), TOY)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_score_command_spreads_many_wallets_over_objects(spark):
    folder = tempfile.mkdtemp(prefix="objects-")
    save_model_tables(model_to_tables(spark, TOY), folder + "/model")
    ledger(spark, [(f"w{i}", 1704067200000 + i, "deposit", '{"amount":"1"}') for i in range(1000)]).write.parquet(folder + "/in")
    assert main(["score", "--input", folder + "/in", "--model", folder + "/model", "--output", folder + "/out", "--output-format", "object"]) == 0
    sizes = [len(json.loads(r.value)) for r in spark.read.option("wholetext", True).text(folder + "/out").collect()]
    assert sum(sizes) == 1000 and max(sizes) < 500


def test_string_payload_of_a_json_ledger_is_not_an_object(spark):
    path = tempfile.mkdtemp(prefix="payload-") + "/ledger.json"
    # Made-up records: the second payload is a string that holds an object.
    with open(path, "w") as file:
        json.dump([{"from": "a", "timestamp": 1, "action": "deposit", "actionData": p} for p in ({"amount": "7"}, '{"amount": "7"}')], file)
    tx = normalize_ledger(read_transactions(spark, path, "json"))
    assert sorted((r.amount, r.token) for r in tx.collect()) == [(0.0, "UNKNOWN"), (7.0, "UNKNOWN")]


def test_ledger_without_a_wallet_column_is_an_error(spark):
    path = tempfile.mkdtemp(prefix="keyless-") + "/ledger"
    spark.createDataFrame([("a", 1)], "owner string, timestamp long").write.parquet(path)
    with pytest.raises(KeyError, match="wallet key"):
        read_transactions(spark, path)


def test_nothing_is_written_without_wallets(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    save_model_tables(model_to_tables(spark, TOY), folder + "/model")
    ledger(spark, [(None, 1, "deposit", "{}")]).write.parquet(folder + "/in")
    assert not run_score_ledger(spark, folder + "/in", folder + "/model", folder + "/out")
    assert not os.path.exists(folder + "/out")


def test_model_round_trip_and_missing_table(spark):
    target = tempfile.mkdtemp(prefix="model-") + "/m"
    save_model_tables(model_to_tables(spark, TOY), target)
    assert load_model(spark, target) == TOY
    with pytest.raises(ModelError, match="model_bands"):
        load_model(spark, os.path.join(target, "model_bands.parquet"))


DAY = 86_400_000


def _spread_ledger(spark):
    # Golden rows ingested over three days, one row arriving late.
    rows = []
    for i, r in enumerate(GOLDEN_ROWS):
        created = dt.datetime(2024, 1, 7 + (i % 3), 12, 0, 0)
        rows.append((*r, created))
    rows.append(("a", 1704067200000 - 5 * DAY, "deposit", '{"amount":"5"}', dt.datetime(2024, 1, 9, 23, 0, 0)))
    rows.append(GOLDEN_ROWS[0] + (dt.datetime(2024, 1, 8, 1, 0, 0),))
    return ledger(spark, rows)


@pytest.mark.parametrize("block_days", [1, 2, 5])
def test_upsert_equals_batch_and_reruns_are_noops(spark, block_days):
    raw = _spread_ledger(spark)
    state = tempfile.mkdtemp(prefix="upsert-")
    day = lambda d: raw.filter(F.dayofmonth("createdAt") == d)
    # The second day arrives after the third; each call returns the scores of all rows so far.
    first = day(7).union(day(9))
    assert _rows(incremental.run_upsert(spark, first, TOY, state, block_days)) == _rows(_batch_scores(first))
    for _ in range(2):
        assert _rows(incremental.run_upsert(spark, raw, TOY, state, block_days)) == _rows(_batch_scores(raw))


def test_upsert_keeps_the_scores_of_every_day(spark):
    raw = _spread_ledger(spark)
    state = tempfile.mkdtemp(prefix="upsert-")
    incremental.run_upsert(spark, raw, TOY, state)
    scores = spark.read.parquet(os.path.join(incremental.committed_blocks(spark, state)[0], "scores"))
    for day in (7, 8, 9):
        got = scores.filter(F.dayofmonth("as_of") == day).drop("as_of")
        assert _rows(got) == _rows(_batch_scores(raw.filter(F.dayofmonth("createdAt") <= day)))


def test_upsert_stores_a_wallets_state_only_when_its_rows_change_it(spark):
    raw, state = _spread_ledger(spark), tempfile.mkdtemp(prefix="upsert-")
    incremental.run_upsert(spark, raw, TOY, state)
    stored = spark.read.parquet(os.path.join(incremental.committed_blocks(spark, state)[0], "partials"))
    changes = raw.select("userWallet", F.to_date("createdAt")).distinct()
    assert stored.count() == changes.count() < 3 * raw.select("userWallet").distinct().count()


def test_stream_reads_every_part_file(spark):
    folder = tempfile.mkdtemp(prefix="stream-tables-")
    save_model_tables(model_to_tables(spark, TOY), folder)
    raw = _spread_ledger(spark)
    raw.repartition(3).write.parquet(folder + "/lending_tx.parquet")
    assert _rows(stream_wallet_scores(spark, folder)) == _rows(_batch_scores(raw))


def test_stream_equals_batch_across_restart(spark):
    raw = _spread_ledger(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="stream-")
    parts = [raw.filter(F.col("record_id") < "rec0005"), raw.filter(F.col("record_id") >= "rec0005")]

    def land(df, name):
        staging = tempfile.mkdtemp(prefix="staging-") + "/out"
        df.coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(staging, part), os.path.join(landing, f"{name}.parquet"))

    land(parts[0], "p0")
    q = start_wallet_score_stream(spark, landing, TOY, state, file_pattern="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    assert _rows(latest_scores(spark, state)) == _rows(_batch_scores(parts[0]))
    # stop, more files arrive, restart from the saved progress
    land(parts[1], "p1")
    q = start_wallet_score_stream(spark, landing, TOY, state, file_pattern="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    assert _rows(latest_scores(spark, state)) == _rows(_batch_scores(raw))


def test_a_long_stream_keeps_two_batches(spark):
    raw = _spread_ledger(spark)
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    raw.repartition(5, "record_id").write.parquet(landing + "/ledger")
    files = len([f for f in os.listdir(landing + "/ledger") if f.endswith(".parquet")])
    start_wallet_score_stream(spark, landing + "/ledger", TOY, state, max_files_per_trigger=1).awaitTermination()
    left = [run for batch in os.listdir(state) if batch.startswith("batch=") for run in os.listdir(f"{state}/{batch}") if run.startswith("run=")]
    assert files > 2 and len(left) == 2
    assert _rows(latest_scores(spark, state)) == _rows(_batch_scores(raw))


def test_a_malformed_delivery_leaves_no_scores(spark, sf001):
    folder = tempfile.mkdtemp(prefix="delivery-")
    record = {"userWallet": "0xa", "timestamp": 1, "action": "deposit", "actionData": {"amount": "7"}}  # made up for the test
    whole = json.dumps([record] * 50)
    os.mkdir(folder + "/in")
    for name, text in (("a", whole), ("b", whole[:-20])):
        with open(f"{folder}/in/{name}.json", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="[Mm]alformed"):
        run_score_ledger(spark, folder + "/in", sf001, folder + "/out", "json", "object")
    assert os.listdir(folder) == ["in"]
    assert run_score_ledger(spark, folder + "/in/a.json", sf001, folder + "/out", "json", "object")
    assert sorted(os.listdir(folder)) == ["in", "out"]
    with pytest.raises(FileExistsError):
        run_score_ledger(spark, folder + "/in/a.json", sf001, folder + "/out", "json", "object")


def test_output_that_fails_while_it_is_written_disappears(spark):
    folder = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(ZeroDivisionError), published(spark, folder + "/out") as staged:
        spark.range(3).write.parquet(staged)
        1 / 0
    assert os.listdir(folder) == []
