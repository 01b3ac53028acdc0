"""Monthly scores against scoring the ledger as it was, and their backtest against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators.normalize import normalize_ledger
from ledgerscore.plans import history
from ledgerscore.plans.jobs import score_ledger_table
from ledgerscore.sources.ledger import read_lending_tx
from ledgerscore.sources.model_store import load_model


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_history_and_backtest(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    raw, model = read_lending_tx(spark, tables_dir), load_model(spark, tables_dir)
    rows = history.wallet_score_history(spark, tables_dir).collect()
    months = sorted({r.month for r in rows})
    score_at = {(r.month, r.walletaddress): r.score for r in rows}
    assert len(score_at) == len(rows)
    following = {m: (m + dt.timedelta(32)).replace(day=1) for m in months}
    for month in {months[0], months[len(months) // 2], months[-1]}:
        then = raw.where(F.col("createdAt") < F.lit(following[month]).cast("timestamp"))
        expected = {tuple(r) for r in score_ledger_table(normalize_ledger(then), model).collect()}
        assert {(r.walletaddress, r.cluster_id, r.score, r.is_fallback) for r in rows if r.month == month} == expected
    before = dict(zip(months[1:], months))
    assert all(r.previous_score == score_at.get((before.get(r.month), r.walletaddress)) for r in rows)

    epoch, day = dt.date(1970, 1, 1), 86_400_000
    times = [(r.userWallet, r.timestamp, r.action) for r in raw.select("userWallet", "timestamp", "action").collect() if r.timestamp is not None]
    expected = {}
    for month in months:
        start = (following[month] - epoch).days * day
        hit = {w for w, t, a in times if a == "liquidationcall" and start <= t < start + 30 * day}
        complete = max(t for _, t, _ in times) >= start + 30 * day
        for (m, wallet), score in score_at.items():
            if m == month:
                n, liquidated, _ = expected.get((m, score), (0, 0, complete))
                expected[m, score] = (n + 1, liquidated + (wallet in hit), complete)
    got = history.backtest_scores(spark, tables_dir).collect()
    assert {(r.month, r.score): (r.n_wallets, r.n_liquidated, r.is_complete) for r in got} == expected
