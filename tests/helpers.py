"""Small ledgers built inside the tests."""

from __future__ import annotations

import datetime as dt

from ledgerscore.sources.schemas import LENDING_TX_SCHEMA

CREATED = dt.datetime(2024, 1, 10, 0, 0, 0)


def ledger(spark, rows):
    """rows: (wallet, timestamp_ms, action, actionData[, createdAt]) -> raw ledger DataFrame."""
    full = []
    for i, r in enumerate(rows):
        wallet, ts, action, payload = r[:4]
        created = r[4] if len(r) > 4 else CREATED
        full.append((f"rec{i:04d}", wallet, "net", "proto", f"0xtx{i}", f"0xtx{i}_0", ts, i, action, payload, created))
    return spark.createDataFrame(full, LENDING_TX_SCHEMA)


# The golden ledger: wallets a-d plus one row without a wallet; the first
# timestamp is 2024-01-01T00:00:00Z.
GOLDEN_ROWS = [
    ("a", 1704067200000, "deposit", '{"amount":"100","assetSymbol":"USDC"}'),
    ("a", 1704110400000, "deposit", '{"amount":"300","assetSymbol":"USDC"}'),
    ("a", 1704153600000, "borrow", '{"amount":"200","assetSymbol":"DAI"}'),
    ("a", 1704326400000, "repay", '{"amount":50,"assetSymbol":"DAI"}'),
    ("a", 1704412800000, "redeemunderlying", '{"amount":"1e2","assetSymbol":"USDC"}'),
    ("b", 1704150000000, "borrow", '{"amount":"5","assetSymbol":"WETH"}'),
    ("b", 1704157200000, "liquidationcall", "{}"),
    ("c", 1704495600000, "deposit", '{"amount":"160000000000000000000000","assetSymbol":"WMATIC"}'),
    ("d", 1704240000000, "deposit", '{"amount":"n/a","assetSymbol":"DAI"}'),
    ("d", 1704240000000, "deposit", '{"amount":"10","assetSymbol":null}'),
    ("d", 1704261600000, "Deposit", '{"amount":"7","assetSymbol":"DAI"}'),
    ("d", 1704283200000, None, '{"amount":"9"}'),
    (None, 1704502800000, "deposit", '{"amount":"1","assetSymbol":"DAI"}'),
]
