"""What ledger rows are worth in USD, and one clean record per on-chain event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_zero
from ledgerscore.functions.payload import amount_from_text, parse_payload
from ledgerscore.functions.time import epoch_day
from ledgerscore.operators.normalize import (
    _AMOUNT_SQL,
    UNION_PROTOCOL_LEDGERS_SQL,
    normalize_ledger,
    normalize_pool_events,
)


def newest_records(raw: DataFrame) -> DataFrame:
    """The record ingested last of each event (``logId``), and how many rows the event has.

    Of records ingested at the same time, the one with the greatest id stays.
    """
    record = F.max_by(F.struct(*raw.columns), F.struct("createdAt", "record_id"))
    kept = raw.groupBy("logId").agg(record.alias("_record"), F.count(F.lit(1)).alias("n_rows"))
    return kept.select("logId", *[F.col(f"_record.{c}").alias(c) for c in raw.columns if c != "logId"], "n_rows")


def _text(key: str) -> Column:
    return F.try_variant_get(F.col("_payload"), f"$.{key}", "string")


def value_transactions(lending_raw: DataFrame, pool_raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Both protocols' rows in USD, at the last price quoted for the token up to their time.

    Priced rows of the ledger are the quotes.  The search runs within each token's
    day; what the days before it closed at comes from one row per token and day, so
    a token with most of the rows is still spread over many tasks.
    """
    price = amount_from_text(_text("assetPriceUSD"))
    usable = _text("assetSymbol").isNotNull() & F.col("timestamp").isNotNull() & (price > 0) & (price < float("inf"))
    quote = F.when(usable, F.struct(F.col("timestamp").alias("ts"), "record_id", price.alias("price")))
    lending = normalize_ledger(lending_raw, also=[quote.alias("_quote")]).withColumn("source", F.lit("lending_tx"))
    pool = normalize_pool_events(pool_raw).withColumn("source", F.lit("pool_events"))
    columns = ["source", "record_id", "ts_ms", "token", "amount"]
    # Rows without a token or time have no quote: they are dealt out by their own id.
    alone = F.when(F.col("token").isNull() | F.col("ts_ms").isNull(), F.xxhash64("record_id"))
    rows = (
        lending.select(*columns, "_quote")
        .unionByName(pool.select(*columns), allowMissingColumns=True)
        .withColumns({"_day": epoch_day(F.col("ts_ms")), "_alone": alone})
    )
    earlier = Window.partitionBy("_token").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        rows.where(F.col("_alone").isNull())
        .groupBy(F.col("token").alias("_token"), F.col("_day").alias("_of"))
        .agg(F.max("_quote").alias("_close"))
        .withColumn("_opening", F.max("_close").over(earlier))
    )
    so_far = Window.partitionBy("token", "_day", "_alone").orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    quoted = rows.withColumn("_today", F.max("_quote").over(so_far)).join(
        opening, (F.col("token") == F.col("_token")) & (F.col("_day") == F.col("_of")), "left"
    )
    units = assets.select(F.col("symbol").alias("_symbol"), F.pow(F.lit(10.0), F.col("decimals").cast("double")).alias("_unit"))
    last = F.coalesce("_today", "_opening")
    priced = quoted.select(*columns, last["ts"].alias("quote_ts_ms"), last["price"].alias("price_usd"))
    return priced.join(units, F.col("token") == F.col("_symbol"), "left").select(
        *columns, "quote_ts_ms", "price_usd", (F.col("amount") / F.col("_unit") * F.col("price_usd")).alias("usd_value")
    )


def liquidation_losses(raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Per wallet: its liquidations, the collateral they took and the debt they repaid in USD.

    A side whose token is missing or unlisted is worth 0 and counts in ``n_unvalued``.
    """
    calls = raw.where(F.col("userWallet").isNotNull() & (F.col("action") == "liquidationcall"))
    sides = calls.withColumn("_payload", parse_payload(F.col("actionData"))).select(
        F.col("userWallet").alias("walletaddress"),
        _text("liquidator").alias("liquidator"),
        *[f(_text(f"{side}{field}")).alias(f"{side}{field}") for side in ("collateral", "principal") for field, f in (("Amount", amount_from_text), ("ReserveSymbol", lambda c: c))],
    )
    for side in ("collateral", "principal"):
        rate = F.col("usd_rate") / F.pow(F.lit(10.0), F.col("decimals").cast("double"))
        listed = assets.select(F.col("symbol").alias(f"_{side}"), rate.alias(f"_{side}_rate"))
        sides = sides.join(listed, F.col(f"{side}ReserveSymbol") == F.col(f"_{side}"), "left")
    worth = lambda side: finite_or_zero(F.sum(F.when(F.col(f"_{side}").isNotNull(), F.col(f"{side}Amount") * F.col(f"_{side}_rate"))))
    return sides.groupBy("walletaddress").agg(
        F.count(F.lit(1)).alias("n_liquidations"),
        F.count_distinct("liquidator").alias("n_liquidators"),
        worth("collateral").alias("collateral_usd"),
        worth("principal").alias("debt_usd"),
        F.count_if(F.col("_collateral").isNull() | F.col("_principal").isNull()).alias("n_unvalued"),
    )


NEWEST_RECORDS_SQL = """
SELECT logId, record_id, userWallet, network, protocol, txHash, "timestamp", blockNumber, action, actionData,
       createdAt AT TIME ZONE 'UTC' AS createdAt, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY logId) AS n_rows,
             row_number() OVER (PARTITION BY logId ORDER BY createdAt DESC, record_id DESC) AS place FROM lending_tx)
WHERE place = 1
"""

_PAYLOADS_SQL = """
SELECT *, if(json_type(_json) = 'OBJECT', _json, NULL) AS _object
FROM (SELECT *, if(json_valid(actionData), actionData, NULL) AS _json FROM lending_tx)
"""

VALUED_TRANSACTIONS_SQL = f"""
WITH quotes AS (
  SELECT json_extract_string(_object, '$.assetSymbol') AS token, "timestamp" AS ts, record_id,
         {_AMOUNT_SQL.format(t="json_extract_string(_object, '$.assetPriceUSD')")} AS price
  FROM ({_PAYLOADS_SQL}) WHERE "timestamp" IS NOT NULL
), latest AS (
  SELECT token, ts, arg_max(price, record_id) AS price FROM quotes
  WHERE token IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY token, ts
)
SELECT u.source, u.record_id, u.ts_ms, u.token, u.amount, q.ts AS quote_ts_ms, q.price AS price_usd,
       u.amount / pow(10.0, a.decimals) * q.price AS usd_value
FROM ({UNION_PROTOCOL_LEDGERS_SQL}) u ASOF LEFT JOIN latest q ON u.token = q.token AND u.ts_ms >= q.ts
LEFT JOIN asset_units a ON a.symbol = u.token
"""

LIQUIDATION_LOSSES_SQL = f"""
WITH calls AS (
  SELECT userWallet AS walletaddress, json_extract_string(_object, '$.liquidator') AS liquidator,
         json_extract_string(_object, '$.collateralReserveSymbol') AS seized, json_extract_string(_object, '$.principalReserveSymbol') AS repaid,
         {_AMOUNT_SQL.format(t="json_extract_string(_object, '$.collateralAmount')")} AS seized_amount,
         {_AMOUNT_SQL.format(t="json_extract_string(_object, '$.principalAmount')")} AS repaid_amount
  FROM ({_PAYLOADS_SQL}) WHERE userWallet IS NOT NULL AND action = 'liquidationcall'
), valued AS (
  SELECT c.*, s.symbol IS NULL OR r.symbol IS NULL AS unvalued,
         coalesce(seized_amount / pow(10.0, s.decimals) * s.usd_rate, 0) AS seized_usd,
         coalesce(repaid_amount / pow(10.0, r.decimals) * r.usd_rate, 0) AS repaid_usd
  FROM calls c LEFT JOIN asset_units s ON s.symbol = seized LEFT JOIN asset_units r ON r.symbol = repaid
)
SELECT walletaddress, count(*) AS n_liquidations, count(DISTINCT liquidator) AS n_liquidators,
       CASE WHEN isfinite(sum(seized_usd)) THEN sum(seized_usd) ELSE 0 END AS collateral_usd,
       CASE WHEN isfinite(sum(repaid_usd)) THEN sum(repaid_usd) ELSE 0 END AS debt_usd,
       count(*) FILTER (WHERE unvalued) AS n_unvalued
FROM valued GROUP BY walletaddress
"""

VALUATION_SQL_CASES = [
    ("deduplicate_ledger", NEWEST_RECORDS_SQL, ["logId"]),
    ("value_transactions_in_usd", VALUED_TRANSACTIONS_SQL, ["source", "record_id", "ts_ms", "amount"]),
    ("liquidation_losses", LIQUIDATION_LOSSES_SQL, ["walletaddress"]),
]
