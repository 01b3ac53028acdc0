"""From raw ledger records to the normalised transaction layout.

Normalised layout (``tx``): ``record_id, walletaddress, ts_ms, date, action,
amount, token``, one row per input row, repeats included.  Every step is a
projection fused into the scan, so normalising never shuffles.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from ledgerscore.functions.payload import (
    DECIMAL_NUMBER_PATTERN,
    amount_from_text,
    parse_payload,
    payload_has_amount,
    payload_is_object,
    payload_token,
)
from ledgerscore.functions.time import event_date

# Candidate wallet key columns, in order of preference.
WALLET_KEY_COLUMNS = ("walletaddress", "userWallet", "from")

# The second protocol's action names mapped onto the ledger's lending actions;
# any other value is kept unchanged.
POOL_ACTION_NAMES = {
    "Deposit": "deposit",
    "Withdraw": "redeemunderlying",
    "Borrow": "borrow",
    "Repay": "repay",
    "LiquidationCall": "liquidationcall",
}


def wallet_key_column(df: DataFrame) -> str:
    """Name of the column that holds the wallet key: chosen per table, never per row."""
    for name in WALLET_KEY_COLUMNS:
        if name in df.columns:
            if name == "from":
                warnings.warn(
                    "no walletaddress or userWallet column; using 'from' as the wallet key",
                    stacklevel=2,
                )
            return name
    raise KeyError(
        "no wallet key column: the table needs walletaddress, userWallet or from; "
        f"found {df.columns}"
    )


def resolve_wallet_key(df: DataFrame) -> DataFrame:
    """Expose the table's wallet key column as ``walletaddress`` (values unchanged)."""
    key = wallet_key_column(df)
    if key == "walletaddress":
        return df
    return df.withColumn("walletaddress", F.col(key))


def _with_payload(raw: DataFrame) -> DataFrame:
    """``actionData`` as VARIANT: parsed from text, or as JSON sources hold it."""
    if isinstance(raw.schema["actionData"].dataType, VariantType):
        return raw.withColumn("_payload", F.col("actionData"))
    return raw.withColumn("_payload", parse_payload(F.col("actionData")))


def normalize_ledger(raw: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Typed rows: wallet, epoch-ms time, UTC date, action, coerced amount, token.

    ``also`` are named columns of ``raw`` to carry along.
    """
    keyed = resolve_wallet_key(raw)
    staged = _with_payload(keyed).select(
        F.col("record_id").cast("string").alias("record_id"),
        F.col("walletaddress"),
        F.col("timestamp").cast("long").alias("ts_ms"),
        F.col("action"),
        F.try_variant_get(F.col("_payload"), "$.amount", "string").alias("_amount_text"),
        payload_token(F.col("_payload")).alias("token"),
        F.struct(*also, F.lit(None).alias("_none")).alias("_also"),
    )
    return staged.select(
        "record_id",
        "walletaddress",
        "ts_ms",
        event_date(F.col("ts_ms")).alias("date"),
        "action",
        amount_from_text(F.col("_amount_text")).alias("amount"),
        "token",
        *[F.col(f"_also.{name}") for name in staged.schema["_also"].dataType.names[:-1]],
    )


def payload_fields(raw: DataFrame) -> DataFrame:
    """Per row: record_id, has_amount, amount, token (from the payload alone)."""
    staged = _with_payload(raw).select(
        "record_id",
        payload_has_amount(F.col("_payload")).alias("has_amount"),
        F.try_variant_get(F.col("_payload"), "$.amount", "string").alias("_amount_text"),
        payload_token(F.col("_payload")).alias("token"),
    )
    return staged.select("record_id", "has_amount", amount_from_text(F.col("_amount_text")).alias("amount"), "token")


def map_pool_action(action: Column) -> Column:
    """Map the second protocol's action names by exact string; others unchanged."""
    mapped = action
    for source, target in reversed(list(POOL_ACTION_NAMES.items())):
        mapped = F.when(action == source, F.lit(target)).otherwise(mapped)
    return mapped


def normalize_pool_events(raw: DataFrame) -> DataFrame:
    """The second protocol's event log in the normalised layout."""
    keyed = resolve_wallet_key(raw)
    return keyed.select(
        F.col("event_id").cast("string").alias("record_id"),
        F.col("walletaddress"),
        F.col("timestamp").cast("long").alias("ts_ms"),
        event_date(F.col("timestamp").cast("long")).alias("date"),
        map_pool_action(F.col("actionType")).alias("action"),
        amount_from_text(F.col("value")).alias("amount"),
        F.col("asset").alias("token"),
    )


def union_protocol_ledgers(lending_raw: DataFrame, pool_raw: DataFrame) -> DataFrame:
    """Both protocols in one normalised layout, tagged with their source table."""
    a = normalize_ledger(lending_raw).withColumn("source", F.lit("lending_tx"))
    b = normalize_pool_events(pool_raw).withColumn("source", F.lit("pool_events"))
    cols = ["source", "record_id", "walletaddress", "ts_ms", "date", "action", "amount", "token"]
    return a.select(cols).unionByName(b.select(cols))


def resolved_keys(df: DataFrame, source: str, record_id: Column) -> DataFrame:
    """source, record_id, key_column, walletaddress for every row of one table."""
    key = wallet_key_column(df)
    return df.select(
        F.lit(source).alias("source"),
        record_id.cast("string").alias("record_id"),
        F.lit(key).alias("key_column"),
        F.col(key).alias("walletaddress"),
    )


def with_unit_amounts(tx: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``listed`` and ``unit_amount`` = amount / 10^decimals * usd_rate.

    The asset listing is a plain left join: the planner broadcasts it when its
    measured size is under the broadcast threshold and falls back to a
    shuffled join otherwise.  Unlisted, UNKNOWN and null tokens get 0.
    """
    units = assets.select(
        F.col("symbol").alias("_symbol"),
        F.col("decimals").alias("_decimals"),
        F.col("usd_rate").alias("_usd_rate"),
    )
    joined = tx.join(units, tx["token"] == units["_symbol"], "left")
    listed = F.col("_symbol").isNotNull()
    unit = F.col("amount") / F.pow(F.lit(10.0), F.col("_decimals").cast("double")) * F.col("_usd_rate")
    return joined.withColumn("listed", listed).withColumn(
        "unit_amount", F.when(listed, unit).otherwise(F.lit(0.0))
    ).drop("_symbol", "_decimals", "_usd_rate")


def payload_checks(raw: DataFrame) -> DataFrame:
    """Per row: the first failed validation reason (null when the row passes).

    Reasons, in order: null_wallet, null_time, time_not_ms, payload_not_object,
    amount_missing, amount_unparseable, unknown_action.
    """
    from ledgerscore.operators.features import LENDING_ACTIONS

    keyed = resolve_wallet_key(raw)
    staged = _with_payload(keyed).select(
        "record_id", "walletaddress", "timestamp", "action", "actionData", "_payload"
    )
    text = F.try_variant_get(F.col("_payload"), "$.amount", "string")
    amount = amount_from_text(text)
    zero_from_text = (amount == 0.0) & ~text.rlike(DECIMAL_NUMBER_PATTERN)
    infinite = (amount == float("inf")) | (amount == float("-inf"))
    reason = (
        F.when(F.col("walletaddress").isNull(), "null_wallet")
        .when(F.col("timestamp").isNull(), "null_time")
        .when(F.col("timestamp") < F.lit(1_000_000_000_000), "time_not_ms")
        .when(~payload_is_object(F.col("actionData"), F.col("_payload")), "payload_not_object")
        .when(~payload_has_amount(F.col("_payload")), "amount_missing")
        .when(zero_from_text | infinite, "amount_unparseable")
        .when(F.col("action").isNull() | ~F.col("action").isin(*LENDING_ACTIONS), "unknown_action")
    )
    return staged.select("record_id", reason.alias("reason"))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """record_id and reason of the rows that fail a check.

    Rows are kept by exploding an array that is empty for a good row: a filter on
    the reason would move below the payload column and parse it for every check.
    """
    reasons = F.filter(F.array("reason"), lambda r: r.isNotNull())
    return payload_checks(raw).select("record_id", F.explode(reasons).alias("reason"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the DataFrame plans above on the same input.

# Amount text -> double with the payload amount rules.
_AMOUNT_SQL = """CASE
    WHEN {t} IS NULL THEN 0.0
    WHEN regexp_full_match({t}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
      THEN coalesce(TRY_CAST(regexp_extract({t}, '([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE),
                    CASE WHEN ltrim({t}) LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END)
    WHEN regexp_full_match(lower({t}), '\\s*[+-]?(inf|infinity)\\s*')
      THEN CASE WHEN ltrim({t}) LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
    ELSE 0.0 END"""

NORMALIZED_LEDGER_SQL = f"""
WITH parsed AS (
  SELECT *, if(json_valid(actionData), actionData, NULL) AS _json FROM lending_tx
), objects AS (
  SELECT *, if(json_type(_json) = 'OBJECT', _json, NULL) AS _obj FROM parsed
), fields AS (
  SELECT record_id, userWallet AS walletaddress, "timestamp" AS ts_ms, action,
         json_extract_string(_obj, '$.amount') AS _amount_text,
         json_type(_obj, '$.assetSymbol') AS _token_type,
         json_extract_string(_obj, '$.assetSymbol') AS _token_text
  FROM objects
)
SELECT record_id, walletaddress, ts_ms,
       DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS date,
       action,
       {_AMOUNT_SQL.format(t="_amount_text")} AS amount,
       CASE WHEN _token_type IS NULL THEN 'UNKNOWN' ELSE _token_text END AS token
FROM fields
"""

PAYLOAD_AMOUNT_SQL = f"""
WITH parsed AS (
  SELECT *, if(json_valid(actionData), actionData, NULL) AS _json FROM lending_tx
), objects AS (
  SELECT *, if(json_type(_json) = 'OBJECT', _json, NULL) AS _obj FROM parsed
)
SELECT record_id,
       coalesce(json_type(_obj, '$.amount') IS NOT NULL AND json_type(_obj, '$.amount') <> 'NULL', false) AS has_amount,
       {_AMOUNT_SQL.format(t="json_extract_string(_obj, '$.amount')")} AS amount
FROM objects
"""

PAYLOAD_TOKEN_SQL = f"SELECT record_id, token FROM ({NORMALIZED_LEDGER_SQL})"

UNION_PROTOCOL_LEDGERS_SQL = f"""
SELECT 'lending_tx' AS source, record_id, walletaddress, ts_ms, date, action, amount, token
FROM ({NORMALIZED_LEDGER_SQL})
UNION ALL
SELECT 'pool_events' AS source, CAST(event_id AS VARCHAR) AS record_id, "from" AS walletaddress,
       "timestamp" AS ts_ms, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000.0) AS INTEGER) AS date,
       CASE actionType WHEN 'Deposit' THEN 'deposit' WHEN 'Withdraw' THEN 'redeemunderlying'
            WHEN 'Borrow' THEN 'borrow' WHEN 'Repay' THEN 'repay'
            WHEN 'LiquidationCall' THEN 'liquidationcall' ELSE actionType END AS action,
       {_AMOUNT_SQL.format(t="value")} AS amount,
       asset AS token
FROM pool_events
"""

RESOLVE_WALLET_KEY_SQL = """
SELECT 'lending_tx' AS source, record_id, 'userWallet' AS key_column, userWallet AS walletaddress FROM lending_tx
UNION ALL
SELECT 'pool_events', CAST(event_id AS VARCHAR), 'from', "from" FROM pool_events
"""

NORMALIZE_ASSET_AMOUNTS_SQL = f"""
SELECT t.record_id, t.walletaddress, t.action, t.token, t.amount,
       a.symbol IS NOT NULL AS listed,
       CASE WHEN a.symbol IS NOT NULL THEN t.amount / pow(10.0, a.decimals) * a.usd_rate ELSE 0.0 END AS unit_amount
FROM ({NORMALIZED_LEDGER_SQL}) t LEFT JOIN asset_units a ON t.token = a.symbol
"""

QUARANTINE_LEDGER_ROWS_SQL = f"""
WITH parsed AS (
  SELECT *, if(json_valid(actionData), actionData, NULL) AS _json FROM lending_tx
), objects AS (
  SELECT *, if(json_type(_json) = 'OBJECT', _json, NULL) AS _obj FROM parsed
), checked AS (
  SELECT record_id, userWallet, "timestamp" AS ts, action, _obj,
         json_type(_obj, '$.amount') AS _amount_type,
         json_extract_string(_obj, '$.amount') AS _amount_text
  FROM objects
), valued AS (
  SELECT *, {_AMOUNT_SQL.format(t="_amount_text")} AS _amount FROM checked
)
SELECT record_id, CASE
    WHEN userWallet IS NULL THEN 'null_wallet'
    WHEN ts IS NULL THEN 'null_time'
    WHEN ts < 1000000000000 THEN 'time_not_ms'
    WHEN _obj IS NULL THEN 'payload_not_object'
    WHEN _amount_type IS NULL OR _amount_type = 'NULL' THEN 'amount_missing'
    WHEN (_amount = 0 AND NOT regexp_full_match(_amount_text, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'))
         OR NOT isfinite(_amount) THEN 'amount_unparseable'
    WHEN action IS NULL OR action NOT IN ('deposit', 'borrow', 'repay', 'redeemunderlying', 'liquidationcall')
      THEN 'unknown_action'
  END AS reason
FROM valued
WHERE reason IS NOT NULL
"""
