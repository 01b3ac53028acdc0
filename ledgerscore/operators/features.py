"""Per-wallet behavioural features.

All 28 features come from ONE wallet-keyed aggregate (partial aggregation on
the map side, one shuffle by wallet), followed by a projection.  Skewed
wallets are absorbed by the partial aggregate: a bot wallet holding a third of
the ledger sends one partial row per map task, not its rows.  Distinct days
and tokens are kept as sets, which are bounded by calendar days and listed
tokens, never by rows.

The aggregate produces mergeable partial columns (counts, sums, extremes,
sets and (n, mean, M2) moments); :func:`finalize_features` turns partials
into features.  Batch scoring, incremental upserts and the streaming job all
share this split, so they agree by construction.

Recency is measured against the latest event time of the whole ledger,
null-wallet rows included, taken as a scalar subquery that reads only the
time column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import RATIO_EPSILON, finite_or_zero
from ledgerscore.functions.time import MS_PER_HOUR, whole_days_between
from ledgerscore.operators.normalize import NORMALIZED_LEDGER_SQL

# The five lending actions the features count, matched as exact lowercase strings.
LENDING_ACTIONS = ("deposit", "borrow", "repay", "redeemunderlying", "liquidationcall")

# Output column per action for totals, counts, means and deviations.
TOTAL_COLUMNS = {
    "deposit": "total_deposit_amount",
    "borrow": "total_borrow_amount",
    "repay": "total_repay_amount",
    "redeemunderlying": "total_redeem_amount",
    "liquidationcall": "total_liquidation_call_amount",
}
COUNT_COLUMNS = {a: f"count_{a}" for a in LENDING_ACTIONS}
AVERAGE_COLUMNS = {
    "deposit": "avg_deposit_amount",
    "borrow": "avg_borrow_amount",
    "repay": "avg_repay_amount",
    "redeemunderlying": "avg_redeem_amount",
}
STDDEV_COLUMNS = {
    "deposit": "std_deposit_amount",
    "borrow": "std_borrow_amount",
    "repay": "std_repay_amount",
}

ACTIVITY_COLUMNS = [
    "total_transactions",
    "active_days",
    "duration_days",
    "unique_tokens_interacted",
    "transactions_per_day",
    "avg_time_between_tx_hours",
    "last_transaction_recency_days",
]
RATIO_COLUMNS = ["borrow_to_deposit_ratio", "repay_to_borrow_ratio", "redeem_to_deposit_ratio"]

# The 28 feature columns in the order models are aligned to.
FEATURE_COLUMNS = (
    ACTIVITY_COLUMNS
    + list(TOTAL_COLUMNS.values())
    + list(COUNT_COLUMNS.values())
    + list(AVERAGE_COLUMNS.values())
    + RATIO_COLUMNS
    + ["net_borrow_repay"]
    + list(STDDEV_COLUMNS.values())
)

LONG_FEATURES = {
    "total_transactions",
    "active_days",
    "duration_days",
    "unique_tokens_interacted",
    "last_transaction_recency_days",
    *COUNT_COLUMNS.values(),
}


def _is(action: str) -> Column:
    return F.col("action") == F.lit(action)


def partial_aggregates(amount: str = "amount") -> list[Column]:
    """Mergeable per-wallet partial aggregates over normalised rows."""
    amt = F.col(amount)
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("action").alias("n_action"),
        F.count("ts_ms").alias("n_time"),
        F.min("ts_ms").alias("first_ts"),
        F.max("ts_ms").alias("last_ts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.collect_set("date").alias("days"),
        F.collect_set("token").alias("tokens"),
        F.sum(amt).alias("sum_amount"),
    ]
    for a in LENDING_ACTIONS:
        aggs.append(F.sum(F.when(_is(a), amt)).alias(f"sum_{a}"))
        aggs.append(F.count_if(_is(a)).alias(f"n_{a}"))
    for a in STDDEV_COLUMNS:
        picked = F.when(_is(a), amt)
        aggs.append(F.avg(picked).alias(f"mean_{a}"))
        aggs.append((F.var_pop(picked) * F.count(picked)).alias(f"m2_{a}"))
    return aggs


def wallet_partials(tx: DataFrame, amount: str = "amount", extra: list[Column] | None = None) -> DataFrame:
    """One row of partial aggregates per non-null wallet."""
    keyed = tx.filter(F.col("walletaddress").isNotNull())
    return keyed.groupBy("walletaddress").agg(*partial_aggregates(amount), *(extra or []))


def latest_event_time(tx: DataFrame) -> Column:
    """Latest ``ts_ms`` over every row (null wallets and actions included), as a scalar."""
    return tx.select(F.max("ts_ms")).scalar()


def recency_days(anchor: Column, last_ts: Column) -> Column:
    """Whole days from a wallet's last event to the ledger's latest; 0 when either is unknown."""
    return F.coalesce(whole_days_between(anchor, last_ts), F.lit(0)).cast("long")


_FINALIZE_CACHE: dict[tuple[str, ...], list[list[Column]]] = {}


def _finalize_stages(keep: tuple[str, ...]) -> list[list[Column]]:
    """Column lists of the three finalize projections (built once per ``keep``)."""
    hit = _FINALIZE_CACHE.get(keep)
    if hit is not None:
        return hit
    moments = [f"m2_{a}" for a in STDDEV_COLUMNS]
    stage1 = [
        F.col("walletaddress"),
        F.col("n_action"),
        F.col("n_time"),
        F.col("first_ts"),
        F.col("last_ts"),
        F.col("_anchor"),
        F.coalesce(F.size("days"), F.lit(0)).cast("long").alias("_active_days"),
        F.coalesce(F.size("tokens"), F.lit(0)).cast("long").alias("_tokens"),
        F.coalesce(F.datediff(F.col("last_date"), F.col("first_date")) + 1, F.lit(1)).cast("long").alias("_duration"),
        *[finite_or_zero(F.col(f"sum_{a}")).alias(f"_tot_{a}") for a in LENDING_ACTIONS],
        *[F.col(f"n_{a}") for a in LENDING_ACTIONS],
        *[F.col(m) for m in moments],
        *[F.col(c) for c in keep],
    ]
    avg_gap = (F.col("last_ts") - F.col("first_ts")).cast("double") / (F.col("n_time") - 1).cast("double") / F.lit(
        float(MS_PER_HOUR)
    )
    raw: dict[str, Column] = {
        "total_transactions": F.col("n_action").cast("long"),
        "active_days": F.col("_active_days"),
        "duration_days": F.col("_duration"),
        "unique_tokens_interacted": F.col("_tokens"),
        "transactions_per_day": F.col("n_action") / F.col("_duration"),
        "avg_time_between_tx_hours": F.when(F.col("n_time") >= 2, avg_gap).otherwise(F.lit(0.0)),
        "last_transaction_recency_days": recency_days(F.col("_anchor"), F.col("last_ts")),
    }
    for a, name in TOTAL_COLUMNS.items():
        raw[name] = F.col(f"_tot_{a}")
    for a, name in COUNT_COLUMNS.items():
        raw[name] = F.col(f"n_{a}").cast("long")
    for a, name in AVERAGE_COLUMNS.items():
        raw[name] = F.when(F.col(f"n_{a}") > 0, F.col(f"_tot_{a}") / F.col(f"n_{a}")).otherwise(F.lit(0.0))
    eps = F.lit(RATIO_EPSILON)
    raw["borrow_to_deposit_ratio"] = F.try_divide(F.col("_tot_borrow"), F.col("_tot_deposit") + eps)
    raw["repay_to_borrow_ratio"] = F.try_divide(F.col("_tot_repay"), F.col("_tot_borrow") + eps)
    raw["redeem_to_deposit_ratio"] = F.try_divide(F.col("_tot_redeemunderlying"), F.col("_tot_deposit") + eps)
    raw["net_borrow_repay"] = F.col("_tot_borrow") - F.col("_tot_repay")
    for a, name in STDDEV_COLUMNS.items():
        var = F.col(f"m2_{a}") / (F.col(f"n_{a}") - 1).cast("double")
        raw[name] = F.when(F.col(f"n_{a}") >= 2, F.sqrt(var)).otherwise(F.lit(0.0))
    stage2 = [F.col("walletaddress"), *[raw[c].alias(c) for c in FEATURE_COLUMNS], *[F.col(c) for c in keep]]
    stage3 = [
        F.col("walletaddress"),
        *[F.col(c) if c in LONG_FEATURES else finite_or_zero(F.col(c)).alias(c) for c in FEATURE_COLUMNS],
        *[F.col(c) for c in keep],
    ]
    _FINALIZE_CACHE[keep] = [stage1, stage2, stage3]
    return _FINALIZE_CACHE[keep]


def finalize_features(partials: DataFrame, anchor: Column, keep: list[str] | None = None) -> DataFrame:
    """The 28 features (in model order) from wallet partials and the recency anchor.

    Three projections: sanitise the totals, derive raw features from them,
    sanitise the derived values.  Each guard reads a column produced by the
    previous stage, so no expression is copied into another.  ``keep`` names
    extra partial columns to carry through after the features.
    """
    stage1, stage2, stage3 = _finalize_stages(tuple(keep or []))
    return partials.withColumn("_anchor", anchor).select(*stage1).select(*stage2).select(*stage3)


def build_wallet_features(tx: DataFrame) -> DataFrame:
    """The 28-column feature table, one row per distinct non-null wallet."""
    return finalize_features(wallet_partials(tx), latest_event_time(tx))


def wallet_report_features(tx: DataFrame) -> DataFrame:
    """Features the scoring report names beyond the 28: net value change,
    deposit-to-borrow ratio, mean transaction value and liquidation flag."""
    p = wallet_partials(tx)
    totals = p.select(
        "walletaddress",
        "n_liquidationcall",
        (F.col("sum_amount") / F.col("n_rows")).alias("_avg_value"),
        *[finite_or_zero(F.col(f"sum_{a}")).alias(f"_tot_{a}") for a in LENDING_ACTIONS],
    )
    t = {a: F.col(f"_tot_{a}") for a in LENDING_ACTIONS}
    derived = totals.select(
        "walletaddress",
        (t["deposit"] + t["repay"] - t["borrow"] - t["redeemunderlying"]).alias("_net"),
        F.try_divide(t["deposit"], t["borrow"] + F.lit(RATIO_EPSILON)).alias("_d2b"),
        "_avg_value",
        (F.col("n_liquidationcall") > 0).cast("int").alias("liquidation_flag"),
    )
    return derived.select(
        "walletaddress",
        finite_or_zero(F.col("_net")).alias("net_value_change"),
        finite_or_zero(F.col("_d2b")).alias("deposit_to_borrow_ratio"),
        finite_or_zero(F.col("_avg_value")).alias("avg_transaction_value"),
        "liquidation_flag",
    )


def wallet_first_last_seen(tx: DataFrame) -> DataFrame:
    """First and last event time per wallet, as epoch ms and as timestamps."""
    p = wallet_partials(tx)
    return p.select(
        "walletaddress",
        F.col("first_ts").alias("first_ts_ms"),
        F.col("last_ts").alias("last_ts_ms"),
        F.timestamp_millis("first_ts").alias("first_seen"),
        F.timestamp_millis("last_ts").alias("last_seen"),
    )


def features_in_common_units(tx_units: DataFrame) -> DataFrame:
    """The feature table on ``unit_amount`` instead of raw amounts, plus the
    number of rows whose token has no unit listing."""
    unlisted = F.count_if(~F.col("listed")).alias("n_unlisted_rows")
    partials = wallet_partials(tx_units, amount="unit_amount", extra=[unlisted])
    feats = finalize_features(partials, latest_event_time(tx_units), keep=["n_unlisted_rows"])
    return feats.withColumn("n_unlisted_rows", F.col("n_unlisted_rows").cast("long"))


_MERGE_CACHE: dict[str, list[Column]] = {}


def merge_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two partial tables keyed by wallet (null wallet included) into one.

    Counts and sums add, extremes take the least / greatest, sets are unioned
    and (n, mean, M2) moments merge with the pairwise update of Chan et al.,
    which stays accurate for amounts near 1e23.
    """
    o = old.alias("o")
    n_ = new.alias("n")
    j = o.join(n_, F.col("o.walletaddress").eqNullSafe(F.col("n.walletaddress")), "full_outer")
    signature = old.schema.simpleString()
    cols = _MERGE_CACHE.get(signature)
    if cols is None:
        cols = _MERGE_CACHE[signature] = _merge_columns(old)
    return j.select(*cols)


def _merged_moments(na: Column, ma: Column, qa: Column, nb: Column, mb: Column, qb: Column) -> tuple[Column, Column]:
    """Mean and M2 of two sets of amounts from the number (a double), mean and M2 of each."""
    total = na + nb
    delta = mb - ma
    mean = F.when(na == 0, mb).when(nb == 0, ma).otherwise(ma + delta * (nb / total))
    m2 = F.when(na == 0, qb).when(nb == 0, qa).otherwise(qa + qb + delta * delta * (na * nb / total))
    return mean, m2


def running_partials(partials: DataFrame, order: str) -> DataFrame:
    """Each row of wallet partials merged with the wallet's rows before it in ``order``, null first.

    A wallet's rows meet in one task: they should be few, such as one a day.
    """
    so_far = Window.partitionBy("walletaddress").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merge = {"first_ts": F.min, "last_ts": F.max, "first_date": F.min, "last_date": F.max, "days": F.collect_list, "tokens": F.collect_list}
    names = [c for c in partials.columns if c not in ("walletaddress", order) and not c.startswith(("mean_", "m2_"))]
    moments = {a: F.struct(F.col(f"n_{a}").cast("double").alias("n"), F.col(f"mean_{a}").alias("mean"), F.col(f"m2_{a}").alias("m2")) for a in STDDEV_COLUMNS}
    merged = partials.select(
        "walletaddress",
        order,
        *[merge.get(c, F.sum)(c).over(so_far).alias(c) for c in names],
        *[F.collect_list(m).over(so_far).alias(f"_moments_{a}") for a, m in moments.items()],
    )

    def both(x: Column, y: Column) -> Column:
        mean, m2 = _merged_moments(x["n"], x["mean"], x["m2"], y["n"], y["mean"], y["m2"])
        return F.struct((x["n"] + y["n"]).alias("n"), mean.alias("mean"), m2.alias("m2"))

    nothing = F.struct(F.lit(0.0).alias("n"), F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("m2"))
    merged = merged.withColumns({f"_moments_{a}": F.aggregate(f"_moments_{a}", nothing, both) for a in STDDEV_COLUMNS})
    columns = {c: F.array_distinct(F.flatten(c)) if c in ("days", "tokens") else F.col(c) for c in names}
    for a in STDDEV_COLUMNS:
        columns |= {f"mean_{a}": F.col(f"_moments_{a}.mean"), f"m2_{a}": F.col(f"_moments_{a}.m2")}
    return merged.select("walletaddress", order, *[column.alias(c) for c, column in columns.items()])


def _merge_columns(old: DataFrame) -> list[Column]:
    """Merged-column expressions over the ``o`` (old) and ``n`` (new) sides."""

    def both(c: str) -> tuple[Column, Column]:
        return F.col(f"o.{c}"), F.col(f"n.{c}")

    def add(c: str) -> Column:
        a, b = both(c)
        return (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(c)

    def add_nullable(c: str) -> Column:
        a, b = both(c)
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b).alias(c)

    def least(c: str) -> Column:
        a, b = both(c)
        return F.least(a, b).alias(c)

    def greatest(c: str) -> Column:
        a, b = both(c)
        return F.greatest(a, b).alias(c)

    def union(c: str) -> Column:
        a, b = both(c)
        empty = F.array().cast(old.schema[c].dataType)
        return F.array_union(F.coalesce(a, empty), F.coalesce(b, empty)).alias(c)

    cols = [
        F.coalesce(F.col("o.walletaddress"), F.col("n.walletaddress")).alias("walletaddress"),
        add("n_rows"),
        add("n_action"),
        add("n_time"),
        least("first_ts"),
        greatest("last_ts"),
        least("first_date"),
        greatest("last_date"),
        union("days"),
        union("tokens"),
        add_nullable("sum_amount"),
    ]
    for a in LENDING_ACTIONS:
        cols.append(add_nullable(f"sum_{a}"))
        cols.append(add(f"n_{a}"))
    for a in STDDEV_COLUMNS:
        na = F.coalesce(F.col(f"o.n_{a}"), F.lit(0)).cast("double")
        nb = F.coalesce(F.col(f"n.n_{a}"), F.lit(0)).cast("double")
        ma, mb = both(f"mean_{a}")
        qa, qb = both(f"m2_{a}")
        mean, m2 = _merged_moments(na, ma, qa, nb, mb, qb)
        cols.append(mean.alias(f"mean_{a}"))
        cols.append(m2.alias(f"m2_{a}"))
    return cols



# Reference SQL (DuckDB dialect) for the feature table and its slices, used by
# the tests to check the DataFrame plans above on the same input.

_FIN = "CASE WHEN isfinite({x}) THEN {x} ELSE 0.0 END"


def _fin(x: str) -> str:
    return _FIN.format(x=x)


WALLET_FEATURES_SQL = f"""
WITH tx AS ({NORMALIZED_LEDGER_SQL}),
anchor AS (SELECT max(ts_ms) AS a FROM tx),
w AS (
  SELECT walletaddress,
         count(action) AS n_action, count(ts_ms) AS n_time,
         min(ts_ms) AS first_ts, max(ts_ms) AS last_ts,
         count(DISTINCT date) AS active_days, count(DISTINCT token) AS n_tokens,
         min(date) AS first_date, max(date) AS last_date,
         {", ".join(f"sum(CASE WHEN action = '{a}' THEN amount END) AS s_{a}" for a in LENDING_ACTIONS)},
         {", ".join(f"count(*) FILTER (WHERE action = '{a}') AS n_{a}" for a in LENDING_ACTIONS)},
         {", ".join(f"stddev_samp(CASE WHEN action = '{a}' THEN amount END) AS sd_{a}" for a in STDDEV_COLUMNS)}
  FROM tx WHERE walletaddress IS NOT NULL GROUP BY walletaddress
),
t AS (
  SELECT w.*, coalesce(CAST(last_date - first_date AS BIGINT) + 1, 1) AS duration,
         {", ".join(f"{_fin(f'coalesce(s_{a}, 0.0)')} AS t_{a}" for a in LENDING_ACTIONS)},
         (SELECT a FROM anchor) AS anchor_ts
  FROM w
)
SELECT walletaddress,
       n_action AS total_transactions,
       active_days,
       duration AS duration_days,
       n_tokens AS unique_tokens_interacted,
       n_action / duration AS transactions_per_day,
       CASE WHEN n_time >= 2 THEN (last_ts - first_ts) / (n_time - 1) / 3600000.0 ELSE 0.0 END
         AS avg_time_between_tx_hours,
       coalesce(CAST(floor((anchor_ts - last_ts) / 86400000.0) AS BIGINT), 0) AS last_transaction_recency_days,
       {", ".join(f"t_{a} AS {name}" for a, name in TOTAL_COLUMNS.items())},
       {", ".join(f"n_{a} AS {name}" for a, name in COUNT_COLUMNS.items())},
       {", ".join(f"CASE WHEN n_{a} > 0 THEN t_{a} / n_{a} ELSE 0.0 END AS {name}" for a, name in AVERAGE_COLUMNS.items())},
       {_fin("t_borrow / (t_deposit + 1e-9)")} AS borrow_to_deposit_ratio,
       {_fin("t_repay / (t_borrow + 1e-9)")} AS repay_to_borrow_ratio,
       {_fin("t_redeemunderlying / (t_deposit + 1e-9)")} AS redeem_to_deposit_ratio,
       t_borrow - t_repay AS net_borrow_repay,
       {", ".join(f"CASE WHEN n_{a} >= 2 THEN {_fin(f'sd_{a}')} ELSE 0.0 END AS {name}" for a, name in STDDEV_COLUMNS.items())}
FROM t
"""


def _slice_sql(*cols: str) -> str:
    return f"SELECT walletaddress, {', '.join(cols)} FROM ({WALLET_FEATURES_SQL})"


WALLET_ACTIVITY_STATS_SQL = _slice_sql(*ACTIVITY_COLUMNS)
WALLET_TRANSACTION_COUNTS_SQL = _slice_sql("total_transactions")
WALLET_ACTIVE_DAYS_SQL = _slice_sql("active_days")
WALLET_DURATION_DAYS_SQL = _slice_sql("duration_days")
WALLET_UNIQUE_TOKENS_SQL = _slice_sql("unique_tokens_interacted")
WALLET_TX_PER_DAY_SQL = _slice_sql("transactions_per_day")
WALLET_AVG_GAP_HOURS_SQL = _slice_sql("avg_time_between_tx_hours")
WALLET_RECENCY_DAYS_SQL = _slice_sql("last_transaction_recency_days")
WALLET_ACTION_TOTALS_SQL = _slice_sql(*TOTAL_COLUMNS.values())
WALLET_ACTION_COUNTS_SQL = _slice_sql(*COUNT_COLUMNS.values())
WALLET_ACTION_AVERAGES_SQL = _slice_sql(*AVERAGE_COLUMNS.values())
WALLET_ACTION_STDDEV_SQL = _slice_sql(*STDDEV_COLUMNS.values())
WALLET_FLOW_RATIOS_SQL = _slice_sql(*RATIO_COLUMNS)
WALLET_NET_BORROW_REPAY_SQL = _slice_sql("net_borrow_repay")

WALLET_REPORT_FEATURES_SQL = f"""
WITH tx AS ({NORMALIZED_LEDGER_SQL}),
w AS (
  SELECT walletaddress, avg(amount) AS avg_amount,
         {", ".join(f"{_fin(f'coalesce(sum(CASE WHEN action = {chr(39)}{a}{chr(39)} THEN amount END), 0.0)')} AS t_{a}" for a in LENDING_ACTIONS)},
         count(*) FILTER (WHERE action = 'liquidationcall') AS n_liq
  FROM tx WHERE walletaddress IS NOT NULL GROUP BY walletaddress
)
SELECT walletaddress,
       {_fin("t_deposit + t_repay - t_borrow - t_redeemunderlying")} AS net_value_change,
       {_fin("t_deposit / (t_borrow + 1e-9)")} AS deposit_to_borrow_ratio,
       {_fin("avg_amount")} AS avg_transaction_value,
       CAST(n_liq > 0 AS INTEGER) AS liquidation_flag
FROM w
"""
WALLET_NET_VALUE_CHANGE_SQL = f"SELECT walletaddress, net_value_change FROM ({WALLET_REPORT_FEATURES_SQL})"
WALLET_DEPOSIT_TO_BORROW_RATIO_SQL = f"SELECT walletaddress, deposit_to_borrow_ratio FROM ({WALLET_REPORT_FEATURES_SQL})"
WALLET_AVG_TRANSACTION_VALUE_SQL = f"SELECT walletaddress, avg_transaction_value FROM ({WALLET_REPORT_FEATURES_SQL})"
WALLET_LIQUIDATION_FLAG_SQL = f"SELECT walletaddress, liquidation_flag FROM ({WALLET_REPORT_FEATURES_SQL})"

WALLET_FIRST_LAST_SEEN_SQL = f"""
SELECT walletaddress, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       make_timestamp(min(ts_ms) * 1000) AS first_seen, make_timestamp(max(ts_ms) * 1000) AS last_seen
FROM ({NORMALIZED_LEDGER_SQL}) WHERE walletaddress IS NOT NULL GROUP BY walletaddress
"""
