"""Daily per-wallet flows and the time-series features built on them, plus
approximate feature distributions for monitoring.

Daily flows are one aggregate keyed by (wallet, UTC day); a wallet has at
most one row per calendar day, so the per-wallet windows and aggregates over
them are bounded by days, not by the wallet's transaction count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.numeric import finite_or_zero
from ledgerscore.operators.features import FEATURE_COLUMNS
from ledgerscore.operators.normalize import NORMALIZED_LEDGER_SQL as _TX

# Actions summed into daily flows and their output column.
FLOW_COLUMNS = {"deposit": "deposit", "borrow": "borrow", "repay": "repay", "redeemunderlying": "redeem"}
MONITORED_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def wallet_daily_flows(tx: DataFrame) -> DataFrame:
    """Rows and finite raw amount per lending action, and net flow, per wallet and day."""
    rows = tx.filter(F.col("walletaddress").isNotNull() & F.col("ts_ms").isNotNull())
    sums = [
        finite_or_zero(F.sum(F.when(F.col("action") == a, F.col("amount")))).alias(name)
        for a, name in FLOW_COLUMNS.items()
    ]
    daily = rows.groupBy("walletaddress", "date").agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    net = F.col("deposit") + F.col("repay") - F.col("borrow") - F.col("redeem")
    return daily.withColumn("net_flow", finite_or_zero(net))


def deposit_moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sum of daily deposits / ``days``; missing days count 0."""
    w = Window.partitionBy("walletaddress").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "walletaddress",
        "date",
        (F.sum("deposit").over(w) / F.lit(float(days))).alias("deposit_ma_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_rows"),
    )


def net_flow_volatility(daily: DataFrame) -> DataFrame:
    """Days, mean and sample deviation of the daily net flow per wallet."""
    per = daily.groupBy("walletaddress").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("net_flow").alias("mean_net_flow"),
        F.stddev_samp("net_flow").alias("_sd"),
    )
    return per.select(
        "walletaddress",
        "n_days",
        finite_or_zero(F.col("mean_net_flow")).alias("mean_net_flow"),
        finite_or_zero(F.when(F.col("n_days") >= 2, F.col("_sd"))).alias("net_flow_volatility"),
    )


def approx_feature_quantiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every feature in one pass (Greenwald-Khanna
    sketches merged across partitions; rank error about 1 / accuracy)."""
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), MONITORED_QUANTILES, accuracy).alias(f"q{i}")
        for i, c in enumerate(FEATURE_COLUMNS)
    ]
    row = features.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"q{i}").alias("values"))
            for i, c in enumerate(FEATURE_COLUMNS)
        ]
    )
    per_feature = row.select(F.explode(entries).alias("e")).select("e.feature", "e.values")
    qs = F.array(*[F.lit(q) for q in MONITORED_QUANTILES])
    return per_feature.select(
        "feature", F.explode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("value"))).alias("z")
    ).select("feature", F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))


# Reference SQL (DuckDB dialect) for the daily series, used by the tests.

def wallet_sessions(ledger: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Bursts of activity: a wallet's rows with at most ``gap_ms`` from each to the next.

    Rows in the same stretch of ``gap_ms`` always belong together, so they are
    summed up before the shuffle.  Only these sums are put in order, and a
    wallet has no more of them than its time span has stretches, however many
    rows it has.
    """
    by_time = Window.partitionBy("walletaddress").orderBy("start_ms")
    stretches = (
        ledger.where("userWallet IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(F.col("userWallet").alias("walletaddress"), F.floor(F.col("timestamp") / gap_ms).alias("stretch"))
        .agg(
            F.min("timestamp").alias("start_ms"),
            F.max("timestamp").alias("end_ms"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("action") == "redeemunderlying").alias("n_redeems"),
        )
    )
    starts = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(by_time) > gap_ms, F.lit(True)).cast("int")
    return (
        stretches.withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(by_time))
        .groupBy("walletaddress", "session")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("n_rows").alias("n_rows"), F.sum("n_redeems").alias("n_redeems"))
        .drop("session")
    )


WALLET_DAILY_FLOWS_SQL = f"""
WITH d AS (
  SELECT walletaddress, date, count(*) AS n_rows,
         {", ".join(f"coalesce(sum(amount) FILTER (WHERE action = '{a}'), 0.0) AS s_{n}" for a, n in FLOW_COLUMNS.items())}
  FROM ({_TX}) WHERE walletaddress IS NOT NULL AND ts_ms IS NOT NULL GROUP BY walletaddress, date
), f AS (
  SELECT walletaddress, date, n_rows,
         {", ".join(f"CASE WHEN isfinite(s_{n}) THEN s_{n} ELSE 0.0 END AS {n}" for n in FLOW_COLUMNS.values())}
  FROM d
)
SELECT *, CASE WHEN isfinite(deposit + repay - borrow - redeem) THEN deposit + repay - borrow - redeem ELSE 0.0 END AS net_flow
FROM f
"""

WALLET_DEPOSIT_MOVING_AVERAGE_SQL = f"""
SELECT a.walletaddress, a.date, sum(b.deposit) / 7.0 AS deposit_ma_7d, CAST(count(*) AS INTEGER) AS days_with_rows
FROM ({WALLET_DAILY_FLOWS_SQL}) a JOIN ({WALLET_DAILY_FLOWS_SQL}) b
  ON a.walletaddress = b.walletaddress AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.walletaddress, a.date
"""

WALLET_NET_FLOW_VOLATILITY_SQL = f"""
SELECT walletaddress, count(*) AS n_days,
       CASE WHEN isfinite(avg(net_flow)) THEN avg(net_flow) ELSE 0.0 END AS mean_net_flow,
       CASE WHEN count(*) >= 2 AND isfinite(stddev_samp(net_flow)) THEN stddev_samp(net_flow) ELSE 0.0 END AS net_flow_volatility
FROM ({WALLET_DAILY_FLOWS_SQL}) GROUP BY walletaddress
"""

WALLET_SESSIONS_SQL = """
WITH t AS (
  SELECT userWallet AS walletaddress, timestamp AS ms, action,
         coalesce(timestamp - lag(timestamp) OVER w > 1800000, true) AS starts
  FROM lending_tx WHERE userWallet IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY userWallet ORDER BY timestamp)
), s AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY walletaddress ORDER BY ms) AS session FROM t)
SELECT walletaddress, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_rows,
       count(*) FILTER (WHERE action = 'redeemunderlying') AS n_redeems
FROM s GROUP BY walletaddress, session
"""

TIMESERIES_SQL_CASES = [
    ("wallet_sessions", WALLET_SESSIONS_SQL, ["walletaddress", "start_ms"]),
    ("wallet_daily_flows", WALLET_DAILY_FLOWS_SQL, ["walletaddress", "date"]),
    ("wallet_deposit_moving_average", WALLET_DEPOSIT_MOVING_AVERAGE_SQL, ["walletaddress", "date"]),
    ("wallet_net_flow_volatility", WALLET_NET_FLOW_VOLATILITY_SQL, ["walletaddress"]),
]
