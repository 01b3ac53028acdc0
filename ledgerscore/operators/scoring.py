"""Applying a frozen model to the wallet feature table.

The model is a few hundred numbers, so it is compiled into column arithmetic
with literals: aligned features -> scaled features -> principal-component
projection -> squared distance to every centroid -> nearest centroid -> band
score.  Scoring is therefore a chain of projections over the feature table:
no shuffle, no join, no Python evaluation, all inside whole-stage codegen.

Each stage is its own ``select`` of named columns so the plan stays linear in
model size instead of inlining features into components into distances.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.linear import (
    argmin_sql,
    centred_dot_sql,
    discriminant_sql,
    scaled_sql,
    squared_distance_sql,
)
from ledgerscore.functions.numeric import finite_or_zero
from ledgerscore.operators.features import WALLET_FEATURES_SQL, finalize_features, latest_event_time, wallet_partials
from ledgerscore.sources.model_store import FrozenModel

# Score given when the model cannot place a wallet: no components, no
# centroids, or a cluster without a band.
NEUTRAL_SCORE = 500


def _x(i: int) -> str:
    return f"_x{i}"


def _z(i: int) -> str:
    return f"_z{i}"


def _p(c: int) -> str:
    return f"_p{c}"


def _d(k: int) -> str:
    return f"_d{k}"


def aligned_columns(features: DataFrame, model: FrozenModel) -> list[Column]:
    """One finite double per model feature, in position order; 0 when absent."""
    present = set(features.columns)
    return [
        finite_or_zero(F.col(f"`{name}`") if name in present else F.lit(0.0)).alias(_x(i))
        for i, name in enumerate(model.features)
    ]


def with_aligned(features: DataFrame, model: FrozenModel, keep: list[str] | None = None) -> DataFrame:
    keep_cols = [F.col("walletaddress")] + [F.col(c) for c in (keep or [])]
    return features.select(*keep_cols, *aligned_columns(features, model))


def with_scaled(aligned: DataFrame, model: FrozenModel) -> DataFrame:
    z = [
        F.expr(scaled_sql(_x(i), m, s)).alias(_z(i))
        for i, (m, s) in enumerate(zip(model.means, model.scales))
    ]
    return aligned.select("*", *z)


def _s(k: int) -> str:
    return f"_s{k}"


def nearest_cluster(model: FrozenModel) -> Column:
    """Cluster id with the least squared distance; ties go to the lowest id."""
    if model.is_neutral:
        return F.lit(None).cast("int")
    ids = sorted(model.cluster_ids)
    return F.expr(argmin_sql([_s(k) for k in ids], ids))


def band_score(model: FrozenModel, cluster: Column) -> Column:
    """Rounded-half-to-even band midpoint of ``cluster``; null without a band."""
    expr = None
    for k, (lo, hi) in sorted(model.bands.items()):
        mid = F.bround(F.lit((lo + hi) / 2.0), 0).cast("int")
        expr = F.when(cluster == F.lit(k), mid) if expr is None else expr.when(cluster == F.lit(k), mid)
    return F.lit(None).cast("int") if expr is None else expr


def band_limits(model: FrozenModel, cluster: Column) -> tuple[Column, Column]:
    lo_expr, hi_expr = None, None
    for k, (lo, hi) in sorted(model.bands.items()):
        cond = cluster == F.lit(k)
        lo_expr = F.when(cond, F.lit(lo)) if lo_expr is None else lo_expr.when(cond, F.lit(lo))
        hi_expr = F.when(cond, F.lit(hi)) if hi_expr is None else hi_expr.when(cond, F.lit(hi))
    none = F.lit(None).cast("int")
    return (none if lo_expr is None else lo_expr.cast("int"), none if hi_expr is None else hi_expr.cast("int"))


# Stage column lists per model, reused across plans: building them costs one
# call into the JVM per column, which matters for jobs that score repeatedly.
_STAGE_CACHE: dict[tuple, tuple[FrozenModel, list[list[Column]]]] = {}
_MOST_CACHED = 32


def _stage_columns(model: FrozenModel, present: tuple[str, ...]) -> list[list[Column]]:
    key = (id(model), present)
    hit = _STAGE_CACHE.get(key)
    if hit is not None and hit[0] is model:
        return hit[1]
    stages = [aligned_columns_for(present, model)]
    stages.append([F.expr(scaled_sql(_x(i), m, sc)).alias(_z(i)) for i, (m, sc) in enumerate(zip(model.means, model.scales))])
    if model.components:
        zs = [_z(i) for i in range(model.n_features)]
        stages.append(
            [F.expr(centred_dot_sql(zs, model.pca_means, w)).alias(_p(c)) for c, w in enumerate(model.components)]
        )
    if not model.is_neutral:
        ps = [_p(c) for c in range(model.n_components)]
        pairs = list(zip(model.cluster_ids, model.centers))
        stages.append(
            [F.expr(squared_distance_sql(ps, center)).alias(_d(k)) for k, center in pairs]
            + [F.expr(discriminant_sql(ps, center)).alias(_s(k)) for k, center in pairs]
        )
    if len(_STAGE_CACHE) >= _MOST_CACHED:
        _STAGE_CACHE.pop(next(iter(_STAGE_CACHE)))  # the oldest
    _STAGE_CACHE[key] = (model, stages)
    return stages


def aligned_columns_for(present: tuple[str, ...], model: FrozenModel) -> list[Column]:
    names = set(present)
    return [
        finite_or_zero(F.col(f"`{name}`") if name in names else F.lit(0.0)).alias(_x(i))
        for i, name in enumerate(model.features)
    ]


def model_stages(features: DataFrame, model: FrozenModel, keep: list[str] | None = None) -> DataFrame:
    """Aligned, scaled, projected and distance columns next to ``walletaddress``."""
    stages = _stage_columns(model, tuple(features.columns))
    staged = features.select("walletaddress", *(keep or []), *stages[0])
    for cols in stages[1:]:
        staged = staged.select("*", *cols)
    return staged


def aligned_features(features: DataFrame, model: FrozenModel) -> DataFrame:
    """walletaddress, x: the wallet's features in model order."""
    staged = with_aligned(features, model)
    return staged.select("walletaddress", F.array(*[F.col(_x(i)) for i in range(model.n_features)]).alias("x"))


def standardized_features(features: DataFrame, model: FrozenModel) -> DataFrame:
    """walletaddress, z: (x - mean) / scale with the stored statistics."""
    staged = with_scaled(with_aligned(features, model), model)
    return staged.select("walletaddress", F.array(*[F.col(_z(i)) for i in range(model.n_features)]).alias("z"))


def projected_features(features: DataFrame, model: FrozenModel) -> DataFrame:
    """walletaddress, p: the projection on the model's components (empty without any)."""
    staged = model_stages(features, model)
    p = F.array(*[F.col(_p(c)) for c in range(model.n_components)]).cast("array<double>")
    return staged.select("walletaddress", p.alias("p"))


def cluster_distances(features: DataFrame, model: FrozenModel) -> DataFrame:
    """One row per wallet and centroid: squared distance and whether it is the nearest.

    The centroid list is part of the model (k rows), so each wallet row is
    expanded k times by an ``explode`` of literals rather than a join.
    """
    if model.is_neutral:
        # Without components all distances are sums of nothing, and the lowest id is the nearest.
        unplaced = F.explode(F.array(*[F.lit(k) for k in model.cluster_ids]).cast("array<int>"))
        return features.select("walletaddress", unplaced.alias("cluster_id")).select(
            "walletaddress", "cluster_id", F.lit(0.0).alias("sq_distance"), (F.col("cluster_id") == min(model.cluster_ids, default=0)).alias("is_nearest")
        )
    staged = model_stages(features, model)
    nearest = nearest_cluster(model)
    pairs = F.array(
        *[F.struct(F.lit(k).cast("int").alias("cluster_id"), F.col(_d(k)).alias("sq_distance")) for k in model.cluster_ids]
    )
    exploded = staged.select("walletaddress", nearest.alias("_nearest"), F.explode(pairs).alias("_pair"))
    return exploded.select(
        "walletaddress",
        F.col("_pair.cluster_id").alias("cluster_id"),
        F.col("_pair.sq_distance").alias("sq_distance"),
        (F.col("_pair.cluster_id") == F.col("_nearest")).alias("is_nearest"),
    )


def assign_clusters(features: DataFrame, model: FrozenModel, keep: list[str] | None = None) -> DataFrame:
    """walletaddress, cluster_id (null for every wallet under a neutral model)."""
    staged = model_stages(features, model, keep)
    return staged.select("walletaddress", *(keep or []), nearest_cluster(model).alias("cluster_id"))


def score_features(features: DataFrame, model: FrozenModel, keep: list[str] | None = None) -> DataFrame:
    """walletaddress, cluster_id, score, is_fallback for every wallet of ``features``."""
    clustered = assign_clusters(features, model, keep)
    score = band_score(model, F.col("cluster_id"))
    return clustered.select(
        "walletaddress",
        *(keep or []),
        "cluster_id",
        F.coalesce(score, F.lit(NEUTRAL_SCORE)).cast("int").alias("score"),
        score.isNull().alias("is_fallback"),
    )


def split_wallet_scores(tx: DataFrame, model: FrozenModel) -> DataFrame:
    """Wallets that share an address under several spellings, each with its own and the joint score.

    The address is the wallet without spaces at its ends and with A-Z in lower case.
    """
    address = F.translate(F.btrim("walletaddress"), ascii_uppercase, ascii_lowercase)
    anchor = latest_event_time(tx)
    own = finalize_features(wallet_partials(tx), anchor, keep=["n_rows"])
    own = score_features(own, model, keep=["n_rows"]).withColumn("address", address)
    spelled = tx.withColumns({"_spelling": F.col("walletaddress"), "walletaddress": address})
    several = (F.min("_spelling") < F.max("_spelling")).alias("_several")
    joint = score_features(finalize_features(wallet_partials(spelled, extra=[several]).where("_several"), anchor), model)
    joint = joint.select(F.col("walletaddress").alias("_address"), F.col("score").alias("merged_score"))
    return own.join(joint, F.col("address") == F.col("_address")).select("address", "walletaddress", "n_rows", "score", "merged_score")


def fallback_wallets(scores: DataFrame, model: FrozenModel) -> DataFrame:
    """walletaddress, reason, score of the wallets that got the neutral score.

    Rows are kept by exploding a zero- or one-element array rather than by a
    filter: a predicate on the derived score would be pushed down through
    every model stage and inline them all into the scan's predicate.
    """
    picked = F.when(F.col("is_fallback"), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    kept = scores.select("walletaddress", "score", F.explode(picked).alias("_keep"))
    return kept.select("walletaddress", fallback_reason(model).alias("reason"), "score")


def fallback_reason(model: FrozenModel) -> Column:
    """Why a wallet got the neutral score (null when it was scored from a band)."""
    if not model.components:
        return F.lit("no_components")
    if not model.centers:
        return F.lit("no_centroids")
    return F.lit("no_band")


def wallet_cluster_band(features: DataFrame, model: FrozenModel) -> DataFrame:
    clustered = assign_clusters(features, model)
    lo, hi = band_limits(model, F.col("cluster_id"))
    return clustered.select("walletaddress", "cluster_id", lo.alias("score_min"), hi.alias("score_max"))


def score_explanations(features: DataFrame, model: FrozenModel, top_n: int = 3) -> DataFrame:
    """The ``top_n`` features with the largest |z| per wallet, ties to the lower position.

    The per-wallet ranking runs over an array of d structs inside one row
    (``sort_array`` + ``slice``), so it needs no window or shuffle.
    """
    staged = with_scaled(with_aligned(features, model), model)
    entries = F.array(
        *[
            F.struct(
                (-F.abs(F.col(_z(i)))).alias("neg_abs_z"),
                F.lit(i).alias("position"),
                F.lit(name).alias("feature"),
                F.col(_x(i)).alias("x"),
                F.col(_z(i)).alias("z"),
            )
            for i, name in enumerate(model.features)
        ]
    )
    top = F.slice(F.sort_array(entries), 1, top_n)
    exploded = staged.select("walletaddress", F.posexplode(top).alias("_pos", "_e"))
    return exploded.select(
        "walletaddress",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.feature").alias("feature"),
        F.col("_e.x").alias("x"),
        F.col("_e.z").alias("z"),
    )


# Reference SQL (DuckDB dialect): the frozen model applied to the feature
# table with joins over the model tables, used by the tests to check the
# compiled column arithmetic above.

WALLET_CLUSTER_DISTANCES_SQL = f"""
WITH feats AS ({WALLET_FEATURES_SQL}),
long AS (UNPIVOT (SELECT * FROM feats) ON COLUMNS(* EXCLUDE (walletaddress)) INTO NAME feature VALUE x),
aligned AS (
  SELECT w.walletaddress, f.position, coalesce(CAST(l.x AS DOUBLE), 0.0) AS x, f.mean, f.scale, f.pca_mean
  FROM (SELECT walletaddress FROM feats) w CROSS JOIN model_features f
  LEFT JOIN long l ON l.walletaddress = w.walletaddress AND l.feature = f.feature
),
z AS (SELECT walletaddress, position, (x - mean) / scale AS z, pca_mean FROM aligned),
p AS (
  SELECT z.walletaddress, c.component, sum((z.z - z.pca_mean) * c.loadings[z.position + 1]) AS p
  FROM z CROSS JOIN model_components c GROUP BY z.walletaddress, c.component
),
d AS (
  SELECT p.walletaddress, k.cluster_id,
         sum((p.p - k.center[p.component + 1]) * (p.p - k.center[p.component + 1])) AS sq_distance,
         sum(k.center[p.component + 1] * k.center[p.component + 1] - 2 * p.p * k.center[p.component + 1]) AS discriminant
  FROM p CROSS JOIN model_centroids k GROUP BY p.walletaddress, k.cluster_id
)
SELECT walletaddress, cluster_id, sq_distance,
       row_number() OVER (PARTITION BY walletaddress ORDER BY discriminant, cluster_id) = 1 AS is_nearest
FROM d
"""

ASSIGN_CLUSTERS_SQL = f"""
SELECT w.walletaddress, d.cluster_id
FROM ({WALLET_FEATURES_SQL}) w
LEFT JOIN ({WALLET_CLUSTER_DISTANCES_SQL}) d ON d.walletaddress = w.walletaddress AND d.is_nearest
"""

SCORE_LEDGER_SQL = f"""
SELECT a.walletaddress, a.cluster_id,
       CAST(coalesce(round_even((b.score_min + b.score_max) / 2.0, 0), 500) AS INTEGER) AS score,
       b.cluster_id IS NULL AS is_fallback
FROM ({ASSIGN_CLUSTERS_SQL}) a LEFT JOIN model_bands b ON a.cluster_id = b.cluster_id
"""

SPLIT_WALLET_SCORES_SQL = f"""
WITH spelled AS (
  SELECT *, translate(trim(userWallet, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS address FROM lending_tx
), merged_tx AS (
  SELECT * EXCLUDE (address) REPLACE (address AS userWallet) FROM spelled
), spellings AS (
  SELECT address, userWallet, count(*) AS n_rows, count(*) OVER (PARTITION BY address) AS n FROM spelled WHERE userWallet IS NOT NULL GROUP BY address, userWallet
)
SELECT s.address, s.userWallet AS walletaddress, s.n_rows, o.score, m.score AS merged_score
FROM spellings s JOIN ({SCORE_LEDGER_SQL}) o ON o.walletaddress = s.userWallet
JOIN ({SCORE_LEDGER_SQL.replace("lending_tx", "merged_tx")}) m ON m.walletaddress = s.address
WHERE s.n > 1
"""

WALLET_CLUSTER_BAND_SQL = f"""
SELECT a.walletaddress, a.cluster_id, b.score_min, b.score_max
FROM ({ASSIGN_CLUSTERS_SQL}) a LEFT JOIN model_bands b ON a.cluster_id = b.cluster_id
"""

BAND_MIDPOINT_SCORES_SQL = """
SELECT cluster_id, CAST(round_even((score_min + score_max) / 2.0, 0) AS INTEGER) AS score FROM model_bands
"""

NEUTRAL_FALLBACK_SCORES_SQL = f"""
SELECT walletaddress,
       CASE WHEN (SELECT count(*) FROM model_components) = 0 THEN 'no_components'
            WHEN (SELECT count(*) FROM model_centroids) = 0 THEN 'no_centroids'
            ELSE 'no_band' END AS reason,
       score
FROM ({SCORE_LEDGER_SQL}) WHERE is_fallback
"""

CLUSTER_SIZES_SQL = f"""
SELECT k.cluster_id, count(a.walletaddress) AS n_wallets,
       count(a.walletaddress) / (SELECT count(*) FROM ({WALLET_FEATURES_SQL})) AS share
FROM model_centroids k LEFT JOIN ({ASSIGN_CLUSTERS_SQL}) a ON a.cluster_id = k.cluster_id
GROUP BY k.cluster_id
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT score, cluster_id, count(*) AS n_wallets, count(*) / sum(count(*)) OVER () AS share
FROM ({SCORE_LEDGER_SQL}) GROUP BY score, cluster_id
"""

MODEL_WCSS_SQL = f"""
SELECT k.cluster_id, count(d.walletaddress) AS n_wallets, coalesce(sum(d.sq_distance), 0.0) AS wcss
FROM model_centroids k
LEFT JOIN ({WALLET_CLUSTER_DISTANCES_SQL}) d ON d.cluster_id = k.cluster_id AND d.is_nearest
GROUP BY k.cluster_id
"""

LIQUIDATED_WALLET_REPORT_SQL = f"""
SELECT f.walletaddress, f.count_liquidationcall, f.total_borrow_amount, f.total_repay_amount, s.score, s.cluster_id
FROM ({WALLET_FEATURES_SQL}) f JOIN ({SCORE_LEDGER_SQL}) s ON s.walletaddress = f.walletaddress
WHERE f.count_liquidationcall > 0
"""

RESCORE_REVIEW_WALLETS_SQL = f"""
SELECT r.wallet, r.n_reasons, s.cluster_id, s.score, s.is_fallback
FROM (SELECT wallet, count(*) AS n_reasons FROM review_wallets GROUP BY wallet) r
LEFT JOIN ({SCORE_LEDGER_SQL}) s ON s.walletaddress = r.wallet
"""

EXTREME_WALLETS_SQL = f"""
WITH s AS ({SCORE_LEDGER_SQL}),
high AS (SELECT 'high' AS side, row_number() OVER (ORDER BY score DESC, walletaddress) AS rank, walletaddress, score, cluster_id FROM s),
low AS (SELECT 'low' AS side, row_number() OVER (ORDER BY score ASC, walletaddress) AS rank, walletaddress, score, cluster_id FROM s)
SELECT side, CAST(rank AS INTEGER) AS rank, walletaddress, score, cluster_id FROM high WHERE rank <= 10
UNION ALL
SELECT side, CAST(rank AS INTEGER), walletaddress, score, cluster_id FROM low WHERE rank <= 10
"""

CLUSTER_FEATURE_PROFILE_SQL = f"""
WITH feats AS ({WALLET_FEATURES_SQL}),
long AS (UNPIVOT (SELECT * FROM feats) ON COLUMNS(* EXCLUDE (walletaddress)) INTO NAME feature VALUE x),
z AS (
  SELECT w.walletaddress, f.position, f.feature, (coalesce(CAST(l.x AS DOUBLE), 0.0) - f.mean) / f.scale AS z
  FROM (SELECT walletaddress FROM feats) w CROSS JOIN model_features f
  LEFT JOIN long l ON l.walletaddress = w.walletaddress AND l.feature = f.feature
)
SELECT a.cluster_id, z.position, z.feature, avg(z.z) AS mean_z
FROM z JOIN ({ASSIGN_CLUSTERS_SQL}) a ON a.walletaddress = z.walletaddress
WHERE a.cluster_id IS NOT NULL
GROUP BY a.cluster_id, z.position, z.feature
"""

CLUSTER_GOODNESS_SQL = f"""
SELECT p.cluster_id, sum(coalesce(w.weight, 0.0) * p.mean_z) AS goodness
FROM ({CLUSTER_FEATURE_PROFILE_SQL}) p LEFT JOIN score_weights w ON w.feature = p.feature
GROUP BY p.cluster_id
"""

RANK_SCORE_BANDS_SQL = f"""
WITH g AS ({CLUSTER_GOODNESS_SQL}),
r AS (SELECT cluster_id, goodness, CAST(row_number() OVER (ORDER BY goodness, cluster_id) - 1 AS INTEGER) AS rank,
             count(*) OVER () AS k FROM g),
b AS (SELECT cluster_id, goodness, rank, CAST(floor(1000 * rank / k) AS INTEGER) AS score_min,
             CAST(CASE WHEN rank = k - 1 THEN 1000 ELSE floor(1000 * (rank + 1) / k) - 1 END AS INTEGER) AS score_max FROM r)
SELECT *, CAST(round_even((score_min + score_max) / 2.0, 0) AS INTEGER) AS score FROM b
"""

DISTINCTIVE_CLUSTER_FEATURES_SQL = f"""
SELECT cluster_id, CAST(rank AS INTEGER) AS rank, feature, mean_z FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY abs(mean_z) DESC, feature) AS rank
  FROM ({CLUSTER_FEATURE_PROFILE_SQL})
) WHERE rank <= 5
"""

EXPORTED_SCORES_SQL = f"SELECT walletaddress, score FROM ({SCORE_LEDGER_SQL})"

SORTED_SCORES_SQL = f"SELECT walletaddress, score, row_number() OVER (ORDER BY walletaddress) - 1 AS position FROM ({SCORE_LEDGER_SQL})"

FEATURE_DRIFT_SQL = f"""
WITH feats AS ({WALLET_FEATURES_SQL}),
long AS (UNPIVOT (SELECT * FROM feats) ON COLUMNS(* EXCLUDE (walletaddress)) INTO NAME feature VALUE x),
stats AS (SELECT feature, avg(CAST(x AS DOUBLE)) AS ledger_mean, stddev_pop(CAST(x AS DOUBLE)) AS ledger_std FROM long GROUP BY feature)
SELECT f.position, f.feature, f.mean AS model_mean, f.scale AS model_scale,
       coalesce(s.ledger_mean, 0.0) AS ledger_mean, coalesce(s.ledger_std, 0.0) AS ledger_std,
       (coalesce(s.ledger_mean, 0.0) - f.mean) / f.scale AS mean_shift,
       coalesce(s.ledger_std, 0.0) / f.scale AS scale_ratio
FROM model_features f LEFT JOIN stats s ON s.feature = f.feature
"""
