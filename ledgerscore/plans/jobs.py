"""End-to-end jobs: build features, score a ledger, train a model.

Each job reads its inputs with declared schemas, plans the whole computation
lazily and triggers it with a write.  Intermediate tables (the feature table
and projected vectors reused by several fits) are written once to the given
work folder and read back, which cuts lineage and lets a lost executor be
replaced without recomputing from the ledger.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from ledgerscore.operators.features import FEATURE_COLUMNS, build_wallet_features
from ledgerscore.operators.normalize import normalize_ledger
from ledgerscore.operators.scoring import score_features
from ledgerscore.operators.segments import cluster_feature_profile, cluster_goodness, rank_score_bands
from ledgerscore.operators.training import (
    DEFAULT_K,
    DEFAULT_SEED,
    VARIANCE_TARGET,
    PcaFit,
    ScalerFit,
    fit_kmeans,
    fit_pca,
    fit_scaler,
    project,
)
from ledgerscore.sources.ledger import read_transactions
from ledgerscore.sources.model_store import FrozenModel, load_model, model_to_tables, save_model_tables
from ledgerscore.sources.schemas import SCORE_WEIGHTS_SCHEMA
from ledgerscore.sources.sinks import has_wallets, object_files, write_scores
from ledgerscore.sources.storage import fresh_dir, published


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def score_ledger_table(tx: DataFrame, model: FrozenModel) -> DataFrame:
    """Scores of every wallet in the normalised ledger ``tx``."""
    return score_features(build_wallet_features(tx), model)


def run_build_features(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Ledger -> the 28-column feature table written to ``output_path``."""
    tx = normalize_ledger(read_transactions(spark, input_path, fmt))
    return materialize(build_wallet_features(tx), output_path)


def run_score_ledger(
    spark: SparkSession, input_path: str, model_dir: str, output_path: str, fmt: str = "parquet", out_fmt: str = "parquet"
) -> bool:
    """Ledger + model bundle -> scores at ``output_path``; writes nothing for an empty ledger.

    The scores appear there whole: a delivery with malformed records fails and
    leaves none.
    """
    model = load_model(spark, model_dir)
    tx = normalize_ledger(read_transactions(spark, input_path, fmt))
    if fmt != "parquet":  # JSON is parsed once, not for each step
        tx = materialize(tx, fresh_dir(spark, "json-ledger"))
    if not has_wallets(tx):
        return False
    n_files = object_files(tx) if out_fmt in ("object", "sorted") else 1
    with published(spark, output_path) as staged:
        write_scores(score_ledger_table(tx, model), staged, out_fmt, n_files=n_files)
    return True


@dataclass(frozen=True)
class TrainedModel:
    model: FrozenModel
    scaler: ScalerFit
    pca: PcaFit
    features: DataFrame
    vectors: DataFrame


def train_model(
    tx: DataFrame,
    weights: DataFrame,
    work_dir: str,
    k: int = DEFAULT_K,
    variance: float = VARIANCE_TARGET,
    seed: int = DEFAULT_SEED,
) -> TrainedModel:
    """Fit scaler, PCA, k-means, goodness and bands on every wallet of ``tx``."""
    features = materialize(build_wallet_features(tx), os.path.join(work_dir, "wallet_features"))
    scaler = fit_scaler(features, FEATURE_COLUMNS)
    pca = fit_pca(features, scaler, variance)
    vectors = materialize(project(features, scaler, pca), os.path.join(work_dir, "projected"))
    dims = [f"_p{c}" for c in range(pca.n_kept)]
    centers = fit_kmeans(vectors, dims, k, seed) if dims else []
    model = FrozenModel(
        features=list(FEATURE_COLUMNS),
        means=scaler.means,
        scales=scaler.scales,
        pca_means=pca.pca_means,
        components=pca.vectors[: pca.n_kept],
        cluster_ids=list(range(len(centers))),
        centers=centers,
        bands={},
    )
    if centers:
        profile = cluster_feature_profile(features, model)
        bands = rank_score_bands(cluster_goodness(profile, weights)).collect()
        model = replace(model, bands={r.cluster_id: (r.score_min, r.score_max) for r in bands})
    return TrainedModel(model, scaler, pca, features, vectors)


def run_train_model(
    spark: SparkSession,
    input_path: str,
    weights_path: str,
    model_dir: str,
    work_dir: str,
    k: int = DEFAULT_K,
    variance: float = VARIANCE_TARGET,
    seed: int = DEFAULT_SEED,
    fmt: str = "parquet",
) -> FrozenModel:
    """Ledger -> a new model bundle written to ``model_dir``."""
    tx = normalize_ledger(read_transactions(spark, input_path, fmt))
    weights = spark.read.schema(SCORE_WEIGHTS_SCHEMA).parquet(weights_path)
    trained = train_model(tx, weights, work_dir, k, variance, seed)
    save_model_tables(model_to_tables(spark, trained.model), model_dir)
    return trained.model
