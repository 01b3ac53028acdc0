"""The model bundle: four small tables that define a scoring model.

* ``model_features``   position, feature, mean, scale, pca_mean
* ``model_components`` component, loadings (one value per feature position)
* ``model_centroids``  cluster_id, center (one value per component)
* ``model_bands``      cluster_id, score_min, score_max (inclusive band)

A bundle lives in one folder as ``<name>.parquet`` per table.  Loading checks
that the tables are consistent and brings them to the driver once: they are
model-sized (features x components), independent of the ledger, and are then
compiled into plain column arithmetic for scoring.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerscore.sources.schemas import MODEL_TABLE_SCHEMAS

MODEL_TABLES = ("model_features", "model_components", "model_centroids", "model_bands")


class ModelError(ValueError):
    """A model table is missing or inconsistent."""


@dataclass(frozen=True)
class FrozenModel:
    """A loaded, validated model, ordered by position / component / cluster id."""

    features: list[str]
    means: list[float]
    scales: list[float]
    pca_means: list[float]
    components: list[list[float]]
    cluster_ids: list[int]
    centers: list[list[float]]
    bands: dict[int, tuple[int, int]] = field(default_factory=dict)

    @property
    def n_features(self) -> int:
        return len(self.features)

    @property
    def n_components(self) -> int:
        return len(self.components)

    @property
    def is_neutral(self) -> bool:
        """True when the model cannot place wallets (no components or no centroids)."""
        return not self.components or not self.centers


def read_model_tables(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """Read the four model tables with declared schemas; a missing one is an error."""
    tables = {}
    for name in MODEL_TABLES:
        path = os.path.join(model_dir, f"{name}.parquet")
        try:
            df = spark.read.schema(MODEL_TABLE_SCHEMAS[name]).parquet(path)
            df.schema  # resolving the relation makes a missing path fail here
            tables[name] = df
        except AnalysisException as exc:
            raise ModelError(f"{name}: table missing at {path}") from exc
    return tables


def model_from_tables(tables: dict[str, DataFrame]) -> FrozenModel:
    """Validate the four tables and build a :class:`FrozenModel`."""
    feats = sorted(tables["model_features"].collect(), key=lambda r: r.position)
    d = len(feats)
    if [r.position for r in feats] != list(range(d)):
        raise ModelError("model_features: positions must run 0..d-1 without gaps or repeats")
    names = [r.feature for r in feats]
    if any(n is None for n in names) or len(set(names)) != d:
        raise ModelError("model_features: feature names must be present and unique")
    for r in feats:
        if r.mean is None or r.scale is None or r.pca_mean is None:
            raise ModelError(f"model_features: null statistic for {r.feature}")
        if r.scale == 0:
            raise ModelError(f"model_features: scale of {r.feature} is 0")

    comps = sorted(tables["model_components"].collect(), key=lambda r: r.component)
    if len({r.component for r in comps}) != len(comps) or any(r.component is None for r in comps):
        raise ModelError("model_components: component ids must be present and unique")
    for r in comps:
        if r.loadings is None or len(r.loadings) != d or any(v is None for v in r.loadings):
            raise ModelError(f"model_components: component {r.component} needs {d} non-null loadings")
    c = len(comps)

    cents = sorted(tables["model_centroids"].collect(), key=lambda r: r.cluster_id)
    if len({r.cluster_id for r in cents}) != len(cents) or any(r.cluster_id is None for r in cents):
        raise ModelError("model_centroids: cluster ids must be present and unique")
    for r in cents:
        if r.center is None or len(r.center) != c or any(v is None for v in r.center):
            raise ModelError(f"model_centroids: cluster {r.cluster_id} needs {c} non-null values")

    bands = {}
    for r in tables["model_bands"].collect():
        if r.cluster_id is None or r.score_min is None or r.score_max is None:
            raise ModelError("model_bands: null cluster_id or band limit")
        if r.score_min > r.score_max:
            raise ModelError(f"model_bands: cluster {r.cluster_id} has score_min > score_max")
        if r.cluster_id in bands:
            raise ModelError(f"model_bands: cluster {r.cluster_id} listed twice")
        bands[r.cluster_id] = (r.score_min, r.score_max)

    return FrozenModel(
        features=names,
        means=[float(r.mean) for r in feats],
        scales=[float(r.scale) for r in feats],
        pca_means=[float(r.pca_mean) for r in feats],
        components=[[float(v) for v in r.loadings] for r in comps],
        cluster_ids=[int(r.cluster_id) for r in cents],
        centers=[[float(v) for v in r.center] for r in cents],
        bands=bands,
    )


def load_model(spark: SparkSession, model_dir: str) -> FrozenModel:
    """Read, check and load the model bundle stored in ``model_dir``."""
    return model_from_tables(read_model_tables(spark, model_dir))


def model_to_tables(spark: SparkSession, model: FrozenModel) -> dict[str, DataFrame]:
    """The four model tables of ``model`` as DataFrames."""
    feats = [
        (i, n, m, s, p)
        for i, (n, m, s, p) in enumerate(zip(model.features, model.means, model.scales, model.pca_means))
    ]
    comps = [(i, list(v)) for i, v in enumerate(model.components)]
    cents = list(zip(model.cluster_ids, [list(v) for v in model.centers]))
    bands = [(k, lo, hi) for k, (lo, hi) in sorted(model.bands.items())]
    return {
        "model_features": spark.createDataFrame(feats, MODEL_TABLE_SCHEMAS["model_features"]),
        "model_components": spark.createDataFrame(comps, MODEL_TABLE_SCHEMAS["model_components"]),
        "model_centroids": spark.createDataFrame(cents, MODEL_TABLE_SCHEMAS["model_centroids"]),
        "model_bands": spark.createDataFrame(bands, MODEL_TABLE_SCHEMAS["model_bands"]),
    }


def save_model_tables(tables: dict[str, DataFrame], model_dir: str) -> None:
    """Write the four model tables to ``model_dir``; the folder must be new."""
    for name in MODEL_TABLES:
        df = tables[name].select(*[F.col(f.name).cast(f.dataType) for f in MODEL_TABLE_SCHEMAS[name].fields])
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(model_dir, f"{name}.parquet"))


def model_table_summary(spark: SparkSession, model: FrozenModel) -> DataFrame:
    """One row per centroid: model dimensions, its band and the band's score (500 without one)."""
    rows = []
    for k in model.cluster_ids:
        lo, hi = model.bands.get(k, (None, None))
        rows.append((k, model.n_features, model.n_components, lo, hi))
    df = spark.createDataFrame(
        rows, "cluster_id int, n_features int, n_components int, score_min int, score_max int"
    )
    mid = F.bround((F.col("score_min") + F.col("score_max")) / 2.0, 0).cast("int")
    return df.withColumn("band_score", F.coalesce(mid, F.lit(500)))
