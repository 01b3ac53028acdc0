"""A learned score: the probability that a wallet is liquidated after a
time cut, predicted from its features before the cut.

The ledger is split in time, never by sampling: features come from rows
before ``cut = latest time - horizon``, the label is whether the wallet has
a liquidation at or after the cut.  Heavy-tailed raw amounts are compressed
with a signed log before an MLlib logistic regression; every wallet is
scored, and a deterministic hash of the address marks a held-out fifth
that the fit never sees, on which the area under the ROC curve is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.time import MS_PER_DAY
from ledgerscore.operators.features import FEATURE_COLUMNS, build_wallet_features

HORIZON_DAYS = 30
HOLDOUT_BUCKETS = 5


def liquidation_training_table(tx: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """walletaddress, 28 features before the cut, label (liquidated after it)."""
    latest = tx.agg(F.max("ts_ms")).collect()[0][0]
    if latest is None:
        return build_wallet_features(tx).withColumn("label", F.lit(0.0))
    cut = latest - horizon_days * MS_PER_DAY
    history = tx.filter(F.col("ts_ms") < F.lit(cut))
    future = tx.filter((F.col("ts_ms") >= F.lit(cut)) & F.col("walletaddress").isNotNull())
    labels = future.groupBy("walletaddress").agg(
        F.max((F.col("action") == "liquidationcall").cast("double")).alias("label")
    )
    feats = build_wallet_features(history)
    return feats.join(labels, "walletaddress", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def _signed_log(c: str):
    x = F.col(f"`{c}`").cast("double")
    return (F.signum(x) * F.log1p(F.abs(x))).alias(c)


def fit_liquidation_score(table: DataFrame, seed: int = 42) -> tuple[DataFrame, float | None]:
    """Scores for every wallet of ``table`` and the held-out area under ROC."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    holdout = F.pmod(F.xxhash64("walletaddress"), F.lit(HOLDOUT_BUCKETS)) == 0
    prepared = table.select("walletaddress", "label", *[_signed_log(c) for c in FEATURE_COLUMNS]).withColumn(
        "is_holdout", holdout
    )
    train = prepared.filter(~F.col("is_holdout"))
    if train.filter(F.col("label") > 0).isEmpty() or train.filter(F.col("label") == 0).isEmpty():
        scored = prepared.select(
            "walletaddress", "label", F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("int").alias("score"), "is_holdout",
        )
        return scored, None
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    predicted = model.transform(prepared)
    prob = vector_to_array(F.col("probability"))[1]
    scored = predicted.select(
        "walletaddress",
        "label",
        prob.alias("probability"),
        F.bround((F.lit(1.0) - prob) * 1000, 0).cast("int").alias("score"),
        "is_holdout",
    )
    test = predicted.filter(F.col("is_holdout"))
    auc = None
    if not test.filter(F.col("label") > 0).isEmpty() and not test.filter(F.col("label") == 0).isEmpty():
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    return scored, auc
