"""Whitening of embeddings with distributed block matrices.

Vectors are rounded to whole steps of ``1 / scale`` first, so that counts, sums
and deviations are exact.  The different vectors, less their mean, become an
indexed row matrix and then a block matrix.  Its transpose times itself is the
scatter, whose eigenvectors are found on the driver: it has one row and column
for each dimension.  The block matrix times the whitening matrix projects the
vectors, and every row takes the values of its vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import running_start, written

#: Values in one block, 2 MB, and blocks that one task multiplies.
BLOCK_VALUES, TASK_BLOCKS = 1 << 18, 8


def whole_steps(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``steps`` (array of long) of the rows whose vector has only finite entries."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return vectors.where(vector.isNotNull() & finite).select(F.col(f"`{id_col}`").alias("vec_id"), F.transform(vector, lambda c: F.floor(c * scale)).alias("steps"))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """Transpose of ``rows`` times ``rows``.

    The inner dimension is as long as the table, so it is dealt over tasks,
    which Python's ``multiply`` has no argument for.
    """
    splits = -(-rows.numRowBlocks // TASK_BLOCKS)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _squared_deviation(steps: Column, count: int, sums: list[int]) -> Column:
    apart = F.zip_with(steps, F.lit(sums).cast("array<decimal(38,0)>"), lambda x, s: (x * F.lit(count)).cast("decimal(38,0)") - s)
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every row's vector on the leading principal components, each scaled to variance one.

    Columns: vec_id, ``whitened`` (array, one value per component by falling
    variance), ``explained`` (array, each component's share of the variance),
    ``n`` (different vectors), ``deviation`` (exact sum over the dimensions of
    (n * steps - sum of steps) ** 2) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity at most).

    The fit takes each different vector once, however many rows have it.  Rows
    whose vector is null or has a null or non-finite entry are left out.  A
    component along which nothing varies has null values.  There are no more
    components than dimensions, and none in an empty table, which gives no
    rows.  Vectors of unequal length raise a ValueError.
    """
    rows = written(whole_steps(vectors, scale, id_col, vector_col), "vectors")
    least, most = rows.agg(F.min(F.size("steps")), F.max(F.size("steps"))).first()
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} entries")
    width = most or 0
    different = written(rows.select("steps").distinct().withColumn("table", F.lit(0)), "different-vectors")
    totals = different.select(F.posexplode("steps")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    if not totals:
        columns = ("array<double>", "whitened"), ("array<double>", "explained"), ("long", "n"), ("decimal(38,0)", "deviation"), ("double", "identity_error")
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for kind, name in columns]).where("false")
    sums, count = [int(r[1]) for r in totals], totals[0][2]
    numbered = written(running_start(different, "table", "steps", name="index").select("index", "steps"), "numbered-vectors")

    centred = F.zip_with("steps", F.lit([s / count for s in sums]), lambda x, mean: x - mean)
    indexed = MLUtils.convertVectorColumnsFromML(numbered.select("index", array_to_vector(centred).alias("vector")), "vector")
    blocks = IndexedRowMatrix(indexed, count, width).toBlockMatrix(max(1, BLOCK_VALUES // width), width)
    scatter = _scatter(blocks) / count
    variances, axes = (found[..., ::-1][..., :components] for found in np.linalg.eigh(scatter))
    varied = variances > max(variances[0], 0) * width * np.finfo(float).eps
    explained = [float(v / np.trace(scatter)) if ok else None for v, ok in zip(variances, varied)]
    turn = Matrices.dense(width, len(variances), (axes / np.sqrt(np.where(varied, variances, 1))).ravel(order="F"))
    whitener = BlockMatrix(rows.sparkSession.sparkContext.parallelize([((0, 0), turn)], 1), width, len(variances))
    projected = blocks.multiply(whitener).toIndexedRowMatrix()
    values = vector_to_array("vector")
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
        "index", F.array(*[values[i] if ok else F.lit(None).cast("double") for i, ok in enumerate(varied)]).alias("whitened")
    )
    fitted = numbered.join(projected, "index").select("steps", "whitened", _squared_deviation(F.col("steps"), count, sums).alias("deviation"))
    fitted = written(fitted, "whitened-vectors")
    pairs = [(i, j) for i in range(len(varied)) for j in range(i, len(varied)) if varied[i] and varied[j]]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]
    error = max(fitted.agg(*errors).first()) if errors else None
    # Many rows can share a vector: both sides are stored, so that Spark can split this join where a key is hot.
    return rows.join(fitted, "steps").select(
        "vec_id",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        F.lit(error).cast("double").alias("identity_error"),
    )
