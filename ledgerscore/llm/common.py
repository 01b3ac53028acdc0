"""Helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.sources.storage import fresh_dir

#: Characters that separate words: space and the controls from tab to carriage return.
WORD_SPACE = "[ \\x09-\\x0D]+"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of every row; a null text counts as empty, other columns go."""
    return docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    )


def text_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``; a null text counts as empty."""
    return texts(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to hold the results of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sized_batches(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``size`` bytes of text in ``column``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage and survives the loss of an executor.  The shuffle files
    of the write go as soon as it is done: nothing reads them again.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, purpose)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters that are not word space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WORD_SPACE))).cast("long")


def running_start(df: DataFrame, group: str, order: str, weight: Column | None = None, name: str = "start") -> DataFrame:
    """Adds the sum of ``weight`` (default 1) over the rows before this one in its group.

    Rows are laid out by a hash of ``order``, then by ``order``.  A group is cut
    into hash buckets whose number and size both grow with the square root of
    the table, so neither the window over a bucket's rows nor the one over a
    group's buckets holds more than a small part of a hot group.  ``df`` is
    read twice and should be a stored table.
    """
    weight = F.lit(1) if weight is None else weight
    buckets = 8 * math.isqrt(df.count()) + 1
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets))).withColumn("_weight", weight.cast("long"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(group, "_bucket")
        .agg(F.sum("_weight").alias("_weight"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_in"), F.coalesce(F.sum("_weight").over(before), F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_before", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_in")))
        .withColumn(name, F.col("_base") + F.col("_before"))
        .drop("_bucket", "_weight", "_before", "_group", "_in", "_base")
    )
