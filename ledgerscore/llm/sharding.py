"""Sharding by weighted rendezvous hashing.

Every shard draws a pseudorandom score for a record from the record's key and
the shard's own number; the record goes to the shard with the best score.
Adding a shard therefore moves only the records that the new shard wins, and
removing one moves only its own.  Dividing the exponential draw by the shard's
weight gives each shard a share of the records in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import running_start, written


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (0 to ``len(weights) - 1``) of a record key.

    A null key is a key like any other.  A shard of weight 0 gets nothing.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_min(F.array(*draws))["shard"]


def shard_documents(
    docs: DataFrame,
    weights: Sequence[float],
    grown_weights: Sequence[float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shard, slot and size of every document, one row per input row.

    ``size`` is the text's UTF-8 bytes (0 for null) plus 8 for the key,
    ``slot`` numbers a shard's rows from 0 without gaps, ``grown_shard`` is the
    shard under ``grown_weights`` (null when not given).  Rows that repeat a key
    share a shard and get slots of their own.  An empty table gives no rows.
    """
    key, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")
    sized = docs.select(
        key.alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        (rendezvous_shard(key, grown_weights) if grown_weights else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return running_start(written(sized, "shards"), "shard", "doc_id", name="slot")
