"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of fixed size.  Equal blocks get the same integer
name and different blocks get different ones; then pairs of adjacent names are
named the same way, until one name is left for the whole text.  Two texts have
the same final name exactly when they are equal.

Blocks are named by sorting them by (hash, content): a name is the block's
64-bit hash with its rank among the different blocks that share this hash.
Such ranks above 0 are next to never needed, but contents are always compared
to find out, so names never collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.llm.common import text_bytes, written

_BLOCKS = "doc_id {id}, row long, sha string, blocks int, pos int, hash long, block binary"


def _cut(block_bytes: int, hash_bits: int, keep_content: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [], [], [])
            for i, text in enumerate(batch.column("text")):
                text = text.as_py().lower()  # of bytes: A-Z only
                sha, count = hashlib.sha256(text).hexdigest(), max(1, -(-len(text) // block_bytes))
                for pos in range(count):
                    block = text[pos * block_bytes : (pos + 1) * block_bytes]
                    name = (xxhash.xxh3_64_intdigest(block) >> (64 - hash_bits)) - (1 << (hash_bits - 1))
                    for column, value in zip(rows, (i, sha, count, pos, name, block if keep_content else None)):
                        column.append(value)
            at = pa.array(rows[0], pa.int64())
            columns = [batch.column("doc_id").take(at), batch.column("row").take(at), *map(pa.array, rows[1:], (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "sha", "blocks", "pos", "hash", "block"])

    return cut


def _named(rows: DataFrame, contents: DataFrame, key: list[str], rejoin: DataFrame | None = None) -> DataFrame:
    """Adds ``tie``, the rank of a row's ``key`` among the different keys with its ``hash``.

    ``contents`` has ``hash`` and ``key`` of every row.  ``rejoin``, where
    given, is ``rows`` with the key columns, read only when hashes clash.
    """
    different = contents.select("hash", *key).distinct()
    clashes = written(different.groupBy("hash").count().where("count > 1").select("hash"), "name-clashes")
    if clashes.isEmpty():
        return rows.withColumn("tie", F.lit(0))
    ranks = (
        different.join(clashes, "hash", "left_semi")
        .withColumn("tie", F.row_number().over(Window.partitionBy("hash").orderBy(*key)) - 1)
        .select(F.col("hash").alias("_hash"), *[F.col(c).alias(f"_{c}") for c in key], "tie")
    )
    rows = rows if rejoin is None else rejoin
    same = F.col("hash") == F.col("_hash")
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(ranks, same, "left").drop("_hash", *[f"_{c}" for c in key]).withColumn("tie", F.coalesce("tie", F.lit(0)))


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 16384, hash_bits: int = 64) -> DataFrame:
    """Identity of every row's text, lower-cased in A-Z only: doc_id, row, sha, blocks, hash, tie.

    Texts are equal exactly when ``blocks``, ``hash`` and ``tie`` are.  A null
    text counts as empty.  ``row`` is a hash of the text as it stands, ``sha``
    the SHA-256 of the lower-cased text; with the id it tells the rows of long
    texts apart while their blocks are named.
    ``hash_bits`` below 64 makes clashes common, for tests.
    """
    source = text_bytes(docs, id_col, text_col).withColumn("row", F.xxhash64("text"))
    schema = _BLOCKS.format(id=source.schema["doc_id"].dataType.simpleString())
    with_content = source.mapInArrow(_cut(block_bytes, hash_bits, True), schema)
    without = source.mapInArrow(_cut(block_bytes, hash_bits, False), schema).drop("block")
    names = written(_named(without, with_content, ["block"], with_content).select("doc_id", "row", "sha", "blocks", "pos", "hash", "tie"), "block-names")
    done = names.where("blocks = 1")
    width = names.agg(F.max("blocks")).first()[0] or 1
    columns = ["doc_id", "row", "sha", "blocks", "hash", "tie"]
    if width == 1:
        return done.select(*columns)
    active = names.where("blocks > 1")
    while width > 1:
        pairs = (
            active.groupBy("doc_id", "sha", "blocks", F.expr("pos div 2").cast("int").alias("pos"))
            .agg(*[F.max(F.when(F.col("pos") % 2 == side, F.col(c))).alias(f"{c}{side}") for side in (0, 1) for c in ("hash", "tie")])
        )
        key = ["hash0", "tie0", "hash1", "tie1"]
        pairs = written(pairs.withColumn("hash", F.shiftright(F.xxhash64(*key), 64 - hash_bits)), "name-pairs")
        active = written(_named(pairs, pairs, key).select("doc_id", "sha", "blocks", "pos", "hash", "tie"), "pair-names")
        width = -(-width // 2)
    # Rows that repeat a document have the same blocks; their pairs were named once.
    rows = names.where("blocks > 1 and pos = 0").select(F.col("doc_id").alias("_id"), "row", F.col("sha").alias("_sha"))
    long_texts = active.join(rows, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("sha") == F.col("_sha")))
    return done.select(*columns).unionByName(long_texts.select(*columns))


def _marked(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    copy = F.row_number().over(Window.partitionBy("doc_id", "sha").orderBy("row"))
    names = written(name_texts(docs, id_col, text_col, **options).withColumn("copy", copy), "text-names")
    key = ["blocks", "hash", "tie"]
    groups = written(names.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    # A group can be huge: both sides are stored, so that Spark can split this join where a key is hot.
    return names.join(groups, key).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: which document of its group of equal texts stays.

    The largest id of a group stays (``keep_id``); ``kept`` marks its row, one
    only where rows repeat both id and text.  ``group_size`` counts rows,
    repeated ones too.  Of a group in which no row has an id, one row is kept.
    An empty table gives no rows.
    """
    return _marked(docs, id_col, text_col, **options).select("doc_id", "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with only the row that :func:`mark_duplicates` keeps of each group; all columns stay."""
    marked = written(_marked(docs, id_col, text_col, **options).select("doc_id", "row", "copy", "kept"), "kept-texts")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    kept = marked.where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("row").alias("_kept_row"))
    rows = docs.select(F.struct("*").alias("_doc"), F.col(f"`{id_col}`").alias("_id"), F.xxhash64(text).alias("_row"))
    left = rows.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_row") == F.col("_kept_row")), "left_semi")
    if not marked.where("copy > 1").isEmpty():
        left = left.dropDuplicates(["_id", "_row"])
    return left.select("_doc.*")
