"""Near-duplicates by SimHash and a self-join of a binary trie.

A text's fingerprint has the majority of each bit over the hashes of its word
shingles.  Fingerprints that differ in few bits are found by walking a binary
trie of all fingerprints against itself: a pair of nodes leads to the pairs of
their children, adding a bit where the children differ, and is left as soon as
more bits differ than allowed.

To spread the walk over tasks, the 64 bits are cut into one band more than bits
may differ.  Any two linked fingerprints agree in at least one whole band, so
for each band there is a trie that has its bits first, in which only pairs that
agree in them are followed.  A task gets the fingerprints below one pair of
nodes (at first a node with itself).  Pairs with too many fingerprints for a
task are split into the pairs of their descendants, however often it takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import text_bytes, written
from ledgerscore.llm.components import components

#: Trie levels that one split goes down.
STEP = 4


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text lower-cased in A-Z; 0 without words, one shingle with few."""
    words = text.lower().split()  # of bytes: splits at space and tab to carriage return
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    width = min(shingle_words, len(words))
    starts = [0, *ends]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in zip(starts, ends[width - 1 :])], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part : part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``fingerprint`` (the 64 bits as a long) of every row."""
    source = text_bytes(docs, id_col, text_col)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words, seed) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return source.mapInArrow(digest, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_pairs(values: np.ndarray, first: tuple[int, int, int, int], depth: int, differing: int, most: int, band: int, chunk: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs in sorted ``values`` that differ in at most ``most`` bits, none in the first ``band``.

    Walks down from one pair of trie nodes at ``depth``, given as two ranges
    ``first`` of ``values`` that differ in ``differing`` bits so far.  Node pairs
    wait on a stack in chunks, so memory stays bounded however many there are.
    """
    stack = [(depth, np.array([[*first, differing]], np.int64))] if first[0] < first[1] and first[2] < first[3] else []
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > chunk:
            stack += [(depth, pairs[i : i + chunk]) for i in range(0, len(pairs), chunk)]
            continue
        a0, a1, b0, b1, bits = pairs.T
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            apart = values[i] ^ values[j]
            near = (i != j) & (np.bitwise_count(apart) <= most)
            if band:
                near &= apart >> np.uint64(64 - band) == 0
            if near.any():
                yield i[near], j[near]
            a0, a1, b0, b1, bits = pairs[~single].T
        if not len(a0) or depth == 64:
            continue
        # Where a node's second child begins: the first value with the next bit set.
        shift = np.uint64(63 - depth)
        split = lambda low: np.searchsorted(values, ((values[low] >> shift) | np.uint64(1)) << shift)
        a_mid, b_mid = np.minimum(split(a0), a1), np.minimum(split(b0), b1)
        same, room = (a0 == b0) & (a1 == b1), (bits < most) & (depth >= band)
        children = [
            np.stack([a0, a_mid, b0, b_mid, bits], 1),
            np.stack([a_mid, a1, b_mid, b1, bits], 1),
            np.stack([a0, a_mid, b_mid, b1, bits + 1], 1)[room],
            np.stack([a_mid, a1, b0, b_mid, bits + 1], 1)[room & ~same],
        ]
        below = np.concatenate(children)
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        if len(below):
            stack.append((depth + 1, below))


def _forest(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each position the smallest one that the pairs connect it with."""
    root = np.arange(count)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(distinct: DataFrame, most: int = 3, task_rows: int = 100_000) -> DataFrame:
    """Links a, b that connect exactly the fingerprints (``fingerprint`` long, distinct) within ``most`` bits.

    Fingerprints of one task that are connected are linked to the smallest of
    them, not pair by pair.
    """
    bands = most + 1
    width = 64 // bands
    rows = distinct.count()
    depth = min(width, STEP * -(-max(0, (rows // 2000).bit_length()) // STEP))
    turned = F.when(F.col("turn") == 0, F.col("fingerprint")).otherwise(
        F.expr("shiftleft(fingerprint, turn)").bitwiseOR(F.expr("shiftrightunsigned(fingerprint, 64 - turn)"))
    )
    top = F.expr(f"shiftrightunsigned(value, {64 - depth})") if depth else F.lit(0).cast("long")
    todo = distinct.select("fingerprint", F.explode(F.array(*[F.lit(i * width) for i in range(bands)])).alias("turn"))
    todo = todo.select("turn", turned.alias("value")).select("turn", F.lit(depth).alias("depth"), top.alias("a"), top.alias("b"), "value")
    node, ready = ["turn", "depth", "a", "b"], []
    while True:
        # Node pairs with too many rows for one task go down by a few levels.
        large = written(todo.groupBy(*node).count().where(F.col("count") > task_rows).select(*node), "trie-splits")
        if depth + STEP > 64 or large.isEmpty():
            ready.append(todo)
            break
        ready.append(todo.join(large, node, "left_anti"))
        own = F.expr(f"shiftrightunsigned(value, {64 - depth})") if depth else F.lit(0).cast("long")
        child = F.expr(f"shiftrightunsigned(value, {64 - depth - STEP}) & {(1 << STEP) - 1}")
        other = F.col("a").bitwiseXOR(F.col("b")).bitwiseXOR(own)
        masks = range(1 << min(STEP, max(0, depth + STEP - width)))  # bits of the band never differ
        down = lambda prefix, bits: F.shiftleft(prefix, STEP).bitwiseOR(bits)
        todo = (
            todo.join(large, node, "left_semi")
            .withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) + F.bit_count("mask") <= most)
            .select("turn", F.lit(depth + STEP).alias("depth"), down(own, child).alias("p"), down(other, child.bitwiseXOR(F.col("mask"))).alias("q"), "value")
            .select("turn", "depth", F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), "value")
        )
        todo, depth = written(todo, "trie-nodes"), depth + STEP
    units = ready[0]
    for more in ready[1:]:
        units = units.unionByName(more)

    def join(table: pa.Table) -> pa.Table:
        turn, depth, a, b = (table.column(c)[0].as_py() for c in node)
        values = np.sort(table.column("value").to_numpy().view(np.uint64))
        shift = np.uint64(64 - depth)
        cut = lambda prefix: tuple(np.searchsorted(values >> shift, [prefix, prefix + 1])) if depth else (0, len(values))
        root = _forest(len(values), close_pairs(values, (*cut(a), *cut(b)), depth, (a ^ b).bit_count(), most, width))
        linked = np.flatnonzero(root != np.arange(len(values)))
        back = lambda v: ((v >> np.uint64(turn)) | (v << np.uint64(64 - turn)) if turn else v).view(np.int64)
        return pa.table({"a": back(values[linked]), "b": back(values[root[linked]])})

    return units.groupBy(*node).applyInArrow(join, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, most: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", task_rows: int = 100_000
) -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    Rows whose fingerprints differ in at most ``most`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  A null or empty text has fingerprint 0 and is linked like any
    other; so are repeated rows.  An empty table gives no rows.
    """
    rows = written(fingerprints(docs, shingle_words, seed, id_col, text_col), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    distinct = written(distinct, "distinct-fingerprints")
    linked = components(written(near_links(distinct.select("fingerprint"), most, task_rows), "near-links"))
    classes = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = written(classes.join(least, "component").select("fingerprint", "component_id"), "near-classes")
    # Copies share a fingerprint, so a key can be hot: both sides are stored and Spark can split the join.
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; all columns stay.

    Rows without an id form components like others but can't be the smallest
    while another row has one.  Of rows that repeat the id, one stays.
    """
    marked = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    ids = written(marked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count("*").alias("rows")), "near-kept")
    rows = docs.select(F.struct("*").alias("_row"), F.col(f"`{id_col}`").alias("_id"))
    kept = rows.join(ids.select(F.col("doc_id").alias("_kept")), F.col("_id").eqNullSafe(F.col("_kept")), "left_semi")
    kept = kept if ids.where("rows > 1").isEmpty() else kept.dropDuplicates(["_id"])
    return kept.select("_row.*")
