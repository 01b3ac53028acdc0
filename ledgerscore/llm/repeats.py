"""Removal of long strings that occurred before, by ranking text positions at growing lengths.

A byte goes when a string of ``length`` bytes that covers it also starts at an
earlier place: in a document with a smaller id, or earlier in the same one.

As in prefix doubling, positions are ranked by what follows them, first at a
short and then at a longer length, and those that are unique leave in between.
Not every position takes part.  Each string of ``length`` bytes is represented
by one position in it, that with the least hash of the next ``gram`` bytes, so
equal strings have equal representatives; a position stands for all strings
around it that chose it, and next to all positions leave after the first round.

Each round takes positions that stand for a range of strings:

1. They are grouped by the bytes that all their strings share.  A position for
   which these are unique leaves: so are its strings.
2. The others are grouped by all the bytes that their strings cover.  Of an
   equal group only the first occurrence stays, all others are repeats.
3. Where the first step joins different surroundings, as at the ends of a shared
   passage, the first occurrences go on to the next round with shorter ranges,
   whose strings share more bytes.  In the last round a range is one string.

Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import small_batches, text_bytes, written
from ledgerscore.llm.rolling import SpanHashes, least_in_windows, mixed

_PLACE = ["doc_id", "row", "start"]


_RANGE = {"shared": pa.int64(), "covered": pa.int64(), "start": pa.int64(), "more": pa.int32(), "lead": pa.int32()}


def _ranges(spans: SpanHashes, shared: np.ndarray, chosen: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Columns of the ranges of strings from ``first`` to ``last``, represented by ``chosen``."""
    covered = spans.at(first, last - first + length) + mixed((chosen - first).astype(np.uint64))
    return shared.view(np.int64), covered.view(np.int64), first, last - first, chosen - first


def _table(batch: pa.RecordBatch, counts: list[int], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The ranges of a batch of texts, ``counts`` of them for each."""
    at = pa.array(np.repeat(np.arange(len(counts)), counts))
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(_RANGE)
    ranges = {name: pa.array(c.astype(kind.to_pandas_dtype()), kind) for (name, kind), c in zip(_RANGE.items(), columns)}
    return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(at), "row": batch.column("row").take(at)} | ranges)


def _resolved(ranges: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Repeated bytes (doc_id, row, start, end), and the ranges that a next round has to cut."""
    again = ranges.groupBy("shared").agg(F.count("*").alias("times"), F.min("covered").alias("low"), F.max("covered").alias("high"))
    again = written(again.where("times > 1").select("shared", (F.col("low") != F.col("high")).alias("differing")), "repeats-shared")
    # A passage can be in any number of documents: these joins have no aggregate on top, so Spark can split a hot key.
    ranked = written(ranges.join(again, "shared"), "repeats-ranked")
    place = F.struct(*_PLACE)
    first = ranked.groupBy("shared", "covered").agg(F.min(place).alias("first"), *[F.max(c).alias(c) for c in ("more", "lead", "differing")])
    first = written(first, "repeats-first")
    later = ranked.join(first.select("shared", "covered", "first"), ["shared", "covered"]).where(place > F.col("first"))
    return written(later.select("doc_id", "row", "start", (F.col("start") + F.col("more") + length).alias("end")), "repeats"), first.where("differing").select("first.*", "more", "lead")


def _representatives(length: int, gram: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, parts = [], []
            for text in batch.column("text"):
                codes = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if len(codes) < length:
                    counts.append(0)
                    continue
                spans = SpanHashes(codes)
                grams = spans.all(gram)
                chosen, first, last = least_in_windows(grams, length - gram + 1)
                counts.append(len(chosen))
                parts.append(_ranges(spans, grams[chosen], chosen, first, last, length))
            yield _table(batch, counts, parts)

    return choose


def _shorter_ranges(length: int, width: int):
    """Cuts ranges of strings at every ``width``-th distance from the position that represents them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            counts, parts = [], []
            for text, wanted in zip(batch.column("text"), batch.column("found")):
                spans = SpanHashes(np.frombuffer(text.as_buffer(), np.uint8))
                start, more, lead = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in wanted.values.flatten())
                chosen, far, near = start + lead, lead // width, (lead - more) // width
                pieces = far - near + 1
                of = np.repeat(np.arange(len(start)), pieces)
                block = near[of] + np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                chosen, start, last = chosen[of], start[of], (start + more)[of]
                shared = spans.at(chosen - block * width, length - width + 1)
                counts.append(len(of))
                parts.append(_ranges(spans, shared, chosen, np.maximum(start, chosen - block * width - width + 1), np.minimum(last, chosen - block * width), length))
            yield _table(batch, counts, parts)

    return cut


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("found").to_pylist()):
            text, kept, end, merged = text.as_py(), hashlib.sha256(), 0, []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            for a, b in merged:
                kept.update(text[end:a])
                end = b
            kept.update(text[end:])
            rows.append((len(text), merged, kept.hexdigest()))
        size, merged, sha = zip(*rows)
        pairs = pa.array([[{"start": a, "end": b} for a, b in m] for m in merged], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), pairs, pa.array(sha)], ["doc_id", "n_bytes", "removed", "kept_sha256"])


def repeated_spans(docs: DataFrame, length: int = 100, gram: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, ``removed`` (maximal runs of repeated bytes, start and end) and the SHA-256 of the rest.

    One row per input row.  A null or empty text, like any shorter than
    ``length``, has no repeats.  Rows that share an id are ordered by a hash of
    their text; rows equal in both are one document and don't repeat each other.
    """
    source = text_bytes(docs, id_col, text_col).withColumn("row", F.xxhash64("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row long, shared long, covered long, start long, more int, lead int"
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row"))

    def with_text(rows: DataFrame, how: str, *columns: str) -> DataFrame:
        found = rows.groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_list(F.struct(*columns)).alias("found"))
        return source.join(found, same, how).select("doc_id", "row", "text", "found")

    spans, open_ranges = _resolved(source.mapInArrow(_representatives(length, gram), schema), length)
    for width in (8, 1):
        shorter = with_text(open_ranges, "inner", "start", "more", "lead").mapInArrow(_shorter_ranges(length, width), schema)
        more_spans, open_ranges = _resolved(written(shorter, "repeats-ranges"), length)
        spans = spans.unionByName(more_spans)
    return with_text(spans, "left", "start", "end").mapInArrow(_cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept_sha256 string")
