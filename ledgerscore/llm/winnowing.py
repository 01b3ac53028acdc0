"""Document fingerprints by winnowing.

All k-grams of a text are hashed by a rolling hash, and from every window of
consecutive hashes the least is kept, the rightmost of equal ones, with its
position.  Two texts that share a passage of ``window + gram - 1`` characters
share a kept hash, and no passage shorter than ``gram`` makes them share one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import small_batches
from ledgerscore.llm.rolling import SpanHashes, least_in_windows

GRAM, WINDOW = 6, 12


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes in text order and their positions (code points).

    A window covers at most a third of a text's k-grams, so that a short text
    keeps several hashes, those of the full window among them.  A text shorter
    than ``gram`` has one hash, that of the whole text; so has the empty text.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = SpanHashes(codes).all(min(gram, len(codes)))
    positions = least_in_windows(hashes, max(1, min(window, len(hashes) // 3)))[0]
    return (hashes[positions] >> np.uint64(32)).astype(np.uint32), positions


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common hashes in two sets of kept hashes, from 0 to 1."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def fingerprint_texts(df: DataFrame, text_col: str, compared: Sequence[str] = (), gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Adds ``<text_col>_hashes`` and ``<text_col>_positions``, and ``<other>_hashes`` and ``<other>_likeness`` for each text column in ``compared``.

    Hashes are one string of 8 hexadecimal digits each, in text order.  A null
    text counts as empty.  Text columns themselves are dropped, others stay.
    """
    every = [text_col, *compared]
    kept = [f for f in df.schema.fields if f.name not in every]
    source = df.select(*[F.col(f"`{f.name}`") for f in kept], *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in every])
    added = f"{text_col}_hashes string, {text_col}_positions array<int>" + "".join(f", {c}_hashes string, {c}_likeness double" for c in compared)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = lru_cache(maxsize=4)(lambda text: winnow(text, gram, window))
        digits = lambda hashes: hashes.astype(">u4").tobytes().hex()
        for batch in small_batches(batches):
            rows = []
            for text, *others in zip(*(batch.column(c).to_pylist() for c in every)):
                hashes, positions = chosen(text)
                row = [digits(hashes), positions.astype(np.int32)]
                for other in others:
                    theirs = chosen(other)[0]
                    row += [digits(theirs), likeness(hashes, theirs)]
                rows.append(row)
            types = [pa.string(), pa.list_(pa.int32())] + [pa.string(), pa.float64()] * len(compared)
            columns = [batch.column(i) for i in range(len(kept))] + [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), added])
    names = [f.name for f in kept] + [c.strip().split(" ")[0] for c in added.split(",")]
    return source.mapInArrow(digest, schema)
