"""Byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of a text's prefix ends in exactly one token, and a sequence of
tokens is an encoding exactly when each adjacent pair is: when encoding the
pair's own bytes gives the pair back.  So one pass over the text finds, for
every prefix, the tokens that end there (matches of an automaton that links
each match to its longest suffix), and stores the one that is compatible with
the last token of the prefix before it.  Following those entries back from the
end gives the ids that merging pairs by rank would give, in linear time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.common import small_batches, texts

#: How byte-level tokenizers split a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Split parts whose ids are remembered at once.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder(dict):
    """Encodes and decodes texts with a byte-level vocabulary file of the tokenizers format.

    As a dictionary it maps a split part of a text to its ids.
    """

    def __init__(self, vocabulary: str) -> None:
        spec, letters = json.loads(vocabulary), byte_letters()
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.bytes_of = {i: as_bytes(token) for token, i in model["vocab"].items()}
        self.id_of = {token: i for i, token in self.bytes_of.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(self.id_of[as_bytes(a)], self.id_of[as_bytes(b)]): r for r, (a, b) in enumerate(pairs)}
        self.merged = {pair: self.id_of[self.bytes_of[pair[0]] + self.bytes_of[pair[1]]] for pair in self.rank}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.split = regex.compile(SPLIT)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.matches = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            self.matches.add_word(token.decode("latin-1"), (len(token), i))
        self.matches.make_automaton()

    def merge(self, data: bytes) -> list[int]:
        """Ids of a short text by the definition: the pair of lowest rank merges first."""
        ids = [self.id_of[bytes([b])] for b in data]
        while len(ids) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == len(self.rank):
                break
            ids[at : at + 2] = [self.merged[ids[at], ids[at + 1]]]
        return ids

    def fits(self, left: int, right: int) -> bool:
        """Whether an encoding can have ``right`` just after ``left``."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > REMEMBERED:
                self.compatible.clear()
            known = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
            self.compatible[left, right] = known
        return known

    def __missing__(self, part: str) -> list[int]:
        data = part.encode()
        whole = self.id_of.get(data)
        if whole is not None and self.merge(data) == [whole]:
            ids = [whole]
        else:
            last: list[int] = [-1] * (len(data) + 1)  # the last token of each prefix
            length = [0] * (len(data) + 1)
            for end, (size, token) in self.matches.iter(data.decode("latin-1")):
                end += 1
                if last[end] < 0 and (end == size or last[end - size] >= 0 and self.fits(last[end - size], token)):
                    last[end], length[end] = token, size
            ids, end = [], len(data)
            while end:
                ids.append(last[end])
                end -= length[end]
            ids.reverse()
        if len(part) <= 64:
            self[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if len(self) > REMEMBERED:
            self.clear()
        ids: list[int] = []
        for i, run in enumerate(self.special_split.split(text) if self.special_split else [text]):
            if i % 2:
                ids.append(self.special[run])
            elif run:
                ids.extend(chain.from_iterable(map(self.__getitem__, self.split.findall(run))))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_encoders: dict[str, BytePairEncoder] = {}


def _encoder(vocabulary: str) -> BytePairEncoder:
    """One encoder per vocabulary and worker process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = BytePairEncoder(vocabulary)
    return _encoders[key]


def read_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file at ``path`` on the driver, for every executor; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", checked: bool = False) -> DataFrame:
    """doc_id and ``ids``, the token ids of every whole text.

    ``checked`` adds ``round_trip``, whether decoding the ids gives the text back.

    A null or empty text has no ids.  Text that spells a special token becomes
    that token.  Repeated rows are encoded each; an empty table gives no rows.
    """
    source, vocabulary = texts(docs, id_col, text_col), read_vocabulary(docs.sparkSession, vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in small_batches(batches):
            every = batch.column("text").to_pylist()
            ids = [encoder.encode(text) for text in every]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if checked:
                columns["round_trip"] = pa.array([encoder.decode(i) == text for i, text in zip(ids, every)], pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", round_trip boolean" * checked)


def decode_documents(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Adds ``text``, the decoded text, to the id and token ids of every row; null ids give an empty text."""
    ids = F.coalesce(encoded[ids_col], F.array().cast("array<int>"))
    source, vocabulary = encoded.select(encoded[id_col].alias("doc_id"), ids.alias("ids")), read_vocabulary(encoded.sparkSession, vocabulary_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in small_batches(batches):
            column = batch.column("ids")
            every, ends = column.values.to_numpy(), column.offsets.to_pylist()
            text = pa.array([encoder.decode(every[a:b].tolist()) for a, b in pairwise(ends)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], ["doc_id", "ids", "text"])

    return source.mapInArrow(decode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
