"""Language-model scores by context-tree weighting.

A text is the sequence of its words, lower-cased in A-Z, and one end.  Each word
is coded byte by byte with a space behind it, the end as a line feed, and each
byte as eight binary decisions, in the context of the bytes before it.  Every
context, from none to ``depth`` bytes, has a Krichevsky-Trofimov estimate for
every decision.  The tree of contexts weighs them: a context's own estimate
counts half, its longer contexts together the other half, and how well each has
coded the training texts shifts that balance.  A context that training never
met says nothing, and the longest one that it met decides in its place.

The corpus sets the model's size, so the model is never sent whole to a task.
Documents are dealt into chunks; for each chunk, its different words and byte
strings are joined with their counts and code lengths and meet its documents.
Every chunk has a task of its own, so that no task holds several of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import text_bytes, written

END = b"\n"
_WORD, _STRING = 0, 1


def _strings(words: list[bytes], depth: int, part: int = 1 << 22) -> Iterator[np.ndarray]:
    """Each byte of a text with the ``depth`` bytes before it, as one number; an end precedes the text."""
    codes = np.frombuffer(END * depth + b" ".join([*words, END]), np.uint8)
    for begin in range(0, len(codes) - depth, part):
        piece = codes[begin : begin + part + depth].astype(np.int64)
        keys = piece[: len(piece) - depth]
        for i in range(1, depth + 1):
            keys = (keys << 8) | piece[i : len(piece) - depth + i]
        yield keys


def _word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[begins], np.add.reduceat(counts[order], begins)


class _Tally:
    """Counts of numbers.  Parts of like size are merged as they come, so memory follows the different numbers."""

    def __init__(self, part: int = 1 << 21) -> None:
        self.part, self.size = part, 0
        self.raw: dict[int, list[np.ndarray]] = {0: [], 1: []}
        self.packed: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, weight: int) -> None:
        self.raw[weight].append(keys)
        self.size += len(keys)
        if self.size > self.part:
            self.pack()

    def pack(self) -> None:
        for weight, arrays in self.raw.items():
            if arrays:
                keys, counts = np.unique(np.concatenate(arrays), return_counts=True)
                self.packed.append((keys, (counts * weight).astype(np.int32)))
                arrays.clear()
                while len(self.packed) > 1 and len(self.packed[-2][0]) < 2 * len(self.packed[-1][0]):
                    self.merge()
        self.size = 0

    def merge(self) -> None:
        (keys, counts), (more, of_more) = self.packed.pop(), self.packed.pop()
        self.packed.append(_summed(np.concatenate([keys, more]), np.concatenate([counts, of_more])))

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.pack()
        while len(self.packed) > 1:
            self.merge()
        return self.packed[0] if self.packed else (np.zeros(0, np.int64), np.zeros(0, np.int32))


class _Lookup:
    """Values of numbers, whose positions a table has by a hash; a search finds those whose place another one took."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.at = np.zeros(1 << bits, np.int32)
        self.at[self._places(self.keys)] = np.arange(len(keys), dtype=np.int32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.at[self._places(keys)]
        others = np.flatnonzero(self.keys[at] != keys)
        at[others] = np.searchsorted(self.keys, keys[others])
        return self.values[at]


def _log_gamma(x, maths):
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series eight steps up."""
    up = x + 8
    steps = x
    for i in range(1, 8):
        steps = steps * (x + i)
    return (up - 0.5) * maths.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) - 1 / (360 * up * up * up) - maths.log(steps)


def _weigh(n0, n1, longer, maths):
    """A context's estimate of a one, the weight of that estimate, and the log probability of all it has seen.

    ``longer`` is the log probability by its longer contexts, None if it has
    none.  Works on columns and on arrays: ``maths`` is the module with their functions.
    """
    own = _log_gamma(n0 + 0.5, maths) + _log_gamma(n1 + 0.5, maths) - _log_gamma(n0 + n1 + 1, maths) - math.log(math.pi)
    estimate = (n1 + 0.5) / (n0 + n1 + 1)
    if longer is None:
        return estimate, own * 0 + 1, own
    apart = maths.abs(own - longer)
    both = (own + longer + apart) / 2 + maths.log1p(maths.exp(-apart))
    return estimate, maths.exp(own - both), both - math.log(2)


def _last_bytes(length: int) -> int:
    return (1 << 8 * length) - 1


class _Branch:
    """The tree from contexts of ``top`` bytes to those of ``depth``, for all strings that end in some of the former."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> None:
        symbol = keys & 255
        self.bits = np.stack([(symbol >> (7 - i)) & 1 for i in range(8)])
        nodes, self.at = np.unique(np.stack([(keys >> 8 << 8) + (1 << i) + (symbol >> (8 - i)) for i in range(8)]), return_inverse=True)
        counts, at = np.broadcast_to(counts, self.bits.shape).ravel(), self.at.ravel()
        n1 = np.bincount(at, counts * self.bits.ravel(), len(nodes))
        n0, longer, self.levels = np.bincount(at, counts, len(nodes)) - n1, None, []
        for length in range(depth, top - 1, -1):
            estimate, weight, block = _weigh(n0, n1, longer, np)
            if length == top:
                self.top = {"context": nodes >> 8, "node": nodes & 255, "n0": n0, "n1": n1, "estimate": estimate, "weight": weight, "block": block}
                break
            nodes, up = np.unique(nodes & _last_bytes(length), return_inverse=True)
            self.levels.append((up, n0 + n1 > 0, estimate, weight))
            n0, n1, longer = (np.bincount(up, c, len(nodes)) for c in (n0, n1, block))

    def code_lengths(self, sure: np.ndarray, left: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log10 probability of each string's last byte, from what its context of ``top`` bytes has decided."""
        for up, seen, estimate, weight in reversed(self.levels):
            sure, left, ends = sure[up], left[up], ends[up]
            sure, left, ends = np.where(seen, sure + left * weight * estimate, ends), np.where(seen, left * (1 - weight), 0), np.where(seen, sure + left * estimate, ends)
        one = ends[self.at]
        return np.log10(np.where(self.bits == 1, one, 1 - one)).sum(axis=0)


def code_lengths(strings: DataFrame, depth: int, task_rows: int = 200_000) -> DataFrame:
    """``value``, the log10 probability of each string's last byte after the ones before it.

    ``strings`` is a stored table with ``key`` (``depth`` + 1 bytes as a number)
    and ``count`` (how often training has it, 0 for strings that are only to be
    scored).  The two longest levels of the tree are weighed branch by branch: a
    branch has at most the 2**24 strings that three free bytes allow, and a task
    gets branches with ``task_rows`` strings on average.  The levels above them
    are far smaller tables.
    """
    top = max(depth - 2, 0)
    tasks = strings.count() // task_rows + 1
    task = lambda context: F.pmod(F.xxhash64(context.bitwiseAND(F.lit(_last_bytes(top)))), F.lit(tasks)).cast("int").alias("task")
    dealt = strings.select(task(F.shiftright("key", 8)), "key", "count").repartitionById(tasks, "task")

    def branch(table: pa.Table) -> _Branch:
        return _Branch(table.column("key").to_numpy(), table.column("count").to_numpy(), depth, top)

    summary = "context long, node long, n0 double, n1 double, estimate double, weight double, block double"
    levels = [written(dealt.groupBy("task").applyInArrow(lambda table: pa.table(branch(table).top), summary), "context-level")]
    for length in range(top - 1, -1, -1):
        shorter = F.col("context").bitwiseAND(F.lit(_last_bytes(length)))
        level = levels[-1].groupBy(shorter.alias("context"), "node").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("block").alias("longer"))
        weighed = _weigh(F.col("n0"), F.col("n1"), F.col("longer"), F)
        levels.append(written(level.select("context", "node", "n0", "n1", *[c.alias(n) for c, n in zip(weighed, ("estimate", "weight", "block"))]), "context-level"))
    # From the shortest context to the longest: what is decided so far, the weight left, and the estimate if it ends here.
    path = levels[-1].select("context", "node", (F.col("weight") * F.col("estimate")).alias("sure"), (1 - F.col("weight")).alias("left"), F.col("estimate").alias("ends"))
    for length in range(1, top + 1):
        seen = F.col("n0") + F.col("n1") > 0
        parent = path.select(F.col("context").alias("_context"), F.col("node").alias("_node"), "sure", "left", "ends")
        here = levels[top - length].join(parent, (F.col("context").bitwiseAND(F.lit(_last_bytes(length - 1))) == F.col("_context")) & (F.col("node") == F.col("_node")))
        path = here.select(
            "context",
            "node",
            F.when(seen, F.col("sure") + F.col("left") * F.col("weight") * F.col("estimate")).otherwise(F.col("ends")).alias("sure"),
            F.when(seen, F.col("left") * (1 - F.col("weight"))).otherwise(0.0).alias("left"),
            F.when(seen, F.col("sure") + F.col("left") * F.col("estimate")).otherwise(F.col("ends")).alias("ends"),
        )

    def finish(table: pa.Table, path: pa.Table) -> pa.Table:
        found = branch(table)
        context, node, *decided = (path.column(c).to_numpy() for c in ("context", "node", "sure", "left", "ends"))
        order = np.argsort(context << 8 | node)  # as the branch has them
        return pa.table({"key": table.column("key"), "value": found.code_lengths(*(c[order] for c in decided))})

    above = path.select(task(F.col("context")), "context", "node", "sure", "left", "ends").repartitionById(tasks, "task")
    return dealt.groupBy("task").cogroup(above.groupBy("task")).applyInArrow(finish, "key long, value double")


def score_texts(docs: DataFrame, training: Column, depth: int = 5, chunk_bytes: int = 24 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``training`` (of ``doc_id``) holds.

    Columns: doc_id, training, n_bytes (coded bytes), n_tokens (words and the
    end), n_known (tokens that training has), train_tokens, ``base_score`` (sum
    of log10((count + 1) / (train_tokens + different tokens + 1)) over the
    tokens) and ``score``; ``-score / n_bytes`` is the code length per byte.  A
    null or empty text is an end alone.  Repeated rows are scored, and learned
    from, each.  Without training rows all bytes are equally likely.
    """
    source = text_bytes(docs, id_col, text_col)
    chunks = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1
    dealt = source.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"), "doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text").repartitionById(chunks, "chunk")

    def gather(table: pa.Table) -> pa.Table:
        words, strings = {False: Counter(), True: Counter()}, _Tally()
        for text, learn in zip(table.column("text"), table.column("training").to_pylist()):
            tokens = text.as_py().lower().split()
            words[learn].update(tokens)
            words[learn][END] += 1
            for keys in _strings(tokens, depth):
                strings.add(keys, int(learn))
        every = [*words[True], *(w for w in words[False] if w not in words[True])]
        keys, counts = strings.total()
        return pa.table(
            {
                "chunk": pa.array(np.full(len(every) + len(keys), table.column("chunk")[0].as_py(), np.int32)),
                "kind": pa.array(np.repeat(np.array([_WORD, _STRING], np.int8), [len(every), len(keys)])),
                "key": pa.array(np.concatenate([np.fromiter(map(_word_key, every), np.int64, len(every)), keys])),
                "count": pa.array(np.concatenate([np.fromiter((words[True][w] for w in every), np.int64, len(every)), counts])),
            }
        )

    seen = written(dealt.groupBy("chunk").applyInArrow(gather, "chunk int, kind byte, key long, count long"), "model-seen")
    totals = written(seen.groupBy("kind", "key").agg(F.sum("count").alias("count")), "model-counts")
    words = totals.where(F.col("kind") == _WORD)
    tokens, different = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    lengths = code_lengths(totals.where(F.col("kind") == _STRING).select("key", "count"), depth)
    values = words.select("kind", "key", F.col("count").cast("double").alias("value")).union(lengths.select(F.lit(_STRING).cast("byte"), "key", "value"))
    known = seen.select("chunk", "kind", "key").join(written(values, "model-values"), ["kind", "key"]).select("chunk", "kind", "key", "value").repartitionById(chunks, "chunk")

    def score(table: pa.Table, model: pa.Table) -> pa.Table:
        kind, key, value = (model.column(c).to_numpy() for c in ("kind", "key", "value"))
        length_of = _Lookup(key[kind == _STRING], value[kind == _STRING])
        count_of = dict(zip(key[kind == _WORD].tolist(), value[kind == _WORD].tolist()))
        count_of_word: dict[bytes, float] = {}
        rows = []
        for text in table.column("text"):
            found = [*text.as_py().lower().split(), END]
            for word in set(found).difference(count_of_word):
                count_of_word[word] = count_of[_word_key(word)]
            counts = np.fromiter(map(count_of_word.__getitem__, found), np.float64, len(found))
            total, size = 0.0, 0
            for keys in _strings(found[:-1], depth):
                total += length_of(keys).sum()
                size += len(keys)
            base = np.log10(counts + 1).sum() - len(found) * math.log10(tokens + different + 1)
            rows.append((size, len(found), int((counts > 0).sum()), float(base), float(total)))
        columns = dict(zip(("n_bytes", "n_tokens", "n_known", "base_score", "score"), map(pa.array, zip(*rows))))
        return pa.table({"doc_id": table.column("doc_id"), "training": table.column("training")} | columns)

    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, training boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double"
    scored = dealt.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
