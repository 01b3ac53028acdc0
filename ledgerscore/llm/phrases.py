"""Collocations: phrases whose words occur together far more often than apart.

Texts are counted in shards.  Every position gives one n-gram, its word and the
next two of the same piece of text.  From a shard's sorted n-grams an acyclic
automaton of depth three is built, state after state, with each n-gram's count
as the weight of its last arc.  The count of a shorter phrase is the sum of the
weights in the range of n-grams that it begins.

Automata are cut by their first two words into ranges.  For each range those of
all shards are united: equal n-grams become one, their weights are added.  A
phrase is rated by the counts of its parts, which lie in other ranges: the
parts of all phrases are composed with the counts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.llm.common import sized_batches, written

#: Characters that end a piece of text; phrases don't cross them.
PIECE_ENDS = "[.,;:!?\\x0A-\\x0D]+"
_END = "."
#: Columns of one shard's automaton for one range.  ``words`` are the labels that
#: the arcs name by position.  ``first`` and ``second`` are the arcs to states that
#: have ``first_arcs`` and ``second_arcs`` arcs themselves; ``third`` arcs end.
_ARCS = ("first", "first_arcs", "second", "second_arcs", "third", "weight")
_AUTOMATON = "language string, range int, words array<binary>, single array<int>, single_weight array<int>, " + ", ".join(f"{name} array<int>" for name in _ARCS)


def _lists(values: np.ndarray, of: np.ndarray, ranges: int) -> pa.ListArray:
    """``values``, sorted by the range that ``of`` names for each, as one list per range."""
    offsets = np.searchsorted(of, np.arange(ranges + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values.astype(np.int32)))


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where rows differ from the row before in any column."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _automata(language: str, words: pa.Array, tokens: np.ndarray, end: int, starts: int, ranges: int) -> pa.RecordBatch:
    """Automata, one for each range, of the n-grams that begin at the first ``starts`` of ``tokens``.

    ``tokens`` are positions in ``words``; ``end`` parts pieces of text.
    """
    used, tokens = np.unique(np.append(tokens, [end, end]), return_inverse=True)
    words, end = words.take(pa.array(used)), tokens[-1]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.as_py()) for w in words), np.uint64, len(words))
    w1, w2, w3 = tokens[:starts], tokens[1 : starts + 1], tokens[2 : starts + 2]
    counts = np.bincount(w1, minlength=len(words))
    counts[end] = 0
    single = np.flatnonzero(counts)
    single_in = (hashes[single] % ranges).astype(np.int64)
    single, single_in = single[order := np.argsort(single_in, kind="stable")], single_in[order]

    pairs = (w1 != end) & (w2 != end)
    keys, weight = np.unique((w1[pairs] << 42) | (w2[pairs] << 21) | w3[pairs], return_counts=True)
    w1, w2, w3 = keys >> 42, (keys >> 21) & 0x1FFFFF, keys & 0x1FFFFF
    range_of = ((hashes[w1] * np.uint64(0x9E3779B97F4A7C15) + hashes[w2]) % ranges).astype(np.int64)
    order = np.argsort(range_of, kind="stable")  # n-grams stay sorted within a range
    range_of, w1, w2, w3, weight = (c[order] for c in (range_of, w1, w2, w3, weight))
    second = _begins(range_of, w1, w2)
    first = second[_begins(range_of[second], w1[second])]

    labels = np.unique(np.concatenate([r * len(words) + w for r, w in ((single_in, single), (range_of[first], w1[first]), (range_of[second], w2[second]), (range_of, w3))]))
    label_in = labels // len(words)
    offsets = np.searchsorted(label_in, np.arange(ranges))
    named = lambda r, w: np.searchsorted(labels, r * len(words) + w) - offsets[r]
    columns = {
        "language": pa.array([language] * ranges),
        "range": pa.array(np.arange(ranges, dtype=np.int32)),
        "words": _lists(words.take(pa.array(labels % len(words))), label_in, ranges),
        "single": _lists(named(single_in, single), single_in, ranges),
        "single_weight": _lists(counts[single], single_in, ranges),
        "first": _lists(named(range_of[first], w1[first]), range_of[first], ranges),
        "first_arcs": _lists(np.diff(np.searchsorted(second, np.append(first, len(keys)))), range_of[first], ranges),
        "second": _lists(named(range_of[second], w2[second]), range_of[second], ranges),
        "second_arcs": _lists(np.diff(np.append(second, len(keys))), range_of[second], ranges),
        "third": _lists(named(range_of, w3), range_of, ranges),
        "weight": _lists(weight, range_of, ranges),
    }
    batch = pa.RecordBatch.from_pydict(columns)
    return batch.filter(pc.greater(pc.list_value_length(batch["words"]), 0))


def shard_automata(docs: DataFrame, ranges: int, text_col: str, language_col: str, shard_words: int) -> DataFrame:
    """Automata of the n-grams in ``docs``, for shards of at most ``shard_words`` words, 2**20 or fewer."""
    source = docs.select(
        F.coalesce(F.col(f"`{language_col}`").cast("string"), F.lit("und")).alias("language"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, "text", 4 * shard_words):
            pieces = pc.replace_substring_regex(pc.ascii_lower(batch["text"]), PIECE_ENDS, f" {_END} ")
            pieces = pc.binary_join_element_wise(pieces, _END, " ")
            for language in pc.unique(batch["language"]):
                found = pc.ascii_split_whitespace(pieces.filter(pc.equal(batch["language"], language))).flatten()
                found = found.filter(pc.not_equal(found, "")).cast(pa.binary()).dictionary_encode()
                words, tokens = found.dictionary, found.indices.to_numpy()
                end = words.index(_END.encode()).as_py()
                for at in range(0, len(tokens), shard_words):
                    part = tokens[at : at + shard_words + 2]
                    yield _automata(language.as_py(), words, part, end, min(shard_words, len(tokens) - at), ranges)

    return source.mapInArrow(build, _AUTOMATON)


def _united(keys: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the summed weight of each."""
    order = np.argsort(keys, kind="stable")
    begins = _begins(keys[order])
    return keys[order][begins], np.add.reduceat(weight[order], begins) if len(keys) else weight


def _frequent(table: pa.Table, least: int) -> pa.Table:
    """Unites the automata of one range: its phrases that occur ``least`` times, and under "" the count of all words."""
    table = table.combine_chunks()
    flat = {name: table[name].combine_chunks().flatten() for name in table.column_names[2:]}
    labels = flat.pop("words").dictionary_encode()
    begins = np.cumsum(np.append(0, pc.list_value_length(table["words"]).to_numpy()))[:-1]
    named = {}
    for name in ("single", "first", "second", "third"):
        lengths = pc.list_value_length(table[name]).to_numpy()
        named[name] = labels.indices.to_numpy()[flat[name].to_numpy() + np.repeat(begins, lengths)].astype(np.int64)
    weights = {name: flat[name].to_numpy().astype(np.int64) for name in ("single_weight", "first_arcs", "second_arcs", "weight")}

    single, single_count = _united(named["single"], weights["single_weight"])
    # Every last arc with the two words on its way, as one number for the pair.
    pairs = (np.repeat(named["first"], weights["first_arcs"]) << 32) | named["second"]
    pair_names, pair_at = np.unique(pairs, return_inverse=True)
    triples, triple_count = _united((np.repeat(pair_at, weights["second_arcs"]) << 32) | named["third"], weights["weight"])
    # The triples that a pair begins are a range of them.
    pair_count = np.add.reduceat(triple_count, _begins(triples >> 32)) if len(triples) else triple_count

    words, space = labels.dictionary, b" "
    word = lambda at: words.take(pa.array(at))
    pair = lambda names: pc.binary_join_element_wise(word(names >> 32), word(names & 0xFFFFFFFF), space)
    phrases, sizes, counts = [pa.array([b""])], [[0]], [[single_count.sum()]]
    whole = words.index(_END.encode()).as_py()
    kept = single_count >= least, pair_count >= least, (triple_count >= least) & (triples & 0xFFFFFFFF != whole)
    frequent = triples[kept[2]]
    three = pc.binary_join_element_wise(pair(pair_names[frequent >> 32]), word(frequent & 0xFFFFFFFF), space)
    for size, found in enumerate((word(single[kept[0]]), pair(pair_names[kept[1]]), three), 1):
        phrases.append(found)
        sizes.append(np.full(len(found), size))
    counts += [single_count[kept[0]], pair_count[kept[1]], triple_count[kept[2]]]
    return pa.table(
        {
            "language": pa.array([table["language"][0].as_py()] * sum(map(len, phrases)), pa.string()),
            "size": pa.array(np.concatenate(sizes).astype(np.int32)),
            "phrase": pa.concat_arrays(phrases).cast(pa.string()),
            "count": pa.array(np.concatenate(counts).astype(np.int64)),
        }
    )


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", language_col: str = "lang", range_bytes: int = 8 << 20, shard_words: int = 1 << 20) -> DataFrame:
    """language, ``size`` (1 to 3 words), phrase and count of the phrases that occur ``least`` times or more.

    Size 0 has the count of all words, in one or more rows for a language.
    ``range_bytes`` is how much text a task's range of automata stands for.
    """
    ranges = (docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`").cast("string")))).first()[0] or 0) // range_bytes + 1
    automata = shard_automata(docs, ranges, text_col, language_col, shard_words)
    return automata.groupBy("language", "range").applyInArrow(lambda table: _frequent(table, least), "language string, size int, phrase string, count long")


def _exact(count: Column) -> Column:
    return count.cast("decimal(38,0)")


def collocations(docs: DataFrame, least: int = 10, most: int | None = 2000, absorbed: int = 50, text_col: str = "text", language_col: str = "lang", **options) -> DataFrame:
    """Each language's best phrases of two or three words: language, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that rates
    it lowest, ``n`` all words of the language, and ``score`` is a * a / (l * r)
    in whole millionths.  A phrase that is part of a longer one is left out if
    ``absorbed`` percent of its occurrences or more are in it.  Phrases rank by
    score, count and their UTF-8 bytes; ``most`` of each language are reported.

    A null text counts as empty, a null language as ``und``.  Repeated rows
    count each; an empty table gives no rows.
    """
    counted = written(phrase_counts(docs, least, text_col, language_col, **options), "phrase-counts")
    phrases = counted.where("size > 1").withColumnRenamed("count", "a")
    part = lambda cut, left, right: F.struct(F.lit(cut).alias("cut"), left.alias("left"), right.alias("right"))
    upto = lambda words: F.substring_index("phrase", " ", words)
    cuts = phrases.select(
        "language",
        "phrase",
        "a",
        F.explode(F.when(F.col("size") == 2, F.array(part(1, upto(1), upto(-1)))).otherwise(F.array(part(1, upto(1), upto(-2)), part(2, upto(2), upto(-1))))).alias("at"),
    ).select("language", "phrase", "a", "at.*")
    parts = counted.where("size > 0").select(F.col("language"), F.col("phrase").alias("part"), "count")
    # Frequent words are parts of many phrases: all sides are stored, so that Spark can split these joins where a key is hot.
    left = written(cuts.withColumnRenamed("left", "part").join(parts, ["language", "part"]).drop("part").withColumnRenamed("count", "l"), "phrase-parts")
    rated = left.withColumnRenamed("right", "part").join(parts, ["language", "part"]).withColumnRenamed("count", "r")
    score = F.expr("(1000000 * _a * _a) div (_l * _r)")
    rated = rated.withColumns({f"_{c}": _exact(F.col(c)) for c in "alr"}).withColumn("score", score)
    rated = rated.groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    longer = (
        phrases.where("size = 3")
        .select("language", F.explode(F.array(upto(2), upto(-2))).alias("phrase"), F.col("a").alias("within"))
        .groupBy("language", "phrase")
        .agg(F.max("within").alias("within"))
    )
    left_over = rated.join(longer, ["language", "phrase"], "left").where(F.coalesce(100 * F.col("within") < absorbed * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase"))
    ranked = left_over.withColumn("rank", rank)
    ranked = ranked if most is None else ranked.where(F.col("rank") <= most)
    totals = counted.where("size = 0").groupBy("language").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "language").select("language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
