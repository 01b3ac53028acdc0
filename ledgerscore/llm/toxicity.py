"""Toxicity by a learned, weighted lexicon.

Texts are folded first: lower case, no accents, letters of other scripts that
look Latin and digits that stand for letters replaced.  An automaton
(Aho-Corasick) then finds all lexicon terms in one pass.  A term inside an
exception phrase, in which it is harmless, does not count.  The summed weights
are normalised by the text's length and mapped to a probability.

The lexicon, its weights and the exceptions are learned from labelled texts.
Evidence is counted in different contexts, a term with its two neighbours, so
that a much-copied text teaches no more than a single one.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import texts, written

#: Letters of other scripts that look like a Latin one, then the Latin ones.
HOMOGLYPHS = str.maketrans("абвгеикмнорстухіјѕԁԛԝһαβεικνορτυχ", "abbrenkmhopctyxijsdqwhabeiknoptux")
#: Digits and signs that stand for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
SIGNS = {"@": "a", "$": "s", "!": "i"}


class _Folding(dict):
    """Translation table that works out a character when it is first met."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if letter in DIGITS:
            folded = DIGITS[letter]
        else:
            plain = "".join(c for c in unicodedata.normalize("NFKD", letter) if not unicodedata.combining(c)).lower()
            folded = plain.translate(HOMOGLYPHS) if plain.isalpha() else " "
        self[code] = folded
        return folded


_FOLDING = _Folding()
_SIGN = re.compile(r"[@$!](?=[^\W_])")


def fold(text: str) -> list[str]:
    """Words of a text in folded letters."""
    if "@" in text or "$" in text or "!" in text:
        text = _SIGN.sub(lambda m: SIGNS[m[0]], text)
    return text.translate(_FOLDING).split()


@dataclass
class Lexicon:
    """Weights of terms, phrases in which a term is harmless, and the map from a normalised sum to a score."""

    weights: dict[str, float]
    exceptions: dict[str, str]
    intercept: float = -4.0
    slope: float = 12.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds `` term `` with its weight and `` exception phrase `` with the negative one."""
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term} ", weight)
        for phrase, term in self.exceptions.items():
            found.add_word(f" {phrase} ", -self.weights[term])
        found.make_automaton()
        return found


def density(words: list[str], automaton: ahocorasick.Automaton | None) -> float:
    """Summed weights of the terms in a folded text, normalised by its length to 0 .. 1."""
    if automaton is None or not words:
        return 0.0
    total = max(0.0, sum(weight for _, weight in automaton.iter(f" {' '.join(words)} ")))
    return total / (total + math.log(1 + len(words)))


def _contexts(training: DataFrame, terms: list[str]) -> DataFrame:
    """Different contexts of ``terms`` in the training texts: toxic, term, before, after."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = frozenset(terms)
        for batch in batches:
            rows = set()
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                words = ["", *fold(text.as_py()), ""]
                rows.update((toxic, w, words[i - 1], words[i + 1]) for i, w in enumerate(words) if w in wanted)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 4, (pa.int32(), *[pa.string()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "term", "before", "after"])

    return training.mapInArrow(find, "toxic int, term string, before string, after string").distinct()


def _calibrated(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Logistic fit of label shares to density, from rows of (density, label, count), slightly shrunk."""
    if len({y for _, y, _ in counts}) < 2:
        return Lexicon.intercept, Lexicon.slope
    x, y, n = (np.array(c, float) for c in zip(*counts))
    at = np.array([-2.0, 4.0])
    features = np.stack([np.ones_like(x), x], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ at))
        gradient = features.T @ (n * (y - p)) - 1e-2 * at
        hessian = (features * (n * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        at = at + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return (float(at[0]), float(at[1])) if at[1] > 0 else (Lexicon.intercept, Lexicon.slope)


def _surprise(toxic: int, clean: int, share: float) -> float:
    """Least -log probability (Chernoff's bound) that so many of a word's texts are toxic by chance, if ``share`` of all texts are."""
    found = toxic / (toxic + clean)
    if found <= share:
        return 0.0
    return toxic * math.log(found / share) + (clean * math.log((1 - found) / (1 - share)) if clean else 0.0)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = 50_000,
    least_contexts: int = 5,
    most_chance: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Fits a lexicon to ``labels`` (doc_id, toxic 0/1).

    At most ``training_rows`` labelled rows, chosen by a hash of the id, are
    used, so they can go to every task and what is learned from them stays
    small.  Of the words that are 4.5 times as common in toxic texts, the
    lexicon has all those whose own evidence holds, however common other terms are: seen in ``least_contexts`` different toxic texts or
    more, and in fewer clean ones, so often that chance would bring about a
    single such word in all texts with a probability of ``most_chance`` at most.
    Texts that share the context of a word count as one.  Rows without a label
    or id are not used; without any labelled row of each kind the lexicon is empty.
    """
    sample = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    sample = F.broadcast(sample.orderBy(F.xxhash64("_id"), "_id").limit(training_rows))
    training = written(texts(docs, id_col, text_col).join(sample, F.col("doc_id") == F.col("_id")).select("text", "toxic"), "toxicity-training")
    sizes = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, {})

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([list(set(fold(t.as_py()))) for t in batch.column("text")], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), found], ["toxic", "words"])

    share = lambda toxic: (F.col(f"n{toxic}") + 0.5) / (sizes[toxic] + 1)
    common = written(
        training.mapInArrow(words, "toxic int, words array<string>")
        .select("toxic", F.explode("words").alias("term"))
        .groupBy("term")
        .agg(F.count_if(F.col("toxic") == 1).alias("n1"), F.count_if(F.col("toxic") == 0).alias("n0"))
        .where(F.col("n1") + F.col("n0") >= least_contexts),
        "toxicity-words",
    )
    candidates = common.where((F.col("n1") >= least_contexts) & (F.log(share(1) / share(0)) > 1.5))
    in_texts = {r["term"]: r for r in candidates.collect()}
    contexts = written(_contexts(training, list(in_texts)), "toxicity-contexts")
    counts = [F.count_if(F.col("toxic") == 1).alias("n1"), F.count_if(F.col("toxic") == 0).alias("n0")]
    odds = lambda r: math.log((r["n1"] + 0.5) / (sizes[1] + 1)) - math.log((r["n0"] + 0.5) / (sizes[0] + 1))
    least_surprise = math.log(max(common.count(), 1) / most_chance)
    weights = {}
    for r in contexts.groupBy("term").agg(*counts).collect():
        # A long text has many contexts of a word, and copies share theirs: neither is more than one text's evidence.
        seen = {n: min(r[n], in_texts[r["term"]][n]) for n in ("n1", "n0")}
        if seen["n1"] >= least_contexts and seen["n1"] > seen["n0"] and _surprise(seen["n1"], seen["n0"], sizes[1] / (sizes[0] + sizes[1])) >= least_surprise:
            weights[r["term"]] = odds(seen)
    contexts = contexts.where(F.col("term").isin(list(weights)))
    phrases = contexts.where("before <> ''").select("toxic", "term", F.concat_ws(" ", "before", "term").alias("phrase"), F.col("after").alias("rest")).union(
        contexts.where("after <> ''").select("toxic", "term", F.concat_ws(" ", "term", "after"), "before")
    )
    harmless = phrases.groupBy("term", "phrase").agg(*counts).where(F.col("n0") >= least_contexts)
    exceptions = {r["phrase"]: r["term"] for r in harmless.collect() if odds(r) < 0}
    lexicon = Lexicon(weights, exceptions)
    densities = _densities(training, lexicon, "toxic int").groupBy(F.round("density", 2).alias("x"), "toxic").count()
    lexicon.intercept, lexicon.slope = _calibrated([tuple(r) for r in densities.collect()])
    return lexicon


def _densities(source: DataFrame, lexicon: Lexicon, kept: str) -> DataFrame:
    """``density`` of each text beside the first column of ``source``'s other columns, stated in ``kept``."""
    name = kept.split(" ")[0]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = pa.array([density(fold(t.as_py()), automaton) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(name), found], [name, "density"])

    return source.mapInArrow(measure, f"{kept}, density double")


def score_documents(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is more toxic) of every row.

    A null or empty text matches nothing and gets the lowest score.  Repeated
    rows are scored each; an empty table gives no rows.
    """
    source = texts(docs, id_col, text_col)
    found = _densities(source, lexicon, f"doc_id {source.schema['doc_id'].dataType.simpleString()}")
    return found.select("doc_id", (1 / (1 + F.exp(-(F.lit(lexicon.intercept) + F.lit(lexicon.slope) * F.col("density"))))).alias("score"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    held = docs.schema
    automaton_of, limit = lexicon.automaton, math.log(threshold / (1 - threshold))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of()
        for batch in batches:
            clean = [lexicon.intercept + lexicon.slope * density(fold(t.as_py() or ""), automaton) < limit for t in batch.column(text_col)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, held)
