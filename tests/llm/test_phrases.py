"""Collocations against a plain count of all phrases.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerscore.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, count int, language string"


def plain(rows, least, most, absorbed):
    """(language, rank, phrase, a, l, r, n, score) from a dictionary of all phrases."""
    found, words, result = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()):
            piece = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            found[lang or "und"].update(tuple(piece[i : i + size]) for size in (1, 2, 3) for i in range(len(piece) - size + 1))
    for lang, counts in found.items():
        rated = []
        for phrase, a in counts.items():
            around = [b for longer, b in counts.items() if len(longer) == 3 and len(phrase) == 2 and b >= least and phrase in (longer[:2], longer[1:])]
            if len(phrase) > 1 and a >= least and not any(100 * b >= absorbed * a for b in around):
                score, _, l, r = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
                rated.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rated)[:most], 1)]
    return sorted(result)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "é", "É", "x\x01", " ", "ab", "abc", "zz", "a\x1cb", "§"]
    weights = [9, 3, 6, 2, 2, 1, 1, 2, 2, 1, 1, 1]
    text = lambda size: "".join(w + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for w in rng.choices(words, weights, k=size))
    rows = [(i % 50, text(rng.randrange(60)), rng.choice(["en", "fr", None]), 1, "x") for i in range(200)]
    rows += [(None, None, "en", None, None), (1, "", "de", 1, ""), (2, ". .\n", "de", 1, ""), (3, text(4000), "en", 1, "")]
    rows += [(9, "hot pair", "en", 1, "")] * 300
    table = spark.createDataFrame(rows, SCHEMA)
    found = collocations(table, least=4, most=25, absorbed=50, range_bytes=4000, shard_words=500)
    assert sorted(map(tuple, found.collect())) == plain(rows, 4, 25, 50)
    assert collocations(table.where("false")).collect() == []
