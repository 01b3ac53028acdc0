"""Text operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerscore.llm import bpe, context_tree, exact_dedup, licenses, repeats, sharding, simhash, toxicity, winnowing

SCHEMA = "doc_id long, text string, source string, hash int, blocks string"
ODD = [
    (1, "Aa b", "s", 1, "x"), (2, "aA b", "s", 1, None), (2, "aA b", "s", 1, None), (3, None, None, None, "x"), (4, "", "t", 1, "x"),
    (5, "É", None, 1, "x"), (6, "é", "t", 1, "x"), (7, "x" * 50 + "Y", "s", 2, "x"), (8, "x" * 50 + "y", "s", 2, "x"), (None, "b", "s", 0, "x"),
    (9, "long text " * 3000, "t", 0, "x"), (10, " \t\n", "t", 0, "x"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("hash_bits,block_bytes", [(64, 16384), (2, 8)])
def test_exact_duplicates_are_found_even_where_hashes_clash(odd_docs, hash_bits, block_bytes):
    groups = defaultdict(list)
    for i, text, *_ in ODD:
        groups[(text or "").encode().lower()].append(i)
    expected = Counter((i, max((x for x in g if x is not None), default=None), len(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g)
    marked = exact_dedup.mark_duplicates(odd_docs.where("doc_id is null or doc_id <> 9"), hash_bits=hash_bits, block_bytes=block_bytes).collect()
    left = [k for k in expected.elements() if k[0] != 9]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in marked) == Counter(left)
    assert sum(r.kept for r in marked) == len(groups) - 1


def test_dropping_exact_duplicates_keeps_all_columns(odd_docs):
    left = exact_dedup.drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 4, 5, 6, 8, 9, 10]


def test_near_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    values = list(rng.integers(0, 2**63, 40, dtype=np.uint64))
    for _ in range(300):
        value = values[rng.integers(0, len(values))]
        for bit in rng.integers(0, 64, 3):
            value = value ^ np.uint64(1 << int(bit))
        values.append(value)
    values = np.unique(np.array(values, np.uint64))
    root = list(range(len(values)))
    find = lambda x: x if root[x] == x else find(root[x])
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            root[max(find(i), find(int(j)))] = min(find(i), find(int(j)))
    expected = {frozenset(int(values[j]) for j in range(len(values)) if find(j) == i) for i in range(len(values)) if find(i) == i}
    distinct = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    got = defaultdict(set)
    for r in simhash.components(simhash.near_links(distinct, 3, task_rows=50)).collect():
        got[r.component].add(r.node % 2**64)
    assert {frozenset(g) for g in got.values()} == {g for g in expected if len(g) > 1}


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found[3] == found[4] == found[10] == (0, 3)
    assert found[1][1] == found[2][1] == 1
    assert len(found) == len({r[0] for r in ODD})


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(odd_docs, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    for r in bpe.decode_documents(bpe.encode_documents(odd_docs, vocabulary), vocabulary).collect():
        text = next(t for i, t, *_ in ODD if i == r.doc_id) or ""
        assert r.ids == reference.encode(text, add_special_tokens=False).ids
        assert r.text == text
    encoder = bpe.BytePairEncoder(open(vocabulary, encoding="utf-8").read())
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice("the ing\n\t '’äß語🙂0129<|endoftext|>  ") for _ in range(rng.randint(0, 40)))
        assert encoder.encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_missing_ids_decode_to_an_empty_text(spark, vocabulary):
    ids = bpe.encode_documents(spark.createDataFrame([(1, "two words")], "doc_id long, text string"), vocabulary).first().ids
    rows = spark.createDataFrame([(1, None), (2, ids), (3, [])], "doc_id long, ids array<int>").coalesce(1)
    assert {r.doc_id: r.text for r in bpe.decode_documents(rows, vocabulary).collect()} == {1: "", 2: "two words", 3: ""}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.shard_documents(docs, [1, 1, 2], [1, 1, 2, 1]).collect()
    assert all(r.grown_shard in (r.shard, 3) and r["size"] == 10 for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots[2]) == pytest.approx(1500, rel=0.1)


@pytest.mark.parametrize("gram", [6, 12])
def test_repeats_equal_brute_force(spark, gram):
    rng, length = random.Random(5), 20
    passages = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randint(15, 80))) for _ in range(12)]
    part = lambda: rng.choice(passages)[rng.randint(0, 9) :] if rng.random() < 0.6 else "".join(rng.choice("abc") for _ in range(rng.randint(1, 30)))
    rows = [(i, "".join(part() for _ in range(rng.randint(0, 8)))) for i in range(80)] + [(500, None), (501, "it " * 60), (502, "x" * 99)]
    seen, expected = set(), {}
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            gone.update(range(start, start + length) if string in seen else ())
            seen.add(string)
        expected[i] = (len(data), len(gone), hashlib.sha256(bytes(b for j, b in enumerate(data) if j not in gone)).hexdigest())
    found = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), length, gram).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), r.kept_sha256) for r in found} == expected


def test_winnowing_keeps_a_hash_of_every_long_shared_passage():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    for _ in range(50):
        passage = word(winnowing.GRAM + winnowing.WINDOW - 1)
        a, b = (winnowing.winnow(word(rng.randint(0, 200)) + passage + word(rng.randint(0, 200)))[0] for _ in range(2))
        assert np.intersect1d(a, b).size
    assert winnowing.likeness(winnowing.winnow("")[0], winnowing.winnow("")[0]) == 1.0


def test_short_texts_are_like_their_edited_version():
    rng = random.Random(8)
    for length in range(10, 95):
        text, other = ("".join(rng.choice("abcdefghijklmnop ") for _ in range(length)) for _ in range(2))
        hashes, edited, following = (winnowing.winnow(t)[0] for t in (text, text[: length - length // 3] + other[: length // 3], other))
        assert winnowing.likeness(hashes, edited) > winnowing.likeness(hashes, following)


def test_toxicity_learns_terms_and_sees_through_disguise(spark):
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 6))) for _ in range(30))
    rows = [(i, f"{plain()} {rng.choice(['zonker', 'blarg'])} {plain()}" if i % 4 == 0 else plain(), int(i % 4 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table, table.select("doc_id", "toxic").where("doc_id % 5 <> 0"))
    assert set(lexicon.weights) == {"zonker", "blarg"}
    new = spark.createDataFrame([(1, "you z0nkеr"), (2, "you zonkers"), (3, None), (4, "BLÁRG " * 3)], "doc_id long, text string")
    scores = {r.doc_id: r.score >= 0.5 for r in toxicity.score_documents(new, lexicon).collect()}
    assert scores == {1: True, 2: False, 3: False, 4: True}
    assert sorted(r.doc_id for r in toxicity.drop_toxic(new, lexicon).collect()) == [2, 3]
    harmless = toxicity.Lexicon({"blarg": 5.0}, {"blarg tea": "blarg"})
    assert toxicity.density(["blarg", "tea"], harmless.automaton()) == 0.0


def test_a_rare_toxic_term_counts_beside_common_ones(spark):
    rng = random.Random(7)
    plain = lambda: " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 6))) for _ in range(30))
    rows = [(i, f"{plain()} {'blarg' if i % 80 == 0 else 'zonker'} {plain()}" if i % 4 == 0 else plain(), int(i % 4 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(toxicity.learn_lexicon(table, table.select("doc_id", "toxic")).weights) == {"zonker", "blarg"}


def test_model_probabilities_sum_to_one_and_learn(spark):
    rows = [((context << 8) | symbol, seen * (symbol % 3)) for context, seen in ((65, 3), (66, 0)) for symbol in range(256)]
    sums = defaultdict(float)
    for r in context_tree.code_lengths(spark.createDataFrame(rows, "key long, count long"), 1).collect():
        sums[r.key >> 8] += 10**r.value
    assert dict(sums) == pytest.approx({65: 1.0, 66: 1.0})
    docs = spark.createDataFrame([(i, "the cat sat on the mat " * 5) for i in range(20)] + [(50, "The cat sat"), (51, "xqz jvk wpf"), (52, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("doc_id") < 50, depth=3).collect()}
    assert found[50].score > found[51].score and found[50].score > found[50].base_score
    assert (found[50].n_tokens, found[50].n_known, found[51].n_known, found[52].n_tokens) == (4, 4, 1, 1)


def test_no_task_scores_several_chunks_of_texts(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 100, "word ").alias("text"))
    scored = context_tree.score_texts(docs, F.col("doc_id") < 500, depth=1, chunk_bytes=5001)
    rows = scored.groupBy(F.spark_partition_id()).count().collect()
    assert (len(rows), sum(r["count"] for r in rows)) == (12, 600)


def test_license_notices_are_found_with_small_changes(spark):
    notice = "Licensed under the Apache Software License, version 2.0"
    rows = [(1, f"é text before. {notice}. After."), (2, "A license to thrill"), (3, None), (4, "Released under the MIT License.\nLicensed under CC BY-NC 4.0.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "Apache-2.0"), (4, "MIT"), (4, "CC-BY-NC-4.0")]
    assert rows[0][1][found[0].start : found[0].end] == notice


def test_whole_license_texts_and_proprietary_notices_are_found():
    index = licenses.NoticeIndex(licenses.NOTICES)
    names = lambda text: [n for n, *_ in index.scan(text.encode(), 0.8)]
    assert names("The report. All rights reserved. The end.") == ["LicenseRef-Proprietary"]
    for name, text in licenses._full_texts().items():
        assert [(n, c) for n, c, *_ in index.scan(f"Some words first. {text} And some after.".encode(), 0.8)] == [(name, 1.0)]
    assert names(licenses._full_texts()["CC-BY-SA-4.0"].replace("ShareAlike", "")) == []


@pytest.mark.parametrize(
    "name,words",
    [("GPL-2.0", "GNU General Public License|2"), ("GPL-3.0", "GNU General Public License|3"), ("LGPL-3.0", "GNU Lesser General Public License|3"), ("AGPL-3.0", "GNU Affero General Public License|3")],
)
def test_neighbouring_licenses_are_told_apart(name, words):
    title, version = words.split("|")
    notice = f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, either version {version} of the License, or any later version."
    index = licenses.NoticeIndex(licenses.NOTICES)
    assert [n for n, *_ in index.scan(notice.encode(), 0.8)] == [name]
    assert index.scan(b"Released under the Foo License. Licensed under CC BY 9.0", 0.8) == []
