"""Tables with repeated ids, clashing column names and hot branches.  All rows are made up for the tests."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from ledgerscore.llm import exact_dedup, simhash

CLASHING = "doc_id long, text string, source string, _id int, _row int, _size int, _kept int, _doc int, _text int, row int"


@pytest.fixture(scope="module")
def clashing(spark):
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(20))
    return spark.createDataFrame([(i, words(i // 2), "ab"[i % 2], 1, 2, 3, 4, 5, 6, i) for i in range(12)], CLASHING)


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, simhash.drop_near_duplicates])
def test_dropping_leaves_all_columns_of_the_caller_alone(clashing, drop):
    left = drop(clashing)
    assert left.schema == clashing.schema
    every = {tuple(r) for r in clashing.collect()}
    rows = [tuple(r) for r in left.collect()]
    assert len(rows) == 6 and set(rows) <= every


@pytest.mark.parametrize("most", [1, 2, 4])
def test_near_links_do_not_depend_on_the_size_of_a_task(spark, most):
    rng = np.random.default_rng(most)
    base = rng.integers(0, 2**63, 8, dtype=np.uint64)
    values = {int(v) for v in base}
    for _ in range(150):
        bits = rng.choice(64, rng.integers(1, most + 1), replace=False)
        values.add(int(base[rng.integers(0, 8)]) ^ sum(1 << int(b) for b in bits))
    values = sorted(values)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= most:
            root[top(a)] = top(b)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    expected = Counter(Counter(top(v) for v in values).values())
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    linked = {signed(v): signed(v) for v in values}

    def leads(v):
        while linked[v] != v:
            v = linked[v]
        return v

    for r in simhash.near_links(table, most, task_rows=10).collect():
        linked[leads(r.a)] = leads(r.b)
    assert Counter(Counter(leads(v) for v in linked).values()) == expected
