"""Exact folds and lists against brute-force Python on built rows."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from tidemark.operators import keyed


def _brute_product(values):
    if any(v == 0 for v in values):
        return Decimal(0)
    p = math.prod(values)
    return None if abs(p) >= 10**38 else Decimal(p)


def test_exact_product_matches_python(spark):
    rng = random.Random(7)
    rows = []
    for k in range(40):
        n = rng.choice([1, 2, 5, 30, 200])
        for _ in range(n):
            rows.append((k, rng.choice([-3, -2, -1, 1, 1, 2, 3, 7, 10, 1000])))
    rows += [(100, 0), (100, 10**9), (101, -1), (102, 2**31 - 1), (102, 2**31 - 1), (102, 2**31 - 1), (102, 2**31 - 1)]
    rows += [(103, 10)] * 37 + [(104, 10)] * 38 + [(105, -10)] * 37
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.p for r in keyed.exact_product_by_key(df, "k", "v", name="p").collect()}
    expected = {}
    for k, v in rows:
        expected.setdefault(k, []).append(v)
    for k, values in expected.items():
        assert got[k] == _brute_product(values), k


def test_sorted_lists_keep_duplicates_and_drop_nulls(spark):
    rows = [(1, 3), (1, 1), (1, 3), (2, None), (3, 5), (3, None)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.vs for r in keyed.sorted_value_lists(df, "k", "v", name="vs").collect()}
    assert got == {1: [1, 3, 3], 2: [], 3: [5]}


def test_hot_key_list_is_complete(spark):
    df = spark.range(200000).selectExpr("0 AS k", "id % 7 AS v")
    row = keyed.sorted_value_lists(df, "k", "v", name="vs").collect()[0]
    assert len(row.vs) == 200000 and row.vs[0] == 0 and row.vs[-1] == 6
    assert row.vs == sorted(row.vs)


def test_seeded_fold(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (2, 10)] + [(3, 10)] * 40, "k long, v long")
    for seed in (0, 1, 5):
        got = {r.k: r.f for r in keyed.seeded_product_by_key(df, "k", "v", {"f": seed}).collect()}
        assert got[1] == Decimal(seed * 6) and got[2] == Decimal(seed * 10)
        assert got[3] == (Decimal(0) if seed == 0 else None)
