"""Columns with names that the operators could mistake for their own, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.llm import quality
from tidemark.llm.contamination import match_benchmark
from tidemark.llm.mixing import mix_sources
from tidemark.llm.sharding import shard_by_bytes
from tidemark.llm.weighted_minhash import near_duplicate_classes

SCHEMA = "doc_id long, text string, source string, `a.b` int, _node string, Class_ID int, Match int, Quality int, Place int, Mix int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"words of text number {i // 2} and some more", "s", i, "n", 0, 0, 0, 0, 0) for i in range(12)]
    return spark.createDataFrame([*rows, (None, None, None, None, None, None, None, None, None, None)], SCHEMA)


@pytest.mark.parametrize("operator, into", [
    (near_duplicate_classes, "class_id"),
    (lambda d: quality.apply_quality_rules(d, [0.0] * (1 << quality.BUCKET_BITS)), "quality"),
    (lambda d: match_benchmark(d, d.select(F.lit("i").alias("item_id"), "text").limit(1)), "match"),
    (shard_by_bytes, "place"),
    (lambda d: mix_sources(d, max_repeats=1.0), "mix"),
])
def test_columns_stay(docs, operator, into):
    out = operator(docs)
    assert out.columns == [c for c in docs.columns if c.lower() != into] + [into]
    assert {(r.doc_id, r["a.b"], r["_node"]) for r in out.collect()} == {(i, i, "n") for i in range(12)} | {(None, None, None)}
    assert operator(docs.where("false")).count() == 0
