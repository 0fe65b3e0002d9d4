"""The manifest against a tree that is built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm.manifest import verify_copies

SCHEMA = "doc_id long, source string, text string, Tree int"
FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes``, and for each the siblings before and after it at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for path, place in zip(paths, at):
            run = runs[place // 3]
            path.append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        nodes, at = [digest(*run) for run in runs], [place // 3 for place in at]
    return nodes[0], paths


def expected(rows, received):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))) for s in sources}
    trees = {s: climb([leaf(*r[:3]) for r in members[s]]) for s in sources}
    root, above = climb([trees[s][0] for s in sources])
    for source, upper in zip(sources, above):
        for row, path in zip(members[source], trees[source][1]):
            folded = leaf(*received(row))
            for before, after in path + upper:
                folded = digest(before, folded, after)
            proof = digest(*(before + after for before, after in path + upper))
            yield row[0], leaf(*row[:3]), trees[source][0], root, proof, folded, folded == root


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 82}, {None: 3, "": 4, "é": 1, "z": 300}, {f"s{k}": 1 + k % 5 for k in range(90)}])
def test_proofs(spark, sizes):
    # Texts that lost their last letter stand for damaged copies.
    rows = [(i * 7 % 1000, s, None if i % 11 == 0 else f"text\n{i} é", 0) for s, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, rows[0][1], "no id", 0), (None, rows[0][1], "", 0)]
    damaged = F.when(F.col("doc_id") % 3 == 0, F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("copy", F.struct("doc_id", "source", damaged.alias("text")))
    found = [tuple(r) for r in verify_copies(docs, FIELDS, "copy").collect()]

    def received(row):
        return row[0], row[1], row[2][:-1] if row[2] and row[0] is not None and row[0] % 3 == 0 else row[2]

    assert sorted(found, key=repr) == sorted(expected(rows, received), key=repr)
    assert {r[-1] for r in found} == ({True, False} if len(rows) > 4 else {True})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("copy", F.struct(*FIELDS))
    assert verify_copies(docs, FIELDS, "copy").count() == 0
