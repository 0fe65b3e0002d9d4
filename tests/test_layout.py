"""Row positions and physical placement."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import layout


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(7)
    out = layout.with_row_index(df, [F.col("v").desc()], index="i", start=1).collect()
    assert sorted((r.i, r.v) for r in out) == [(i + 1, 4999 - i) for i in range(5000)]


def test_hash_partition_places_rows_by_key(spark):
    df = spark.createDataFrame([(k,) for k in [1, 2, 3, -1, 4, 8, 1]], "k long")
    placed = layout.hash_partition(df, "k", 4)
    rows = placed.select("k", "partition_id", F.spark_partition_id().alias("actual")).collect()
    assert all(r.partition_id == r.actual == r.k % 4 for r in rows)


def test_even_partition_slices(spark):
    df = spark.createDataFrame([(1, i) for i in range(6)], "k long, v long")
    placed = layout.even_partition(df, [F.col("v")], 4)
    sizes = {r.p: r.n for r in placed.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()}
    assert sizes == {0: 1, 1: 2, 2: 1, 3: 2}
    ids = {r.v: r.partition_id for r in placed.collect()}
    assert ids == {0: 0, 1: 1, 2: 1, 3: 2, 4: 3, 5: 3}


def test_profile_includes_empty_partitions(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "k long")
    prof = layout.partition_profile(layout.hash_partition(df, "k", 4), "k", 4).orderBy("partition_id").collect()
    assert [(r.partition_id, r.row_count, r.distinct_keys, r.min_key) for r in prof] == [
        (0, 0, 0, None), (1, 3, 3, 1), (2, 0, 0, None), (3, 0, 0, None)
    ]
    assert [r.share for r in prof] == [0.0, 1.0, 0.0, 0.0]


def test_zip_pairs_opposite_orders(spark):
    df = spark.createDataFrame([(i, f"t{i}", f"l{i}") for i in range(5)], "n long, t string, l string")
    rows = layout.zip_by_position(df, [F.col("n")], F.col("t"), F.col("l"), "a", "b").collect()
    assert sorted((r.position, r.a, r.b) for r in rows) == [(i, f"t{i}", f"l{4 - i}") for i in range(5)]


def test_hash_partition_of_text_keys_matches_repartition(spark):
    df = spark.createDataFrame([(f"k{i % 13}",) for i in range(200)], "k string")
    placed = layout.hash_partition(df, "k", 5)
    ours = {r.k: r.p for r in placed.select("k", F.spark_partition_id().alias("p")).collect()}
    spark_own = {r.k: r.p for r in df.repartition(5, "k").select("k", F.spark_partition_id().alias("p")).collect()}
    assert ours == spark_own


def test_zip_frames_requires_equal_lengths(spark):
    import pytest

    a = spark.createDataFrame([(i, f"a{i}") for i in range(4)], "i long, x string")
    b = spark.createDataFrame([(i, f"b{i}") for i in range(4)], "j long, y string")
    rows = layout.zip_frames(a, [F.col("i")], b, [F.col("j").desc()]).collect()
    assert sorted((r.position, r.x, r.y) for r in rows) == [(0, "a0", "b3"), (1, "a1", "b2"), (2, "a2", "b1"), (3, "a3", "b0")]
    with pytest.raises(ValueError):
        layout.zip_frames(a, [F.col("i")], b.limit(3), [F.col("j")])
