"""Row positions and physical partition layout.

``with_row_index`` gives every row its position in a total order, the
DataFrame counterpart of ``zipWithIndex``: rows are range-partitioned on the
order (sampled bounds keep partitions balanced even for skewed keys), sorted
within partitions and checkpointed to the shared checkpoint folder so that the
layout is fixed even if executors are lost and stages re-run.  Each partition's
row count gives its offset; the offsets table has one row per partition, so
broadcasting it is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_row_index(
    df: DataFrame,
    order: Sequence[Column],
    index: str = "position",
    start: int = 0,
    total: str | None = None,
) -> DataFrame:
    """Add ``index``: the row's rank in ``order`` counted from ``start``.

    ``order`` must be a total order.  With ``total`` set, also adds the row
    count of the whole input under that name.
    """
    columns = df.columns
    fixed = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    out = tagged.join(F.broadcast(offsets), "_pid").select(
        *columns,
        (F.col("_offset") + local + F.lit(start)).alias(index),
        *([F.col("_total").alias(total)] if total else []),
    )
    return out


def zip_by_position(
    df: DataFrame,
    order: Sequence[Column],
    left: Column,
    right: Column,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Pair the i-th ``left`` value in ascending ``order`` with the i-th
    ``right`` value in descending ``order``, i from 0.

    Ranks once: the i-th row in descending order is the (N - 1 - i)-th in
    ascending order, so both sides come from one index and meet in an
    equi-join on position.
    """
    indexed = with_row_index(
        df.select(*[c for c in df.columns]), order, index="_i", start=0, total="_n"
    ).select("_i", "_n", left.alias(left_name), right.alias(right_name))
    lhs = indexed.select(F.col("_i").alias("position"), left_name)
    rhs = indexed.select((F.col("_n") - 1 - F.col("_i")).alias("position"), right_name)
    return lhs.join(rhs, "position")


def zip_frames(
    left: DataFrame,
    left_order: Sequence[Column],
    right: DataFrame,
    right_order: Sequence[Column],
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``, each in
    its own total order, i from 0; columns keep their names (they must not
    clash) next to ``position``.  Raises when the inputs differ in length.
    """
    left_rows, right_rows = left.count(), right.count()
    if left_rows != right_rows:
        raise ValueError(f"inputs differ in length: {left_rows} vs {right_rows}")
    lhs = with_row_index(left, left_order, index="position", start=0)
    rhs = with_row_index(right, right_order, index="position", start=0)
    return lhs.join(rhs, "position")


def place_by_id(df: DataFrame, partition_id: str, n: int) -> DataFrame:
    """Move each row to the physical partition its ``partition_id`` names."""
    return df.repartitionById(n, F.col(partition_id))


def hash_partition(df: DataFrame, key: str, n: int = 4, partition_id: str = "partition_id") -> DataFrame:
    """Place rows in ``n`` partitions so equal keys share a partition; adds
    the partition number as a column.

    Integer keys go to ``key mod n`` taken non-negative (key 1 of 4 lands in
    partition 1); other keys to Spark's Murmur3 hash mod n, the placement
    ``repartition(n, key)`` would choose.
    """
    if n <= 0:
        raise ValueError("n must be > 0")
    return place_by_id(df.withColumn(partition_id, hash_slot(df, key, n)), partition_id, n)


def hash_slot(df: DataFrame, key: str, n: int) -> Column:
    """The partition in which ``hash_partition`` places a row."""
    integral = isinstance(df.schema[key].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    basis = F.col(key) if integral else F.hash(F.col(key))
    return F.pmod(basis, F.lit(n)).cast("int")


def even_partition(
    df: DataFrame,
    order: Sequence[Column],
    n: int = 4,
    position: str = "position",
    partition_id: str = "partition_id",
) -> DataFrame:
    """Spread rows over ``n`` partitions in contiguous slices of ``order``
    whose sizes differ by at most one, whatever the keys.

    Row ``p`` (from 0) of ``N`` goes to ``floor(((p + 1) * n - 1) / N)``.
    """
    if n <= 0:
        raise ValueError("n must be > 0")
    indexed = with_row_index(df, order, index=position, start=0, total="_n")
    slot = F.expr(f"((`{position}` + 1) * {int(n)} - 1) div _n").cast("int")
    tagged = indexed.withColumn(partition_id, slot).drop("_n")
    return place_by_id(tagged, partition_id, n)


def partition_profile(placed: DataFrame, key: str, n: int, partition_id: str = "partition_id") -> DataFrame:
    """Per partition number 0..n-1 (empty ones included): row_count,
    distinct_keys, min_key, max_key and share of all rows."""
    spark = placed.sparkSession
    stats = (
        placed.select(F.col(partition_id).alias("partition_id"), F.col(key).alias("_k"))
        .groupBy("partition_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("_k").alias("distinct_keys"),
            F.min("_k").alias("min_key"),
            F.max("_k").alias("max_key"),
        )
    )
    slots = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    joined = slots.join(F.broadcast(stats), "partition_id", "left").select(
        "partition_id",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.col("min_key").cast("bigint").alias("min_key"),
        F.col("max_key").cast("bigint").alias("max_key"),
    )
    all_rows = F.sum("row_count").over(Window.partitionBy())
    return joined.withColumn(
        "share",
        F.when(all_rows > 0, F.col("row_count") / all_rows).otherwise(F.lit(0.0)).cast("double"),
    )
