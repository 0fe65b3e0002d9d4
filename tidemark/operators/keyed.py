"""Keyed aggregates: counts, sums, folds and per-key value lists.

All of them aggregate partially on the map side before the shuffle, so a hot
key costs one partial row per task rather than all of its rows.  The list and
product aggregates first count each distinct (key, value) pair, which bounds
the shuffled data and the aggregation state by the number of distinct values
per key rather than by the key's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 10**38 > 2**126, so any |value| >= 2 raised to 127 or more overflows
# decimal(38,0); powers are taken by repeated multiplication up to this cap.
_MAX_FACTORS = 127
_EXACT = "decimal(38,0)"


def count_by_key(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias(name))


def sorted_value_lists(
    df: DataFrame, key: str, value: str | Column, name: str = "values", element_type: str | None = None
) -> DataFrame:
    """Per key, every non-null value once per row, duplicates kept, ascending.

    Keys whose values are all null get an empty list.  The values travel as
    (value, count) runs and are expanded only in the final row, so a key with
    millions of rows but few distinct values stays small until output.
    """
    v = value if isinstance(value, Column) else F.col(value)
    if element_type:
        v = v.cast(element_type)
    runs = df.select(F.col(key), v.alias("_v")).groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    run = F.when(F.col("_v").isNotNull(), F.struct(F.col("_v").alias("v"), F.col("_c").alias("c")))
    lists = runs.groupBy(key).agg(F.sort_array(F.collect_list(run)).alias("_runs"))
    expanded = F.flatten(
        F.transform(F.col("_runs"), lambda r: F.array_repeat(r["v"], r["c"].cast("int")))
    )
    return lists.select(key, expanded.alias(name))


def exact_product_by_key(
    df: DataFrame, key: str, value: str, name: str = "product", count_name: str | None = None
) -> DataFrame:
    """Exact integer product of ``value`` per key as decimal(38,0).

    A zero factor gives 0; otherwise the result is null when its magnitude
    needs more than 38 digits.  Signs are kept.
    """
    runs = (
        df.select(key, F.col(value).cast("bigint").alias("_v"))
        .groupBy(key, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    magnitude = F.abs(F.col("_v")).cast(_EXACT)
    power = F.aggregate(
        F.array_repeat(magnitude, F.least(F.col("_c"), F.lit(_MAX_FACTORS)).cast("int")),
        F.lit(1).cast(_EXACT),
        lambda acc, x: F.try_multiply(acc, x),
    )
    per_run = runs.select(
        key,
        "_c",
        F.when(F.abs(F.col("_v")) <= 1, F.lit(1).cast(_EXACT)).otherwise(power).alias("_pow"),
        (F.col("_v") == 0).alias("_zero"),
        ((F.col("_v") < 0) & (F.col("_c") % 2 == 1)).alias("_flip"),
    )
    grouped = per_run.groupBy(key).agg(
        F.sum("_c").alias("_rows"),
        F.max("_zero").alias("_any_zero"),
        F.max(F.col("_pow").isNull()).alias("_overflow"),
        F.sum(F.col("_flip").cast("int")).alias("_flips"),
        F.collect_list("_pow").alias("_pows"),
    )
    magnitude_product = F.aggregate(
        F.col("_pows"), F.lit(1).cast(_EXACT), lambda acc, x: F.try_multiply(acc, x)
    )
    signed = F.when(F.col("_flips") % 2 == 1, -magnitude_product).otherwise(magnitude_product)
    product = (
        F.when(F.col("_any_zero"), F.lit(0).cast(_EXACT))
        .when(F.col("_overflow"), F.lit(None).cast(_EXACT))
        .otherwise(signed)
        .cast(_EXACT)
    )
    cols = [key]
    if count_name:
        cols.append(F.col("_rows").alias(count_name))
    return grouped.select(*cols, product.alias(name))


def seeded_product_by_key(
    df: DataFrame, key: str, value: str, seeds: dict[str, int], count_name: str | None = None
) -> DataFrame:
    """Fold ``value`` by multiplication per key from each seed in ``seeds``
    (output column name -> seed): the seed applied once per key times the
    exact product, so seed 0 gives 0 even when the product overflows.  The
    product is computed once for all seeds."""
    product = exact_product_by_key(df, key, value, name="_p", count_name=count_name)
    cols = [key] + ([count_name] if count_name else [])
    for name, seed in seeds.items():
        if seed == 0:
            cols.append(F.lit(0).cast(_EXACT).alias(name))
        else:
            cols.append(F.try_multiply(F.col("_p"), F.lit(seed).cast(_EXACT)).cast(_EXACT).alias(name))
    return product.select(*cols)
