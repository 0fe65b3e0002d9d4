"""Approximate aggregates with bounded memory.

* Distinct counts use the DataSketches HLL aggregate (``hll_sketch_agg``):
  a compact binary sketch that starts sparse for small groups, so many keys
  each with a sketch stay cheap, and sketches can be stored and merged.
  Relative standard error is about 1.04 / sqrt(2 ** lg_k).
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``.
* Heavy hitters use mergeable Misra-Gries summaries: each task keeps at most
  ``capacity`` counters over its rows, the summaries are summed per key in an
  ordinary partially-aggregated shuffle, and every estimate undercounts the
  true count by at most ``N / (capacity + 1)`` for ``N`` input rows.
* Sampling keeps a row when a seeded 64-bit hash of its key falls below the
  fraction, so the sample does not depend on partitioning or task order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_HASH_BITS = 53


def approx_distinct(value: str | Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values (as a double)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def _misra_gries(capacity: int):
    """The per-task summary function.

    Self-contained (its null-key marker is defined here) so that Python
    workers can run it without importing this package.
    """

    class NullKey:
        """Stands for a null key inside a summary (null is a key like any other)."""

        def __hash__(self) -> int:
            return 0

        def __eq__(self, other) -> bool:
            return isinstance(other, NullKey)

    null_key = NullKey()

    def summarise(batches):
        counters = pd.Series(dtype="int64")
        for batch in batches:
            keys = batch["key"].astype(object).where(batch["key"].notna(), null_key)
            counters = counters.add(keys.value_counts(sort=False), fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Decrement every counter by the (capacity + 1)-th largest
                # count and keep the positive ones: at most `capacity` remain.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if len(counters):
            yield pd.DataFrame(
                {
                    "key": [None if isinstance(k, NullKey) else k for k in counters.index],
                    "est": counters.to_numpy(),
                }
            )

    return summarise


def heavy_hitters(df: DataFrame, key: str, capacity: int = 2000) -> DataFrame:
    """Per key, a count estimate that undercounts by at most N/(capacity+1).

    Keys absent from the output have true count at most N/(capacity+1).
    Null is a key like any other.
    """
    key_type = df.schema[key].dataType
    out_schema = T.StructType(
        [T.StructField("key", key_type, True), T.StructField("est", T.LongType(), False)]
    )
    summaries = df.select(F.col(key).alias("key")).mapInPandas(_misra_gries(capacity), out_schema)
    return summaries.groupBy("key").agg(F.sum("est").alias("est")).withColumnRenamed("key", key)


def approx_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """One row per probability p with a value whose rank is within about
    N / accuracy of p * N."""
    probs = [float(p) for p in probabilities]
    q = F.percentile_approx(F.col(value).cast("double"), probs, accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), q.alias("spend"))
    return df.agg(pairs.alias("_q")).select(F.inline("_q"))


def hash_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by
    a seeded hash of its key columns: same seed and input, same rows."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key])
    unit = (h.bitwiseAND(F.lit((1 << _HASH_BITS) - 1))).cast("double") / float(1 << _HASH_BITS)
    return df.where(unit < F.lit(float(fraction)))
