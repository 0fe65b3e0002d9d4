"""Ordering, top-k and row positions.

Top-k results use ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a merge of at most k rows per task (no global sort).  Top-k
per group filters ``row_number() <= k``, which Spark plans with a partial
group limit before the shuffle, so a hot group sends at most k rows per task.

``with_position`` numbers every row of an ordered result without funnelling
it through one task (see ``tidemark.operators.layout.with_row_index``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.layout import with_row_index


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int = 10,
    position: str = "position",
    position_type: str = "int",
) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based position column.

    ``order`` must be a total order (end with a unique tie-break) so the
    result is repeatable.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    ranked = head.withColumn(position, F.row_number().over(w).cast(position_type))
    return ranked.select(position, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int = 10,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group with a 1-based position."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(position, F.row_number().over(w))
        .where(F.col(position) <= k)
        .withColumn(position, F.col(position).cast("int"))
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    start: int = 1,
) -> DataFrame:
    """Every row with its rank in a total order, counted from ``start``."""
    return with_row_index(df, order, index=position, start=start)


def arg_max(df: DataFrame, value: str, key: str) -> DataFrame:
    """The row with the largest ``value``; ties go to the smallest ``key``.

    No row when the input is empty.
    """
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(1)
