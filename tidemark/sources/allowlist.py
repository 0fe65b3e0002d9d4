"""Allowlists: one login per line, compared exactly.

No trimming or case folding: 'Ann' and 'ann' are different entries and a
trailing space is part of the entry.  A blank line is the empty string.  A
missing file is an error, never an empty set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_allowlist(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Distinct logins from a text file (one per line) or a table with a
    ``login`` column (``fmt='parquet'``).  Raises if the path is missing."""
    if fmt == "text":
        raw = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("login"))
    else:
        raw = spark.read.format(fmt).load(path).select("login")
    return raw.where(F.col("login").isNotNull()).distinct()
