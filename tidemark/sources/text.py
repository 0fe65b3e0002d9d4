"""Folders of text files read as (file_name, line_no, line) rows.

Files are split into byte ranges and read in parallel.  Line numbers come from
the reader itself: rows of one file split arrive in order within a task, so a
row's number is its rank inside the split plus the line count of the file's
earlier splits.  The per-split offsets table has one row per input split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _plain_path(path: Column) -> Column:
    """A file's address without its scheme and with its escapes resolved."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:(//)?", "")


def _local_root(folder: str) -> str:
    root = folder.rstrip("/")
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return root


def read_text_lines(spark: SparkSession, folder: str, within: str = "") -> DataFrame:
    """One row per line of every file below ``folder``, or below its subfolder
    ``within``: other files are not even listed.

    ``file_name`` is relative to the folder, ``line_no`` counts from 1 and
    ``line`` excludes its ``\\n`` (a carriage return before it stays).  Blank
    lines are rows with empty text.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(f"{folder.rstrip('/')}/{within}")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    prefix = "^/*" + re.escape(_local_root(folder).lstrip("/")) + "/"
    relative = F.regexp_replace(_plain_path(F.col("_path")), prefix, "")
    return raw.join(offsets, ["_path", "_block"]).select(
        relative.alias("file_name"),
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
