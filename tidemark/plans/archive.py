"""Loading hourly JSON files into the event archive.

The archive is a table with all nested fields, one row per event id.  A load
adds the ids that the table doesn't hold yet, so it may be stopped at any point
and run again: what was written before the stop is found and left alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.loads import read_or_empty
from tidemark.session import run_folder
from tidemark.sources.events import (
    ARCHIVE_SCHEMA,
    JSON_WHITESPACE,
    classify_archive_lines,
    parse_objects,
    single_json_object,
)
from tidemark.sources.tables import read_table

ARCHIVE_TABLE_SCHEMA = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("is_new", T.BooleanType())])
BAD_LINE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("file_name", "line", "reason")])


def append_missing(rows: DataFrame, path: str, schema: T.StructType, key: list[str]) -> None:
    """Append the rows whose ``key`` the table at ``path`` doesn't hold.  Only
    the key columns of the table are read."""
    stored = read_or_empty(rows.sparkSession, path, schema).select(*key)
    rows.join(stored, key, "left_anti").select(*schema.names).write.mode("append").parquet(path)


def first_line_of_each_event(lines: DataFrame) -> DataFrame:
    """The smallest (file_name, line) of each event id, as ``text``.

    Ids are read before anything else is parsed, and copies are put together
    while they are still text.
    """
    text = F.trim("line", F.lit(JSON_WHITESPACE))
    rows = lines.select("file_name", "line", F.get_json_object(text, "$.id").alias("event_id"))
    first = rows.groupBy("event_id").agg(F.min(F.struct("file_name", "line")).alias("first"))
    return first.select(F.trim("first.line", F.lit(JSON_WHITESPACE)).alias("text"))


def parse_events(texts: DataFrame) -> DataFrame:
    value: Column = single_json_object(F.col("text"))[1]
    return parse_objects(texts.select(F.lit(True).alias("ok"), "text", value.alias("value"))).drop("ok")


def load_archive(archive: DataFrame, lines: DataFrame, table_dir: str) -> dict[str, str]:
    """Load the archive so far, then new JSON lines (``file_name``, ``line``).

    Writes ``<table_dir>/events`` and ``<table_dir>/quarantine`` (each bad line
    once, with its reason) and returns both paths.  An event that is in the
    archive keeps its row there; of new lines with one id, the first by file
    name and text counts.
    """
    base = table_dir.rstrip("/")
    paths = {"events": f"{base}/events", "quarantine": f"{base}/quarantine"}
    so_far = archive.select(*ARCHIVE_SCHEMA.names, F.lit(False).alias("is_new")).dropDuplicates(["id"])
    append_missing(so_far, paths["events"], ARCHIVE_TABLE_SCHEMA, ["id"])
    judged = classify_archive_lines(lines.select("file_name", "line").distinct()).persist(StorageLevel.DISK_ONLY)
    try:
        bad = judged.where("reason is not null")
        append_missing(bad, paths["quarantine"], BAD_LINE_SCHEMA, ["file_name", "line"])
        new = parse_events(first_line_of_each_event(judged.where("reason is null")))
        append_missing(new.withColumn("is_new", F.lit(True)), paths["events"], ARCHIVE_TABLE_SCHEMA, ["id"])
    finally:
        judged.unpersist()
    return paths


def archive_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load ``archive_lines`` into the archive and return its main fields."""
    paths = load_archive(
        read_table(spark, data_dir, "gh_events"), read_table(spark, data_dir, "archive_lines"),
        table_dir or run_folder(spark, "archive"))
    return spark.read.schema(ARCHIVE_TABLE_SCHEMA).parquet(paths["events"]).select(
        "id", "type", F.col("actor.login").alias("login"), F.col("repo.name").alias("repo_name"), "created_at",
        F.col("payload.size").alias("push_size"), "is_new")
