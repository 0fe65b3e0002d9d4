"""Streaming jobs over the event archive.

Repeated deliveries of an event share its id.  Counting each id once across
batches needs the set of ids seen so far, kept in the streaming state store
(the RocksDB provider keeps it off the JVM heap); a watermark would bound the
state but drop or double-count copies that arrive later than the allowance,
so the exact jobs do not use one.  The hourly window job is the exception:
it closes each hour after a lateness allowance by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import hour_start, utc_instant, utc_wall_time
from tidemark.operators.ranking import top_k
from tidemark.session import run_folder
from tidemark.sources.allowlist import read_allowlist
from tidemark.sources.events import PUSH_EVENT
from pyspark.sql import types as T
from tidemark.streaming.sinks import (
    AppendSink,
    ChangeLogSink,
    ReplaceSink,
    table_stream,
    run_to_end,
)


def _archive_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, data_dir, "gh_events", max_files_per_trigger)


def push_counts_stream(events: DataFrame, event_type: str = PUSH_EVENT) -> DataFrame:
    """Running distinct push events per login from an event stream."""
    pushes = (
        events.where(F.col("type") == F.lit(event_type))
        .select("id", F.col("actor.login").alias("login"))
        .dropDuplicates(["id"])
    )
    return pushes.groupBy("login").agg(F.count(F.lit(1)).alias("push_count"))


def run_push_counts(
    spark: SparkSession, events: DataFrame, out_dir: str, output_mode: str = "update"
) -> ChangeLogSink:
    sink = ChangeLogSink(f"{out_dir}/result", ["login"])
    writer = push_counts_stream(events).writeStream.outputMode(output_mode).foreachBatch(sink)
    run_to_end(writer, f"{out_dir}/checkpoint")
    return sink


def stream_push_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    target = out_dir or run_folder(spark, "stream-push-counts")
    sink = run_push_counts(spark, _archive_stream(spark, data_dir, max_files_per_trigger), target)
    return sink.read(spark).select("login", "push_count")


def run_allowlisted_leaderboard(
    spark: SparkSession, events: DataFrame, allow: DataFrame, out_dir: str, n: int = 10
) -> ReplaceSink:
    """Keep the top-``n`` allowlisted push leaderboard current.

    The allowlist is applied as a stream-static semi-join before repeats are
    removed, so the state holds only events of staff; each batch replaces the table with the
    top ``n`` of the complete counts.
    """
    pushes = (
        events.where(F.col("type") == F.lit(PUSH_EVENT))
        .select("id", F.col("actor.login").alias("login"))
        .join(allow, "login", "left_semi")
        .dropDuplicates(["id"])
    )
    counts = pushes.groupBy("login").agg(F.count(F.lit(1)).alias("push_count"))
    order = [F.col("push_count").desc(), F.col("login").asc()]
    sink = ReplaceSink(f"{out_dir}/leaderboard", lambda b: top_k(b, order, n).select("position", "login", "push_count"))
    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{out_dir}/checkpoint")
    return sink


def stream_allowlisted_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    allow = read_allowlist(spark, f"{data_dir.rstrip('/')}/staff_logins.parquet", fmt="parquet")
    target = out_dir or run_folder(spark, "stream-leaderboard")
    sink = run_allowlisted_leaderboard(spark, _archive_stream(spark, data_dir, max_files_per_trigger), allow, target)
    return sink.read(spark).select("position", "login", "push_count")


def run_type_hour_counts(spark: SparkSession, events: DataFrame, out_dir: str) -> ChangeLogSink:
    """Distinct events per (type, hour); late rows update their own hour."""
    rows = events.select("id", "type", hour_start(F.col("created_at")).alias("hour"))
    counts = rows.dropDuplicates(["id"]).groupBy("type", "hour").agg(F.count(F.lit(1)).alias("events"))
    sink = ChangeLogSink(f"{out_dir}/result", ["type", "hour"])
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint")
    return sink


def stream_archive_type_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    target = out_dir or run_folder(spark, "stream-type-hours")
    sink = run_type_hour_counts(spark, _archive_stream(spark, data_dir, max_files_per_trigger), target)
    return sink.read(spark).select("type", "hour", "events")


def run_hourly_push_windows(
    spark: SparkSession, events: DataFrame, out_dir: str, lateness: str = "2 hours"
) -> AppendSink:
    """Push events per event-time hour, each hour emitted once it closes.

    An hour closes when the watermark (latest event time seen minus
    ``lateness``) passes its end; rows for closed hours are dropped.  Copies
    of an event within the allowance count once.
    """
    pushes = (
        events.where(F.col("type") == F.lit(PUSH_EVENT))
        .select("id", utc_instant(F.col("created_at")).alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["id"])
    )
    counts = pushes.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("push_events"))
    flat = counts.select(
        utc_wall_time(F.col("window.start")).alias("hour"),
        utc_wall_time(F.col("window.end")).alias("hour_end"),
        "push_events",
    )
    sink = AppendSink(f"{out_dir}/windows")
    run_to_end(flat.writeStream.outputMode("append").foreachBatch(sink), f"{out_dir}/checkpoint")
    return sink


def stream_hourly_push_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    target = out_dir or run_folder(spark, "stream-hourly-windows")
    sink = run_hourly_push_windows(spark, _archive_stream(spark, data_dir, max_files_per_trigger), target, lateness)
    return sink.read(spark, schema=WINDOW_SCHEMA).select("hour", "hour_end", "push_events")


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("hour_end", T.TimestampNTZType()),
        T.StructField("push_events", T.LongType()),
    ]
)
