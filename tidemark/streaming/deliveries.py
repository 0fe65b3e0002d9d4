"""Archive events matched with their delivery receipts while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import utc_instant
from tidemark.session import run_folder
from tidemark.streaming.sinks import ChangeLogSink, run_to_end, table_stream


def delivery_state(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per event id, what both streams have said about it so far.

    Either side may be first by any time, so neither waits for the other: both
    update one running aggregate.  Copies of an event, and of a receipt, are
    taken out before they are counted.
    """
    stored = events.select(
        F.col("id").alias("event_id"), F.lit(None).cast("bigint").alias("receipt_id"), "created_at",
        F.lit(None).cast("timestamp_ntz").alias("received_at"))
    received = receipts.select("event_id", "receipt_id", F.lit(None).cast("timestamp_ntz").alias("created_at"), "received_at")
    return stored.unionByName(received).dropDuplicates(["event_id", "receipt_id"]).groupBy("event_id").agg(
        F.max("created_at").alias("created_at"),
        F.min("received_at").alias("first_received_at"),
        F.count("receipt_id").alias("deliveries"),
    )


def read_delivery_log(state: DataFrame) -> DataFrame:
    """Name the status of each event and how long its first delivery took."""
    status = (
        F.when(F.col("created_at").isNull(), "lost").when(F.col("deliveries") == 0, "no_receipt").otherwise("stored"))
    delay = F.unix_micros(utc_instant(F.col("first_received_at"))) - F.unix_micros(utc_instant(F.col("created_at")))
    return state.select(
        "event_id", status.alias("status"), "created_at", "first_received_at", "deliveries",
        (delay / 1_000_000).cast("bigint").alias("delay_seconds"))


def run_delivery_log(events: DataFrame, receipts: DataFrame, out_dir: str) -> ChangeLogSink:
    """Keep the log in an updatable table below ``out_dir``; a restart resumes
    from the checkpoint there."""
    sink = ChangeLogSink(f"{out_dir}/result", ["event_id"])
    writer = delivery_state(events, receipts).writeStream.outputMode("update").foreachBatch(sink)
    run_to_end(writer, f"{out_dir}/checkpoint")
    return sink


def stream_delivery_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per event, whether it was stored and received, and the delay between."""
    streams = [table_stream(spark, data_dir, name, max_files_per_trigger) for name in ("gh_events", "event_receipts")]
    sink = run_delivery_log(*streams, out_dir or run_folder(spark, "delivery-log"))
    return read_delivery_log(sink.read(spark))
