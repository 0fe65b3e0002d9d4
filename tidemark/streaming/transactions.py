"""Streaming jobs over store transaction lines.

Lines are parsed and promoted exactly as in the batch jobs.  A line delivered
again (same file_name and line_no) is dropped by streaming de-duplication on
the line key, so its rows appear once even across batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import promotions as promo
from tidemark.session import run_folder
from tidemark.sources.delimited import QUARANTINE_COLUMNS, TRANSACTION_COLUMNS, parse_transaction_lines
from tidemark.streaming.sinks import AppendSink, ChangeLogSink, run_to_end, table_stream


class PromotionSink:
    """Writes each batch's promoted rows and bad lines under its batch id."""

    def __init__(self, out_dir: str):
        self.rows = AppendSink(f"{out_dir}/promoted")
        self.quarantine = AppendSink(f"{out_dir}/quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
            self.rows(promo.promote(good), batch_id)
            self.quarantine(batch.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), batch_id)
        finally:
            batch.unpersist()


def run_txn_promotions(spark: SparkSession, lines: DataFrame, out_dir: str) -> PromotionSink:
    sink = PromotionSink(out_dir)
    parsed = parse_transaction_lines(lines)
    run_to_end(parsed.writeStream.outputMode("append").foreachBatch(sink), f"{out_dir}/checkpoint")
    return sink


def txn_stream_promotions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    target = out_dir or run_folder(spark, "stream-promotions")
    sink = run_txn_promotions(spark, table_stream(spark, data_dir, "txn_lines", max_files_per_trigger), target)
    return sink.rows.read(spark).select(*promo.PROMOTED_COLUMNS)


def run_spend_by_customer(spark: SparkSession, lines: DataFrame, out_dir: str) -> ChangeLogSink:
    """Running promoted transaction count and spend per customer."""
    parsed = parse_transaction_lines(lines).where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    totals = promo.promote(parsed).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
    )
    sink = ChangeLogSink(f"{out_dir}/result", ["customer_id"])
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint")
    return sink


def stream_spend_by_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    target = out_dir or run_folder(spark, "stream-spend")
    sink = run_spend_by_customer(spark, table_stream(spark, data_dir, "txn_lines", max_files_per_trigger), target)
    return sink.read(spark).select("customer_id", "txn_count", "total_amount")
