"""Idempotent loads of raw line files into typed tables.

Every raw line is identified by ``(file_name, line_no)``.  A load parses the
incoming lines, then appends only the lines whose key is not yet stored
(a left anti-join against the stored keys), so running a load again, running
it after a stop, or receiving a file twice adds nothing.  Bad lines go once
each to a quarantine table with their reason.

Each batch is parsed once and kept on executor disks while its valid and
bad lines are written.  Transaction tables are partitioned by the file's date; the anti-join reads
only the partitions of the dates being loaded, so a daily load touches one
day of stored keys, not the whole history.  The catalogue is small and is
rebuilt from its ledger of valid lines after each load: the latest line of
each product wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.delimited import (
    LINE_KEY,
    PRODUCT_LINE_COLUMNS,
    QUARANTINE_COLUMNS,
    TRANSACTION_COLUMNS,
    current_products,
    parse_product_lines,
    parse_transaction_lines,
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("txn_date", T.StringType()),
        T.StructField("txn_time", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", T.DecimalType(18, 4)),
        T.StructField("file_date", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_date", T.StringType()),
    ]
)

PRODUCT_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("total_value", T.DecimalType(18, 4)),
        T.StructField("items_num", T.IntegerType()),
    ]
)


# Partition of files without a date folder: an empty value would read back as null.
UNDATED = "undated"


def file_date(file_name: Column) -> Column:
    """The date folder of a store file name such as txn/2026-03-02/store-000.txt."""
    return F.regexp_extract(file_name, r"txn/([^/]*)/", 1)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


@contextmanager
def _parsed_once(parsed: DataFrame) -> Iterator[DataFrame]:
    """Keep the parsed batch on executor disks while its valid and bad lines
    are written, so the input is read and parsed once.  Parsing is
    deterministic, so blocks lost with an executor are simply recomputed."""
    kept = parsed.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def _append_new(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    partition_by: str | None = None,
) -> None:
    """Append the rows whose line key is not stored at ``path`` yet."""
    stored = read_or_empty(spark, path, schema)
    if partition_by:
        # Only the partitions this batch touches need to be consulted.
        values = [r[0] for r in rows.select(partition_by).distinct().collect()]
        stored = stored.where(F.col(partition_by).isin(values))
        keys = [partition_by, *LINE_KEY]
    else:
        keys = LINE_KEY
    fresh = rows.join(stored.select(*keys), keys, "left_anti")
    writer = fresh.select(*[f.name for f in schema.fields]).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def load_transactions(spark: SparkSession, lines: DataFrame, table_dir: str) -> dict[str, str]:
    """Load raw transaction lines into ``<table_dir>/transactions`` and
    ``<table_dir>/quarantine``; returns both paths."""
    base = table_dir.rstrip("/")
    parsed = parse_transaction_lines(lines).withColumn(
        "file_date", F.coalesce(F.nullif(file_date(F.col("file_name")), F.lit("")), F.lit(UNDATED)))
    with _parsed_once(parsed) as rows:
        good = rows.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS, "file_date")
        bad = rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "file_date")
        _append_new(spark, good, f"{base}/transactions", TRANSACTION_SCHEMA, "file_date")
        _append_new(spark, bad, f"{base}/quarantine", QUARANTINE_SCHEMA, "file_date")
    return {"transactions": f"{base}/transactions", "quarantine": f"{base}/quarantine"}


def read_transactions_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded typed transactions table, without its partition column."""
    return read_or_empty(spark, f"{table_dir.rstrip('/')}/transactions", TRANSACTION_SCHEMA).select(
        *TRANSACTION_COLUMNS
    )


def load_catalogue(spark: SparkSession, lines: DataFrame, table_dir: str) -> dict[str, str]:
    """Load catalogue lines: new valid lines join the ledger, bad lines the
    quarantine, and ``<table_dir>/catalogue`` is rebuilt from the ledger
    with one current row per product id."""
    base = table_dir.rstrip("/")
    quarantine_schema = T.StructType(QUARANTINE_SCHEMA.fields[:4])
    with _parsed_once(parse_product_lines(lines)) as rows:
        good = rows.where(F.col("reason").isNull()).select(*PRODUCT_LINE_COLUMNS)
        bad = rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        _append_new(spark, good, f"{base}/ledger", PRODUCT_LEDGER_SCHEMA)
        _append_new(spark, bad, f"{base}/quarantine", quarantine_schema)
    ledger = read_or_empty(spark, f"{base}/ledger", PRODUCT_LEDGER_SCHEMA)
    current_products(ledger).write.mode("overwrite").parquet(f"{base}/catalogue")
    return {"catalogue": f"{base}/catalogue", "ledger": f"{base}/ledger", "quarantine": f"{base}/quarantine"}


def read_catalogue_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded catalogue table: one current row per product id."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/catalogue")
