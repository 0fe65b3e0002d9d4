"""Formatted text reports and the whole daily retail job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import promotions as promo
from tidemark.operators.ranking import arg_max, top_k, with_position
from tidemark.plans import retail
from tidemark.plans.loads import (
    TRANSACTION_SCHEMA,
    load_catalogue,
    load_transactions,
    read_catalogue_table,
    read_transactions_table,
    read_or_empty,
)
from tidemark.session import run_folder
from tidemark.sources.delimited import current_products, valid_product_lines, valid_transactions
from tidemark.sources.tables import read_table
from tidemark.sources.text import read_text_lines

REPORT_COLUMNS = ["section", "rank", "customer_id", "product_id", "name", "txn_count", "amount"]


def revenue_line(df: DataFrame) -> Column:
    """'Value: <revenue>; Product: Product(id=..., name=..., totalValue=..., itemsNum=...)'.

    Decimals print in plain notation with four fraction digits.
    """
    return F.concat(
        F.lit("Value: "),
        F.col("revenue").cast("decimal(38,4)").cast("string"),
        F.lit("; Product: Product(id="),
        F.col("product_id").cast("string"),
        F.lit(", name="),
        F.col("name"),
        F.lit(", totalValue="),
        F.col("total_value").cast("decimal(38,4)").cast("string"),
        F.lit(", itemsNum="),
        F.col("items_num").cast("string"),
        F.lit(")"),
    )


def write_revenue_report(report: DataFrame, out_dir: str) -> None:
    """Write one formatted line per report row, replacing the folder's content."""
    report.orderBy("position").select(revenue_line(report).alias("value")).write.mode("overwrite").text(out_dir)


def write_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the product revenue report as text and read the lines back."""
    target = out_dir or run_folder(spark, "revenue-report")
    write_revenue_report(retail.product_revenue_report(spark, data_dir), target)
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))


def _section(df: DataFrame, section: str, rank: Column, **cols: Column) -> DataFrame:
    types = {
        "customer_id": "bigint",
        "product_id": "bigint",
        "name": "string",
        "txn_count": "bigint",
        "amount": "decimal(38,4)",
    }
    return df.select(
        F.lit(section).alias("section"),
        rank.cast("int").alias("rank"),
        *[cols.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()],
    )


def daily_report(day_txns: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The daily retail facts keyed by (section, rank).

    Customer sections use promoted rows; revenue and unsold use raw rows.
    """
    promoted = promo.promote(day_txns)
    counts = retail.txn_count_by_customer(promoted)
    spend = retail.spend_by_customer(promoted)
    bonus = retail.promoted_counts(promoted).where(F.col("promoted_rows") > 0)
    most = arg_max(counts, "txn_count", "customer_id")
    top = arg_max(spend, "total_amount", "customer_id")
    by_name = retail.revenue_report(day_txns, products, n)
    unsold = with_position(
        retail.products_not_sold(products, day_txns).select("product_id", "name"),
        [F.col("product_id").asc()],
    )
    return (
        _section(bonus, "count_with_bonus", F.lit(1), txn_count=F.col("promoted_rows"))
        .unionByName(_section(most, "most_transactions", F.lit(1), customer_id=F.col("customer_id"), txn_count=F.col("txn_count")))
        .unionByName(_section(top, "top_spender", F.lit(1), customer_id=F.col("customer_id"), amount=F.col("total_amount")))
        .unionByName(
            _section(by_name, "revenue_by_name", F.col("position"), product_id=F.col("product_id"), name=F.col("name"), amount=F.col("revenue"))
        )
        .unionByName(_section(unsold, "unsold", F.col("position"), product_id=F.col("product_id"), name=F.col("name")))
    )


def store_files_of_day(file_name: Column, day: str) -> Column:
    """True for store files of one day, named ``txn/<day>/...``."""
    return file_name.startswith(f"txn/{day}/")


def daily_retail_report(spark: SparkSession, data_dir: str, day: str = "2026-03-05") -> DataFrame:
    """The daily report over the raw line tables for one file day."""
    lines = read_table(spark, data_dir, "txn_lines").where(store_files_of_day(F.col("file_name"), day))
    products = current_products(valid_product_lines(read_table(spark, data_dir, "product_lines")))
    return daily_report(valid_transactions(lines), products)


def report_text(report: DataFrame) -> Column:
    """One tab-separated line per fact; empty text stands for null."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in REPORT_COLUMNS])


def run_daily_retail_job(
    spark: SparkSession,
    transactions_folder: str,
    catalogue_folder: str,
    output_folder: str,
    day: str,
) -> dict[str, str]:
    """Whole daily job over folders of text files.

    Reads the day's store files (``txn/<day>/...`` below
    ``transactions_folder``) and the catalogue files, loads both with bad
    lines set aside (file, line and reason), and writes the report as text
    lines to ``<output_folder>/report``.  The same facts are kept as a table in
    ``<output_folder>/facts``.
    """
    out = output_folder.rstrip("/")
    txn_lines = read_text_lines(spark, transactions_folder, within=f"txn/{day}")
    product_lines = read_text_lines(spark, catalogue_folder)
    txn_paths = load_transactions(spark, txn_lines, f"{out}/tables")
    cat_paths = load_catalogue(spark, product_lines, f"{out}/tables/catalogue")
    day_txns = (
        read_or_empty(spark, txn_paths["transactions"], TRANSACTION_SCHEMA)
        .where(F.col("file_date") == F.lit(day))
        .drop("file_date")
    )
    report = daily_report(day_txns, read_catalogue_table(spark, f"{out}/tables/catalogue"))
    report.write.mode("overwrite").parquet(f"{out}/facts")
    facts = spark.read.parquet(f"{out}/facts")
    facts.orderBy("section", "rank").select(report_text(facts).alias("value")).write.mode("overwrite").text(f"{out}/report")
    return {
        "facts": f"{out}/facts",
        "report": f"{out}/report",
        "transactions": txn_paths["transactions"],
        "quarantine": txn_paths["quarantine"],
        "catalogue": cat_paths["catalogue"],
        "catalogue_quarantine": cat_paths["quarantine"],
    }


def catalogue_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load ``product_lines`` into a catalogue table and return the table."""
    target = table_dir or run_folder(spark, "catalogue")
    load_catalogue(spark, read_table(spark, data_dir, "product_lines"), target)
    return read_catalogue_table(spark, target)


def txn_daily_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load ``txn_lines`` into the typed transactions table and return it."""
    target = table_dir or run_folder(spark, "transactions")
    load_transactions(spark, read_table(spark, data_dir, "txn_lines"), target)
    return read_transactions_table(spark, target)


def run_push_leaderboard_job(
    spark: SparkSession,
    archive_path: str,
    allowlist_path: str,
    output_folder: str,
    n: int = 10,
    allowlist_format: str = "text",
) -> dict[str, str]:
    """Whole leaderboard job over raw archive files.

    Reads the JSON archive (globs and gzip allowed) with its declared nested
    schema and the allowlist (a missing file is an error), then writes three
    tables below ``output_folder``: ``preview`` (ten push events with the
    smallest ids), ``top_before_allowlist`` (the ``n`` logins with the most
    push events) and ``leaderboard`` (the ``n`` allowlisted logins with the
    most push events).  Each event id counts once.  The archive is parsed once:
    the few columns of its push events stay on executor disks until the three
    tables are written.
    """
    from tidemark.plans import activity
    from tidemark.sources.allowlist import read_allowlist
    from tidemark.sources.events import distinct_events, of_type, read_json_events

    out = output_folder.rstrip("/")
    allow = read_allowlist(spark, allowlist_path, fmt=allowlist_format)
    archive = read_json_events(spark, archive_path).where(~F.col("corrupt") & F.col("id").isNotNull())
    pushes = distinct_events(
        of_type(archive), F.col("actor.login").alias("login"), F.col("repo.name").alias("repo_name"), "created_at"
    ).withColumn("_id_num", F.col("id").try_cast("bigint")).persist(StorageLevel.DISK_ONLY)
    preview = top_k(pushes, [F.col("_id_num").asc_nulls_last(), F.col("id").asc()], 10).select(
        "position", "id", "login", "repo_name", "created_at"
    )
    counts = pushes.groupBy("login").agg(F.count(F.lit(1)).alias("push_count"))
    order = [F.col("push_count").desc(), F.col("login").asc_nulls_last()]
    top = top_k(counts, order, n).select("position", "login", "push_count")
    board = top_k(activity.keep_allowlisted(counts, allow), order, n).select("position", "login", "push_count")
    paths = {name: f"{out}/{name}" for name in ("preview", "top_before_allowlist", "leaderboard")}
    try:
        preview.write.mode("overwrite").parquet(paths["preview"])
        top.write.mode("overwrite").parquet(paths["top_before_allowlist"])
        board.write.mode("overwrite").parquet(paths["leaderboard"])
    finally:
        pushes.unpersist()
    return paths
