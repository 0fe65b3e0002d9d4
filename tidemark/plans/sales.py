"""Returns matched to purchases, and sales with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.retail import MONEY_TOTAL, transactions

PURCHASE = {
    "purchase_file": "file_name",
    "purchase_line_no": "line_no",
    "purchase_date": "txn_date",
    "purchase_quantity": "quantity",
    "purchase_amount": "amount",
}


def match_returns(txns: DataFrame) -> DataFrame:
    """Every return with the customer's latest purchase of the product before it.

    Lines are ordered by date, time, file and line number.  Only customers and
    products with a return are looked at.  Lines are compared within one day;
    from earlier days each return needs just the last purchase, so a customer
    who buys one product all the time is still split by day.
    """
    pair = ["customer_id", "product_id"]
    returned = txns.where(F.col("quantity") < 0).select(*pair).distinct()
    lines = txns.where(F.col("quantity") != 0).join(returned, pair, "left_semi")
    bought = F.when(F.col("quantity") > 0, F.struct("txn_time", *PURCHASE.values()))
    lines = lines.withColumn("bought", bought)

    in_order = Window.partitionBy(*pair, "txn_date").orderBy("txn_time", "file_name", "line_no")
    today = F.last("bought", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    day_order = Window.partitionBy(*pair).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy(*pair, "txn_date").agg(
        F.max(F.when(F.col("bought").isNotNull(), F.struct("txn_time", "file_name", "line_no", "bought"))).alias("last"))
    days = days.select(*pair, "txn_date", F.last("last.bought", ignorenulls=True).over(day_order).alias("earlier"))
    matched = lines.withColumn("today", today).where(F.col("quantity") < 0).join(days, [*pair, "txn_date"])
    match = F.coalesce("today", "earlier")
    return matched.select(
        "file_name", "line_no", *pair, "txn_date", "quantity", "amount",
        *(match.getField(column).alias(name) for name, column in PURCHASE.items()))


def matched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned item with the purchase it belongs to, to check refunds."""
    return match_returns(transactions(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by store, day and product with every subtotal and the grand total.

    Columns that a row doesn't tell apart are null.  Lines are summed per
    customer first, so the eight levels are built from far fewer rows.
    """
    levels = ["store", "txn_date", "product_id"]
    by_customer = (
        transactions(spark, data_dir)
        .groupBy(F.substring_index("file_name", "/", -1).alias("store"), "txn_date", "product_id", "customer_id")
        .agg(
            F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.count(F.lit(1)).alias("txn_count"),
        )
    )
    return by_customer.cube(*levels).agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
        F.sum("units").alias("units"),
        F.sum("txn_count").alias("txn_count"),
        F.countDistinct("customer_id").alias("customers"),
    )
