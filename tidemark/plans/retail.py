"""Retail analytics over store transaction lines and the product catalogue.

Two views of the transactions are used, as in the daily retail job: ``raw``
(valid transactions as parsed) feeds revenue and unsold products, while
``promoted`` (discount, then bonus rows) feeds the customer figures.  A free
bonus item is therefore never a sale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import promotions as promo
from tidemark.operators.ranking import arg_max, top_k, with_position
from tidemark.sources.delimited import (
    current_products,
    parse_transaction_lines,
    valid_product_lines,
    valid_transactions,
)
from tidemark.sources.tables import read_table

MONEY_TOTAL = "decimal(38,4)"


# --------------------------------------------------------------------------
# Inputs

def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions parsed from ``txn_lines``."""
    return valid_transactions(read_table(spark, data_dir, "txn_lines"))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per product id from ``product_lines``."""
    return current_products(valid_product_lines(read_table(spark, data_dir, "product_lines")))


def promoted(spark: SparkSession, data_dir: str, keep_original: bool = False) -> DataFrame:
    """Promoted transactions: discount first, then one bonus row per qualifying line."""
    return promo.promote(transactions(spark, data_dir), keep_original=keep_original)


# --------------------------------------------------------------------------
# DataFrame-level building blocks

def flag_promotions(
    txns: DataFrame,
    discount_product: int = promo.DISCOUNT_PRODUCT,
    discount_min_quantity: int = promo.DISCOUNT_MIN_QUANTITY,
    bonus_product: int = promo.BONUS_TRIGGER_PRODUCT,
    bonus_min_quantity: int = promo.BONUS_MIN_QUANTITY,
) -> DataFrame:
    """Each line with whether the discount and the bonus rule apply to it."""
    return txns.select(
        "file_name",
        "line_no",
        "customer_id",
        "product_id",
        "quantity",
        promo.eligible(discount_product, discount_min_quantity).alias("discount_eligible"),
        promo.eligible(bonus_product, bonus_min_quantity).alias("bonus_eligible"),
    )


def promoted_counts(promoted_rows: DataFrame) -> DataFrame:
    """Promoted row count and how many of them are bonus rows."""
    return promoted_rows.agg(
        F.count(F.lit(1)).alias("promoted_rows"),
        F.coalesce(F.sum(F.col("is_bonus").cast("bigint")), F.lit(0)).cast("bigint").alias("bonus_rows"),
    )


def txn_count_by_customer(promoted_rows: DataFrame) -> DataFrame:
    """Promoted rows per customer, bonus rows included."""
    return promoted_rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("txn_count"))


def spend_by_customer(promoted_rows: DataFrame) -> DataFrame:
    """Exact promoted spend per customer."""
    return promoted_rows.groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount")
    )


def revenue_by_product(txns: DataFrame) -> DataFrame:
    """Exact raw revenue and line count per product."""
    return txns.groupBy("product_id").agg(
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def revenue_with_products(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue joined to the catalogue; both sides are already keyed by
    product_id, so the join reuses the aggregates' hash partitioning."""
    rev = revenue_by_product(txns).select("product_id", "revenue")
    return rev.join(products.select("product_id", "name", "total_value", "items_num"), "product_id")


def _name_order():
    return [F.col("name").asc(), F.col("product_id").asc()]


def revenue_report(txns: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sold catalogue products first by name (binary order), then id."""
    return top_k(revenue_with_products(txns, products), _name_order(), n).select(
        "position", "product_id", "name", "revenue", "total_value", "items_num"
    )


def products_not_sold(products: DataFrame, txns: DataFrame) -> DataFrame:
    """Catalogue rows with no transaction; only distinct sold ids shuffle."""
    sold = txns.select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", "name", "total_value", "items_num"
    )


# --------------------------------------------------------------------------
# Jobs over a data folder

def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid catalogue lines; a product id may occur on several."""
    return valid_product_lines(read_table(spark, data_dir, "product_lines"))


def promo_eligible(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Valid lines flagged for the discount and the bonus rule."""
    return flag_promotions(transactions(spark, data_dir), **rules)


def apply_discount(
    spark: SparkSession,
    data_dir: str,
    rate: str = promo.DISCOUNT_RATE,
    product_id: int = promo.DISCOUNT_PRODUCT,
    min_quantity: int = promo.DISCOUNT_MIN_QUANTITY,
) -> DataFrame:
    """Valid lines with the discount applied to qualifying rows."""
    return promo.apply_discount(transactions(spark, data_dir), product_id, min_quantity, rate)


def add_bonus_items(
    spark: SparkSession,
    data_dir: str,
    bonus_product: int = promo.BONUS_PRODUCT,
    trigger_product: int = promo.BONUS_TRIGGER_PRODUCT,
    min_quantity: int = promo.BONUS_MIN_QUANTITY,
) -> DataFrame:
    """Discounted lines plus one free bonus row per qualifying line."""
    discounted = promo.apply_discount(transactions(spark, data_dir))
    return promo.add_bonus_items(discounted, trigger_product, min_quantity, bonus_product)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted row count and bonus row count."""
    return promoted_counts(promoted(spark, data_dir))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted rows per customer."""
    return txn_count_by_customer(promoted(spark, data_dir))


def fold_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted spend per customer."""
    return spend_by_customer(promoted(spark, data_dir))


def most_active_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the most promoted rows (ties to the smaller id)."""
    return arg_max(count_by_key(spark, data_dir), "txn_count", "customer_id")


def top_spending_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the largest promoted spend (ties to the smaller id)."""
    return arg_max(fold_sum_by_key(spark, data_dir), "total_amount", "customer_id")


def top_spenders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest promoted spend."""
    order = [F.col("total_amount").desc(), F.col("customer_id").asc()]
    return top_k(fold_sum_by_key(spark, data_dir), order, n)


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw revenue and line count per product."""
    return revenue_by_product(transactions(spark, data_dir))


def join_revenue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw revenue of products that are also in the catalogue, with their details."""
    return revenue_with_products(transactions(spark, data_dir), catalogue(spark, data_dir))


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold catalogue products with raw revenue, positioned by name then id."""
    joined = join_revenue_products(spark, data_dir).select("product_id", "name", "revenue")
    return with_position(joined, _name_order()).select("position", "product_id", "name", "revenue")


def product_revenue_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` sold catalogue products by name, with raw revenue."""
    return revenue_report(transactions(spark, data_dir), catalogue(spark, data_dir), n)


def unsold_products(spark: SparkSession, data_dir: str, day: str = "2026-03-05") -> DataFrame:
    """Catalogue products without a valid line dated ``day``."""
    day_txns = transactions(spark, data_dir).where(F.col("txn_date") == F.lit(day))
    return products_not_sold(catalogue(spark, data_dir), day_txns)


def unsold_products_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction date, catalogue products without a sale that day.

    The list of dates is one small scalar (bounded by the calendar) taken
    from the per-product sets of sale dates; each product compares it with
    the dates it sold on, so only the output pairs are ever produced.
    """
    # The join below asks for ids that are not null.  With the same filter on
    # both uses, they share one scan and one shuffle.
    txns = transactions(spark, data_dir).select("txn_date", "product_id").where("product_id is not null")
    sold_days = txns.groupBy("product_id").agg(F.collect_set("txn_date").alias("_sold"))
    all_days = sold_days.select(F.explode("_sold").alias("_d")).agg(F.sort_array(F.collect_set("_d"))).scalar()
    products = catalogue(spark, data_dir).select("product_id", "name")
    missing = F.array_except(all_days, F.coalesce(F.col("_sold"), F.array().cast("array<string>")))
    return (
        products.join(sold_days, "product_id", "left")
        .select("product_id", "name", F.explode(missing).alias("day"))
        .select("day", "product_id", "name")
    )


def daily_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw revenue, units and line count per date and product."""
    return (
        transactions(spark, data_dir)
        .groupBy("txn_date", "product_id")
        .agg(
            F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.count(F.lit(1)).alias("txn_count"),
        )
    )


def customer_txn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer over raw valid transactions: counts, amount statistics,
    distinct products and first and last date."""
    stats = transactions(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev_amount"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    return stats.select(
        "customer_id",
        "txn_count",
        "total_amount",
        (F.col("total_amount").cast("double") / F.col("txn_count")).alias("mean_amount"),
        "min_amount",
        "max_amount",
        "stddev_amount",
        "distinct_products",
        "first_date",
        "last_date",
    )


def promo_uptake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: discounted rows, discount given, bonus rows, promoted customers."""
    rows = promoted(spark, data_dir, keep_original=True)
    promo_customer = F.when(F.col("discounted") | F.col("is_bonus"), F.col("customer_id"))
    given = F.when(F.col("discounted"), F.col("original_amount") - F.col("amount"))
    return rows.groupBy("txn_date").agg(
        F.sum(F.col("discounted").cast("bigint")).alias("discounted_rows"),
        F.coalesce(F.sum(given), F.lit(Decimal(0))).cast(MONEY_TOTAL).alias("discount_given"),
        F.sum(F.col("is_bonus").cast("bigint")).alias("bonus_rows"),
        F.countDistinct(promo_customer).alias("promo_customers"),
    )


def bonus_items_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free bonus items per customer and the units that earned them."""
    rows = promoted(spark, data_dir)
    qualifying = ~F.col("is_bonus") & promo.eligible(promo.BONUS_TRIGGER_PRODUCT, promo.BONUS_MIN_QUANTITY)
    return (
        rows.groupBy("customer_id")
        .agg(
            F.sum(F.col("is_bonus").cast("bigint")).alias("bonus_items"),
            F.coalesce(
                F.sum(F.when(qualifying, F.col("quantity").cast("bigint"))), F.lit(0)
            ).cast("bigint").alias("qualifying_units"),
        )
        .where(F.col("bonus_items") > 0)
    )


def product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids on several valid catalogue lines, their names and the winner."""
    lines = scan_products(spark, data_dir)
    return (
        lines.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("name").alias("distinct_names"),
            F.array_join(F.sort_array(F.collect_set("name")), " | ").alias("names"),
            F.max(F.struct("file_name", "line_no", "name")).getField("name").alias("chosen_name"),
        )
        .where(F.col("line_count") >= 2)
    )


def file_date(file_name: Column) -> Column:
    """The text between 'txn/' and the next '/' of a store file name."""
    return F.regexp_extract(file_name, r"txn/([^/]*)/", 1)


def late_txn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose date differs from the date folder of their file."""
    txns = transactions(spark, data_dir).withColumn("file_date", file_date(F.col("file_name")))
    return txns.where(F.col("txn_date") != F.col("file_date")).select(
        "file_name", "line_no", "file_date", "txn_date", "customer_id", "amount"
    )


def txn_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad transaction lines per file and reason, with the first line number."""
    bad = parse_transaction_lines(read_table(spark, data_dir, "txn_lines")).where(
        F.col("reason").isNotNull()
    )
    return bad.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_line_no")
    )


def store_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store file: distinct lines, valid and bad lines, raw revenue and
    distinct customers, to check each store's daily upload at a glance."""
    parsed = parse_transaction_lines(read_table(spark, data_dir, "txn_lines"))
    valid = F.col("reason").isNull()
    summary = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(valid.cast("bigint")).alias("valid_lines"),
        F.sum((~valid).cast("bigint")).alias("bad_lines"),
        F.coalesce(F.sum("amount"), F.lit(Decimal(0))).cast(MONEY_TOTAL).alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
    )
    return summary.select(
        "file_name", file_date(F.col("file_name")).alias("file_date"),
        "lines", "valid_lines", "bad_lines", "revenue", "customers",
    )


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the valid lines with a negative quantity (returns):
    return_lines, returned_units (positive) and their summed amount."""
    returns = transactions(spark, data_dir).where(F.col("quantity") < 0)
    return returns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-F.sum(F.col("quantity").cast("bigint"))).alias("returned_units"),
        F.sum("amount").cast(MONEY_TOTAL).alias("return_amount"),
    )


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid catalogue line as a version of its product, in file order:
    whether it changed anything, and whether it is the current one."""
    in_order = Window.partitionBy("product_id").orderBy("file_name", "line_no")
    content = F.struct("name", "total_value", "items_num")
    return scan_products(spark, data_dir).select(
        "product_id",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        "file_name",
        "line_no",
        "name",
        "total_value",
        "items_num",
        (~F.lag(content).over(in_order).eqNullSafe(content)).alias("changed"),
        F.lead("line_no").over(in_order).isNull().alias("is_current"),
    )
