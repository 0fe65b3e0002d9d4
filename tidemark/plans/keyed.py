"""Keyed transforms and partition layout over valid transactions and events.

Maps, filters, one-to-many expansion, exact folds, per-key value lists and
placement of rows into partitions, each as one Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import keyed, layout, sketches
from tidemark.plans.retail import catalogue, spend_by_customer, transactions
from tidemark.functions import promotions as promo
from tidemark.sources.delimited import TRANSACTION_COLUMNS
from tidemark.sources.events import distinct_events, of_type
from tidemark.sources.tables import read_table


def map_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid line's quantity and its square as a 64-bit integer."""
    q = F.col("quantity").cast("bigint")
    return transactions(spark, data_dir).select(
        "file_name", "line_no", "quantity", (q * q).alias("quantity_squared")
    )


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of squared quantities over valid lines (null when there are none)."""
    q = F.col("quantity").cast("bigint")
    return transactions(spark, data_dir).agg(
        F.sum((q * q).cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum_of_squares")
    )


def filter_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose quantity is even (zero and negative included)."""
    return transactions(spark, data_dir).where(F.pmod(F.col("quantity"), F.lit(2)) == 0)


def key_by(spark: SparkSession, data_dir: str, key: Column | None = None) -> DataFrame:
    """Valid lines keyed by an expression (customer_id by default)."""
    k = F.col("customer_id") if key is None else key
    return transactions(spark, data_dir).select(k.alias("key"), *TRANSACTION_COLUMNS)


def map_values(spark: SparkSession, data_dir: str, value: Column | None = None) -> DataFrame:
    """Customer-keyed lines with the value rewritten (amount by default)."""
    v = F.col("amount") if value is None else value
    return key_by(spark, data_dir).select("file_name", "line_no", "key", v.alias("value"))


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each catalogue product ``n`` times, numbered by copy."""
    if n < 0:
        raise ValueError("n must be >= 0")
    copies = F.sequence(F.lit(1), F.lit(n)) if n > 0 else F.array().cast("array<int>")
    return catalogue(spark, data_dir).select(
        "product_id", F.explode(copies).alias("copy"), "name"
    )


def product_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: valid line count and exact product of quantities."""
    return keyed.exact_product_by_key(
        transactions(spark, data_dir), "customer_id", "quantity",
        name="quantity_product", count_name="line_count",
    )


def fold_product_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed times the exact product, the seed applied once per customer."""
    return keyed.seeded_product_by_key(
        transactions(spark, data_dir), "customer_id", "quantity", {"fold_seed_0": 0, "fold_seed_1": 1}
    )


def collect_doubled_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the sorted list of doubled quantities, one per valid line."""
    doubled = F.col("quantity").cast("bigint") * 2
    return keyed.sorted_value_lists(
        transactions(spark, data_dir), "customer_id", doubled, name="doubled_quantities"
    )


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the sorted list of bought product ids, one per valid line."""
    return keyed.sorted_value_lists(
        transactions(spark, data_dir), "customer_id", "product_id", name="product_ids"
    )


def _pushes(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    events = of_type(read_table(spark, data_dir, "gh_events"))
    return distinct_events(events, *columns)


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, the sorted list of push sizes (nulls left out)."""
    pushes = _pushes(spark, data_dir, F.col("repo.id").alias("repo_id"), F.col("payload.size").alias("size"))
    return keyed.sorted_value_lists(pushes, "repo_id", "size", name="sizes", element_type="int")


def aggregate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, the sorted list of repositories pushed to, one per push."""
    pushes = _pushes(spark, data_dir, F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"))
    return keyed.sorted_value_lists(pushes, "actor_id", "repo_id", name="repo_ids", element_type="bigint")


def _events_by_number(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    events = distinct_events(read_table(spark, data_dir, "gh_events"), *columns)
    return events.withColumn("_id_num", F.col("id").try_cast("bigint"))


def _id_order():
    return [F.col("_id_num").asc_nulls_last(), F.col("id").asc()]


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th event type by ascending id paired with the i-th login by descending id."""
    events = _events_by_number(spark, data_dir, "type", F.col("actor.login").alias("login"))
    return layout.zip_by_position(
        events, _id_order(), F.col("type"), F.col("login"), "left_type", "right_login"
    ).select("position", "left_type", "right_login")


def even_partition(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Distinct events placed in ``n`` contiguous, near-equal slices of id order."""
    events = _events_by_number(spark, data_dir)
    return layout.even_partition(events, _id_order(), n).select("id", "position", "partition_id")


def hash_partition(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Valid lines placed in ``n`` partitions by customer id mod n."""
    txns = transactions(spark, data_dir).select("file_name", "line_no", "customer_id")
    return layout.hash_partition(txns, "customer_id", n)


def partition_profile(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Rows, keys and key range per partition of the customer layout."""
    txns = transactions(spark, data_dir).select("customer_id")
    numbered = txns.withColumn("partition_id", layout.hash_slot(txns, "customer_id", n))
    return layout.partition_profile(numbered, "customer_id", n)


def sample_transactions(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of valid lines at ``fraction``."""
    return sketches.hash_sample(transactions(spark, data_dir), ["file_name", "line_no"], fraction, seed)


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, probabilities=(0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate quantiles of promoted spend per customer."""
    spend = spend_by_customer(promo.promote(transactions(spark, data_dir)))
    return sketches.approx_quantiles(spend, "total_amount", probabilities)


def approx_distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers (HLL sketch) and exact line count per date."""
    return transactions(spark, data_dir).groupBy("txn_date").agg(
        sketches.approx_distinct("customer_id", lg_k=16).alias("customers"),
        F.count(F.lit(1)).alias("txn_count"),
    )
