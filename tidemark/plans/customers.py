"""Customer analytics for choosing and following promotions.

Both jobs work on valid transactions as parsed, before any promotion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import with_position
from tidemark.plans.retail import MONEY_TOTAL, transactions
from tidemark.session import run_folder

# Rank error of a quantile is about 0.4% of the lines behind it.
_QUANTILE_K = 800
# Relative standard error of a distinct count is about 0.8%.
_DISTINCT_LG_K = 14


def score_against_all(df: DataFrame, values: dict[str, str], key: str, groups: int = 5) -> DataFrame:
    """Score columns from 1 to ``groups`` by how many rows have a smaller value.

    ``values`` maps each value column to the name of its score.  The score is
    1 + floor(groups * smaller / rows), so equal values share a score.  It
    changes only at ``groups - 1`` places of the ascending order; the values
    there are looked up, and every row is compared with them.  ``key`` is
    unique and breaks ties while sorting, so a frequent value is spread over
    tasks.
    """
    total = df.count()
    places = sorted({-(-k * total // groups) for k in range(1, groups)})
    for value, score in values.items():
        placed = with_position(df.select(value, key), [F.col(value).asc(), F.col(key).asc()])
        found = {r.position: r[value] for r in placed.where(F.col("position").isin(places)).select("position", value).collect()}
        score_column = F.lit(1)
        for k in range(1, groups if total else 1):
            score_column = score_column + (F.col(value) > F.lit(found[-(-k * total // groups)])).cast("int")
        df = df.withColumn(score, score_column)
    return df


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's last purchase date, lines and spend, each with a score
    from 1 to 5 against all customers, to choose whom a promotion should reach."""
    customers = transactions(spark, data_dir).groupBy("customer_id").agg(
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
    ).checkpoint()
    return score_against_all(
        customers,
        {"last_date": "recency_score", "txn_count": "frequency_score", "total_amount": "spend_score"},
        "customer_id",
    )


def summarise_spend(txns: DataFrame) -> DataFrame:
    """One summary per customer and transaction date that can be merged with
    others: exact count and sum, and sketches of amounts and of products."""
    return txns.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(_QUANTILE_K)).alias("amounts"),
        F.hll_sketch_agg("product_id", F.lit(_DISTINCT_LG_K)).alias("products"),
    )


def merge_spend(summaries: DataFrame) -> DataFrame:
    """Merge the daily summaries of each customer into one, without a date."""
    return summaries.groupBy("customer_id").agg(
        F.lit("").alias("txn_date"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.kll_merge_agg_double("amounts", F.lit(_QUANTILE_K)).alias("amounts"),
        F.hll_union_agg("products").alias("products"),
    )


def _read_summaries(summaries: DataFrame, scope: str) -> DataFrame:
    return summaries.select(
        "customer_id",
        F.lit(scope).alias("scope"),
        "txn_date",
        "txn_count",
        "total_amount",
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_amount"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.9)).alias("p90_amount"),
        F.hll_sketch_estimate("products").cast("double").alias("distinct_products"),
    )


def customer_spend_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a mergeable spend summary per customer and day, then report from
    the stored table alone: each day (scope 'day') and all days (scope 'all')."""
    table = run_folder(spark, "spend-summaries")
    summarise_spend(transactions(spark, data_dir)).write.parquet(table)
    stored = spark.read.parquet(table)
    return _read_summaries(stored, "day").unionByName(_read_summaries(merge_spend(stored), "all"))
