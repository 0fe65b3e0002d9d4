"""Approximate jobs checked against exact counts within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.operators import sketches
from tidemark.plans import activity, customers, keyed, retail


def test_heavy_hitters_error_bound(spark):
    # 30% of rows on one key, a long tail elsewhere, spread over many tasks.
    df = spark.range(300000).select(
        F.when(F.col("id") % 10 < 3, F.lit("hot"))
        .when(F.col("id") % 50 == 5, F.lit(None))
        .otherwise((F.col("id") % 5003).cast("string"))
        .alias("k")
    ).repartition(16)
    n = 300000
    est = {r.k: r.est for r in sketches.heavy_hitters(df, "k", capacity=200).collect()}
    exact = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    for k, e in est.items():
        assert exact[k] - n / 201 <= e <= exact[k]
    assert abs(est["hot"] - exact["hot"]) <= n / 201
    assert abs(est[None] - exact[None]) <= n / 201


def test_approx_top_pushers_bounds(spark, sf001):
    exact = {r.login: r.push_count for r in activity.count_by_nested_field(spark, sf001).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    rows = activity.approx_top_pushers(spark, sf001).collect()
    assert len(rows) == 10
    for r in rows:
        assert abs(r.est_count - exact[r.login]) <= 0.001 * n
    listed = {r.login for r in rows}
    assert all(login in listed for login, c in exact.items() if c > tenth + 0.002 * n)


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r.repo_id: r.distinct_pushers for r in activity.distinct_pushers_by_repo(spark, sf001).collect()}
    approx = {r.repo_id: r.distinct_pushers for r in activity.approx_distinct_pushers_by_repo(spark, sf001).collect()}
    errs = [abs(approx[k] - v) / v for k, v in exact.items() if v]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    from tests.compare import run_sql
    from tidemark.plans import retail_sql

    exact_days = {d: c for d, c, _ in run_sql(sf001, retail_sql.APPROX_DISTINCT_CUSTOMERS_BY_DAY_EXACT_SQL)}
    for r in keyed.approx_distinct_customers_by_day(spark, sf001).collect():
        assert abs(r.customers - exact_days[r.txn_date]) <= 0.02 * exact_days[r.txn_date]


def test_quantiles_rank_bound(spark, sf001):
    totals = sorted(float(r.total_amount) for r in retail.fold_sum_by_key(spark, sf001).collect())
    m = len(totals)
    for r in keyed.approx_spend_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.spend]
        assert ranks and any(abs(k - r.p * m) <= 0.01 * m for k in ranks)


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = keyed.sample_transactions(spark, sf001, fraction=0.2, seed=3)
    b = keyed.sample_transactions(spark, sf001, fraction=0.2, seed=3)
    ka = sorted((r.file_name, r.line_no) for r in a.collect())
    assert ka == sorted((r.file_name, r.line_no) for r in b.collect())
    n = retail.transactions(spark, sf001).count()
    assert abs(len(ka) - 0.2 * n) <= 5 * math.sqrt(n * 0.2 * 0.8)
    assert len(set(ka)) == len(ka)


def test_spend_summaries_merge_within_bounds(spark, sf001):
    exact = {}
    for r in retail.transactions(spark, sf001).select("customer_id", "txn_date", "amount", "product_id").collect():
        for key in ((r.customer_id, "day", r.txn_date), (r.customer_id, "all", "")):
            exact.setdefault(key, []).append((r.amount, r.product_id))
    rows = customers.customer_spend_sketches(spark, sf001).collect()
    assert {(r.customer_id, r.scope, r.txn_date) for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        lines = exact[r.customer_id, r.scope, r.txn_date]
        amounts, n = sorted(float(a) for a, _ in lines), len(lines)
        assert (r.txn_count, r.total_amount) == (n, sum(a for a, _ in lines))
        for p, value in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            ranks = [i for i, a in enumerate(amounts, 1) if a == value]
            assert min(abs(i - p * n) for i in ranks) <= 1 + 0.01 * n
        products = len({p for _, p in lines})
        assert abs(r.distinct_products - products) <= max(1, 0.05 * products)
