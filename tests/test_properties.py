"""Properties over generated rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.functions import promotions as promo
from tidemark.plans import retail
from tidemark.sources.delimited import parse_transaction_lines, valid_transactions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.integers(min_value=-(2**63), max_value=2**63 - 1)
qty = st.integers(min_value=-(2**31), max_value=2**31 - 1)
amounts = st.decimals(min_value=Decimal("-99999999999"), max_value=Decimal("99999999999"), places=6, allow_nan=False)
text_field = st.text(alphabet=st.characters(blacklist_characters="#\r\n", blacklist_categories=("Cs",)), max_size=12)


@SETTINGS
@given(st.lists(st.tuples(text_field, text_field, ids, ids, qty, amounts, st.booleans()), min_size=1, max_size=30))
def test_valid_fields_round_trip(spark, rows):
    lines = []
    for i, (d, t, c, p, q, a, cr) in enumerate(rows):
        lines.append(("f", i, f"{d}#{t}#{c}#{p}#{q}#{a}" + ("\r" if cr else "")))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in valid_transactions(df).collect()}
    assert len(got) == len(rows)
    for i, (d, t, c, p, q, a, _) in enumerate(rows):
        r = got[i]
        assert (r.txn_date, r.txn_time, r.customer_id, r.product_id, r.quantity) == (d, t, c, p, q)
        assert r.amount == a.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


@SETTINGS
@given(st.lists(st.tuples(ids, st.sampled_from([" ", "x", "1e", ".", "--", "\t"]), st.integers(0, 2)), min_size=1, max_size=20))
def test_any_stray_character_spoils_a_number(spark, rows):
    lines = []
    for i, (n, junk, where) in enumerate(rows):
        field = [f"{junk}{n}", f"{n}{junk}", f"{n}{junk}{n}"][where]
        lines.append(("f", i, f"d#t#{field}#1#1#1.00"))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    reasons = {r.line_no: r.reason for r in parse_transaction_lines(df).collect()}
    assert all(reasons[i] == "customer_id" for i in range(len(rows)))


@SETTINGS
@given(st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=1000))
def test_results_do_not_depend_on_input_partitioning(spark, sf0001, parts, seed):
    lines = spark.read.parquet(f"{sf0001}/txn_lines.parquet").repartition(parts).orderBy(F.rand(seed))
    txns = valid_transactions(lines)
    a = retail.spend_by_customer(promo.promote(txns)).collect()
    b = retail.fold_sum_by_key(spark, sf0001).collect()
    assert_same_rows(a, b)


def test_sold_and_unsold_make_up_the_catalogue(spark, sf001):
    day = "2026-03-05"
    unsold = {r.product_id for r in retail.unsold_products(spark, sf001, day).collect()}
    cat = {r.product_id for r in retail.catalogue(spark, sf001).collect()}
    sold = {r.product_id for r in retail.transactions(spark, sf001).where(F.col("txn_date") == day).select("product_id").distinct().collect()}
    assert unsold == cat - sold and unsold | (cat & sold) == cat


def test_one_bonus_row_per_eligible_row(spark, sf001):
    txns = retail.transactions(spark, sf001)
    eligible = txns.where(promo.eligible(81, 5)).count()
    promoted = retail.add_bonus_items(spark, sf001)
    assert promoted.where("is_bonus").count() == eligible
    assert promoted.count() == txns.count() + eligible
