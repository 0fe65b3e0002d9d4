"""A small invented retail day where each promotion rule changes an answer."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.helpers import write_lines
from tidemark.plans import keyed, reports, retail

# Invented store lines: customer 2 buys product 25 twice, one unit at a time
# (no discount); customer 3 earns two bonus rows; product 555 is not listed.
DAY = [
    "2024-03-01#09:00#1#25#2#100.00",
    "2024-03-01#09:05#2#25#1#49.00",
    "2024-03-01#09:10#2#25#1#49.00",
    "2024-03-01#09:15#3#81#5#10.00",
    "2024-03-01#09:20#3#81#10#20.00",
    "2024-03-01#09:25#4#81#4#8.00",
    "2024-03-01#09:30#4#90#1#8.00",
    "2024-03-01#09:35#4#555#1#1.00",
]
CATALOGUE = [
    "4#Kite, small#10.0#1",
    "25#Playset#50.0#9",
    "70#Brush#5.1#1",
    "81#Wordbook#2.0#4",
    "90#apron#8.0#2",
]


@pytest.fixture(scope="module")
def day_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_lines(spark, folder, "txn_lines", {"txn/2024-03-01/store-001.txt": DAY})
    write_lines(spark, folder, "product_lines", {"catalogue/products-000.txt": CATALOGUE})
    return folder


def test_discount_changes_only_the_qualifying_row(spark, day_dir):
    rows = retail.apply_discount(spark, day_dir).orderBy("line_no").collect()
    assert [r.amount for r in rows][:3] == [Decimal("95.0000"), Decimal("49.0000"), Decimal("49.0000")]
    assert [r.discounted for r in rows] == [True] + [False] * 7


def test_bonus_rows_and_count(spark, day_dir):
    assert retail.count_rows(spark, day_dir).collect()[0].asDict() == {"promoted_rows": 10, "bonus_rows": 2}
    bonus = retail.add_bonus_items(spark, day_dir).where("is_bonus").orderBy("line_no").collect()
    assert [(b.line_no, b.customer_id, b.product_id, b.quantity, b.amount) for b in bonus] == [
        (4, 3, 70, 1, Decimal("0.0000")),
        (5, 3, 70, 1, Decimal("0.0000")),
    ]


def test_customer_rankings_see_promoted_rows(spark, day_dir):
    assert retail.most_active_customer(spark, day_dir).collect()[0].asDict() == {"customer_id": 3, "txn_count": 4}
    top = retail.top_spending_customer(spark, day_dir).collect()[0]
    assert (top.customer_id, top.total_amount) == (2, Decimal("98.0000"))


def test_revenue_report_uses_raw_rows_in_binary_name_order(spark, day_dir):
    rows = retail.product_revenue_report(spark, day_dir).collect()
    assert [(r.position, r.name, r.revenue) for r in rows] == [
        (1, "Playset", Decimal("198.0000")),
        (2, "Wordbook", Decimal("38.0000")),
        (3, "apron", Decimal("8.0000")),
    ]


def test_unsold_products_ignore_free_items(spark, day_dir):
    rows = retail.unsold_products(spark, day_dir, day="2024-03-01").orderBy("product_id").collect()
    assert [r.product_id for r in rows] == [4, 70]
    by_day = retail.unsold_products_by_day(spark, day_dir).collect()
    assert sorted((r.day, r.product_id) for r in by_day) == [("2024-03-01", 4), ("2024-03-01", 70)]


def test_daily_report_sections(spark, day_dir):
    rows = reports.daily_retail_report(spark, day_dir, day="2024-03-01").collect()
    got = {(r.section, r.rank): r for r in rows}
    assert got[("count_with_bonus", 1)].txn_count == 10
    assert got[("most_transactions", 1)].customer_id == 3
    assert got[("top_spender", 1)].amount == Decimal("98.0000")
    assert [got[("revenue_by_name", i)].name for i in (1, 2, 3)] == ["Playset", "Wordbook", "apron"]
    assert [got[("unsold", i)].product_id for i in (1, 2)] == [4, 70]
    assert len(rows) == 8


def test_write_report_lines(spark, day_dir, scratch):
    lines = [r.line for r in reports.write_report(spark, day_dir, out_dir=scratch + "/rep").collect()]
    assert sorted(lines) == sorted(
        [
            "Value: 198.0000; Product: Product(id=25, name=Playset, totalValue=50.0000, itemsNum=9)",
            "Value: 38.0000; Product: Product(id=81, name=Wordbook, totalValue=2.0000, itemsNum=4)",
            "Value: 8.0000; Product: Product(id=90, name=apron, totalValue=8.0000, itemsNum=2)",
        ]
    )
    # A rerun replaces the folder's content rather than adding to it.
    again = reports.write_report(spark, day_dir, out_dir=scratch + "/rep").collect()
    assert len(again) == 3


def test_keyed_lists_and_products(spark, day_dir):
    lists = {r.customer_id: r.product_ids for r in keyed.group_by_key(spark, day_dir).collect()}
    assert lists == {1: [25], 2: [25, 25], 3: [81, 81], 4: [81, 90, 555]}
    prods = {r.customer_id: r.quantity_product for r in keyed.product_by_key(spark, day_dir).collect()}
    assert prods == {1: 2, 2: 1, 3: 50, 4: 4}


def test_ties_go_to_the_smaller_customer(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, "txn_lines", {"txn/2024-03-02/s.txt": [
        "2024-03-02#10:00#9#1#1#5.00",
        "2024-03-02#10:01#8#1#1#5.00",
    ]})
    write_lines(spark, folder, "product_lines", {"c.txt": ["1#A#1.0#1"]})
    assert retail.most_active_customer(spark, folder).collect()[0].customer_id == 8
    assert retail.top_spending_customer(spark, folder).collect()[0].customer_id == 8


def test_empty_input_gives_no_argmax_row(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, "txn_lines", {"txn/2024-03-02/s.txt": ["", "garbage"]})
    write_lines(spark, folder, "product_lines", {"c.txt": ["1#A#1.0#1"]})
    assert retail.most_active_customer(spark, folder).count() == 0
    assert retail.count_rows(spark, folder).collect()[0].asDict() == {"promoted_rows": 0, "bonus_rows": 0}
    assert keyed.sum_of_squares(spark, folder).collect()[0].sum_of_squares is None
