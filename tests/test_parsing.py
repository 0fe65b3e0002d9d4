"""Strict parsing of delimited lines, including deliberately malformed ones."""

from __future__ import annotations

from decimal import Decimal

from tidemark.sources.delimited import parse_product_lines, parse_transaction_lines

# Made-up lines for the test, several of them deliberately malformed.
TXN_CASES = [
    ("2024-01-01#10:00#7#25#2#10.5", None),
    ("2024-01-01#10:00#+7#25#-2#-10.5", None),
    ("2024-01-01#10:00#7#25#2#10.5#extra", None),
    ("2024-01-01#10:00#7#25#2#10.5\r", None),
    ("2024-01-01#10:00#7#25#2#10.5##", None),
    ("2024-01-01#10:00#7#25#2#12.345650", None),
    ("", "blank"),
    ("\r", "blank"),
    ("2024-01-01#10:00#7#25#2", "short"),
    ("2024-01-01#10:00#7#25#2#", "short"),
    ("#####", "short"),
    ("date#time#customerId#itemId#itemsNum#totalPrice", "customer_id"),
    ("2024-01-01#10:00#C7#25#2#10.5", "customer_id"),
    ("2024-01-01#10:00#7#99999999999999999999#2#10.5", "product_id"),
    ("2024-01-01#10:00#7#25# 2#10.5", "quantity"),
    ("2024-01-01#10:00#7#25#3000000000#10.5", "quantity"),
    ("2024-01-01#10:00#7#25#2#1e3", "amount"),
    ("2024-01-01#10:00#7#25#2#10.", "amount"),
    ("2024-01-01#10:00#7#25#2#10.5\r\r", "amount"),
    ("2024-01-01#10:00#7#25#2#99999999999999999.5", "amount"),
]


def test_transaction_reasons(spark):
    rows = [("f", i + 1, line) for i, (line, _) in enumerate(TXN_CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_transaction_lines(df).collect()}
    for i, (line, reason) in enumerate(TXN_CASES):
        assert got[i + 1].reason == reason, (line, got[i + 1].reason)
    assert got[2].customer_id == 7 and got[2].quantity == -2 and got[2].amount == Decimal("-10.5000")
    assert got[6].amount == Decimal("12.3457")


def test_repeated_line_keys_count_once(spark):
    rows = [("f", 1, "d#t#1#2#3#4.0"), ("f", 1, "d#t#1#2#3#4.0"), ("g", 1, "d#t#1#2#3#4.0")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert parse_transaction_lines(df).count() == 2


def test_product_names_are_kept_exactly(spark):
    # Made-up catalogue lines, some malformed on purpose.
    lines = [
        '1#"Quoted" name#10.0#2',
        "2#  double  space #5#1",
        "3#Zürich café#7.5#3",
        "4#with#hash#7.5#3",
        "5#n/a value#n/a#3",
        "6#empty items#7.5#",
        "7##1.0#1",
    ]
    df = spark.createDataFrame([("c", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_product_lines(df).collect()}
    assert got[1].name == '"Quoted" name' and got[1].reason is None
    assert got[2].name == "  double  space " and got[2].total_value == Decimal("5.0000")
    assert got[3].name == "Zürich café"
    assert got[4].reason == "total_value"
    assert got[5].reason == "total_value"
    assert got[6].reason == "short"
    assert got[7].reason is None and got[7].name == ""
