"""Transaction and catalogue lines in the ``#``-delimited layout.

A transaction line is ``date#time#customerId#itemId#itemsNum#totalPrice``; a
catalogue line is ``id#name#totalValue#itemsNum``.  Neither has a header,
quoting or escaping.  Lines arrive as rows ``(file_name, line_no, line)``;
rows repeating a ``(file_name, line_no)`` are the same line delivered again and
count once.

Parsing rules: remove one final carriage return, split on ``#``, drop trailing
empty fields, require the minimum field count (later fields are ignored) and
parse every typed field strictly.  Each line gets a ``reason``: null when it
parses, else the first failing check.  Dates and times stay opaque text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import (
    strict_decimal,
    strict_int,
    strict_long,
    strip_final_cr,
)

LINE_KEY = ["file_name", "line_no"]

TRANSACTION_COLUMNS = [
    "file_name",
    "line_no",
    "txn_date",
    "txn_time",
    "customer_id",
    "product_id",
    "quantity",
    "amount",
]

PRODUCT_LINE_COLUMNS = ["file_name", "line_no", "product_id", "name", "total_value", "items_num"]

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): repeated deliveries collapse.

    Rows sharing a line key are copies, so de-duplicating whole rows is the
    same and plans as a hash aggregate on the key columns.  The key is close
    to unique, so no task receives a hot key.  On a stream the de-duplication
    state holds only the line key, not the line text.
    """
    rows = lines.select("file_name", "line_no", "line")
    if lines.isStreaming:
        return rows.dropDuplicates(LINE_KEY)
    return rows.distinct()


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


# Whole-line shapes after trailing delimiters are removed: integer and
# decimal fields in their places, fields after the last typed one ignored.
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?[0-9]+(\.[0-9]+)?"
TRANSACTION_LINE_PATTERN = rf"^[^#]*#[^#]*#{_INT}#{_INT}#{_INT}#{_DEC}(#[\s\S]*)?\z"
PRODUCT_LINE_PATTERN = rf"^{_INT}#[^#]*#{_DEC}#{_INT}(#[\s\S]*)?\z"


def _parse(lines: DataFrame, pattern: str, fields: list[tuple[str, str | None]], min_fields: int) -> DataFrame:
    """Parse distinct lines into typed fields plus a reason (null if valid).

    ``fields`` lists (name, type) by position; type None keeps the text.
    One anchored pattern over the whole line decides the shape, so a valid
    line costs one match; the per-field checks that name the reason run only
    for lines that fail.  The expressions stay cheap because the optimizer
    copies them into the filter that separates valid from bad lines.
    """
    body = strip_final_cr(F.col("line"))
    trimmed = F.rtrim(body, F.lit("#"))
    prepared = distinct_lines(lines).select(
        "file_name", "line_no", "line", body.alias("_body"), trimmed.alias("_t")
    )
    f = F.split(F.col("_t"), "#", -1)
    shape_ok = F.col("_t").rlike(pattern)
    typed = []
    for i, (name, data_type) in enumerate(fields):
        value = F.get(f, i)
        typed.append((name, value if data_type is None else value.try_cast(data_type)))
    ok = shape_ok
    for _, value in typed:
        ok = ok & value.isNotNull()
    checks = [("blank", F.col("_body") == ""), ("short", F.size(f) < min_fields)]
    strict = {"bigint": strict_long, "int": strict_int, "decimal(18,4)": strict_decimal}
    for i, (name, data_type) in enumerate(fields):
        if data_type is not None:
            checks.append((name, strict[data_type](F.get(f, i)).isNull()))
    reason = F.when(ok, F.lit(None).cast("string")).otherwise(
        F.coalesce(_first_failure(checks), F.lit(checks[-1][0]))
    )
    return prepared.select(
        "file_name",
        "line_no",
        "line",
        *[F.when(ok, value).alias(name) for name, value in typed],
        reason.alias("reason"),
    )


TRANSACTION_FIELDS = [
    ("txn_date", None),
    ("txn_time", None),
    ("customer_id", "bigint"),
    ("product_id", "bigint"),
    ("quantity", "int"),
    ("amount", "decimal(18,4)"),
]

PRODUCT_FIELDS = [
    ("product_id", "bigint"),
    ("name", None),
    ("total_value", "decimal(18,4)"),
    ("items_num", "int"),
]


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse distinct transaction lines; keeps bad lines with their reason.

    Output: file_name, line_no, line, txn_date, txn_time, customer_id,
    product_id, quantity, amount (typed fields null on bad lines), reason.
    Reasons in check order: 'blank', 'short', 'customer_id', 'product_id',
    'quantity', 'amount'.
    """
    return _parse(lines, TRANSACTION_LINE_PATTERN, TRANSACTION_FIELDS, 6)


def valid_transactions(lines: DataFrame) -> DataFrame:
    """Typed rows of the transaction lines that parse; bad lines are left out."""
    return parse_transaction_lines(lines).where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)


def transaction_quarantine(lines: DataFrame) -> DataFrame:
    """Bad transaction lines with file_name, line_no, line and reason."""
    return parse_transaction_lines(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse distinct catalogue lines; keeps bad lines with their reason.

    The name is the second field exactly as written (it may be empty).
    Reasons in check order: 'blank', 'short', 'product_id', 'total_value',
    'items_num'.
    """
    return _parse(lines, PRODUCT_LINE_PATTERN, PRODUCT_FIELDS, 4)


def valid_product_lines(lines: DataFrame) -> DataFrame:
    """Typed catalogue lines that parse; a product_id may occur on several."""
    return parse_product_lines(lines).where(F.col("reason").isNull()).select(*PRODUCT_LINE_COLUMNS)


def product_quarantine(lines: DataFrame) -> DataFrame:
    return parse_product_lines(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def current_products(valid_lines: DataFrame) -> DataFrame:
    """One current row per product_id: the line with the greatest
    (file_name, line_no) wins; lines_seen counts the distinct valid lines.

    ``max`` over a struct led by the line key picks the latest line in one
    partially-aggregated pass, so a product listed many times never gathers
    its lines in one place.
    """
    latest = F.max(
        F.struct("file_name", "line_no", "name", "total_value", "items_num")
    ).alias("_latest")
    return (
        valid_lines.groupBy("product_id")
        .agg(latest, F.count(F.lit(1)).alias("lines_seen"))
        .select(
            "product_id",
            F.col("_latest.name").alias("name"),
            F.col("_latest.total_value").alias("total_value"),
            F.col("_latest.items_num").alias("items_num"),
            "lines_seen",
        )
    )
