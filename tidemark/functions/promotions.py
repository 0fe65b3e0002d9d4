"""Promotion rules over typed transaction rows.

Both rules look at a single row: a customer buying one unit twice earns
nothing.  The discount runs before the bonus, and the bonus adds one free row
per qualifying row regardless of how far the quantity exceeds the threshold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default promotions: 5% off product 25 bought two or more at a time, and one
# free product 70 for product 81 bought five or more at a time.
DISCOUNT_PRODUCT = 25
DISCOUNT_MIN_QUANTITY = 2
DISCOUNT_RATE = "0.05"
BONUS_TRIGGER_PRODUCT = 81
BONUS_MIN_QUANTITY = 5
BONUS_PRODUCT = 70

PROMOTED_COLUMNS = [
    "file_name",
    "line_no",
    "txn_date",
    "txn_time",
    "customer_id",
    "product_id",
    "quantity",
    "amount",
    "discounted",
    "is_bonus",
]


def eligible(product_id: int, min_quantity: int) -> Column:
    """True for a row of the given product with at least ``min_quantity``."""
    return (F.col("product_id") == F.lit(product_id)) & (F.col("quantity") >= F.lit(min_quantity))


def discount_factor(rate: str | float | Decimal) -> Column:
    return F.lit(Decimal(1) - Decimal(str(rate)))


def apply_discount(
    txns: DataFrame,
    product_id: int = DISCOUNT_PRODUCT,
    min_quantity: int = DISCOUNT_MIN_QUANTITY,
    rate: str | float | Decimal = DISCOUNT_RATE,
    keep_original: bool = False,
) -> DataFrame:
    """Cut ``rate`` off the amount of eligible rows, rounding half away from
    zero to four places; adds ``discounted``.  With ``keep_original`` the
    undiscounted amount stays as ``original_amount``."""
    hit = F.coalesce(eligible(product_id, min_quantity), F.lit(False))
    cut = F.round(F.col("amount") * discount_factor(rate), 4).cast("decimal(18,4)")
    columns = [
        F.when(hit, cut).otherwise(F.col("amount")).alias("amount") if c == "amount" else F.col(c)
        for c in txns.columns
    ]
    columns.append(hit.alias("discounted"))
    if keep_original:
        columns.append(F.col("amount").alias("original_amount"))
    return txns.select(*columns)


def add_bonus_items(
    discounted: DataFrame,
    trigger_product: int = BONUS_TRIGGER_PRODUCT,
    min_quantity: int = BONUS_MIN_QUANTITY,
    bonus_product: int = BONUS_PRODUCT,
) -> DataFrame:
    """Each row with ``is_bonus`` false, plus one free bonus row per row of
    the trigger product bought at least ``min_quantity`` at a time.

    The bonus row keeps the file, line, date, time and customer of its row;
    it is product ``bonus_product``, quantity 1, amount 0 and not discounted.
    A narrow one-to-many expansion (``inline`` over a one- or two-element
    array), so it runs in the same stage as the scan with no shuffle.
    """
    zero = F.lit(Decimal("0")).cast("decimal(18,4)")
    bonus_values = {
        "product_id": F.lit(bonus_product).cast("bigint"),
        "quantity": F.lit(1).cast("int"),
        "amount": zero,
        "discounted": F.lit(False),
        "original_amount": zero,
    }
    names = [c for c in PROMOTED_COLUMNS if c != "is_bonus"]
    names += [c for c in discounted.columns if c not in PROMOTED_COLUMNS]
    row = F.struct(*[F.col(c) for c in names], F.lit(False).alias("is_bonus"))
    bonus = F.struct(*[bonus_values.get(c, F.col(c)).alias(c) for c in names], F.lit(True).alias("is_bonus"))
    hit = F.coalesce(eligible(trigger_product, min_quantity), F.lit(False))
    rows = F.when(hit, F.array(row, bonus)).otherwise(F.array(row))
    extra = names[len(PROMOTED_COLUMNS) - 1:]
    return discounted.select(F.inline(rows)).select(*PROMOTED_COLUMNS, *extra)


def promote(txns: DataFrame, keep_original: bool = False) -> DataFrame:
    """The default promotions: discount first, then bonus rows."""
    return add_bonus_items(apply_discount(txns, keep_original=keep_original))
