"""Strict text-to-number parsing as Column expressions.

Spark's casts are lenient (they trim spaces and accept forms such as ``1e3``),
so each parser first checks the exact text form with an anchored pattern and
only then casts.  ``\\z`` anchors at the very end of the text; ``$`` would also
match before a trailing carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: optional sign and ASCII digits; decimals may add a point
# followed by at least one digit.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,4)"


def strip_final_cr(text: Column) -> Column:
    """Remove one carriage return at the very end, if present."""
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def strip_trailing_delimiters(text: Column, delimiter: str = "#") -> Column:
    """Remove trailing delimiters: they are exactly the trailing empty fields."""
    return F.rtrim(text, F.lit(delimiter))


def split_fields(text: Column, delimiter: str = "#") -> Column:
    """Split on a one-character delimiter and drop trailing empty fields;
    interior empty fields are kept."""
    quoted = "\\" + delimiter if delimiter in r".^$*+?()[]{}|\-" else delimiter
    return F.split(strip_trailing_delimiters(text, delimiter), quoted, -1)


def strict_long(text: Column) -> Column:
    """Signed decimal integer within 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """Signed decimal integer within 32 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_decimal(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Plain decimal number rounded half away from zero to the type's scale.

    Values that do not fit the type are null.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
