"""Column names that other columns, dots or capitals could be mistaken for."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """``name`` as it must be written to mean a whole column, dots included."""
    return "`" + name.replace("`", "``") + "`"


def other_columns(df: DataFrame, into: str) -> list[str]:
    """The names of all columns but ``into``, in any case."""
    return [c for c in df.columns if c.lower() != into.lower()]
