"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text.  Shard boundaries in that
order come from exact byte counts: each pass counts the bytes below evenly
spaced probes and then places new probes between the two around each wanted
boundary, until every boundary is near enough.  Only the probes' counts reach
the driver.  The documents themselves are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import other_columns, quoted
from tidemark.operators.layout import with_row_index

TEXT_BITS, ROW_BITS = 40, 23  # of the 63-bit sort key
PROBE_BITS = 11  # each pass counts between 2**11 probes


def sort_key(id_column: str, text: str) -> Column:
    """Equal texts stand together; within them the id's hash decides, so that
    any large group can be divided."""
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    low = F.shiftrightunsigned(F.xxhash64(id_column, text), 64 - ROW_BITS)
    return F.shiftleft(high, ROW_BITS).bitwiseOR(low)


def byte_splitters(sizes: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """Where to divide ``sizes`` (key, size) in key order into ``parts`` of
    equal total size: for each boundary its key and the number of rows below.

    A boundary misses its place by at most ``tolerance`` parts, unless all rows
    around it share one key.  Boundaries are met with as few leading key bits
    as possible, so that rows with equal leading bits stay together.
    """
    top = TEXT_BITS + ROW_BITS
    total = None
    done: dict[int, tuple[int, int]] = {}
    # For each interval of keys still searched: bytes and rows below it, and its boundaries.
    searched = {0: (0, 0, list(range(1, parts)))}
    bits = top
    while searched:
        step = max(bits - PROBE_BITS, 0)
        inside = F.shiftright("key", bits).isin([low >> bits for low in searched]) if bits < top else F.lit(True)
        counted = (
            sizes.where(inside).groupBy(F.shiftright("key", step).alias("probe"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("probe").collect()
        )
        total = sum(r.bytes for r in counted) if total is None else total
        following: dict[int, tuple[int, int, list[int]]] = {}
        for low, (below, rows, boundaries) in searched.items():
            edges = [(low, below, rows)]
            for r in counted:
                if bits == top or r.probe << step >> bits == low >> bits:
                    edges.append(((r.probe + 1) << step, edges[-1][1] + r.bytes, edges[-1][2] + r.rows))
            weights = [e[1] for e in edges]
            for boundary in boundaries:
                target = total * boundary / parts
                after = min(bisect_right(weights, target), len(edges) - 1)
                before = max(after - 1, 0)
                nearest = min(edges[before], edges[after], key=lambda e: abs(e[1] - target))
                if abs(nearest[1] - target) <= tolerance * total / parts or step == 0:
                    done[boundary] = (nearest[0], nearest[2])
                else:
                    start = (edges[after][0] >> step) - 1 << step
                    following.setdefault(start, (edges[before][1], edges[before][2], []))[2].append(boundary)
        searched, bits = following, step
    return [done[b] for b in sorted(done)]


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 8,
    id_column: str = "doc_id",
    text: str = "text",
    size: Column | None = None,
    tolerance: float = 0.01,
    into: str = "place",
    carry: list[str] | None = None,
) -> DataFrame:
    """Add the struct ``into`` with each document's ``shard`` (from 0) and its
    ``slot`` in it (from 0, without gaps).

    A document weighs ``size``: by default the UTF-8 bytes of its text plus
    one; a null text weighs one.  Shards differ by at most about twice
    ``tolerance`` of their mean.  Equal texts share a shard, unless their group
    is too large for that.  Repeated rows are placed like any others.  A column
    that is already named ``into`` is replaced.  ``carry`` names the columns to
    return beside it (all, if not given); no others are moved.
    """
    row = F.struct(*map(quoted, other_columns(docs, into) if carry is None else carry))
    id_column, text = quoted(id_column), quoted(text)
    if size is None:
        size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    key = sort_key(id_column, text)
    sizes = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    splitters = byte_splitters(sizes, shards, tolerance)
    placed = with_row_index(
        docs.select(row.alias("row"), key.alias("key"), F.col(id_column).alias("id")), [F.col("key"), F.col("id")], "at")
    shard, first = F.lit(0), F.lit(0).cast("long")
    for number, (splitter, rows_below) in enumerate(splitters, 1):
        behind = F.col("key") >= splitter
        shard, first = F.when(behind, number).otherwise(shard), F.when(behind, rows_below).otherwise(first)
    return placed.select("row.*", F.struct(shard.cast("int").alias("shard"), (F.col("at") - first).alias("slot")).alias(into))
