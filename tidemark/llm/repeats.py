"""Remove byte strings that an earlier document also holds, by induced sorting.

Suffixes are sampled by content: of every 50-byte string, the 26-byte part
with the smallest hash marks the suffix that stands for it, so equal strings
meet at equal marks.  Only marks that occur more than once go on.  Their
suffixes are sorted first; the order of the suffixes that begin one byte
further left follows from it and that byte, and so on, carrying the lengths of
common prefixes along.  Where they reach 50, strings are equal.

Spark's shuffles are the external queues of the sort: they hold the suffix
tuples on disk and hand them over in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import quoted
from tidemark.llm.words import mix, text_bytes

LENGTH = 50  # of the strings
PART = 26  # of the marks
REACH = LENGTH - PART  # a mark begins at most so many bytes into its string
GROUP_BYTES = 10 << 20  # of text in a group of documents
PARTS_IN_TASK = 8  # groups, at most, on average: large corpora get more tasks than the session's default
_WIDTH = LENGTH + REACH + 6  # bytes around a mark, filled up to whole words
_NO_ID = (1 << 63) - 1  # stands for a null id
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Runs(NamedTuple):
    """Strings that share a mark, in text order.  Run r holds the strings that
    begin from start[r] to end[r] (inclusive) and have their mark at mark[r]."""

    mark: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def find_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    pieces = [_runs_of_slice(data, offsets, a, b) for a, b in _slices(offsets, 1 << 17)]
    return Runs(*(np.concatenate(x) for x in zip(*pieces))) if pieces else _runs_of_slice(data, offsets, 0, 0)


def _slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def part_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all PART consecutive bytes along the last axis."""
    hashes = data.astype(np.uint64)
    for step in (1, 2, 4, 8, PART - 16):
        right = hashes[..., step:] * _M2
        hashes = hashes[..., :-step] * _M1
        hashes ^= right
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes)


def _runs_of_slice(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> Runs:
    base, offsets = offsets[first], offsets[first : last + 1] - offsets[first]
    if offsets[-1] < LENGTH:
        return Runs(*(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64))
    hashes = part_hashes(data[base : base + offsets[-1]])
    # The smallest hash among the parts of each string, the leftmost if equal:
    # the place takes the low bits of the hash.
    bits = np.uint64(max(21, len(hashes).bit_length()))
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    for step in (1, 2, 4, 8, REACH + 1 - 16):
        least = np.minimum(least[:-step], least[step:])
    lengths = np.diff(offsets)
    where = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(least) + 1, np.int32)
    long = lengths >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    marks = where[starts]
    new = np.flatnonzero(np.append(True, (np.diff(marks) != 0) | (np.diff(starts) != 1))[: len(starts)])
    mark = marks[new]
    end = starts[np.append(new[1:], len(starts)) - 1] if len(new) else new
    text = np.searchsorted(offsets, mark, "right") - 1 + first
    return Runs(mark + base, starts[new] + base, end + base, text, hashes[mark])


def surroundings(data: np.ndarray, runs: Runs, some: np.ndarray) -> np.ndarray:
    """The bytes of each run's strings, with the mark at byte REACH, zeros
    outside, and the run's extent in the last two bytes."""
    padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(_WIDTH, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)
    columns = np.arange(_WIDTH, dtype=np.uint8)
    out = np.empty((len(some), _WIDTH), np.uint8)
    for a in range(0, len(some), 1 << 16):
        part = some[a : a + (1 << 16)]
        mark = runs.mark[part]
        before, after = mark - runs.start[part], runs.end[part] + LENGTH - mark
        rows = around[mark]
        first, end = (x.astype(np.uint8)[:, None] for x in (REACH - before, REACH + after))
        rows *= (columns >= first) & (columns < end)
        rows[:, -2], rows[:, -1] = mark - runs.end[part], before
        out[a : a + len(part)] = rows
    return out


def row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for word in rows.view(np.uint64).T:
        hashes = mix(hashes * _M2 ^ word)
    return hashes


def _between(common: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Common prefix lengths of neighbours once only the places ``at`` are
    left: the least of the lengths from one to the next."""
    if len(at) < 2:
        return np.zeros(len(at), common.dtype)
    return np.append(common.dtype.type(0), np.minimum.reduceat(common[: at[-1] + 1], at[:-1] + 1))


def earlier_strings(rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each row of ``surroundings`` a mask whose bit j says that its string
    with the mark at byte j belongs to an earlier owner, too."""
    shortest, longest = rows[:, -2].astype(np.int64), rows[:, -1].astype(np.int64)
    right = np.zeros((len(rows), 56), np.uint8)
    right[:, :LENGTH] = rows[:, REACH : REACH + LENGTH]
    order = np.lexsort(right.view(">u8").T[::-1])
    ordered = right[order]
    differs = ordered[1:, :LENGTH] != ordered[:-1, :LENGTH]
    common = np.zeros(len(rows), np.int64)
    common[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
    masks = np.zeros(len(rows), np.uint32)
    for j in range(REACH + 1):
        # Suffixes that begin j bytes left of their marks are in order now.
        valid = np.flatnonzero(shortest[order] <= j)
        if len(valid):
            some = order[valid]
            group = np.flatnonzero(_between(common, valid) < LENGTH)
            if group[0] != 0:
                group = np.append(0, group)
            first = np.minimum.reduceat(owner[some], group)
            first = np.repeat(first, np.diff(np.append(group, len(some))))
            masks[some[first < owner[some]]] |= np.uint32(1 << j)
        # One byte further left: sort by that byte, keeping the order within.
        reach = np.flatnonzero(longest[order] > j)
        if not len(reach):
            break
        common, order = _between(common, reach), order[reach]
        letter = rows[order, REACH - 1 - j]
        by_letter = np.argsort(letter, kind="stable")
        edges = np.append(np.flatnonzero(np.append(True, np.diff(letter[by_letter]) != 0)), len(letter))
        induced = np.concatenate([_between(common, by_letter[a:b]) + 1 for a, b in zip(edges, edges[1:])])
        induced[edges[:-1]] = 0
        common, order = np.minimum(induced, LENGTH), order[by_letter]
    return masks


def _packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def _pressed(array: np.ndarray) -> bytes:
    return pa.compress(_packed(array), "zstd", asbytes=True)


def _by_queue(queue: np.ndarray, queues: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(queue, kind="stable")
    edges = np.searchsorted(queue[order], np.arange(queues + 1))
    for q in range(queues):
        if edges[q] < edges[q + 1]:
            yield q, order[edges[q] : edges[q + 1]]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = table.sort_by("doc")  # the same order whenever a task runs again
    data, offsets = text_bytes(table["text"].combine_chunks()) if len(table) else text_bytes(pa.array([], pa.string()))
    return data, offsets, table["doc"].to_numpy()


_MARKS = pa.schema([("queue", pa.int32()), ("part", pa.int32()), ("marks", pa.binary())])
_TUPLES = pa.schema([("queue", pa.int32()), ("part", pa.int32()), ("rows", pa.binary()), ("owners", pa.binary())])
_FOUND = pa.schema([("part", pa.int32()), ("marks", pa.binary()), ("hashes", pa.binary()), ("masks", pa.binary())])


def _mark_codes(hashes: np.ndarray, queues: int) -> tuple[np.ndarray, np.ndarray]:
    """The queue of each mark and 31 bits more of its hash."""
    return (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(queues) >> np.uint64(32), (hashes >> np.uint64(33)).astype(np.uint32)


def _send_marks(queues: int):
    def send(table: pa.Table) -> pa.Table:
        data, offsets, _ = _read(table)
        runs = find_runs(data, offsets)
        distinct, count = np.unique(runs.hashes, return_counts=True)
        queue, code = _mark_codes(distinct, queues)
        code = code << np.uint32(1) | (count > 1)
        part = table["part"][0].as_py()
        return _table([(q, part, _packed(code[at])) for q, at in _by_queue(queue, queues)], _MARKS)

    return send


def _repeated_marks(table: pa.Table) -> pa.Table:
    codes = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["marks"]]
    values, count = np.unique(np.concatenate([np.unique(c >> np.uint32(1)) for c in codes]), return_counts=True)
    often = values[count > 1]
    queue = table["queue"][0].as_py()
    rows = []
    for part, code in zip(table["part"].to_pylist(), codes):
        value = code >> np.uint32(1)
        rows.append((queue, part, _packed(np.unique(value[(code & np.uint32(1) == 1) | np.isin(value, often)]))))
    return _table(rows, _MARKS)


def _send_tuples(queues: int):
    def send(docs: pa.Table, marks: pa.Table) -> pa.Table:
        data, offsets, ids = _read(docs)
        if not len(ids) or not len(marks):
            return _TUPLES.empty_table()
        runs = find_runs(data, offsets)
        queue, code = _mark_codes(runs.hashes, queues)
        wanted = [np.frombuffer(m.as_buffer(), np.uint32).astype(np.uint64) | np.uint64(q << 32)
                  for q, m in zip(marks["queue"].to_pylist(), marks["marks"])]
        some = np.flatnonzero(np.isin(code.astype(np.uint64) | queue << np.uint64(32), np.concatenate(wanted)))
        rows = surroundings(data, runs, some)
        # Documents are in order of their ids: the first of equal rows is the earliest.
        _, first = np.unique(row_hashes(rows), return_index=True)
        rows, some = rows[first], some[first]
        part = docs["part"][0].as_py()
        return _table([(q, part, _pressed(rows[at]), _packed(ids[runs.text[some[at]]]))
                       for q, at in _by_queue(queue[some], queues)], _TUPLES)

    return send


def _sort_tuples(table: pa.Table) -> pa.Table:
    rows = [np.frombuffer(pa.decompress(x.as_buffer(), _WIDTH * len(o.as_buffer()) // 8, "zstd"), np.uint8)
            for x, o in zip(table["rows"], table["owners"])]
    rows = np.concatenate(rows).reshape(-1, _WIDTH)
    owners = [np.frombuffer(x.as_buffer(), np.int64) for x in table["owners"]]
    owner = np.concatenate(owners)
    hashes = row_hashes(rows)
    by_owner = np.lexsort((owner, hashes))
    new = np.append(True, np.diff(hashes[by_owner]) != 0)
    first = by_owner[new]  # the earliest owner of each distinct row
    group = np.empty(len(rows), np.int64)
    group[by_owner] = np.cumsum(new) - 1
    masks = earlier_strings(rows[first], owner[first])[group]
    masks[owner > owner[first][group]] = 0xFFFFFFFF
    edges = np.cumsum([0, *map(len, owners)])
    out = []
    for part, a, b in zip(table["part"].to_pylist(), edges, edges[1:]):
        hit = np.flatnonzero(masks[a:b]) + a
        marks = np.unique(part_hashes(rows[hit, REACH : REACH + PART]))
        out.append((part, _packed(marks), _packed(hashes[hit]), _packed(masks[hit])))
    return _table(out, _FOUND)


def _cut(docs: pa.Table, found: pa.Table) -> pa.Table:
    data, offsets, ids = _read(docs)
    runs = find_runs(data, offsets)
    # Only strings around marks that were found, or that this group repeats, can be removed.
    marks = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in found["marks"])])
    distinct, at, count = np.unique(runs.hashes, return_inverse=True, return_counts=True)
    some = np.flatnonzero(((count > 1) | np.isin(distinct, marks))[at])
    hashes = np.concatenate([np.zeros(0, np.uint64), *(
        row_hashes(surroundings(data, runs, some[a : a + (1 << 16)])) for a in range(0, len(some), 1 << 16))])
    known = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in found["hashes"])])
    masks = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(x.as_buffer(), np.uint32) for x in found["masks"])])
    order = np.argsort(known)
    known, masks = np.append(known[order], np.uint64(0)), np.append(masks[order], np.uint32(0))
    at = np.minimum(np.searchsorted(known[:-1], hashes), len(known) - 1)
    mask = np.where(known[at] == hashes, masks[at], np.uint32(0))
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    owner = ids[runs.text[some]]
    mask[owner > owner[first][same]] = 0xFFFFFFFF
    mask, some = mask[mask != 0], some[mask != 0]
    edges = np.zeros(len(data) + 1, np.int8)  # at most LENGTH strings overlap
    for j in range(REACH + 1):
        start = runs.mark[some] - j
        hit = (mask >> np.uint32(j) & np.uint32(1) == 1) & (start >= runs.start[some]) & (start <= runs.end[some])
        # No two strings have the same start.
        edges[start[hit]] += 1
        edges[start[hit] + LENGTH] -= 1
    removed = np.cumsum(edges[:-1], dtype=np.int8) > 0
    begins = removed & ~np.append(False, removed[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = removed[offsets[:-1][np.diff(offsets) > 0]]
    removed_before, begins_before = (np.searchsorted(np.flatnonzero(x), offsets) for x in (removed, begins))
    kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
    return pa.table({
        "doc": ids,
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(removed_before),
        "n_spans": np.diff(begins_before),
        "kept": pa.array(kept, pa.binary()),
    })


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a 50-byte string which also begins in a
    document with a smaller id.

    Returns for each document its id, ``n_bytes`` of its UTF-8 text,
    ``n_removed`` bytes, ``n_spans`` runs of removed bytes and ``kept``, the
    remaining bytes.  Strings are compared as they were before any removal.  A
    null text is empty.  Ids are integers below 2^63 - 1; a null id counts as
    larger than all others.  Rows with the same id, or without one, count as
    one owner, and none of them loses text to another.  An empty table gives an
    empty one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(quoted(id_column)).cast("long").alias("doc"), F.col(quoted(text)).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // GROUP_BYTES + 1
    placed = docs.select(
        F.coalesce("doc", F.lit(_NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
        # Rows without an id are dealt by their texts.
        F.pmod(F.xxhash64("doc", F.when(F.col("doc").isNull(), F.col("text"))), F.lit(parts)).cast("int").alias("part"),
    ).repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), parts // PARTS_IN_TASK), "part")
    marks = placed.groupBy("part").applyInArrow(_send_marks(parts), "queue int, part int, marks binary")
    often = marks.groupBy("queue").applyInArrow(_repeated_marks, "queue int, part int, marks binary")
    tuples = placed.groupBy("part").cogroup(often.groupBy("part")).applyInArrow(
        _send_tuples(parts), "queue int, part int, rows binary, owners binary")
    found = tuples.groupBy("queue").applyInArrow(_sort_tuples, "part int, marks binary, hashes binary, masks binary")
    cut = placed.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(
        _cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(
        F.nullif("doc", F.lit(_NO_ID)).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
