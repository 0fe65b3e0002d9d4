"""Find benchmark passages in a corpus with suffix arrays of its shards.

Each task builds suffix arrays over the words of its documents, a few
megabytes at a time, and looks up every benchmark window by binary search.
The benchmark is sent to the tasks in blocks of bounded size; a larger
benchmark takes more passes, which add to the matches found so far.  No
document text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.columns import other_columns, quoted
from tidemark.llm.words import ALPHANUMERIC, column_of, find_words, shingle_hashes, text_bytes, text_slices

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20  # benchmark text sent to every task at once
MATCH = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


class Windows(NamedTuple):
    """Distinct benchmark windows.  Window w covers sizes[w] words of
    ``words`` from at[w]; its items are items[item_of[first[w]:first[w + 1]]]."""

    words: np.ndarray
    at: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    item_of: np.ndarray
    items: list[str]


def benchmark_windows(ids: pa.Array, texts: pa.Array, size: int) -> Windows:
    words = find_words(*text_bytes(texts), ALPHANUMERIC)
    hashes, item = shingle_hashes(words, size)
    counts = np.minimum(np.diff(words.first), size)
    # Shingles come in word order; each item's begin at its first word.
    nth = np.arange(len(item)) - np.searchsorted(item, item)
    at = words.first[:-1][item] + nth
    items, code = np.unique(np.array(ids.to_pylist(), object), return_inverse=True)
    pairs = np.unique(np.stack([hashes, code.astype(np.uint64)[item]]), axis=1) if len(item) else np.zeros((2, 0), np.uint64)
    distinct, index = np.unique(hashes, return_index=True)
    first = np.searchsorted(pairs[0], np.append(distinct, np.uint64(0)))
    first[-1] = pairs.shape[1]
    return Windows(words.hashes, at[index], counts[item][index], first, pairs[1].astype(np.int64), items.tolist())


class SuffixArray:
    """All suffixes of the words of several texts, in order of their first
    ``depth`` words at least.  Words are ordered by 16 bits of their hash, so
    that four of them make one sort key; matches are confirmed on whole
    hashes.  The word 0 stands behind each text."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, depth: int):
        counts = np.diff(first)
        self.text_of = np.repeat(np.arange(len(counts)), counts + 1)
        self.words = np.zeros(len(hashes) + len(counts) + 4 * math.ceil(depth / 4) + 4, np.uint64)
        self.words[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)] = hashes
        packed = pack(self.words)
        self.keys = [packed[4 * k :][: len(self.text_of)] for k in range(math.ceil(depth / 4))]
        order = np.argsort(self.keys[0])
        new = np.append(True, np.diff(self.keys[0][order]) != 0)[: len(order)]
        for keys in self.keys[1:]:
            tied = np.flatnonzero(~new | ~np.append(new[1:], True))
            if not len(tied):
                break
            group, some = np.cumsum(new)[tied], order[tied]
            by_key = np.lexsort((keys[some], group))
            order[tied] = some[by_key]
            new[tied[1:]] |= np.diff(keys[order[tied]]) != 0
        self.order = order

    def find(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` where windows occur, and the windows' numbers."""
        wanted = pack(np.append(windows.words, np.zeros(4 * len(self.keys), np.uint64)))
        low, high = np.zeros(len(windows.at), np.int64), np.full(len(windows.at), len(self.order))
        open_windows = np.arange(len(windows.at))
        for level, keys in enumerate(self.keys):
            used = np.clip(windows.sizes[open_windows] - 4 * level, 0, 4)
            rest = np.array([(1 << (64 - 16 * k)) - 1 for k in range(5)], np.uint64)[used]
            key = wanted[windows.at[open_windows] + 4 * level] & ~rest
            bounds = low[open_windows], high[open_windows]
            low[open_windows] = self._bisect(keys, *bounds, key, np.less)
            high[open_windows] = self._bisect(keys, *bounds, key | rest, np.less_equal)
            open_windows = open_windows[low[open_windows] < high[open_windows]]
        counts = (high - low)[open_windows]
        window = np.repeat(open_windows, counts)
        position = self.order[np.arange(counts.sum()) + np.repeat(low[open_windows] - np.cumsum(counts) + counts, counts)]
        same = np.ones(len(position), bool)
        for k in range(int(windows.sizes.max(initial=0))):
            ends = windows.sizes[window] <= k
            at = np.where(ends, 0, windows.at[window] + k)
            same &= ends | (self.words[position + k] == windows.words[at])
        return position[same], window[same]

    def _bisect(self, keys, low, high, value, before) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(some := np.flatnonzero(low < high)):
            middle = (low[some] + high[some]) >> 1
            right = before(keys[self.order[middle]], value[some])
            low[some[right]] = middle[right] + 1
            high[some[~right]] = middle[~right]
        return low


def pack(words: np.ndarray) -> np.ndarray:
    """At each place, 16 bits of it and of the three words behind it."""
    codes = words >> np.uint64(48)
    codes[(codes == 0) & (words != 0)] = 1
    packed = codes << np.uint64(48)
    for k in (1, 2, 3):
        packed[:-k] |= codes[k:] << np.uint64(48 - 16 * k)
    return packed


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    carry: list[str] | None = None,
    into: str = "match",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document, as the struct ``into``, which of its words lie in
    a benchmark passage.

    A passage is any ``window`` consecutive words of an item; an item of fewer
    words, but not none, is one passage.  Words are runs of digits, letters
    and non-ASCII characters, A-Z in lower case.  ``n_hit`` counts the words
    inside occurrences, ``spans`` gives them as runs of word numbers (end
    exclusive), ``items`` the ids of the items found as text.

    ``carry`` names the columns to return beside it (all, if not given).  A
    column that is already named ``into`` is replaced.  A null text has no
    words; a null item id counts as an empty one.  Repeated documents get
    equal results, repeated items count once.
    """
    spark = docs.sparkSession
    carry = other_columns(docs, into) if carry is None else [c for c in carry if c.lower() != into.lower()]
    items = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("id"))).first()[0] or 0
    blocks = size // block_bytes + 1
    kept = list(dict.fromkeys([*carry, text]))
    short = {name: f"c{k}" for k, name in enumerate(kept)}
    found = docs.select(*(F.col(quoted(name)).alias(c) for name, c in short.items()))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            benchmark_windows(part["id"].combine_chunks(), part["text"].combine_chunks(), window))
        columns = [short[name] for name in (carry if block == blocks - 1 else kept)]
        schema = T.StructType([*(found.schema[c] for c in columns), T.StructField("found", MATCH)])
        found = found.mapInArrow(_matcher(shared, short[text], columns, "found", window), schema)
    return found.select(*(F.col(short[name]).alias(name) for name in carry), F.col("found").alias(into))


def _matcher(shared, text: str, columns: list[str], into: str, depth: int):
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SHARD_BYTES):
            words = find_words(*text_bytes(column_of(batch, text)), ALPHANUMERIC)
            before = column_of(batch, into) if into in batch.schema.names else None
            found = _match_shard(words.hashes, words.first, shared.value, depth, before)
            yield pa.RecordBatch.from_arrays([*(column_of(batch, c) for c in columns), found], [*columns, into])

    return match


def _match_shard(hashes, first, windows: Windows, depth: int, before) -> pa.Array:
    suffixes = SuffixArray(hashes, first, depth)
    counts = np.diff(first)
    begins = first[:-1] + np.arange(len(counts))  # of each text in suffixes.words
    position, window = suffixes.find(windows)
    edges = np.zeros(len(suffixes.words) + 1, np.int64)
    np.add.at(edges, position, 1)
    np.add.at(edges, position + windows.sizes[window], -1)
    text_items = [np.zeros((2, 0), np.int64)]
    names = list(windows.items)
    if before is not None:
        # Matches of earlier blocks of the benchmark.
        spans, old = before.field("spans"), before.field("items")
        at = np.repeat(begins, np.diff(spans.offsets.to_numpy()))
        flat = spans.flatten()
        np.add.at(edges, at + flat.field("start").to_numpy(), 1)
        np.add.at(edges, at + flat.field("end").to_numpy(), -1)
        text_items.append(np.stack([np.repeat(np.arange(len(counts)), np.diff(old.offsets.to_numpy())),
                                    np.arange(len(old.flatten())) + len(names)]))
        names += old.flatten().to_pylist()
    if len(position):
        pairs = np.unique(np.stack([suffixes.text_of[position], window]), axis=1)
        n = windows.first[pairs[1] + 1] - windows.first[pairs[1]]
        item = windows.item_of[np.arange(n.sum()) + np.repeat(windows.first[pairs[1]] - np.cumsum(n) + n, n)]
        text_items.append(np.stack([np.repeat(pairs[0], n), item]))
    in_text, item = np.unique(np.concatenate(text_items, axis=1), axis=1)
    hit = np.cumsum(edges)[:-1] > 0
    change = np.diff(hit.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    span_text = suffixes.text_of[start]
    offsets = lambda owners: pa.array(np.searchsorted(owners, np.arange(len(counts) + 1)), pa.int32())
    n_hit = np.bincount(span_text, end - start, len(counts)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [pa.array(start - begins[span_text]), pa.array(end - begins[span_text])], ["start", "end"])
    return pa.StructArray.from_arrays(
        [pa.array(counts.astype(np.int64)), pa.array(n_hit),
         pa.ListArray.from_arrays(offsets(in_text), pa.array([names[i] for i in item], pa.string())),
         pa.ListArray.from_arrays(offsets(span_text), spans)],
        ["n_words", "n_hit", "items", "spans"])
