"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

Tasks work on whole Arrow batches: the UTF-8 bytes of all texts are classified
with one table lookup, and every word is hashed eight bytes at a time.  Words
never reach across texts.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all."""
    x = x + _STEP
    x ^= x >> np.uint64(30)
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


def byte_classes(separators: bytes) -> np.ndarray:
    """A table from byte to the byte that words are compared by: separators,
    of which the space is one, become 0 and A-Z become lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 32
    table[list(separators)] = 0
    return table


# White space separates words; everything else belongs to them.
SPACED = byte_classes(b" \t\n\x0b\x0c\r")
# Only digits, letters and non-ASCII characters belong to words.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """hashes, starts and ends (bytes in the batch) of all words in order;
    words of text i are those from first[i] up to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset at which each text
    begins, with the total length last.  Null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    # Word bytes in a buffer with room for whole 8-byte loads behind the end.
    text = np.zeros((len(data) // 8 + 3) * 8, np.uint8)
    text[: len(data)] = classes[data]
    inside = text[: len(data)] != 0
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, False
    after[: max(len(data) - 1, 0)] = inside[1:]
    before[offsets] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[:-1]) + 1
    return Words(_hash_spans(text.view(np.uint64), starts, ends - starts), starts, ends, np.searchsorted(starts, offsets))


def _hash_spans(blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    masks = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)

    def load(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        shift = ((at & 7) << 3).astype(np.uint64)
        block = at >> 3
        word = blocks[block] >> shift
        word |= (blocks[block + 1] << np.uint64(1)) << (np.uint64(63) - shift)
        word &= masks[np.minimum(left, 8)]
        return word

    hashes = mix(load(starts, lengths) ^ (lengths.astype(np.uint64) * _STEP))
    open_words, done = np.flatnonzero(lengths > 8), 8
    while len(open_words):
        part = load(starts[open_words] + done, lengths[open_words] - done)
        hashes[open_words] = mix(hashes[open_words] * _MIX_1 ^ part)
        done += 8
        open_words = open_words[lengths[open_words] > done]
    return hashes


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the number of the text each
    lies in.  A text of fewer words, but not none, is one shingle."""
    counts = np.diff(words.first)
    short = (counts > 0) & (counts < size)
    hashes = words.hashes
    total = len(hashes)
    text_of = np.repeat(np.arange(len(counts)), counts)
    rolled, whole = hashes.copy(), []
    for k in range(1, size):
        # A text of k words is complete now; the next step would reach into the next text.
        complete = words.first[:-1][counts == k]
        whole.append((complete, rolled[complete]))
        if k < total:
            rolled[: total - k] = mix(rolled[: total - k] * _MIX_1 ^ hashes[k:])
    for at, value in whole:
        rolled[at] = value
    left = words.first[1:][text_of] - np.arange(total)
    keep = left >= size
    keep[words.first[:-1][short]] = True
    return rolled[keep], text_of[keep]


def text_slices(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds ``most_bytes`` of text or one row.
    Arrays of this size stay in the processor's cache."""
    for batch in batches:
        ends = text_bytes(column_of(batch, text))[1][1:]
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def column_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
