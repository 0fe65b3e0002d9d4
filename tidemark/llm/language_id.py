"""Language identification with one Bloom filter per language, bit-sliced.

Each language has a filter of its common n-grams of letters.  The filters have
one size and are stored as one table: bit ``l`` of a slot belongs to language
``l``, so the AND of an n-gram's slots gives all languages that contain it.  A
text's language is the one that contains most of its n-grams, once the false
positives to be expected of each filter are taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import column_of, mix, text_bytes, text_slices

LENGTHS = (3, 4)  # of n-grams, in bytes
LEAST_SHARE = 1e-5  # of a language's n-grams; so a filter holds 100,000 at most
LEAST_RATIO = 0.1  # to the highest share of the n-gram in any language
SLOT_BITS, HASHES = 20, 4
WORD_BITS = 63  # languages in one word of the table
SLICE_BYTES = 1 << 20
HELD_NGRAMS = 1 << 22  # that a task counts in memory before it hands them on


class LanguageFilters(NamedTuple):
    """``masks[w, slot]`` holds the bits of languages 63 w to 63 w + 62."""

    languages: list[str]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """For each language, the chance that it seems to contain any n-gram."""
        return np.array([
            np.mean(self.masks[k // WORD_BITS] >> np.int64(k % WORD_BITS) & 1) ** HASHES for k in range(len(self.languages))])


def _padded(text: str) -> Column:
    return F.concat(F.lit(" "), F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" "))


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that lie in one word, with up to one space on either side,
    and the place in the column's bytes at which each starts."""
    data, offsets = text_bytes(column)
    letter = np.arange(256) >= 128
    letter[list(b"abcdefghijklmnopqrstuvwxyz")] = True
    inside = letter[data]
    data = np.where(inside, data, 32).astype(np.uint64)
    grams, places = [], []
    for length in LENGTHS:
        count = max(len(data) - length + 1, 0)
        code, whole = np.full(count, length, np.uint64), np.ones(count, bool)
        for k in range(length):
            code = code << np.uint64(8) | data[k : k + count]
            if 0 < k < length - 1:
                whole &= inside[k : k + count]
        places.append(np.flatnonzero(whole))
        grams.append(code[places[-1]])
    return np.concatenate(grams), np.concatenate(places)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    hashed = [mix(grams + np.uint64(k << 48)) for k in range(HASHES)]
    return [(h >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in hashed]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each n-gram, summed over as much of the task as fits."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array((keys >> np.uint64(40)).astype(np.int32)), pa.array((keys & np.uint64(2**40 - 1)).astype(np.int64)),
             pa.array(counts)], ["language", "gram", "n"])

    for batch in text_slices(batches, "text", SLICE_BYTES):
        grams, places = _ngrams(column_of(batch, "text"))
        text_of = np.searchsorted(text_bytes(column_of(batch, "text"))[1], places, "right") - 1
        language = column_of(batch, "language").to_numpy().astype(np.uint64)[text_of]
        new, times = np.unique(language << np.uint64(40) | grams, return_counts=True)
        keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        if len(keys) > HELD_NGRAMS:
            yield counted()
            keys, counts = keys[:0], counts[:0]
    yield counted()


def _slot_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = column_of(batch, "language").to_numpy()
        slots = np.concatenate(_slots(column_of(batch, "gram").to_numpy().astype(np.uint64)))
        word, bit = np.tile(language // WORD_BITS, HASHES), np.tile(language % WORD_BITS, HASHES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(word.astype(np.int32)), pa.array(slots), pa.array(np.int64(1) << bit.astype(np.int64))],
            ["word", "slot", "bits"])


def learn_languages(labelled: DataFrame, language: str = "lang", text: str = "text") -> LanguageFilters:
    """Fill the filters from all whole texts with a language.

    Rows without text or language teach nothing, and repeated rows count again.
    An n-gram belongs to a language if it makes up LEAST_SHARE of its n-grams
    and LEAST_RATIO of the share it has in any other, so foreign passages and a
    few wrong labels don't fill a filter.  The driver receives the filters: their
    size depends on the number of languages alone.
    """
    rows = labelled.select(F.col(f"`{language}`").alias("language"), F.col(f"`{text}`").alias("text")).where(
        "language is not null and text is not null")
    languages = sorted(r.language for r in rows.select("language").distinct().collect())
    masks = np.zeros((-(-len(languages) // WORD_BITS), 1 << SLOT_BITS), np.int64)
    if not languages:
        return LanguageFilters([], masks)
    number = (F.array_position(F.lit(languages), F.col("language")) - 1).cast("int")
    counts = (
        rows.select(number.alias("language"), _padded("text").alias("text"))
        .mapInArrow(_count_ngrams, "language int, gram long, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n")).checkpoint()
    )
    totals = {r.language: r.n for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    total = F.get(F.lit([float(totals.get(k, 1)) for k in range(len(languages))]), F.col("language"))
    shares = counts.select("gram", "language", (F.col("n") / total).alias("share")).where(F.col("share") >= LEAST_SHARE)
    highest = shares.groupBy("gram").agg(F.max("share").alias("highest"))
    common = shares.join(highest, "gram").where(F.col("share") >= LEAST_RATIO * F.col("highest"))
    filled = (
        common.select("language", "gram").mapInArrow(_slot_bits, "word int, slot long, bits long")
        .groupBy("word", "slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    masks[filled["word"].to_numpy(), filled["slot"].to_numpy()] = filled["bits"].to_numpy()
    return LanguageFilters(languages, masks)


def _decider(shared, carry: list[str]):
    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, chance = shared.value
        for batch in text_slices(batches, "padded", SLICE_BYTES):
            column = column_of(batch, "padded")
            grams, places = _ngrams(column)
            order = np.argsort(places, kind="stable")
            grams, places = grams[order], places[order]
            first = np.searchsorted(places, text_bytes(column)[1])
            total = np.diff(first)
            slots = _slots(grams)
            found = np.zeros((len(languages), len(batch)))
            for word, masks in enumerate(table):
                holds = masks[slots[0]]
                for slot in slots[1:]:
                    holds &= masks[slot]
                for bit in range(min(WORD_BITS, len(languages) - word * WORD_BITS)):
                    hits = np.append(0, np.cumsum(holds >> np.int64(bit) & 1))[first]
                    found[word * WORD_BITS + bit] = np.diff(hits)
            share = np.clip((found / np.maximum(total, 1) - chance[:, None]) / (1 - chance[:, None]), 0, 1)
            best = np.argmax(share, axis=0)
            yield pa.RecordBatch.from_arrays(
                [*(column_of(batch, c) for c in carry), pa.array(languages).take(pa.array(best)),
                 pa.array(share[best, np.arange(len(batch))])],
                [*carry, "language", "share"])

    return decide


def identify_languages(docs: DataFrame, filters: LanguageFilters, carry: list[str], text: str = "text") -> DataFrame:
    """The columns ``carry``, the ``language`` of each whole text, and the
    ``share`` of its n-grams that the language contains, from 0 to 1.

    A text that is null, empty or without any letter is ``und`` with share 0,
    and so is every text if no language was learned.  Of languages with equal
    shares, the first by name is taken.  Repeated rows stay.
    """
    named = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(carry)]
    has_letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*named, has_letter.alias("has_letter"), _padded(f"`{text}`").alias("padded"))
    keep = [*(f"c{k}" for k in range(len(carry))), "has_letter"]
    if filters.languages:
        schema = T.StructType([*(rows.schema[c] for c in keep), *T.StructType.fromDDL("language string, share double")])
        shared = docs.sparkSession.sparkContext.broadcast((*filters, filters.false_positives()))
        rows = rows.mapInArrow(_decider(shared, keep), schema)
    else:
        rows = rows.select(*keep, F.lit("und").alias("language"), F.lit(0.0).alias("share"))
    return rows.select(
        *(F.col(f"c{k}").alias(c) for k, c in enumerate(carry)),
        F.when(F.col("has_letter"), F.col("language")).otherwise("und").alias("language"),
        F.when(F.col("has_letter"), F.col("share")).otherwise(0.0).alias("share"),
    )
