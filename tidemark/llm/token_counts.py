"""Exact token counts of a byte-level BPE tokenizer, counted where the text lies.

The tokenizer splits a text into pre-tokens and encodes each by itself, so a
text's count is the sum over its pre-tokens.  A table of frequent pre-tokens
and their lengths is broadcast: those that the vocabulary itself lists, since
it was made of the strings that are frequent in text.  The rest are encoded by
the tokenizer library once per worker and kept in a bounded cache.  No
pre-token is shuffled, and each text is read once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidemark.llm.words import column_of, text_slices


def steady_characters() -> tuple[str, str, str]:
    """Letters, numbers and all characters, as regex classes, of the Latin
    blocks: no Unicode version has changed their kind.  Texts with other
    characters are encoded whole by the library."""
    characters = [chr(c) for c in (*range(9, 14), *range(32, 127), *range(0xA1, 0x250))]
    kinds = [[re.escape(c) for c in characters if unicodedata.category(c)[0] in kind] for kind in "LN"]
    return "".join(kinds[0]), "".join(kinds[1]), "".join(map(re.escape, characters))


def splitter() -> re.Pattern:
    """How byte-level BPE vocabularies split text into pre-tokens: English
    contractions, then runs of letters, of numbers or of other characters with
    one space before, then white space."""
    letters, numbers, _ = steady_characters()
    return re.compile(
        rf"'(?:s|t|re|ve|m|ll|d)| ?(?:[{letters}]+|[{numbers}]+|[^\s{letters}{numbers}]+)|\s+(?!\S)|\s+")


def byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if printable in Latin-1, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(free)) for b in range(256))


CACHE_SIZE = 1_000_000
SLICE_BYTES = 1 << 20


class _Lengths(dict):
    """Token count by pre-token; a missing one is encoded and kept."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.encode, self.letters = frequent, tokenizer.model.tokenize, byte_letters()

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_SIZE + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        count = self[piece] = len(self.encode(piece.encode().decode("latin-1").translate(self.letters)))
        return count


def split_rules(definition: str) -> tuple[list[str], bool]:
    """The special strings a tokenizer looks for inside texts, and whether it
    splits texts as ``splitter`` does."""
    tokenizer = json.loads(definition)
    split = tokenizer["pre_tokenizer"] or {}
    plain = (
        tokenizer["normalizer"] is None
        and split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space")
        and split.get("use_regex", True)
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in tokenizer["added_tokens"])
    )
    return [t["content"] for t in tokenizer["added_tokens"]], plain


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token count of every vocabulary entry that is a whole pre-token."""
    split, letters = splitter().findall, byte_letters()
    as_bytes = {ord(letter): byte for byte, letter in enumerate(letters)}
    lengths = {}
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            piece = entry.translate(as_bytes).encode("latin-1").decode()
        except UnicodeError:  # part of a character, or no bytes at all
            continue
        if split(piece) == [piece]:
            lengths[piece] = len(tokenizer.model.tokenize(entry))
    return lengths


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", carry: list[str] | None = None, into: str = "n_tokens"
) -> DataFrame:
    """Add ``into``: the number of tokens of the whole text, without added
    begin or end tokens; special strings inside a text count as one token.

    A null text is empty and has no tokens; repeated rows are counted each by
    itself, and an empty table gives an empty one.  ``carry`` names the columns to
    return beside it (all, if not given); a column that is already named
    ``into`` is replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    special, plain = split_rules(definition)
    frequent = frequent_lengths(Tokenizer.from_str(definition)) if plain else {}
    shared = spark.sparkContext.broadcast((definition, special, plain, frequent, []))
    carry = [c for c in (docs.columns if carry is None else carry) if c != into]
    schema = T.StructType([*(docs.schema[c] for c in carry), T.StructField(into, T.LongType())])
    return docs.select(*dict.fromkeys([*carry, text])).mapInArrow(_counter(shared, text, carry, into), schema)


def _counter(shared, text: str, carry: list[str], into: str):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, special, plain, frequent, worker = shared.value
        if not worker:  # the first task of this worker; later ones find its cache
            tokenizer = Tokenizer.from_str(definition)
            worker += [tokenizer, _Lengths(frequent, tokenizer)]
        tokenizer, lengths = worker
        split, steady = splitter().findall, re.compile(f"[{steady_characters()[2]}]*").fullmatch

        def tokens(value: str) -> int:
            if plain and steady(value) and not any(s in value for s in special):
                return sum(map(lengths.__getitem__, split(value)))
            return len(tokenizer.encode(value, add_special_tokens=False))

        for batch in text_slices(batches, text, SLICE_BYTES):
            counts = pa.array([tokens(v) if v else 0 for v in column_of(batch, text).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(column_of(batch, c) for c in carry), counts], [*carry, into])

    return count
