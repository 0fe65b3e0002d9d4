"""How the tokens of two tokenizers correspond, from the spans they cover.

A text is encoded by a byte-level BPE vocabulary (A) and by a SentencePiece
model (B).  The spans that both libraries report are coarse cuts of the text;
in texts with multibyte characters, which a token may end inside of, the
decoded bytes of the tokens refine them.  Between two cuts where tokens of both
end lies one group, and each of its A tokens is linked to each of its B tokens.
How many texts link two ids tells which id of B stands for one of A.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.token_counts import byte_letters, split_rules, splitter, steady_characters
from tidemark.llm.words import column_of, text_slices
from tidemark.session import run_folder

SLICE_BYTES = 1 << 19
KNOWN_PARTS = 400_000  # that a worker remembers of each vocabulary before a new slice
FREQUENT_LINKS = 1 << 20  # the most links whose counts are broadcast

SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


class Tokens(NamedTuple):
    """Ids of all tokens of some texts, and the byte at which each ends."""

    ids: np.ndarray
    ends: np.ndarray


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


class _Spans(dict):
    """Ids of tokens, and how many bytes each covers.

    Both kinds of vocabulary cut a text at spaces before they look for tokens,
    so each part is encoded once, together with all other new ones.  The
    dictionary leads from a part to its number; ``begin[number]`` is the place
    of its first token.  Looking up an unknown part numbers it and adds it to
    ``new``.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces  # of each id
        self.sizes = np.array(list(map(len, pieces)))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.lengths, self.begin, self.spelt = array("q"), array("q"), array("q", [0]), array("b")
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        number = self[part] = len(self)
        self.new.append(part)
        return number

    def learn(self, parts: list[str]) -> None:
        ids, ends, part_of = self.encode(parts)
        encoded = list(map(str.encode, parts))
        sizes = np.fromiter(map(len, encoded), np.int64, len(parts))
        one_byte = sizes == np.fromiter(map(len, parts), np.int64, len(parts))
        # A character of several bytes may hold several tokens.
        lengths = np.where(one_byte[part_of], np.diff(ends, prepend=0), self.sizes[ids])
        tokens = np.append(0, np.cumsum(np.bincount(part_of, minlength=len(parts))))
        places = np.append(0, np.cumsum(self.sizes[ids]))[tokens]
        written = b"".join(map(self.pieces.__getitem__, ids.tolist()))
        if np.array_equal(np.diff(places), sizes) and written == b"".join(encoded):
            self.spelt.frombytes(b"\1" * len(parts))
        else:
            places = places.tolist()
            self.spelt.extend([written[i:j] == part for part, i, j in zip(encoded, places, places[1:])])
        self.begin.frombytes((tokens[1:] + len(self.ids)).tobytes())
        self.ids.frombytes(ids.tobytes())
        self.lengths.frombytes(lengths.tobytes())

    def parts(self, text: str) -> list[str]:
        """Parts of the text that no token crosses the ends of."""
        raise NotImplementedError

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the tokens of all parts, the character of the joined parts at
        which each token's span ends, and the part that it is from."""
        raise NotImplementedError

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and lengths of all tokens, the text of each, and whether each text is spelt by its tokens."""
        if len(self) > KNOWN_PARTS:
            self.forget()
        of_texts = list(map(self.parts, texts))
        parts = list(chain.from_iterable(of_texts))
        number = np.fromiter(map(self.__getitem__, parts), np.int64, len(parts))
        if self.new:
            self.learn(self.new)
            self.new = []
        text_of = np.repeat(np.arange(len(texts)), list(map(len, of_texts)))
        begin = np.frombuffer(self.begin, np.int64)
        first = begin[number]
        size = begin[number + 1] - first
        token = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        wrong = np.bincount(text_of, np.frombuffer(self.spelt, np.int8)[number] == 0, len(texts))
        ids, lengths = (np.frombuffer(known, np.int64)[token] for known in (self.ids, self.lengths))
        return ids, lengths, np.repeat(text_of, size), wrong == 0


class _ByteLevelSpans(_Spans):
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.plain = split_rules(definition)[1]
        self.split, self.steady = splitter().findall, re.compile(f"[{steady_characters()[2]}]*").fullmatch
        bytes_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {number for number, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        pieces = [b""] * self.tokenizer.get_vocab_size()
        for piece, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if number not in special:
                pieces[number] = bytes(bytes_of[c] for c in piece)
        super().__init__(pieces)

    def parts(self, text: str) -> list[str]:
        return self.split(text) if self.plain and self.steady(text) else [text]

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        part_of = np.array(found.word_ids, np.int64)
        begin = np.append(0, np.cumsum(list(map(len, parts))))
        return np.array(found.ids, np.int64), _spans(found.offsets)[:, 1] + begin[part_of], part_of


class _PieceSpans(_Spans):
    """The text must begin with a space, which the model would add."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = self.model.id_to_piece(list(range(self.model.vocab_size())))
        super().__init__([
            bytes([int(name[3:5], 16)]) if self.model.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)])
        self.split = None if any(re.search("[^▁]▁", name) for name in names) else re.compile(" +[^ ]*").findall

    def parts(self, text: str) -> list[str]:
        return self.split(text) if self.split else [text] if text else []

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array(list(map(len, parts)))
        begin = np.append(0, np.cumsum(sizes))
        # Parts in a row are a text like any other, but a space at the end of one, or what the model takes for one,
        # would join the next part.
        alone = [k for k, part in enumerate(parts) if not self.split or part[-1] in " ▁"]
        ids, starts, ends = [], [], []
        for first, last in self._stretches(alone, len(parts)):
            text, shift = "".join(parts[first:last]), int(begin[first])
            if text == " ":
                found = {"ids": [self.model.piece_to_id("▁")], "offsets": [(-1, 0)]}
            else:
                found = self.model.encode(text[1:], return_type="offset_mapping", num_threads=1)
            ids += found["ids"]
            spans = _spans(found["offsets"]) + shift + 1  # after the model's own space
            starts.append(spans[:, 0])
            ends.append(spans[:, 1])
        starts, ends = np.concatenate(starts), np.concatenate(ends)
        return np.array(ids, np.int64), ends, np.searchsorted(begin, starts, "right") - 1

    @staticmethod
    def _stretches(alone: list[int], size: int) -> Iterator[tuple[int, int]]:
        """Ranges of parts to encode at once: each of ``alone`` by itself."""
        first = 0
        for k in alone:
            if first < k:
                yield first, k
            yield k, k + 1
            first = k + 1
        if first < size:
            yield first, size


def _tokens(texts: list[str | None], a: _ByteLevelSpans, b: _PieceSpans) -> tuple[Tokens, Tokens, np.ndarray]:
    """Tokens of both sides, with ends counted over all texts, and the end of
    each text.  A text that either side's tokens don't spell has no tokens."""
    spaced = [f" {text}" if text else "" for text in texts]
    sides = [side.find(spaced) for side in (a, b)]
    good = sides[0][3] & sides[1][3]
    tokens = [Tokens(ids[good[text_of]], np.cumsum(lengths[good[text_of]])) for ids, lengths, text_of, _ in sides]
    sizes = [len(text.encode()) if whole else 0 for text, whole in zip(spaced, good)]
    return *tokens, np.cumsum(sizes, dtype=np.int64)


def _spell_groups(a: Tokens, b: Tokens, group: tuple[np.ndarray, np.ndarray], names: np.ndarray) -> list[str]:
    """Every id with the sign behind it, in the order a1,a2|b1;a3|b2."""
    last = [np.append(np.diff(g) != 0, True)[: len(g)] for g in group]
    # Within a group, those of A come first.
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    signs = np.concatenate([last[0] * 1, last[1] * 2])
    return names[signs[order], np.concatenate([a.ids, b.ids])[order]].tolist()


def id_names(size: int) -> np.ndarray:
    """All ids below ``size`` as text, with each sign that may stand behind one."""
    return np.array([[f"{number}{sign}" for number in range(size)] for sign in ",|;"], object)


def align_texts(texts: list[str | None], a: _ByteLevelSpans, b: _PieceSpans, names: np.ndarray) -> dict[str, pa.Array]:
    """The columns of SCHEMA for ``texts``.  ``pairs`` holds the different
    linked ids of a text, as A's id times B's vocabulary size plus B's id, and
    ``times`` how often each is linked."""
    left, right, text_ends = _tokens(texts, a, b)
    # Marks at the bytes of all texts, since these are few enough for the processor's cache.
    ends_right, is_cut = np.zeros((2, text_ends[-1] + 1 if len(texts) else 1), bool)
    ends_right[right.ends] = True
    cuts = left.ends[ends_right[left.ends]]
    is_cut[cuts] = True
    passed = np.cumsum(is_cut) - is_cut
    group = passed[left.ends], passed[right.ends]
    text_of = np.searchsorted(text_ends, cuts)

    def per_text(values: np.ndarray) -> np.ndarray:
        """Sums over the groups of each text."""
        return np.diff(np.append(0, np.cumsum(values))[np.searchsorted(text_of, np.arange(len(texts) + 1))])

    n_a, n_b = (np.bincount(g, minlength=len(cuts)) for g in group)
    written = _spell_groups(left, right, group, names)
    tokens = np.append(0, np.cumsum(per_text(n_a) + per_text(n_b)))
    digests = [hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else ""
               for i, j in zip(tokens, tokens[1:])]
    # Each different id of a group once, with how often it is there.
    sizes = len(a.pieces), len(b.pieces)
    (keys_a, times_a), (keys_b, times_b) = (
        np.unique(g * size + side.ids, return_counts=True) for g, size, side in zip(group, sizes, (left, right)))
    begin = np.searchsorted(keys_b // sizes[1], np.arange(len(cuts) + 1))
    partners = np.diff(begin)[keys_a // sizes[0]]
    row = np.repeat(np.arange(len(keys_a)), partners)
    column = np.arange(len(row)) + np.repeat(begin[keys_a // sizes[0]] - np.cumsum(partners) + partners, partners)
    pair = (keys_a[row] % sizes[0]) * sizes[1] + keys_b[column] % sizes[1]
    text = text_of[keys_a[row] // sizes[0]]
    order = np.argsort(text * (sizes[0] * sizes[1]) + pair)
    pair, text, times = pair[order], text[order], (times_a[row] * times_b[column])[order]
    new = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(text) != 0))[: len(pair)])
    times = np.add.reduceat(times, new) if len(new) else times
    offsets = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)), pa.int32())
    return {
        "n_a": pa.array(per_text(n_a)), "n_b": pa.array(per_text(n_b)),
        "n_groups": pa.array(per_text(np.ones(len(cuts), np.int64))), "n_links": pa.array(per_text(n_a * n_b)),
        "groups": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(pair[new])),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times)),
    }


def _aligner(shared, text: str, carry: list[str]):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model, worker = shared.value
        if not worker:  # the first task of this worker; later ones find what it knows
            a, b = _ByteLevelSpans(definition), _PieceSpans(model)
            worker += [a, b, id_names(max(len(a.pieces), len(b.pieces)))]
        for batch in text_slices(batches, text, SLICE_BYTES):
            found = align_texts(column_of(batch, text).to_pylist(), *worker)
            yield pa.RecordBatch.from_arrays([*(column_of(batch, c) for c in carry), *found.values()], [*carry, *found])

    return align


def _weigh(shared, keep: list[str], b_size: int):
    """Add up the counts of each text's links; those of rare pairs are left in ``rare``."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            links, times = column_of(batch, "pairs"), column_of(batch, "times").flatten().to_numpy()
            link = links.flatten().to_numpy()
            begin = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
            place = np.minimum(np.searchsorted(pairs, link), max(len(pairs) - 1, 0))
            known = pairs[place] == link if len(pairs) else np.zeros(len(link), bool)
            count = np.zeros(len(link), np.int64)
            count[known] = counts[place[known]]
            highest = best[link // b_size]

            def total(values: np.ndarray) -> pa.Array:
                return pa.array(np.diff(np.append(0, np.cumsum(values))[begin]))

            rare = pa.StructArray.from_arrays(
                [pa.array(v[~known]) for v in (link, times, highest)], ["pair", "times", "highest"])
            offsets = pa.array(np.append(0, np.cumsum(~known))[begin], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(column_of(batch, c) for c in keep), total(times * (known & (count == highest))), total(times * count),
                 pa.ListArray.from_arrays(offsets, rare)],
                [*keep, "n_best", "count_sum", "rare"])

    return weigh


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text: str = "text",
    frequent_links: int = FREQUENT_LINKS,
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every whole text; returns the texts and the links.

    Texts: ``id_column``, the numbers of tokens of both vocabularies, of groups
    and of links, ``groups`` (a digest of the ids in each group), ``n_best``
    (links to the B id that the most texts link to this A id) and
    ``count_sum`` (the texts that hold each link, added up over links).
    Links: ``a``, ``b`` and ``texts``, the number of texts with that link.

    A null or empty text, or one that the tokens of either side don't spell,
    has no tokens: zeros and ''.  Repeated rows count as texts of their own.  An
    empty table gives two empty ones.  Other columns are left out.

    A link that at least one in ``frequent_links`` of all has is frequent.  There
    can't be more than that many, so their counts are broadcast.  Only rare links
    are shuffled to find their counts, and none of them is in many texts.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        definition, model = f.read(), g.read()
    b_size = SentencePieceProcessor(model_proto=model).vocab_size()
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    folder = run_folder(spark, "aligned")
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(SCHEMA)])
    aligned = rows.mapInArrow(_aligner(spark.sparkContext.broadcast((definition, model, [])), "text", ["id"]), schema)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")).checkpoint()
    links = counts.select(
        F.floor(F.col("pair") / b_size).cast("int").alias("a"), (F.col("pair") % b_size).cast("int").alias("b"), "texts")
    least = -(-(counts.agg(F.sum("texts")).first()[0] or 0) // frequent_links)
    frequent = counts.where(F.col("texts") >= least).orderBy("pair").toArrow()
    highest = links.groupBy("a").agg(F.max("texts").alias("texts")).toArrow()  # one row for each id at most
    best = np.zeros(Tokenizer.from_str(definition).get_vocab_size(), np.int64)
    best[highest["a"].to_numpy()] = highest["texts"].to_numpy()
    shared = spark.sparkContext.broadcast((frequent["pair"].to_numpy(), frequent["texts"].to_numpy(), best))

    keep = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    schema = T.StructType([*(aligned.schema[c] for c in keep), *T.StructType.fromDDL(
        "n_best long, count_sum long, rare array<struct<pair: long, times: long, highest: long>>")])
    weighed = aligned.select(*keep, "pairs", "times").mapInArrow(_weigh(shared, keep, b_size), schema).checkpoint()
    rare = (
        weighed.select("row", F.inline("rare")).join(counts.where(F.col("texts") < least), "pair")
        .groupBy("row").agg(
            F.sum(F.when(F.col("texts") == F.col("highest"), F.col("times")).otherwise(0)).alias("rare_best"),
            F.sum(F.col("times") * F.col("texts")).alias("rare_sum"))
    )
    texts = weighed.join(rare, "row", "left").select(
        F.col("id").alias(id_column), *keep[2:],
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )
    return texts, links
