"""Score texts with a Katz backoff model that is trained on the corpus itself.

Documents lie in parts of bounded size, and travel there in compressed packs,
since all shuffled data stays on disk until the end.  Every part sends each of its n-grams
once, with its count in training text, to the table partition that the n-gram's
hash names; there counts are summed, and each part gets the totals of what it
asked for.  Backoff weights are made the same way from the n-grams that follow
each word.  Then a part scores its tokens by itself.  Counts are never sampled
or pruned, and a frequent word is one row from each part.

An n-gram is known by 48 bits of a hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import SPACED, find_words, mix, text_bytes

PART_BYTES = 10 << 20  # of text
PACKED_BYTES = 32 << 20  # of text that a task holds to pack it by part
PARTS_IN_TASK = 8  # at most, on average: large corpora get more tasks than the session's default
DISCOUNTED = 5  # counts up to this are discounted by Good-Turing
_KEY_BYTES = 6
_START, _END = np.uint64(0x517CC1B727220A95), np.uint64(0x2545F4914F6CDD1D)
_UNSEEN = np.uint64(0x9FB21C651E98DF25)


class Tokens(NamedTuple):
    """Words of all texts and an end after each, with the token before (or
    the start of the text)."""

    word: np.ndarray
    before: np.ndarray
    text: np.ndarray


class Model(NamedTuple):
    """Corpus totals: tokens, distinct tokens and the share of its count that a
    pair keeps, by count (1 beyond the last)."""

    tokens: int
    types: int
    kept: np.ndarray

    def word(self, count: np.ndarray) -> np.ndarray:
        """Add-one probability of a token that was seen ``count`` times; one
        more type stands for all unknown words."""
        return (count + 1.0) / (self.tokens + self.types + 1)


def _tokens(table: pa.Table) -> Tokens:
    words = find_words(*text_bytes(table["text"].combine_chunks()), SPACED)
    ends = words.first[1:]
    word = np.insert(words.hashes, ends, _END)
    text = np.repeat(np.arange(len(ends)), np.diff(words.first) + 1)
    before = np.append(_START, word[:-1])
    before[1:][word[:-1] == _END] = _START
    return Tokens(word, before, text)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) * _UNSEEN ^ word)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys without repetition, and where each value's key is."""
    return np.unique(values >> np.uint64(64 - 8 * _KEY_BYTES), return_inverse=True)


def _table_partition(keys: np.ndarray, partitions: int) -> np.ndarray:
    """Grows with the key, so that sorted keys are in order of partitions."""
    return ((keys >> np.uint64(8 * _KEY_BYTES - 32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


def _planes(values: np.ndarray, width: int) -> bytes:
    """Integers as planes of their first, second, ... bytes, which the shuffle
    compresses well: keys are sorted and most counts are small."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").reshape(-1)


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def _slices(keys: np.ndarray, partitions: int) -> Iterator[tuple[int, slice]]:
    edges = np.searchsorted(_table_partition(keys, partitions), np.arange(partitions + 1))
    for p, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            yield p, slice(a, b)


_COUNTS = pa.schema([("order", pa.int32()), ("slot", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_TOTALS = pa.schema([("order", pa.int32()), ("slot", pa.int32()), ("part", pa.int32()), ("totals", pa.binary()), ("first", pa.binary()),
                     ("spread", pa.list_(pa.int64()))])
_MASSES = pa.schema([("slot", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("masses", pa.binary())])


def _sql(schema: pa.Schema) -> str:
    names = {"int32": "int", "binary": "binary", "list<element: int64>": "array<bigint>", "list<item: int64>": "array<bigint>"}
    return ", ".join(f"`{f.name}` {names[str(f.type)]}" for f in schema)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all documents of a part that a task holds at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PACKED_BYTES:
            yield from _packs(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield from _packs(pa.Table.from_batches(held))


def _packs(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    docs = docs.sort_by("part")
    parts, first = np.unique(docs["part"].to_numpy(), return_index=True)
    docs = docs.drop_columns("part")
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for part, a, b in zip(parts, first, [*first[1:], len(docs)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write_table(docs.slice(a, b - a).combine_chunks())
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], ["part", "docs"])


def _sorted(packs: pa.Table) -> pa.Table:
    docs = pa.concat_tables([pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in packs["docs"]])
    return docs.sort_by([("held_out", "ascending"), ("row", "ascending")])


def _send_counts(partitions: int):
    def send(docs: pa.Table) -> pa.Table:
        part, docs = docs["part"][0].as_py(), _sorted(docs)
        tokens = _tokens(docs)
        training = ~docs["held_out"].to_numpy()[tokens.text]
        rows = []
        for order, values in ((1, tokens.word), (2, _pair(tokens.before, tokens.word))):
            keys, at = _distinct(values)
            counts = np.bincount(at, training, len(keys)).astype(np.uint64)
            rows += [(order, p, part, _planes(keys[s], _KEY_BYTES), _planes(counts[s], 5)) for p, s in _slices(keys, partitions)]
        return _rows(_COUNTS, rows)

    return send


def _total(table: pa.Table) -> pa.Table:
    """Sum the counts of one table partition and answer every part.  ``first``
    marks the part that accounts for an n-gram; ``spread`` holds the total, the
    number of n-grams seen, and how many were seen once, twice, ..."""
    order, slot = table["order"][0].as_py(), table["slot"][0].as_py()
    table = table.sort_by("part")
    keys = [_from_planes(k.as_py(), _KEY_BYTES) for k in table["keys"]]
    edges = np.cumsum([0, *map(len, keys)])
    _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.concatenate([_from_planes(c.as_py(), 5) for c in table["counts"]])
    totals = np.bincount(at, counts, len(first)).astype(np.int64)
    spread = [int(totals.sum()), int(np.count_nonzero(totals)), *np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist()]
    mine = np.zeros(edges[-1], bool)
    mine[first] = True
    totals = totals[at]
    return _rows(_TOTALS, [
        (order, slot, part, _planes(totals[a:b], 5), np.packbits(mine[a:b]).tobytes(), spread if n == 0 else [0] * len(spread))
        for n, (part, a, b) in enumerate(zip(table["part"].to_pylist(), edges, edges[1:]))])


def discounts(seen: list[int]) -> np.ndarray:
    """The share of its count that an n-gram seen 0, 1, 2, ... times keeps, by
    Katz's form of the Good-Turing estimate.  ``seen`` says how many were seen
    once, twice, ...  Where the estimate doesn't exist, as in a tiny corpus,
    half a count is taken away."""
    kept = np.ones(DISCOUNTED + 2)
    n = np.array([0, *seen], float)
    with np.errstate(all="ignore"):
        rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            value = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
            kept[r] = value if 0 < value < 1 else (r - 0.5) / r
    return kept


def _model(totals: pa.Table) -> Model:
    words, pairs = (totals[name].drop_null()[0].as_py() for name in ("words", "pairs"))
    return Model(words[0], words[1], discounts(pairs[2:]))


class _Part(NamedTuple):
    """A part's tokens with the totals it was sent."""

    tokens: Tokens
    model: Model
    words: np.ndarray  # distinct words
    word_at: np.ndarray
    word_count: np.ndarray
    pair_at: np.ndarray
    pair_count: np.ndarray
    pair_mine: np.ndarray


def _open(docs: pa.Table, totals: pa.Table) -> _Part:
    tokens = _tokens(docs)
    words, word_at = _distinct(tokens.word)
    _, pair_at = _distinct(_pair(tokens.before, tokens.word))
    answers = {}
    for order in (1, 2):
        own = totals.filter(pa.compute.equal(totals["order"], order)).sort_by("slot")
        sums = [_from_planes(x.as_py(), 5) for x in own["totals"]]
        first = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(s)) for x, s in zip(own["first"], sums)]
        answers[order] = np.concatenate(sums).astype(np.int64), np.concatenate(first) == 1
    return _Part(tokens, _model(totals), words, word_at, answers[1][0], pair_at, *answers[2])


def _send_masses(partitions: int):
    """For every word, over the pairs it begins: the probability that discounts
    free, as a count, and the sum of the followers' own probabilities."""

    def send(docs: pa.Table, totals: pa.Table) -> pa.Table:
        if not len(docs):
            return _MASSES.empty_table()
        part = _open(_sorted(docs), totals)
        _, sample = np.unique(part.pair_at, return_index=True)  # one token for each pair
        before, word, count = part.tokens.before[sample], part.word_at[sample], part.pair_count
        use = part.pair_mine & (count > 0)
        keys, at = _distinct(before)
        freed = count * (1 - part.model.kept[np.minimum(count, DISCOUNTED + 1)])
        masses = np.stack([np.bincount(at[use], x[use], len(keys)) for x in (count, freed, part.model.word(part.word_count[word]))])
        number = docs["part"][0].as_py()
        return _rows(_MASSES, [(p, number, _planes(keys[s], _KEY_BYTES), np.ascontiguousarray(masses[:, s]).tobytes())
                               for p, s in _slices(keys, partitions)])

    return send


def _weigh(table: pa.Table) -> pa.Table:
    """Backoff weights: what is free after a word, over what the words that
    never followed it would have.  If nothing is free, one more count is."""
    slot, table = table["slot"][0].as_py(), table.sort_by("part")
    keys = [_from_planes(k.as_py(), _KEY_BYTES) for k in table["keys"]]
    edges = np.cumsum([0, *map(len, keys)])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    masses = np.concatenate([np.frombuffer(m.as_py()).reshape(3, -1) for m in table["masses"]], axis=1)
    count, freed, followers = (np.bincount(at, m, len(distinct)) for m in masses)
    freed_or_one = np.where(freed > 1e-9, freed, 1.0)
    history = count + (freed <= 1e-9)
    weight = np.where(count > 0, freed_or_one / history / np.maximum(1 - followers, 1e-300), 1.0)
    answer = np.stack([history, weight])[:, at]
    return _rows(_MASSES, [(slot, part, b"", np.ascontiguousarray(answer[:, a:b]).tobytes())
                           for part, a, b in zip(table["part"].to_pylist(), edges, edges[1:])])


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    docs = _sorted(docs)
    is_weight = pa.compute.equal(answers["order"], 0)
    part = _open(docs, answers.filter(pa.compute.invert(is_weight)))
    weights = answers.filter(is_weight).sort_by("slot")
    history, weight = np.concatenate([np.frombuffer(m.as_py()).reshape(2, -1) for m in weights["totals"]], axis=1)
    _, before_at = _distinct(part.tokens.before)
    word_count, pair_count = part.word_count[part.word_at], part.pair_count[part.pair_at]
    base = part.model.word(word_count)
    kept = pair_count * part.model.kept[np.minimum(pair_count, DISCOUNTED + 1)]
    # A pair that was seen has its discounted share; any other backs off to the word alone.
    probability = np.where(pair_count > 0, kept / np.maximum(history[before_at], 1), weight[before_at] * base)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.bincount(part.tokens.text, values, len(docs))

    return pa.table({
        "row": docs["row"],
        "held_out": docs["held_out"],
        "n_tokens": sums(np.ones(len(base))).astype(np.int64),
        "n_known": sums(word_count > 0).astype(np.int64),
        "train_tokens": np.full(len(docs), part.model.tokens),
        "base_score": sums(np.log10(base)),
        "score": sums(np.log10(probability)),
    })


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probability of every text under a Katz model of word pairs.

    The model learns from the documents that are not ``held_out`` (null counts
    as false).  Tokens are words between white space, A-Z in lower case, and
    one end for each text; a null text is empty.  Returns the id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (the
    words alone, add-one) and score.  Repeated rows are scored, and learned
    from, as often as they come.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    placed = docs.select(
        F.col(id_column).alias("row"), F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64(id_column, text), F.lit(parts)).cast("int").alias("part"),
    ).mapInArrow(_pack, "part int, docs binary").repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), parts // PARTS_IN_TASK), "part")
    by_part = placed.groupBy("part")
    counts = by_part.applyInArrow(_send_counts(parts), _sql(_COUNTS))
    totals = counts.groupBy("order", "slot").applyInArrow(_total, _sql(_TOTALS))

    def spread(order: int) -> Column:
        sums = [F.sum(F.when(F.col("order") == order, F.col("spread")[k])) for k in range(DISCOUNTED + 3)]
        return totals.agg(F.array(*sums).alias("spread")).scalar()

    totals = totals.drop("spread").withColumns({"words": spread(1), "pairs": spread(2)})
    masses = by_part.cogroup(totals.groupBy("part")).applyInArrow(_send_masses(parts), _sql(_MASSES))
    weights = masses.groupBy("slot").applyInArrow(_weigh, _sql(_MASSES)).select(
        F.lit(0).alias("order"), "slot", "part", F.col("masses").alias("totals"))
    answers = totals.unionByName(weights, allowMissingColumns=True)
    schema = (f"`row` {docs.schema[id_column].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
              "train_tokens long, base_score double, score double")
    return by_part.cogroup(answers.groupBy("part")).applyInArrow(_score, schema).withColumnRenamed("row", id_column)
