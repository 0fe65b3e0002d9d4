"""Near-duplicate documents by BagMinHash signatures of word shingles.

A document is the multiset of its five-word shingles.  Its signature samples
the weighted Jaccard similarity without bias: every shingle runs one Poisson
process for each power-of-two range of weights, a point counts if its weight
cell lies within the shingle's multiplicity, and each of the signature's
registers keeps its earliest point (O. Ertl, "BagMinHash", KDD 2018).
Documents that agree on a band of registers are candidates; candidates are
linked when the overlap of their multisets reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import other_columns, quoted
from tidemark.llm.components import connected_components
from tidemark.llm.words import ALPHANUMERIC, column_of, find_words, mix, shingle_hashes, text_bytes, text_slices

SLICE_BYTES = 1 << 20
BANDS, ROWS = 16, 4  # a pair of similarity 0.8 shares a band with probability 0.9998
LEADER_ROUNDS = 2
SMALL_BAND = 24  # larger bands are compared in blocks
BLOCK_BYTES, ROW_BYTES = 2 << 20, 1 << 10  # of a block's multisets, each with some bytes more
_TEXT_BITS = np.uint64(14)  # at most 2**14 texts in a slice


def bag_signatures(shingles: np.ndarray, text_of: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signatures, one row for each text, of the multisets of ``shingles``."""
    keys = np.sort((text_of.astype(np.uint64) << (np.uint64(64) - _TEXT_BITS)) | (shingles >> _TEXT_BITS))
    begin = np.flatnonzero(np.append(True, np.diff(keys) != 0)[: len(keys)])
    weight = np.diff(np.append(begin, len(keys)))
    text = (keys[begin] >> (np.uint64(64) - _TEXT_BITS)).astype(np.int64)
    seed = mix(keys[begin] << _TEXT_BITS)
    # Weight cells 1; 2; 3-4; 5-8; ...: range r has 2**(r - 1) cells, from 2**(r - 1) + 1 on.
    ranges = np.ceil(np.log2(weight)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(begin)), ranges)
    level = np.arange(len(row)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    cells = np.maximum(1 << np.maximum(level - 1, 0), 1)
    inside = weight[row] - np.where(level > 0, cells, 0)  # cells of the range within the weight
    state, text = mix(seed[row] + level.astype(np.uint64)), text[row]
    time = np.zeros(len(row))
    earliest = np.full((texts, registers), np.inf)
    flat = earliest.reshape(-1)
    latest = np.full(texts, np.inf)
    while len(state):
        state = mix(state)
        time -= np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / cells
        place = mix(state ^ np.uint64(0x5851F42D4C957F2D))
        register = (place >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)
        cell = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) * cells >> 32
        counts = cell < inside
        np.minimum.at(flat, text[counts] * registers + register[counts].astype(np.int64), time[counts])
        latest = earliest.max(axis=1)
        live = time < latest[text]
        state, time, text, cells, inside = state[live], time[live], text[live], cells[live], inside[live]
    return earliest.astype(np.float32)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of ROWS registers."""
    bits = signatures.view(np.uint32).astype(np.uint64).reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys ^ bits[:, :, k])
    return keys.view(np.int64)


def _sign(text: str, carry: list[str], size: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, SLICE_BYTES):
            for batch in (batch.slice(k, 1 << 14) for k in range(0, len(batch), 1 << 14)):
                words = find_words(*text_bytes(column_of(batch, text)), ALPHANUMERIC)
                shingles, text_of = shingle_hashes(words, size)
                keys = _band_keys(bag_signatures(shingles, text_of, len(batch), BANDS * ROWS))
                some = np.diff(words.first) > 0
                offsets = pa.array(np.append(0, np.cumsum(some * BANDS)), pa.int32())
                bands = pa.ListArray.from_arrays(offsets, pa.array(keys[some].reshape(-1)))
                yield pa.RecordBatch.from_arrays([*(column_of(batch, c) for c in carry), bands], [*carry, "bands"])

    return sign


def _bags(size: int):
    """Each text's multiset as sorted 32-bit fingerprints, the n-th copy of a
    shingle having one of its own."""

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            words = find_words(*text_bytes(column_of(batch, "text")), ALPHANUMERIC)
            shingles, text_of = shingle_hashes(words, size)
            order = np.lexsort((shingles, text_of))
            shingles = shingles[order]
            new = np.append(True, (np.diff(shingles) != 0) | (np.diff(text_of) != 0))[: len(order)]
            begin = np.flatnonzero(new)
            copy = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
            prints = (mix(shingles + copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            first = np.searchsorted(text_of, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [column_of(batch, "node"),
                 pa.array([np.sort(prints[a:b]).tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                ["node", "bag"])

    return bags


def _overlaps(least: float):
    """Keep the pairs whose multisets overlap enough."""

    def overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = column_of(batch, "bag_a"), column_of(batch, "bag_b")
            keep = []
            for a, b in zip(left, right):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                if min(len(a), len(b)) < least * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(shared >= least * (len(both) - shared) - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [column_of(batch, "a"), column_of(batch, "b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return overlaps


def _class_links(least: float):
    """Links between classes: each multiset of the rows' side is compared with
    each of the other side, as one product of their incidence matrices."""

    def class_links(block: pa.Table) -> pa.Table:
        bags = [np.frombuffer(x.as_buffer(), np.uint32) for x in block["bag"]]
        names = block["root"].combine_chunks().dictionary_encode()
        root, side = names.indices.to_numpy(), block["is_row"].to_numpy()
        size = np.array([len(x) for x in bags])
        place = np.where(side, np.cumsum(side), np.cumsum(~side)) - 1  # within its side
        prints, owner = np.concatenate(bags), np.repeat(np.arange(len(bags)), size)
        both = np.intersect1d(prints[side[owner]], prints[~side[owner]])
        shared = np.zeros((np.count_nonzero(side), np.count_nonzero(~side)), np.float32)
        for k in range(0, len(both), 4096):
            some = both[k : k + 4096]
            column = np.minimum(np.searchsorted(some, prints), len(some) - 1)
            found = some[column] == prints
            halves = []
            for half, length in ((side, shared.shape[0]), (~side, shared.shape[1])):
                here = found & half[owner]
                halves.append(np.zeros((length, len(some)), np.float32))
                halves[-1][place[owner[here]], column[here]] = 1
            shared += halves[0] @ halves[1].T
        total = size[side][:, None] + size[~side][None, :] - shared.astype(np.float64)
        a, b = np.nonzero((shared >= least * total - 1e-9) & (root[side][:, None] != root[~side][None, :]))
        pairs = np.unique(np.stack([root[side][a], root[~side][b]], axis=1), axis=0)
        return pa.table({name: names.dictionary.take(pa.array(pairs[:, k])) for k, name in enumerate("ab")})

    return class_links


def _links_in_large_bands(bands: DataFrame, bags: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Links between the classes of each band of over SMALL_BAND texts.

    The texts outside a band's largest class are compared with all of the band.
    Both sides are dealt out in blocks, and a task gets one block of each, so
    neither a row for each pair nor a whole band comes together.
    """
    weighed = roots.join(bags.select("node", (F.octet_length("bag") + ROW_BYTES).alias("bytes")), "node")
    placed = bands.where(F.col("n") > SMALL_BAND).join(weighed, "node")
    classes = placed.groupBy("band", "root").agg(F.sum("bytes").alias("bytes"))
    mixed = classes.groupBy("band").agg(
        F.count("*").alias("classes"), F.max(F.struct("bytes", "root")).alias("main"), F.sum("bytes").alias("bytes"),
    ).where("classes > 1").select(
        "band", F.col("main.root").alias("main"),
        F.ceil((F.col("bytes") - F.col("main.bytes")) / BLOCK_BYTES).alias("rows"), F.ceil(F.col("bytes") / BLOCK_BYTES).alias("columns"))

    def block(is_row: bool, i: Column, j: Column) -> Column:
        return F.struct(F.lit(is_row).alias("is_row"), i.alias("i"), j.alias("j"))

    i, j = (F.pmod(F.xxhash64("node"), F.col(side)) for side in ("rows", "columns"))
    as_row = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda to: block(True, i, to))
    as_column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda to: block(False, to, j))
    blocks = F.when(F.col("root") == F.col("main"), as_column).otherwise(F.concat(as_row, as_column))
    return (
        placed.select("band", "node", "root").join(mixed, "band").join(bags, "node")
        .select("band", "root", "bag", F.explode(blocks).alias("to"))
        .select("band", "to.*", "root", "bag")
        .groupBy("band", "i", "j").applyInArrow(_class_links(similarity), "a binary, b binary")
    )


def _rough_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """Of each node and those linked to it, the one with the smallest hash: the
    first leader of most of its bands.  Nodes with the same one are in one
    class.  Others may be, too; comparing them again costs time, but no link."""
    steps = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("step"))
    steps = steps.select(F.col("step.a").alias("node"), F.col("step.b").alias("to")).unionByName(
        members.select("node", F.col("node").alias("to")))
    return steps.groupBy("node").agg(F.min_by("to", F.xxhash64("to", F.lit(0))).alias("root"))


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle: int = 5,
    similarity: float = 0.8,
    into: str = "class_id",
) -> DataFrame:
    """Add to every document the smallest id in its class of near copies.

    Equal texts are always one class.  Different texts are linked when the
    multisets of their ``shingle``-word shingles have a weighted Jaccard
    similarity of ``similarity`` or more, and classes are the connected
    components of links.  A text of fewer words is one shingle; texts without
    words are only in one class with equal texts.  A null text is in no class
    but its own, and so gets its own id.  Repeated rows stay.  A column that
    is already named ``into`` is replaced.

    The candidates of a band are compared with its leader: a random one, then
    the one with most links so far, which is near the middle of its group.  A large group of copies so joins without all its pairs.  Then all
    candidates that aren't yet in one class are compared: pair by pair in bands
    of up to SMALL_BAND, block by block in larger ones.
    """
    id_column, text = quoted(id_column), quoted(text)
    node = F.unhex(F.md5(text))
    texts = docs.select(F.col(id_column).alias("id"), node.alias("node"), F.col(text).alias("text")).where("text is not null")
    signed = texts.mapInArrow(_sign("text", ["id", "node"], shingle), "id long, node binary, bands array<long>")
    nodes = signed.groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands")).checkpoint()
    # Only bands that at least two texts share matter from here on.
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    bands = bands.join(shared, "band").checkpoint()  # with n, the members of the band
    members = bands.select("node").distinct()
    bags = (
        texts.join(members, "node", "left_semi")
        .groupBy("node").agg(F.first("text").alias("text"))
        .mapInArrow(_bags(shingle), "node binary, bag binary")
        .checkpoint()
    )
    links = tried = None

    def compare(placed: DataFrame, lead: DataFrame, apart: Column) -> DataFrame | None:
        """New links between texts and those that lead their bands."""
        nonlocal tried
        lead = lead.select("band", F.col("node").alias("leader"), F.col("root").alias("leader_root"))
        pairs = placed.join(lead, "band").where(apart).select(
            F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        if pairs.isEmpty():
            return None
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = (
            pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b")
            .mapInArrow(_overlaps(similarity), "a binary, b binary")
            .checkpoint()
        )
        return None if found.isEmpty() else found

    roots = members.select("node", F.col("node").alias("root"))
    for leaders in range(LEADER_ROUNDS):
        ranked = placed = bands.join(roots, "node")
        rank = [F.xxhash64("node", F.lit(leaders)).alias("hash"), "node", "root"]
        if leaders % 2 and links is not None:
            degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg((-F.count("*")).alias("links"))
            ranked = placed.join(degrees, "node", "left")
            rank = [F.coalesce("links", F.lit(0)).alias("links"), *rank]
        lead = ranked.groupBy("band").agg(F.min(F.struct(*rank)).alias("lead")).select("band", "lead.node", "lead.root")
        found = compare(placed, lead, F.col("root") != F.col("leader_root"))
        if found is not None:
            links = found if links is None else links.unionByName(found)
            roots = _rough_classes(members, links)
    if links is not None:
        roots = members.join(connected_components(links), "node", "left").select(
            "node", F.coalesce("root", "node").alias("root")).checkpoint()
    small = bands.join(roots, "node").where(F.col("n") <= SMALL_BAND)
    found = compare(small, small, F.col("root") < F.col("leader_root"))
    between = _links_in_large_bands(bands, bags, roots, similarity).distinct().checkpoint()
    if found is not None or not between.isEmpty():
        # Each class known so far is a star of links.
        links = between.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a != b"))
        roots = connected_components(links if found is None else links.unionByName(found))
    classes = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = classes.groupBy("root").agg(F.min("id").alias("class"))
    classes = classes.join(names, "root").select("node", "class")
    row = F.struct(F.lit(0), *map(quoted, other_columns(docs, into)))
    return (
        docs.select(row.alias("row"), F.col(id_column).alias("id"), node.alias("node"))
        .join(classes, "node", "left")
        .select(*(F.col("row")[c].alias(c) for c in other_columns(docs, into)), F.coalesce("class", "id").alias(into))
    )
