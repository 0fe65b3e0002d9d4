"""A Merkle manifest of a table: hashes that prove each row's content.

Every row is a leaf.  The leaves of a source, in order of their ids, form a
tree in which up to three neighbours share a parent, and the sources' roots
form another one in the same way.  A node is labelled with the interval of leaf
ranks it covers.  So the ancestors of a node are those whose intervals contain
its own, and its siblings are what is left of its parent's interval without it.

Four levels are built at a time, from blocks of 81 neighbours, and joined back
from the root downwards: a block finds the node above it by its tree and the
bucket of ranks it lies in.  No block grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.layout import with_row_index
from tidemark.session import run_folder

RUN = 3  # children of a node
LEVELS = 4  # built at a time
BLOCK = RUN**LEVELS


def row_hash(*columns: Column) -> Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its
    text, or as - if null."""
    texts = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parents(nodes: Column) -> Column:
    """Parents of neighbouring nodes, each with its children."""
    def parent(run: Column) -> Column:
        return F.struct(
            run[0].lo.alias("lo"), F.element_at(run, -1).hi.alias("hi"),
            F.sha2(F.array_join(F.transform(run, lambda node: node.digest), ""), 256).alias("digest"),
            run.alias("children"))

    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(F.transform(starts, lambda k: F.slice(nodes, k * RUN + 1, F.lit(RUN))), parent)


def _label(node: Column) -> Column:
    return F.struct(node.lo.alias("lo"), node.hi.alias("hi"), node.digest.alias("digest"))


def _blocks(nodes: DataFrame, band: int) -> DataFrame:
    """Gather neighbouring nodes in blocks and build LEVELS levels above them:
    ``parents`` of all levels, and ``top``, the node that covers the block."""
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("lo") / BLOCK ** (band + 1)).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", "carry"))).alias("nodes"))
    blocks = blocks.withColumn("level0", F.transform("nodes", _label))
    for level in range(1, LEVELS + 1):
        # A tree ends at the level where one node remains.
        goes_on = F.col("size") > RUN ** (band * LEVELS + level - 1)
        below = F.transform(f"level{level - 1}", _label)
        blocks = blocks.withColumn(f"level{level}", F.when(goes_on, _parents(below)))
    levels = [F.col(f"level{level}") for level in range(LEVELS + 1)]
    nothing = F.slice(_parents(levels[0]), 1, 0)
    return blocks.select(
        "tree", "size", "bucket", "nodes",
        F.concat(*(F.coalesce(level, nothing) for level in levels[1:])).alias("parents"),
        F.coalesce(*(_label(F.get(level, 0)) if k == 0 else F.when(level.isNotNull(), _label(F.get(level, 0)))
                     for k, level in reversed(list(enumerate(levels))))).alias("top"),
    )


def _grow(leaves: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, band by band from the leaves, and their roots."""
    bands, roots, nodes = [], None, leaves
    while True:
        band = len(bands)
        blocks = _blocks(nodes, band)
        bands.append(blocks)
        done = F.col("size") <= BLOCK ** (band + 1)
        ends = blocks.where(done).select("tree", "top.digest")
        roots = ends if roots is None else roots.unionByName(ends)
        if largest <= BLOCK ** (band + 1):
            return bands, roots
        nodes = blocks.where(~done).select(
            "tree", "size", "top.*", F.lit(None).cast("boolean").alias("carry")).checkpoint()


def _siblings(parents: Column, node: Column) -> Column:
    """For each ancestor from the lowest on, the hashes of its other branches."""
    def joined(children: Column) -> Column:
        return F.array_join(F.transform(children, lambda child: child.digest), "")

    around = F.filter(parents, lambda parent: (parent.lo <= node.lo) & (node.hi <= parent.hi))
    return F.transform(around, lambda parent: F.struct(
        joined(F.filter(parent.children, lambda child: child.hi <= node.lo)).alias("before"),
        joined(F.filter(parent.children, lambda child: child.lo >= node.hi)).alias("after")))


def _descend(bands: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Give every leaf its path to the root.  ``tops`` holds, for each tree,
    the ``path`` from its own root on and the roots ``above`` it."""
    over = None
    for band in reversed(range(len(bands))):
        whole = F.col("size") <= BLOCK ** (band + 1)
        placed = bands[band].where(whole).join(tops, "tree")
        if over is not None:
            placed = placed.unionByName(bands[band].where(~whole).join(over, ["tree", "bucket"]))
        nodes = placed.select("tree", "parents", "path", "above", F.explode("nodes").alias("node")).select(
            "tree", "node", F.concat(_siblings(F.col("parents"), F.col("node")), "path").alias("path"), "above")
        over = nodes.select("tree", F.floor(F.col("node.lo") / BLOCK**band).alias("bucket"), "path", "above")
    return nodes


def fold(path: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def merkle_manifest(
    docs: DataFrame, leaf: Column, id_column: str = "doc_id", source: str = "source", carry: dict[str, Column] | None = None
) -> DataFrame:
    """Each row's id, ``leaf``, ``subroot`` (of its source), ``root`` (of the
    table) and ``path``, with the columns ``carry``.

    ``path`` holds the hashes of siblings before and after the row's branch,
    level by level; ``fold`` leads from the leaf to the root.  A null id comes
    first in its source; rows with equal ids are ordered by their leaves, so
    repeated rows are leaves with equal hashes.  Rows without a source form a source, the
    first one.  An empty table has an empty manifest.
    """
    spark = docs.sparkSession
    carry = carry or {}
    rows = docs.select(
        F.col(f"`{source}`").alias("source"), F.col(f"`{id_column}`").alias("id"), leaf.alias("leaf"),
        F.struct(F.lit(0), *(c.alias(name) for name, c in carry.items())).alias("more")).checkpoint()
    placed = with_row_index(
        rows, [F.col("source").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf").asc()], index="place")
    sources = placed.groupBy("source").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    folder = run_folder(spark, "sources")
    with_row_index(sources, [F.col("start").asc()], index="tree").write.parquet(folder)
    sources = spark.read.parquet(folder)  # its size is known now, so Spark broadcasts it only if it is small
    count, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    leaves = placed.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).select(
        "tree", "size", (F.col("place") - F.col("start")).alias("lo"), (F.col("place") - F.col("start") + 1).alias("hi"),
        F.col("leaf").alias("digest"), F.struct("id", "more").alias("carry"))
    bands, subroots = _grow(leaves, largest)
    source_leaves = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("lo"),
        (F.col("tree") + 1).alias("hi"), "digest", F.lit(None).cast("boolean").alias("carry")).checkpoint()
    source_bands, roots = _grow(source_leaves, count)
    no_path = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    source_nodes = _descend(source_bands, roots.select("tree", no_path.alias("path"), F.col("digest").alias("above")))
    tops = source_nodes.select(
        F.col("node.lo").alias("tree"), "path", F.struct(F.col("node.digest").alias("subroot"), F.col("above").alias("root")).alias("above"))
    return _descend(bands, tops).select(
        F.col("node.carry.id").alias(id_column), F.col("node.digest").alias("leaf"), "above.subroot", "above.root", "path",
        *(F.col(f"node.carry.more.{name}").alias(name) for name in carry))


def verify_copies(docs: DataFrame, fields: list[str], copy: str, id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """Check copies of the rows against the manifest of the originals.

    ``copy`` is a struct column with the ``fields`` as received.  Adds to the
    manifest ``proof_sha256`` (of all siblings), ``folded_root`` (the root that
    the copy leads to) and ``verified`` (whether it is the manifest's).
    """
    original = row_hash(*(F.col(f"`{name}`") for name in fields))
    received = row_hash(*(F.col(copy).getField(name) for name in fields))
    proved = merkle_manifest(docs, original, id_column, source, {"received": received})
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    return proved.select(
        id_column, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("path"), F.col("received")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
