"""From raw documents to training shards.

Each stage reads what the one before it kept, as Parquet files in the shared
checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import quoted
from tidemark.llm.contamination import match_benchmark
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import apply_quality_rules, ngram_weights
from tidemark.llm.sharding import shard_by_bytes
from tidemark.llm.weighted_minhash import near_duplicate_classes
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if the documents have it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts too."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    into = _unused(docs, "quality")
    judged = apply_quality_rules(docs, ngram_weights(docs, good), into=into)
    # A filter would be moved below the statistics, and compute each of them over and over.
    kept = F.filter(F.array(into), lambda quality: quality.kept)
    return judged.select(*map(quoted, docs.columns), F.explode(kept).alias(into)).select(*map(quoted, docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near copies, keep the document with the smallest id.
    Repeated rows are one document."""
    into = _unused(docs, "class_id")
    classes = near_duplicate_classes(docs, into=into)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col(into)))
    return first.dropDuplicates(["doc_id", "text"]).select(*map(quoted, docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    into = _unused(docs, "match")
    matched = match_benchmark(docs, read_table(spark, data_dir, "benchmark"), into=into)
    return matched.where(F.col(into).getField("n_hit") == 0).select(*map(quoted, docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents by tempered source weights; some come more than once."""
    return mix_sources(docs, into=_unused(docs, "mix")).select(*map(quoted, docs.columns))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in shards of near-equal bytes: adds the struct
    ``place`` with shard and slot."""
    return shard_by_bytes(docs, into=_unused(docs, "place"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the sharded documents."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
