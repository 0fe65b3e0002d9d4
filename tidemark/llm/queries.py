"""Corpus jobs over a folder of raw tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import match_benchmark
from tidemark.llm.katz import score_texts
from tidemark.llm.language_id import identify_languages, learn_languages
from tidemark.llm.mixing import mix_sources
from tidemark.llm.pseudonyms import pseudonymise
from tidemark.llm.quality import apply_quality_rules, ngram_weights
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.sharding import shard_by_bytes
from tidemark.llm.token_alignment import align_tokens
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.url_rules import judge_urls, mine_url_rules
from tidemark.llm.weighted_minhash import near_duplicate_classes
from tidemark.sources.tables import read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"), into="class_id").select(
        "doc_id", "class_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages of ten
    words, and a digest of the items they come from."""
    found = match_benchmark(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select(
        "doc_id",
        "match.n_words",
        "match.n_hit",
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("match.items")), 256).alias("items_sha256"),
        (F.col("match.n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the quality rules keep it.
    Documents labelled as good are the trusted text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return apply_quality_rules(docs, ngram_weights(docs, good)).select("doc_id", "quality.*")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its size in bytes and in tokens of the byte-level BPE
    vocabulary in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", carry=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page, whether its address is allowed or blocked.  Pages whose
    document is labelled toxic or of low quality teach what to block."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    rules = mine_url_rules(pages.join(labels.where("blocked is not null"), "page_id"))
    return judge_urls(pages, rules).select("page_id", "judged.*")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal values replaced by pseudonyms.  Without
    PSEUDONYM_KEY, the run has a random key that nobody knows afterwards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key=os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its slot there, with shards of
    near-equal bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shard_by_bytes(docs, size=F.col("size"), carry=["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "place.shard", "place.slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read, and how often, for tempered source weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of its text repeats an earlier document, and a
    digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log10 probability under a model of six sevenths of the
    corpus; the other documents are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths
    of them; the others are held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    filters = learn_languages(docs.where("not held_out"))
    found = identify_languages(docs, filters, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("share").alias("score"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of the byte-level BPE vocabulary and of the
    SentencePiece model in the folder that TOKENIZER_DIR names correspond."""
    folder = os.environ["TOKENIZER_DIR"]
    texts, _ = align_tokens(
        read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return texts.withColumnRenamed("groups", "groups_sha256")
