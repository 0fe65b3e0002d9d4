"""Corpus jobs over small tables, against direct versions.

All texts, addresses and labels here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

import corpus_pipeline
from tidemark.llm import queries


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables, and the documents by id."""
    rng = random.Random(4)
    folder = str(tmp_path_factory.mktemp("corpus"))
    items = [(f"item-{k}", prose(rng, 25)) for k in range(12)] + [("short", "Only Three words"), (None, None)]
    texts = [prose(rng, 80) for _ in range(40)]
    texts[3] = f"{texts[3]} {items[0][1]} {items[10][1].upper()}"
    texts[4] = f"{texts[4]}\nonly three WORDS {texts[4][:200]}"
    texts[10] = texts[5]
    texts[11] = texts[6] + " end"
    texts += [None, "", "too short", "same words again " * 40, "é # " * 30]
    rows = [(k, text, "en", f"s{k % 3}" if k % 7 else None, len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(k, 1, 0) for k in range(40)] + [(40, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(enumerate(texts)), dict(items)


def test_benchmark_digests(spark, tables):
    folder, texts, items = tables

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        words, names, hit = split(text), set(), set()
        for name, item in items.items():
            passage = split(item)
            size = min(10, len(passage))
            windows = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    names.add(name)
                    hit |= set(range(k, k + size))
        r = found[doc]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(names), digest, bool(hit))
    assert found[3].n_items == 2 and found[4].n_items == 1


def test_word_scores(spark, tables):
    folder, texts, _ = tables

    def split(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    held_out = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in texts}
    assert any(held_out.values())
    counts = collections.Counter(t for doc, text in texts.items() if not held_out[doc] for t in split(text))
    for r in queries.language_model_scores(spark, folder).collect():
        tokens = split(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(tokens), sum(t in counts for t in tokens), counts.total())
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_shards_and_repeats(spark, tables):
    folder, texts, _ = tables
    shards = collections.defaultdict(list)
    for r in queries.document_shards(spark, folder).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    cut = {r.doc_id: r for r in queries.documents_without_repeats(spark, folder).collect()}
    assert cut.keys() == texts.keys()
    assert (cut[10].n_removed, cut[10].n_spans, cut[10].kept_sha256) == (len(texts[5]), 1, hashlib.sha256(b"").hexdigest())
    assert (cut[5].n_removed, cut[5].kept_sha256) == (0, hashlib.sha256(texts[5].encode()).hexdigest())


def test_fixed_url_rules(spark, tmp_path):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "x://", "") for host in ("Example.ORG", "a.example.org", "notexample.org", "org", "b.com", "com.net", "")
            for path in ("", "/", "/es/", "/es", "/en/12?q=/", "/en/2", "/fr/a#b", "/de/://c", "?/de/", "#x")]
    urls += [None, "", "a://b://c/d"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert len(found) == len(urls)
    for k, url in enumerate(urls):
        _, mark, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0] if mark else ""
        host = host.lower() if mark else ""
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == (host, path, rule, rules.get(rule, "allow")), url


def test_pipeline(spark, tables):
    folder, texts, _ = tables
    out = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in out}
    # Gone: later copies, benchmark passages, and texts that are null, short or repeat themselves.
    assert kept <= set(range(40)) - {3, 4, 10, 11}
    assert len(kept) >= 30 and all(r.text == texts[r.doc_id] for r in out)
    assert out[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars", "place"}
    slots = collections.defaultdict(list)
    for r in out:
        slots[r.place.shard].append(r.place.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
