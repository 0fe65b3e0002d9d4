"""Corpus operators against direct versions on small rows that the tests build.

All texts, personal values and labels here are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

from tidemark.llm import katz, quality, url_rules
from tidemark.llm.contamination import match_benchmark
from tidemark.llm.katz import score_texts
from tidemark.llm.mixing import mix_sources
from tidemark.llm.pseudonyms import pseudonymise
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.sharding import shard_by_bytes
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.weighted_minhash import near_duplicate_classes

SCHEMA = "doc_id long, text string, source string, place string, quality string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(5)
    base = sentence(rng, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    passage = sentence(rng, 30)
    texts = [base, base, near, None, None, "", " \n\t", "one", "one", passage + " " + sentence(rng, 60),
             sentence(rng, 40) + " " + passage, sentence(rng, 5000), "é€ " * 40, "a " * 300, "\x00\x1f odd \x85 text",
             "a # line\nother $5 & <b>\na # line\n\n \nother\na # line\r"]
    texts += [sentence(rng, rng.randint(1, 80)) for _ in range(25)]
    return [(i, t, None if i % 9 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def test_near_duplicates(spark, rows, docs):
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}

    def bag(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        return collections.Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else None

    parent = {r[0]: r[0] for r in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for (i, s, *_), (j, t, *_) in itertools.combinations(rows, 2):
        a, b = bag(s), bag(t)
        same = s is not None and s == t
        if same or (a and b and (a & b).total() >= 0.8 * (a | b).total()):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    assert found == {i: root(i) for i in parent}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_short_texts_alone(spark):
    """Three words beside nothing else, or before a text of over 1 MB."""
    texts = ["one two three", "long " * 250_000, "one two three", "four"]
    for count, expected in ((1, [0]), (4, [0, 1, 0, 3])):
        docs = spark.createDataFrame(list(enumerate(texts[:count])), "doc_id long, text string").coalesce(1)
        assert [r.class_id for r in near_duplicate_classes(docs).orderBy("doc_id").collect()] == expected
    benchmark = spark.createDataFrame([("i", "two three")], "item_id string, text string")
    assert [r.match.n_hit for r in match_benchmark(docs, benchmark).orderBy("doc_id").collect()] == [2, 0, 2, 0]


def test_words_hold_nul(spark):
    docs = spark.createDataFrame([(1, "a\x00b c"), (2, "a b")], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in score_texts(docs, F.lit(False)).collect()} == {1: 3, 2: 3}


def test_large_group_of_edited_copies(spark):
    """The common original is absent, and many copies are only linked to a few others."""
    rng = random.Random(3)
    original = sentence(rng, 200).split()
    texts = []
    for _ in range(400):
        words = list(original)
        for at in rng.sample(range(5, 195), rng.choice((3, 3, 4))):
            words[at] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    bags = [{tuple(words[k : k + 5]) for k in range(196)} for words in map(str.split, texts)]
    assert all(len(bag) == 196 for bag in bags)
    expected = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(bags[a] & bags[b])
        if shared >= 0.8 * (392 - shared) and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if x == high else x for x in expected]
    assert 1 < len(set(expected)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(expected))



def test_text_statistics(rows, docs):
    judged = quality.apply_quality_rules(docs, [0.0] * (1 << quality.BUCKET_BITS))
    assert judged.columns == docs.columns
    for r in judged.select("doc_id", "text", "quality.*").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = collections.Counter(windows)
        inside = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r.kept != (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_ngram_ratio_rejects_junk(spark):
    rng = random.Random(2)
    words = sentence(rng, 12).split()  # few enough for the trusted texts to cover their pairs
    good = [(i, " ".join(rng.choices(words, k=60))) for i in range(120)]
    junk = [(i, " ".join(w + "###" for w in rng.choices(words, k=60))) for i in range(120, 160)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60)], "doc_id long")
    kept = quality.apply_quality_rules(docs, quality.ngram_weights(docs, trusted)).where("quality.kept").select("doc_id")
    held_out = {r.doc_id for r in kept.collect()} - set(range(60))
    assert len(held_out & set(range(60, 120))) >= 57 and not held_out & set(range(120, 160))


def test_url_rules(spark):
    urls = [(i, f"http://shop{i % 7}.example.net/{'casino' if i % 4 == 0 else 'news'}/{i}") for i in range(400)]
    labelled = spark.createDataFrame([(i, u, i % 4 == 0) for i, u in urls], "page_id long, url string, blocked boolean")
    rules = url_rules.mine_url_rules(labelled)
    assert {tuple(r.tokens) for r in rules.collect()} == {("word:casino",)}
    cases = [(1, "https://WWW.Example.ORG/es/1?x", "block"), (2, "https://a.org/", "allow"), (3, "http://b.com/de/x", "block"),
             (4, "http://new.example.net/casino/9", "block"), (5, "http://new.example.net/news", "allow"), (6, None, "allow"),
             (7, "casino", "block"), (8, "", "allow"), (8, "", "allow")]
    pages = spark.createDataFrame([(i, u) for i, u, _ in cases], "page_id long, url string")
    found = sorted((r.page_id, r.url, r.judged.verdict) for r in url_rules.judge_urls(pages, rules).collect() if r.url is not None)
    assert found == sorted(c for c in cases if c[1] is not None)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_matches(spark, rows, docs, block_bytes):
    items = [("i1", rows[9][1][20:160]), ("i2", rows[0][1]), ("i2", rows[0][1]), ("i3", "one"), ("i4", None), (None, "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = match_benchmark(docs, benchmark, carry=["doc_id", "text"], block_bytes=block_bytes).collect()
    assert len(found) == len(rows)

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    for r in found:
        words, hit, names = split(r.text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        assert (r.match.n_words, r.match.n_hit, set(r.match.items)) == (len(words), len(hit), names)


def test_pseudonyms(spark):
    text = "mail jo.doe@mail.example.com, card 4111 1111 1111 1111, ip 10.2.3.4, call +1 (988) 555-2485, on 2024-02-29."
    odd = "v1.2.3, 1234567812345678, 2023-02-30, 99.1.1.300"
    docs = spark.createDataFrame([(1, text), (2, "again 4111 1111 1111 1111"), (3, odd), (4, None), (5, "")], "doc_id long, text string")
    new = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(docs, "key").collect()}
    assert new[4] == (None, 0) and new[5] == ("", 0) and new[3][0] == odd
    assert re.fullmatch(r"mail [a-z]{2}\.[a-z]{3}@mail\.example\.com, card (\d{4} ){3}\d{4}, ip (\d+\.){3}\d+, "
                        r"call \+1 \(\d{3}\) \d{3}-\d{4}, on \d{4}-\d\d-\d\d\.", new[1][0])
    for value in ("jo.doe", "4111 1111 1111 1111", "10.2.3.4", "988", "2024-02-29"):
        assert value not in new[1][0]
    card = re.search(r"(\d{4} ){3}\d{4}", new[1][0])[0]
    assert card in new[2][0]
    digits = [int(c) for c in reversed(card.replace(" ", ""))]
    assert sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_ordinary_numbers_stay(spark):
    # The last text's card number and secrets are made up for the test.
    texts = ["row 1 2 3 4 5 6 7 8 9 10 11 12 13 14 end", "1111 2222 3333 4444 5555 6666", "20 30 40 50 60 70 80 90", "sha 9233a8f01b7c4de59233a8f01b7c4de5",
             "2023-02-30 and 1234567812345678"]
    long = "9" * 70 + "a" * 10
    docs = spark.createDataFrame(list(enumerate([*texts, f"api_key: '{long}', 4111-1111-1111-1111, 2023-02-30"])), "doc_id long, text string")
    new = [(r.text, r.n_replaced) for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert new[:-1] == [(text, 0) for text in texts]
    assert re.fullmatch(r"api_key: '[0-9a-f]{80}', (\d{4}-){3}\d{4}, 2023-02-30", new[-1][0]) and new[-1][1] == 2
    assert long[:20] not in new[-1][0] and "4111-1111-1111-1111" not in new[-1][0]
    with pytest.raises(ValueError):
        pseudonymise(docs, "")


def test_secrets_in_either_case(spark):
    # These secrets are made up for the test.
    lower, mixed, late = "9233a8f01b7c4de5", "9233A8f01b7C4de5", "1234567890123abc"
    texts = [f'token = "{lower}"', f'TOKEN = "{lower.upper()}"', f"PASSWORD={lower.upper()} END", f"Password={mixed}", f"password={late}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonymise(docs, "key").where("n_replaced = 1").orderBy("doc_id").collect()]
    forms = [r'token = "([0-9a-f]{16})"', r'TOKEN = "([0-9A-F]{16})"', "PASSWORD=([0-9A-F]{16}) END",
             r"Password=(\d{4}[A-F]\d[a-f]\d\d[a-f]\d[A-F]\d[a-f]{2}\d)", "password=([0-9a-f]{16})"]
    values = [re.fullmatch(form, text)[1] for form, text in zip(forms, new, strict=True)]
    assert not {v.lower() for v in values} & {lower, late} and values[1] == values[2]


def test_shards(spark, rows, docs):
    many = docs.where("doc_id != 11").crossJoin(spark.range(20).toDF("n")).withColumn("doc_id", F.expr("doc_id * 100 + n")).drop("n")
    out = shard_by_bytes(many, shards=4, tolerance=0.02).select("doc_id", "text", "place.*").collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in out:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert len({r.doc_id for r in out}) == len(out) == 20 * (len(rows) - 1)
    assert max(sizes.values()) <= 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts(docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    more = docs.withColumn("text", F.when(F.col("doc_id") == 7, "a<|endoftext|> b").otherwise(F.col("text")))
    for r in count_tokens(more, path, carry=["doc_id", "text"]).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False))


def test_katz_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices("a b c d e f g".split(), range(1, 8), k=rng.randint(0, 12)))) for i in range(60)]
    words = "a b c d e f g".split()
    # One held-out text for each word that may follow "a", the end and an unknown word.
    probes = [(100, "a")] + [(101 + k, f"a {w}") for k, w in enumerate([*words, "new"])]
    frame = spark.createDataFrame(docs + probes + [(200, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in score_texts(frame, F.col("doc_id") >= 100).collect()}
    assert scores[200].n_tokens == 1 and scores[108].n_known == 2
    # P(w | a) P(end | w) summed over w is P(two words | a ...) once the ends are divided out.
    ends = {w: scores_of_end(docs, w) for w in [*words, "new"]}
    start = 10 ** scores[100].score
    follow = sum(10 ** scores[101 + k].score / ends[w] for k, w in enumerate([*words, "new"]))
    first = scores_of_pair(docs, "<s>", "a")
    assert math.isclose((start + follow) / first, 1, rel_tol=1e-9)


def test_katz_packs_hold_all_texts(monkeypatch):
    monkeypatch.setattr(katz, "PACKED_BYTES", 20_000)
    rows = [{"row": i, "text": f"text {i} " * 50, "held_out": i % 7 == 2, "part": i % 3} for i in range(100)]
    batches = pa.Table.from_pylist(rows, pa.schema({"row": pa.int64(), "text": pa.string(), "held_out": pa.bool_(), "part": pa.int32()}))
    packs = pa.Table.from_batches(katz._pack(batches.to_batches(max_chunksize=10)))
    assert 3 < len(packs) <= 3 * 4 and packs.nbytes < batches.nbytes / 2
    for part in range(3):
        found = katz._sorted(packs.filter(pa.compute.equal(packs["part"], part))).to_pylist()
        expected = [{k: v for k, v in r.items() if k != "part"} for r in rows if r["part"] == part]
        assert found == sorted(expected, key=lambda r: (r["held_out"], r["row"]))


def _counts(docs):
    single, pairs = collections.Counter(), collections.Counter()
    for _, text in docs:
        for before, word in itertools.pairwise(["<s>", *text.split(), "</s>"]):
            single[word] += 1
            pairs[before, word] += 1
    return single, pairs


def scores_of_pair(docs, before, word):
    single, pairs = _counts(docs)
    spread = collections.Counter(pairs.values())
    kept = katz.discounts([spread[r] for r in range(1, katz.DISCOUNTED + 2)])
    base = {w: (c + 1) / (single.total() + len(single) + 1) for w, c in single.items()}
    unknown = 1 / (single.total() + len(single) + 1)
    after = {w: c for (b, w), c in pairs.items() if b == before}
    if not after:
        return base.get(word, unknown)
    share = {w: c * kept[min(c, katz.DISCOUNTED + 1)] for w, c in after.items()}
    free = sum(after.values()) - sum(share.values())
    total = sum(after.values()) + (free <= 1e-9)
    if word in share:
        return share[word] / total
    return max(free, 1.0 if free <= 1e-9 else free) / total / (1 - sum(base[w] for w in after)) * base.get(word, unknown)


def scores_of_end(docs, word):
    return scores_of_pair(docs, word, "</s>")


def test_repeats(rows, docs):
    first = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    for r in remove_repeats(docs).collect():
        data = (rows[r.doc_id][1] or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < r.doc_id:
                cut[k : k + 50] = b"\x01" * 50
        assert bytes(r.kept) == bytes(b for b, c in zip(data, cut) if not c)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(cut), len(re.findall(b"\x01+", bytes(cut))))


def test_repeats_of_rows_without_an_id(spark):
    passage, rest = "passage " * 5 + "that stands in every text", " and " + "a rest that only rows without an id hold " * 2
    rows = [(None, passage + rest, 1), (5, passage, 2), (None, passage + rest, 3), (None, None, 4)]
    table = spark.createDataFrame(rows, "`my.id` long, `the.text` string, Doc int")
    found = remove_repeats(table, "my.id", "the.text").collect()
    assert sorted((r["my.id"] or 0, r.n_bytes, bytes(r.kept).decode()) for r in found) == sorted(
        [(5, len(passage), passage), (0, 0, ""), *[(0, len(passage + rest), rest)] * 2])
    assert remove_repeats(table.where("false"), "my.id", "the.text").count() == 0


def test_mixing(docs):
    out = mix_sources(docs, max_repeats=1.5).select("source", "doc_id", "mix.*")
    tokens = {r.source: r.t for r in mix_sources(docs, max_repeats=1.0).select("source", "mix.*").groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}
    drawn = {r.source: r.t for r in out.groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}
    assert set(drawn) == set(tokens) == {None, "s0", "s1", "s2"}
    assert max(drawn[s] / tokens[s] for s in drawn) > 1
    assert out.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_repeats", [1.1, 2.0, 100.0])
def test_mixing_reaches_its_weights(spark, max_repeats):
    rng = random.Random(8)
    rows = [(k, source, "w " * rng.randint(1, 30)) for k, source in enumerate(["big"] * 900 + ["mid"] * 250 + ["small"] * 60 + [None] * 20)]
    have = collections.Counter()
    for _, source, text in rows:
        have[source] += len(text.split())
    total = have.total()

    def wanted(exponent):
        powers = {s: (n / total) ** exponent for s, n in have.items()}
        return {s: p / sum(powers.values()) * total for s, p in powers.items()}

    exponent = next(x / 10_000 for x in range(10_001) if all(w <= max_repeats * have[s] * (1 + 1e-9) for s, w in wanted(x / 10_000).items()))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    drawn = mix_sources(docs, max_repeats=max_repeats).groupBy("source").agg(F.sum("mix.n_tokens").alias("tokens")).collect()
    assert len(drawn) == len(have)
    for r in drawn:
        assert abs(r.tokens - wanted(exponent)[r.source]) <= 30 + 0.002 * r.tokens
