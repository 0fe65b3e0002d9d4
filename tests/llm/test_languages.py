"""Language identification on made-up languages with words of their own."""

from __future__ import annotations

import random

from tidemark.llm.language_id import SLOT_BITS, identify_languages, learn_languages

SCHEMA = "doc_id long, lang string, text string, `a.b` int"
SYLLABLES = {"aa": "ka to mi re", "bb": "šu żo łe ći", "cc": "ба ду го ки", "dd": "ka ло żo un"}


def text(rng, language, words):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(words))


def test_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, lang, text(rng, lang, rng.randint(5, 60)), i) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    # A wrong label, a quote in another language, and rows that teach nothing.
    rows += [(900, "bb", text(rng, "aa", 9), 1), (901, "cc", text(rng, "bb", 9), 1), (902, None, text(rng, "aa", 9), 1), (903, "ee", None, 1)]
    filters = learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert filters.languages == sorted(SYLLABLES)
    assert filters.masks.shape == (1, 1 << SLOT_BITS)
    new = [(i, lang, text(rng, lang, 12), 0) for i, lang in enumerate(sorted(SYLLABLES) * 25)]
    odd = [(500, "und", None, 0), (501, "und", "", 0), (502, "und", "12 + 3 = 15!", 0), (503, "aa", "zzz", 0), (503, "aa", "zzz", 0),
           (None, "bb", (text(rng, "bb", 40_000) + " ") * 3, 0)]
    found = identify_languages(spark.createDataFrame(new + odd, SCHEMA), filters, ["doc_id", "lang", "a.b"])
    assert found.columns == ["doc_id", "lang", "a.b", "language", "share"]
    found = found.collect()
    assert len(found) == len(new + odd) and all(r.language == r.lang for r in found)
    assert all(r.share > 0.9 for r in found if r.doc_id is None or r.doc_id < 500) and all(r.share == 0 for r in found if r.lang == "und")


def test_more_languages_than_bits(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [(i, f"l{i:03d}", f"{letters[i // 20] * 2}{letters[i % 20] * 3} " * 5, 0) for i in range(130)]
    filters = learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert len(filters.masks) == 3
    found = identify_languages(spark.createDataFrame(rows, SCHEMA), filters, ["lang"]).collect()
    assert all(r.language == r.lang and r.share > 0.99 for r in found)


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], SCHEMA)
    filters = learn_languages(none)
    docs = spark.createDataFrame([(1, None, "some text", 0)], SCHEMA)
    assert [tuple(r) for r in identify_languages(docs, filters, ["doc_id"]).collect()] == [(1, "und", 0.0)]
    assert identify_languages(none, learn_languages(docs), ["doc_id"]).count() == 0
