"""Quality rules for documents: plain text statistics, then a comparison of
each text with a trusted sample and with the raw corpus.

Everything is a column expression over the whole text of one row, so no text
is shuffled; only counts of hashed n-grams are, one row for each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import other_columns, quoted

WINDOW = 8  # words of a passage whose repetition counts
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of words that lie in repeated passages
BUCKET_BITS = 14  # hashed n-grams fall into 2**14 buckets, whose weights go to every task
MIN_SCORE = -0.08  # mean log10 likelihood ratio of a text's n-grams
TRUSTED_ROWS = 20_000  # trusted documents to learn from, at most

_SPACE = " \t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _pairs(values: Column, distance: int) -> Column:
    """Hash each value with the one ``distance`` places on."""
    n = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(
        F.slice(values, F.lit(1), n), F.slice(values, F.lit(distance + 1), n), lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of all
    windows in text order."""

    def repeated(ordered: Column) -> Column:
        return F.array_sort(F.transform(
            F.filter(ordered, lambda x, i: (x.hash == F.get(ordered, i - 1).hash) | (x.hash == F.get(ordered, i + 1).hash)),
            lambda x: x.at))

    def words(starts: Column) -> Column:
        following = F.slice(starts, F.lit(2), F.size(starts))
        steps = F.zip_with(starts, following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    covered = _let(F.array_sort(placed), lambda ordered: _let(repeated(ordered), words))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """Columns to add one after another: the later ones use the earlier."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    return {
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+")),
        "_lines": F.coalesce(lines, F.array().cast("array<string>")),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        "_twos": _pairs(F.col("_hashes"), 1),
        "_fours": _pairs(F.col("_twos"), 2),
        # Without a repeated half window there is no repeated window.
        "_windows": F.when(F.size(F.array_distinct("_fours")) < F.size("_fours"), _pairs(F.col("_fours"), 4)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _covered(F.col("_windows")),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
    }


def _tokens(text: Column) -> Column:
    """A text's words and runs of punctuation, A-Z in lower case."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"([!-/:-@\[-`{-~]+|[\t-\r]+)", " $1 ")
    return F.split(apart, " ")


def _bucket(*tokens: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*tokens), 64 - BUCKET_BITS).cast("int")


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text: str = "text") -> list[float]:
    """log10 of how much likelier each bucket of one- and two-token n-grams is
    in trusted text than in the whole corpus, smoothed towards equal.

    ``trusted`` holds document ids; the TRUSTED_ROWS with the smallest hashes
    are used, so that the list sent to every task is bounded.  Corpus counts
    cover every document.  The trusted text must be large enough to cover the
    usual vocabulary: good text full of words that it lacks scores low.
    """
    some = trusted.select(F.col(id_column).alias("_id")).where("_id is not null").distinct()
    some = some.orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_ROWS).withColumn("_trusted", F.lit(1))
    tokens = docs.select(F.col(id_column).alias("_id"), _tokens(F.col(text)).alias("_tokens"))
    following = F.slice("_tokens", F.lit(2), F.size("_tokens"))
    counts = (
        tokens.join(F.broadcast(some), "_id", "left")
        .select("_trusted", F.explode(F.arrays_zip(F.col("_tokens").alias("a"), following.alias("b"))).alias("_pair"))
        .select("_trusted", F.explode(F.array(_bucket(F.col("_pair.a")), _bucket(F.col("_pair.a"), F.col("_pair.b")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted"))
        .collect()
    )
    size = 1 << BUCKET_BITS
    raw_total, trusted_total = sum(r.raw for r in counts), sum(r.trusted for r in counts)
    weights = [0.0] * size
    for r in counts:
        # What trusted text is too short to tell is taken from the corpus.
        expected = r.raw / raw_total
        weights[r.bucket] = math.log10((r.trusted / expected + size) / (trusted_total + size))
    return weights


def ngram_score(text: Column, weights: list[float]) -> Column:
    """Mean weight of the n-grams of a text."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")

    def mean(tokens: Column) -> Column:
        following = F.slice(tokens, F.lit(2), F.size(tokens))
        both = F.zip_with(tokens, following, lambda a, b: F.get(table, _bucket(a)) + F.get(table, _bucket(a, b)))
        return F.aggregate(both, F.lit(0.0), lambda total, weight: total + weight) / (2 * F.size(tokens))

    return _let(_tokens(text), mean)


def apply_quality_rules(docs: DataFrame, weights: list[float], text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct ``into`` with each text's statistics and verdict.

    ``base_failed`` is set for texts of under MIN_WORDS words and for those
    with over MAX_REPEATED percent of their words in passages of WINDOW words
    that the text holds twice or more.  ``kept`` needs that to be false and
    ``score`` to reach MIN_SCORE.  A null or empty text has no words and
    fails.  Rows are judged one by one, so repeated rows get equal results.  A
    column that is already named ``into`` is replaced.
    """
    row = F.struct(F.lit(0), *map(quoted, other_columns(docs, into)))
    out = docs.select(row.alias("_row"), F.col(quoted(text)).alias("_text"))
    statistics = text_statistics(F.col("_text"))
    for name, column in statistics.items():
        out = out.withColumn(name, column)
    out = out.withColumn("score", ngram_score(F.col("_text"), weights))
    results = [c for c in (*statistics, "score") if c[0] != "_"]
    verdict = (~F.col("base_failed") & (F.col("score") >= MIN_SCORE)).alias("kept")
    return out.select("_row", F.struct(*results, verdict).alias("_into")).select(
        *(F.col("_row")[c].alias(c) for c in other_columns(docs, into)), F.col("_into").alias(into))
