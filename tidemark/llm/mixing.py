"""Mix sources to tempered weights within a token budget.

A source's weight is its share of all tokens raised to an exponent and
normalised.  The exponent is found by bisection: the smallest, and so the most
even mix, that keeps repetition and entropy within their limits.  Weights are
realised as passes over each source: whole passes first, then part of one, in
which blocks of documents come in a keyed random order until the budget is
used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import other_columns, quoted

BLOCKS = 256  # of each source
_PROBES = 16  # exponents tried in one pass over the sources


def mixing_exponent(
    sources: DataFrame, budget: float, max_repeats: float, max_entropy: float | None = None, precision: float = 1e-4
) -> tuple[float, float]:
    """The smallest exponent from 0 to 1 with which no source of ``sources``
    (tokens) is read more than ``max_repeats`` times and the entropy of the
    weights is at most ``max_entropy`` bits; and the sum that normalises it.

    Both fall as the exponent grows.  If even 1, the natural mix, breaks a
    limit, 1 is returned.
    """
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(float(total))

    def evaluate(exponents: list[float]) -> list[tuple[float, bool]]:
        columns = []
        for k, x in enumerate(exponents):
            power = F.pow(share, F.lit(x))
            columns += [
                F.sum(power).alias(f"sum{k}"),
                F.max(power / F.col("tokens")).alias(f"most{k}"),
                F.sum(power * F.log2(power)).alias(f"logs{k}"),
            ]
        row = sources.agg(*columns).first()
        results = []
        for k in range(len(exponents)):
            norm = row[f"sum{k}"] or 1.0
            repeats = (row[f"most{k}"] or 0.0) / norm * budget
            entropy = math.log2(norm) - (row[f"logs{k}"] or 0.0) / norm
            results.append((norm, repeats <= max_repeats * (1 + 1e-9) and (max_entropy is None or entropy <= max_entropy + 1e-9)))
        return results

    low, high = 0.0, 1.0
    (norm, fits), (high_norm, _) = evaluate([low, high])
    if fits:
        return low, norm
    while high - low > precision:
        tried = [low + (high - low) * k / (_PROBES + 1) for k in range(1, _PROBES + 1)]
        for x, (norm, fits) in zip(tried, evaluate(tried)):
            if fits:
                high, high_norm = x, norm
                break
            low = x
    return high, high_norm


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    max_repeats: float = 1.25,
    max_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 1,
    into: str = "mix",
) -> DataFrame:
    """Draw documents so that sources reach their tempered weights.

    Returns a row for each reading of a document, with the struct ``into``:
    its ``n_tokens`` (words, at least 1), the pass over its source (``epoch``
    from 1) and a random ``position`` to order the pass by.  ``budget`` is the
    number of tokens to draw, by default as many as there are; each source
    misses its part by less than a document.  Documents beyond a source's
    budget are left out, those of small sources are repeated.  Null is a source
    like any other, and so is each distinct value.  A column that is already
    named ``into`` is replaced.
    """
    row = F.struct(*map(quoted, other_columns(docs, into))).alias("row")
    source, id_column, text = quoted(source), quoted(id_column), quoted(text)
    order = F.xxhash64(F.lit(seed), id_column, text)
    counted = docs.select(
        row,
        F.col(source).alias("source"),
        order.alias("order"),
        F.pmod(order, F.lit(BLOCKS)).cast("int").alias("block"),
        F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long").alias("tokens"),
    )
    blocks = counted.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    exponent, norm = mixing_exponent(sources, budget, max_repeats, max_entropy)
    wanted = F.pow(F.col("tokens") / F.lit(float(total or 1)), F.lit(exponent)) / F.lit(norm) * F.lit(float(budget))
    passes = sources.select(
        "source", F.floor(wanted / F.col("tokens")).alias("passes"), (wanted % F.col("tokens")).alias("rest"))
    before = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    blocks = blocks.select("source", "block", (F.sum("tokens").over(before) - F.col("tokens")).alias("before"))
    plan = blocks.alias("b").join(passes.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))).select(
        "b.source", "b.block", "b.before", "p.passes", "p.rest")
    # How many tokens the last pass has read before each document.
    within = Window.partitionBy("c.source", "c.block").orderBy("c.order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    read = F.col("before") + F.sum("tokens").over(within) - F.col("tokens")
    drawn = (
        counted.alias("c")
        .join(plan.alias("q"), F.col("c.source").eqNullSafe(F.col("q.source")) & (F.col("c.block") == F.col("q.block")))
        .select("row", "order", "tokens", (F.col("passes") + F.when(read < F.col("rest"), 1).otherwise(0)).cast("int").alias("times"))
        .where("times > 0")
        .select("row", "order", "tokens", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch"))
    )
    position = F.xxhash64(F.lit(seed), "epoch", "order")
    return drawn.select(
        "row.*", F.struct(F.col("tokens").alias("n_tokens"), "epoch", position.alias("position")).alias(into))
