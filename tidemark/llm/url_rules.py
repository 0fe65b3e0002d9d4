"""Judge web addresses by fixed rules, and the rest by rules mined from labels.

Labelled addresses are sets of tokens.  FP-growth finds the combinations that
go with a blocked label often and reliably enough; an address is blocked if it
holds all tokens of one of them.  Rules are found through an index on their
rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (verdict, host, path): the longest rule that fits a host, or a subdomain of
# it, and the beginning of the path wins.
FIXED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_BLOCKED = "blocked"  # no token: tokens carry a prefix


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct labels of the host, and words of path and query.  Numbers are
    left out: they tell pages apart, not kinds of pages."""
    host = F.transform(F.split(url_host(url), r"\."), lambda t: F.concat(F.lit("host:"), t))
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*", "")
    words = F.transform(F.split(F.lower(rest), r"[^\p{L}\p{N}_]+"), lambda t: F.concat(F.lit("word:"), t))
    return F.filter(F.array_distinct(F.concat(host, words)), lambda t: ~t.rlike("^(host|word):[0-9]*$"))


def mine_url_rules(
    labelled: DataFrame, url: str = "url", blocked: str = "blocked",
    min_support: float = 0.002, min_rows: int = 25, min_confidence: float = 0.6,
) -> DataFrame:
    """Token sets (``tokens``) that mark blocked addresses.

    ``min_support`` is the least share of labelled addresses that hold a set
    and are blocked, and ``min_rows`` their least number; ``min_confidence`` the least share of blocked ones among those that hold it.  A set that contains another is left out.
    """
    items = F.concat(url_tokens(F.col(url)), F.when(F.col(blocked), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>")))
    baskets = labelled.select(items.alias("items"))
    support = min(max(min_support, min_rows / max(baskets.count(), 1)), 1.0)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED))).select(
        F.array_sort("antecedent").alias("tokens"))
    frequent = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.select("tokens", F.explode("tokens").alias("token")).join(frequent, "token")
        .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    ).checkpoint()
    smaller = match_rules(rarest.select("tokens"), rarest, proper=True)
    return rarest.join(smaller, "tokens", "left_anti")


def match_rules(sets: DataFrame, rules: DataFrame, proper: bool = False) -> DataFrame:
    """The distinct ``tokens`` of ``sets`` that contain all tokens of a rule."""
    indexed = rules.select(F.col("key").alias("token"), F.col("tokens").alias("rule"))
    inside = F.size(F.array_except("rule", "tokens")) == 0
    if proper:
        inside &= F.size("rule") < F.size("tokens")
    return (
        sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
        .join(indexed, "token").where(inside).select("tokens").distinct()
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", fixed=FIXED_RULES, into: str = "judged") -> DataFrame:
    """Add the struct ``into`` (host, path, rule, verdict) to every page.

    ``rule`` is the fixed rule that decided, or null if the mined ``rules``
    did.  Host and path are empty for a null address and for one without
    ``://``; such a page is allowed.  A column that is already named ``into``
    is replaced.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(fixed, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, domain + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    row = F.struct(*[c for c in pages.columns if c != into]).alias("row")
    split = pages.select(row, host.alias("host"), path.alias("path"), url_tokens(F.col(url)).alias("tokens"))
    split = split.withColumns({"rule": rule, "verdict": verdict})
    marked = match_rules(split.where("rule is null"), rules).withColumn("mined", F.lit("block"))
    out = split.join(marked, "tokens", "left").withColumn("verdict", F.coalesce("verdict", "mined", F.lit("allow")))
    return out.select("row.*", F.struct("host", "path", "rule", "verdict").alias(into))
