"""Activity analytics over the event archive.

Rows sharing an event id are repeated deliveries and count once, except in
``key_skew_report``, which profiles stored rows.  Leaderboards break ties by
login in binary order.  Allowlist matching is exact (no trimming, case
sensitive) and a null login never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import hour_start, utc_instant
from tidemark.operators import sketches
from tidemark.operators.ranking import top_k, top_k_per_group, with_position
from tidemark.sources.allowlist import read_allowlist
from tidemark.sources.events import (
    PUSH_EVENT,
    classify_archive_lines,
    distinct_events,
    of_type,
)
from tidemark.sources.tables import read_table

def _login():
    return F.col("actor.login").alias("login")


def _count_order():
    return [F.col("push_count").desc(), F.col("login").asc_nulls_last()]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded event archive table ``gh_events``."""
    return read_table(spark, data_dir, "gh_events")


def allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct staff logins, read from the ``staff_logins`` table."""
    return read_allowlist(spark, f"{data_dir.rstrip('/')}/staff_logins.parquet", fmt="parquet")


def scan_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct allowlist logins, compared exactly; a missing table is an error."""
    return allowlist(spark, data_dir)


# --------------------------------------------------------------------------
# DataFrame-level building blocks

def push_counts(archive: DataFrame, event_type: str = PUSH_EVENT) -> DataFrame:
    """Distinct events of one type counted per login (null login included)."""
    pushes = distinct_events(of_type(archive, event_type), _login())
    return pushes.groupBy("login").agg(F.count(F.lit(1)).alias("push_count"))


def keep_allowlisted(df: DataFrame, allow: DataFrame, column: str = "login") -> DataFrame:
    """Rows whose ``column`` equals an allowlist entry exactly.

    A semi-join: each row appears at most once however often the login is
    listed, and null never matches.  Spark broadcasts the allowlist only when
    its measured size is under the broadcast threshold.
    """
    return df.join(allow.withColumnRenamed("login", column), column, "left_semi")


def allowlisted_top(archive: DataFrame, allow: DataFrame, n: int = 10, event_type: str = PUSH_EVENT) -> DataFrame:
    """The ``n`` allowlisted logins with the most events of one type, ties by login."""
    counts = keep_allowlisted(push_counts(archive, event_type), allow)
    return top_k(counts, _count_order(), n).select("position", "login", "push_count")


# --------------------------------------------------------------------------
# Jobs over a data folder

def filter_event_type(spark: SparkSession, data_dir: str, event_type: str = PUSH_EVENT) -> DataFrame:
    """Distinct events of one type (exact match): id, login, repo_name, created_at."""
    return distinct_events(
        of_type(events(spark, data_dir), event_type),
        _login(),
        F.col("repo.name").alias("repo_name"),
        "created_at",
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` push events with the smallest numeric ids, with positions."""
    rows = filter_event_type(spark, data_dir).withColumn("_id_num", F.col("id").try_cast("bigint"))
    order = [F.col("_id_num").asc_nulls_last(), F.col("id").asc()]
    return top_k(rows, order, n).select("position", "id", "login", "repo_name", "created_at")


def count_by_nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct push events per actor login (null login included)."""
    return push_counts(events(spark, data_dir))


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login ranked by push count, most first, ties by login (null last)."""
    return with_position(count_by_nested_field(spark, data_dir), _count_order()).select(
        "position", "login", "push_count"
    )


def top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` logins with the most push events, before any allowlist."""
    return top_k(count_by_nested_field(spark, data_dir), _count_order(), n, position_type="bigint").select(
        "position", "login", "push_count"
    )


def allowlist_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push counts of logins equal to an allowlist entry, each login once."""
    return keep_allowlisted(count_by_nested_field(spark, data_dir), allowlist(spark, data_dir))


def allowlisted_leaderboard(spark: SparkSession, data_dir: str, n: int = 10, event_type: str = PUSH_EVENT) -> DataFrame:
    """Top ``n`` allowlisted logins by push events: the whole leaderboard job over the tables."""
    return allowlisted_top(events(spark, data_dir), allowlist(spark, data_dir), n, event_type)


def leaderboard_by_event_type(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per event type, the ``n`` allowlisted logins with the most events."""
    distinct = distinct_events(events(spark, data_dir), "type", _login())
    counts = keep_allowlisted(distinct, allowlist(spark, data_dir)).groupBy("type", "login").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    order = [F.col("event_count").desc(), F.col("login").asc()]
    return top_k_per_group(counts, ["type"], order, n).select("type", "position", "login", "event_count")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per type, positioned in ascending type order."""
    counts = distinct_events(events(spark, data_dir), "type").groupBy("type").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return with_position(counts, [F.col("type").asc_nulls_last()]).select("position", "type", "event_count")


def _pushes(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    return distinct_events(of_type(events(spark, data_dir)), *columns)


def hourly_push_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: push events, distinct pushers and pushed commits."""
    pushes = _pushes(spark, data_dir, _login(), "created_at", F.col("payload.size").alias("size"))
    return pushes.groupBy(hour_start(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("push_events"),
        F.countDistinct("login").alias("distinct_pushers"),
        F.coalesce(F.sum(F.col("size").cast("bigint")), F.lit(0)).alias("commits"),
    )


def repo_push_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` repositories that received the most pushed commits."""
    pushes = _pushes(
        spark, data_dir, F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("name"),
        F.col("payload.size").alias("size"),
    )
    per_repo = pushes.groupBy("repo_id").agg(
        F.min("name").alias("repo_name"),
        F.coalesce(F.sum(F.col("size").cast("bigint")), F.lit(0)).alias("commits"),
        F.count(F.lit(1)).alias("push_events"),
    )
    order = [F.col("commits").desc(), F.col("repo_id").asc_nulls_last()]
    return top_k(per_repo, order, n).select("position", "repo_id", "repo_name", "commits", "push_events")


def staff_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, events and the part done by allowlisted logins.

    Events are first counted per (type, login), which collapses hot actors
    on the map side; only those counts meet the allowlist.
    """
    per_login = distinct_events(events(spark, data_dir), "type", _login()).groupBy("type", "login").agg(
        F.count(F.lit(1)).alias("_n")
    )
    staff = allowlist(spark, data_dir).select("login", F.lit(True).alias("_staff"))
    flagged = per_login.join(staff, "login", "left")
    is_staff = F.coalesce(F.col("_staff"), F.lit(False))
    out = flagged.groupBy("type").agg(
        F.sum("_n").alias("events"),
        F.coalesce(F.sum(F.when(is_staff, F.col("_n"))), F.lit(0)).cast("bigint").alias("staff_events"),
        F.count(F.when(is_staff, F.col("login"))).alias("staff_actors"),
    )
    return out.select(
        "type",
        "events",
        "staff_events",
        (F.col("staff_events") / F.col("events")).cast("double").alias("staff_share"),
        "staff_actors",
    )


# White space trimmed before comparing logins loosely: the characters that
# Python's str.strip() removes (ASCII controls 09-0D and 1C-1F, space, and
# the Unicode space separators and line/paragraph separators).
LOOSE_WHITESPACE = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
)


def _normalised(login):
    edges = f"^[{LOOSE_WHITESPACE}]+|[{LOOSE_WHITESPACE}]+$"
    return F.lower(F.regexp_replace(login, edges, ""))


def allowlist_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowlist entries equal to no actor login, flagging near matches
    (equal after trimming white space and lower-casing both sides).

    The archive side is only ever semi-joined against allowlist-sized
    tables, so at run time Spark can broadcast the small side and stream the
    archive without shuffling every login.
    """
    allow = allowlist(spark, data_dir)
    logins = events(spark, data_dir).select(_login()).where(F.col("login").isNotNull())
    matched = logins.join(allow, "login", "left_semi").distinct()
    unmatched = allow.join(matched, "login", "left_anti").withColumn("_norm", _normalised(F.col("login")))
    near = (
        logins.select(_normalised(F.col("login")).alias("_norm"))
        .join(unmatched.select("_norm"), "_norm", "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return unmatched.join(near, "_norm", "left").select(
        "login", F.coalesce(F.col("_hit"), F.lit(False)).alias("near_match")
    )


def commit_counts_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits listed in push events per author email, with repos and pushers."""
    pushes = _pushes(spark, data_dir, _login(), F.col("repo.id").alias("repo_id"), F.arrays_zip(
        F.col("payload.commits.author.email").alias("email"), F.col("payload.commits.distinct").alias("is_distinct"),
    ).alias("commits"))
    entries = pushes.select("login", "repo_id", F.explode("commits").alias("c")).select(
        "login", "repo_id", "c.email", "c.is_distinct"
    )
    return entries.groupBy("email").agg(
        F.count(F.lit(1)).alias("commits"),
        F.coalesce(F.sum(F.col("is_distinct").cast("bigint")), F.lit(0)).cast("bigint").alias("distinct_commits"),
        F.countDistinct("repo_id").alias("repos"),
        F.countDistinct("login").alias("pushers"),
    )


def distinct_pushers_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct pushing logins and push events per repository."""
    pushes = _pushes(spark, data_dir, _login(), F.col("repo.id").alias("repo_id"))
    return pushes.groupBy("repo_id").agg(
        F.countDistinct("login").alias("distinct_pushers"), F.count(F.lit(1)).alias("push_events")
    )


def approx_distinct_pushers_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pushing logins per repository (HLL sketch), exact push count."""
    pushes = _pushes(spark, data_dir, _login(), F.col("repo.id").alias("repo_id"))
    return pushes.groupBy("repo_id").agg(
        sketches.approx_distinct("login", lg_k=14).alias("distinct_pushers"),
        F.count(F.lit(1)).alias("push_events"),
    )


def approx_top_pushers(spark: SparkSession, data_dir: str, n: int = 10, capacity: int = 2000) -> DataFrame:
    """Approximate top ``n`` pushers from mergeable Misra-Gries summaries."""
    pushes = _pushes(spark, data_dir, _login())
    est = sketches.heavy_hitters(pushes, "login", capacity).withColumnRenamed("est", "est_count")
    order = [F.col("est_count").desc(), F.col("login").asc_nulls_last()]
    return top_k(est, order, n).select("position", "login", "est_count")


def repo_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: events, pushes, distinct actors, commits, first and last activity."""
    rows = distinct_events(
        events(spark, data_dir),
        "type",
        F.col("repo.id").alias("repo_id"),
        F.col("actor.id").alias("actor_id"),
        F.col("payload.size").alias("size"),
        "created_at",
    )
    is_push = F.col("type") == F.lit(PUSH_EVENT)
    return rows.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(is_push.cast("bigint")).alias("push_events"),
        F.countDistinct("actor_id").alias("distinct_actors"),
        F.coalesce(F.sum(F.when(is_push, F.col("size").cast("bigint"))), F.lit(0)).cast("bigint").alias("commits"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def actor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor and event day: events, pushes and distinct repositories."""
    rows = distinct_events(
        events(spark, data_dir),
        "type",
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        F.to_date("created_at").alias("day"),
    )
    return rows.groupBy("actor_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("type") == F.lit(PUSH_EVENT)).cast("bigint")).alias("push_events"),
        F.countDistinct("repo_id").alias("repos"),
    )


def truncated_push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, push events listing fewer commits than pushed, and the gap."""
    flags = F.col("payload.commits.distinct")  # the smallest field: only the list's length counts
    listed = F.when(flags.isNull(), F.lit(0)).otherwise(F.size(flags))
    pushes = _pushes(
        spark, data_dir, F.col("repo.id").alias("repo_id"), (F.col("payload.size") - listed).alias("_gap"),
    )
    gaps = pushes.where(F.col("_gap") > 0)
    return gaps.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("truncated_events"), F.sum(F.col("_gap").cast("bigint")).alias("missing_commits")
    )


def key_skew_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Hot keys: the logins holding the most stored rows, with their share."""
    rows = events(spark, data_dir).select(_login())
    counts = rows.groupBy("login").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("login").asc_nulls_last()]
    top = top_k(counts, order, n)
    total = rows.select(F.count(F.lit(1))).scalar()
    return top.select("position", "login", "row_count", (F.col("row_count") / total).cast("double").alias("share"))


def archive_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable raw archive lines per file and reason."""
    lines = classify_archive_lines(read_table(spark, data_dir, "archive_lines"))
    return (
        lines.where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )


def archive_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of event time: stored rows, distinct events and the
    repeated deliveries between them, to watch the archive's delivery quality."""
    rows = events(spark, data_dir).select("id", F.to_date("created_at").alias("day"))
    stored = rows.groupBy("day").agg(F.count(F.lit(1)).alias("stored_rows"))
    distinct = rows.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("distinct_events"))
    return stored.join(distinct, "day").select(
        "day", "stored_rows", "distinct_events", (F.col("stored_rows") - F.col("distinct_events")).alias("repeated_rows")
    )


def late_event_report(spark: SparkSession, data_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    """Per hour of event time, the events that came in more than an allowance
    behind the newest event so far, to choose how long streams must wait.

    The newest event so far is a running maximum in order of arrival.  It is
    taken within each minute of arrival and carried over from the minutes
    before, so only one row per minute meets in one task.
    """
    arrivals = read_table(spark, data_dir, "event_receipts").groupBy(F.col("event_id").alias("id")).agg(
        F.min("received_at").alias("received_at"))
    micros = F.unix_micros(utc_instant(F.col("created_at"))).alias("created")
    arrived = distinct_events(events(spark, data_dir), "created_at").join(arrivals, "id").select(
        hour_start(F.col("created_at")).alias("hour"), micros,
        F.unix_micros(utc_instant(F.col("received_at"))).alias("received"),
    ).withColumn("minute", F.floor(F.col("received") / 60_000_000))
    minutes = arrived.groupBy("minute").agg(F.max("created").alias("newest"))
    earlier_minutes = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("minute", F.max("newest").over(earlier_minutes).alias("newest_before"))
    earlier = Window.partitionBy("minute").orderBy("received").rangeBetween(Window.unboundedPreceding, -1)
    lag = F.greatest(F.max("created").over(earlier), F.col("newest_before")) - F.col("created")
    late = F.col("lag") > allowance_seconds * 1_000_000
    return arrived.join(minutes, "minute").withColumn("lag", lag).groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.floor(F.max(F.when(late, F.col("lag"))) / 1_000_000).alias("max_lag_seconds"),
    )
