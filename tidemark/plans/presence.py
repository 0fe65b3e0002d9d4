"""When actors are at work: sessions, and the audience of the last day.

Events of one actor are compared within one calendar day, and each day needs
only a few values from the days before it.  So an actor with a large share of
all events is split by day, and sessions may still last for weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.activity import events
from tidemark.sources.events import PUSH_EVENT, distinct_events

ROLLING_HOURS = 24


def split_sessions(archive: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each actor: events with at most ``gap`` between neighbours."""
    rows = distinct_events(
        archive, F.col("actor.id").alias("actor_id"), "created_at", (F.col("type") == PUSH_EVENT).alias("is_push"),
        F.col("repo.id").alias("repo_id"),
    ).where("actor_id is not null").withColumn("day", F.to_date("created_at"))
    in_day = Window.partitionBy("actor_id", "day").orderBy("created_at")
    earlier_days = Window.partitionBy("actor_id").orderBy("day")

    days = rows.groupBy("actor_id", "day").agg(F.max("created_at").alias("last"))
    days = days.select("actor_id", "day", F.lag("last").over(earlier_days).alias("last_before"))
    before = F.coalesce(F.lag("created_at").over(in_day), F.col("last_before"))
    begins = before.isNull() | (F.col("created_at") > before + F.expr(f"interval {gap}"))
    marked = rows.join(days, ["actor_id", "day"]).withColumn("start", F.when(begins, F.col("created_at")))

    # A session that began on an earlier day goes on until the first start of this one.
    open_sessions = marked.groupBy("actor_id", "day").agg(F.max("start").alias("start")).select(
        "actor_id", "day",
        F.last("start", ignorenulls=True).over(earlier_days.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    latest_start = F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = marked.withColumn("latest", latest_start).join(open_sessions, ["actor_id", "day"])
    return placed.groupBy("actor_id", F.coalesce("latest", "open").alias("started_at")).agg(
        F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_push").alias("push_events"),
        F.countDistinct("repo_id").alias("repos"),
    )


def actor_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each actor's work sessions, split where it did nothing for ``gap``."""
    return split_sessions(events(spark, data_dir), gap)


def _hour_number(wall_time: Column) -> Column:
    """Hours since 1970 of a wall-clock time, without any time zone."""
    return F.datediff(F.to_date(wall_time), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(wall_time)


def _hour_time(number: Column) -> Column:
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(number / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.pmod(number, F.lit(24)).cast("int"), F.lit(0), F.lit(0))


def count_rolling_actors(archive: DataFrame, hours: int = ROLLING_HOURS) -> DataFrame:
    """For every hour, its events and actors, and the actors of the last ``hours``.

    An actor that is active in one hour counts from there on for ``hours``
    hours.  It is added where no earlier hour of its own still counts, and
    taken off once the last one ends; the sum of both up to an hour is the
    number of actors there.  The series has one row for each hour of the
    calendar, so it is small however many events there are.
    """
    rows = distinct_events(archive, F.col("actor.id").alias("actor_id"), "created_at").select(
        _hour_number(F.col("created_at")).alias("hour"), "actor_id")
    by_actor = rows.groupBy("hour", "actor_id").agg(F.count(F.lit(1)).alias("events"))
    per_hour = by_actor.groupBy("hour").agg(F.sum("events").alias("events"), F.count("actor_id").alias("actors"))

    own_hours = Window.partitionBy("actor_id").orderBy("hour")
    previous, following = F.lag("hour").over(own_hours), F.lead("hour").over(own_hours)
    spans = by_actor.where("actor_id is not null").select("hour", previous.alias("previous"), following.alias("following"))
    steps = F.array(
        F.when(F.col("previous").isNull() | (F.col("previous") + hours < F.col("hour")), F.struct("hour", F.lit(1).alias("step"))),
        F.when(F.col("following").isNull() | (F.col("hour") + hours < F.col("following")),
               F.struct((F.col("hour") + hours).alias("hour"), F.lit(-1).alias("step"))))
    changes = spans.select(F.inline(F.array_compact(steps))).groupBy("hour").agg(F.sum("step").alias("change"))

    every_hour = per_hour.agg(F.sequence(F.min("hour"), F.max("hour")).alias("all")).select(F.explode("all").alias("hour"))
    up_to_now = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return every_hour.join(per_hour, "hour", "left").join(changes, "hour", "left").select(
        _hour_time(F.col("hour")).alias("hour"),
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("actors", F.lit(0)).alias("actors"),
        F.sum(F.coalesce("change", F.lit(0))).over(up_to_now).alias("day_actors"),
    )


def rolling_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour, quiet ones included, the actors of the last 24 hours."""
    return count_rolling_actors(events(spark, data_dir))
