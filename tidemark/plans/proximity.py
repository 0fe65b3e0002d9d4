"""How closely pushes tie repositories to staff.

A random walk starts at a staff member and moves between logins and the
repositories they push to.  The chance that it stops at a repository says how
much staff work depends on it, also through contributors both have in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.activity import allowlist, events
from tidemark.sources.events import distinct_events, of_type

LEFT_OVER = 1e-12  # the walk is followed until at most this share of it goes on
STEPS_BETWEEN_CUTS = 5


def walk_from_staff(pushes: DataFrame, staff: DataFrame, stop: float = 0.5) -> DataFrame:
    """Each repository's ``closeness`` to ``staff`` and who pushes to it.

    ``pushes`` has one row per push (``login``, ``repo_id``).  How often the walk
    is expected at each login is a fixed point: the start, plus what comes back
    from the repositories.  Every step applies that rule once more, as two joins
    on aggregated edges.  After k steps ``(1 - stop) ** k`` of the walk is left,
    so the number of steps depends on ``stop`` alone.  What is then left is
    given to the repositories in proportion, so that the values sum to 1.
    """
    if not 0 < stop <= 1:
        raise ValueError("stop must be above 0 and at most 1")
    edges = pushes.groupBy("login", "repo_id").agg(F.count(F.lit(1)).alias("pushes")).join(
        staff.select("login", F.lit(True).alias("is_staff")), "login", "left")
    by_login = edges.groupBy("login").agg(F.sum("pushes").alias("login_pushes"))
    by_repo = edges.groupBy("repo_id").agg(F.sum("pushes").alias("repo_pushes"))
    edges = edges.join(by_login, "login").join(by_repo, "repo_id").select(
        "login", "repo_id", "pushes", F.coalesce("is_staff", F.lit(False)).alias("is_staff"),
        (F.col("pushes") / F.col("login_pushes")).alias("to_repo"), (F.col("pushes") / F.col("repo_pushes")).alias("to_login"),
    ).checkpoint()
    repos = edges.groupBy("repo_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_staff"), F.col("pushes"))), F.lit(0)).alias("staff_pushes"),
        F.coalesce(F.sum(F.when(~F.col("is_staff"), F.col("pushes"))), F.lit(0)).alias("other_pushes"))
    starts = edges.where("is_staff").select("login").distinct()
    count = starts.count()
    if not count:
        return repos.select("repo_id", F.lit(0.0).alias("closeness"), "staff_pushes", "other_pushes")

    starts = starts.select("login", F.lit(1.0 / count).alias("visits"))

    def at_repos(logins: DataFrame) -> DataFrame:
        return edges.join(logins, "login").groupBy("repo_id").agg(F.sum(F.col("visits") * F.col("to_repo")).alias("visits"))

    logins, left, step = starts, 1 - stop, 1
    while left > LEFT_OVER:
        back = edges.join(at_repos(logins), "repo_id").select(
            "login", (F.col("visits") * F.col("to_login") * (1 - stop)).alias("visits"))
        logins = starts.unionByName(back).groupBy("login").agg(F.sum("visits").alias("visits"))
        left *= 1 - stop
        step += 1
        if step % STEPS_BETWEEN_CUTS == 0:
            logins = logins.checkpoint()
    return repos.join(at_repos(logins), "repo_id", "left").select(
        "repo_id", (F.coalesce("visits", F.lit(0.0)) * stop / (1 - left)).alias("closeness"), "staff_pushes", "other_pushes")


def repos_near_staff(spark: SparkSession, data_dir: str, stop: float = 0.5) -> DataFrame:
    """Every repository's closeness to staff, to find outside projects that
    staff work depends on."""
    pushes = distinct_events(
        of_type(events(spark, data_dir)), F.col("actor.login").alias("login"), F.col("repo.id").alias("repo_id")
    ).where("login is not null and repo_id is not null")
    return walk_from_staff(pushes, allowlist(spark, data_dir), stop)
