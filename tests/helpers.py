"""Build small raw tables on disk for end-to-end job tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tidemark.sources.events import ARCHIVE_SCHEMA


def write_lines(spark: SparkSession, folder: str, name: str, files: dict[str, list[str]]) -> None:
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def write_events(spark: SparkSession, folder: str, events: list[dict]) -> None:
    """Events given as dicts with id, type, login and optional extras."""
    rows = []
    for e in events:
        rows.append(
            {
                "id": e["id"],
                "type": e["type"],
                "actor": {"id": e.get("actor_id"), "login": e.get("login"), "display_login": e.get("login"),
                          "url": None, "avatar_url": None},
                "repo": {"id": e.get("repo_id", 1), "name": e.get("repo_name", "o/p"), "url": None},
                "payload": {"push_id": None, "size": e.get("size"), "distinct_size": None, "ref": None,
                            "head": None, "before": None, "commits": e.get("commits"), "action": None,
                            "ref_type": None, "number": None},
                "public": True,
                "created_at": e.get("created_at"),
                "org": None,
            }
        )
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "gh_events.parquet"))


def write_allowlist(spark: SparkSession, folder: str, logins: list[str]) -> None:
    df = spark.createDataFrame([(x,) for x in logins], "login string")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staff_logins.parquet"))
