"""Baskets, sessions, the archive load and the staff walk on small made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import write_events
from tidemark.plans.archive import archive_load, load_archive
from tidemark.plans.presence import split_sessions
from tidemark.plans.proximity import walk_from_staff


def test_sessions_over_several_days(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 23, 0)
    minutes = [0, 30, 60, 60, 90, 121, *range(1000, 6000, 30), 6011]
    write_events(spark, str(tmp_path), [
        {"id": str(k), "type": "PushEvent" if k % 2 else "WatchEvent", "actor_id": 5, "repo_id": k % 3, "created_at": start + dt.timedelta(minutes=m)}
        for k, m in enumerate(minutes)] + [{"id": "x", "type": "PushEvent", "created_at": start}])
    rows = split_sessions(spark.read.parquet(str(tmp_path / "gh_events.parquet"))).orderBy("started_at").collect()
    spans = [((r.started_at - start).total_seconds() / 60, (r.ended_at - start).total_seconds() / 60, r.events, r.repos) for r in rows]
    assert spans == [(0, 90, 5, 3), (121, 121, 1, 1), (1000, 5980, 167, 3), (6011, 6011, 1, 1)]


def test_archive_load_is_repeatable(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 1)
    write_events(spark, str(tmp_path), [{"id": "1", "type": "PushEvent", "login": "ann", "created_at": at}] * 2)

    def event(number, login, **more):
        return json.dumps({"id": number, "type": "PushEvent", "actor": {"login": login}, "created_at": "2026-03-02T02:00:00Z", **more})

    lines = [("b", event("2", "bob")), ("a", event("2", "cid")), ("a", event("2", "cid")), ("a", event("1", "dan")), ("a", "{"), ("a", "{"), ("b", ""),
             ("b", "  " + event("3", "eve", payload={"size": "4", "ref": "r"}, org=7, unknown=1) + " "), ("c", event(4, "fay"))]
    new = spark.createDataFrame(lines, "file_name string, line string")
    new.write.parquet(str(tmp_path / "archive_lines.parquet"))
    old = spark.read.parquet(str(tmp_path / "gh_events.parquet"))
    table = str(tmp_path / "table")
    # The first load gets only some of the lines, as if it had been stopped.
    load_archive(old, new.where("file_name = 'a'"), table)
    expected = {("1", "ann", None, False), ("2", "cid", None, True), ("3", "eve", None, True)}
    for _ in range(2):
        loaded = archive_load(spark, str(tmp_path), table).collect()
        assert len(loaded) == 3 and {(r.id, r.login, r.push_size, r.is_new) for r in loaded} == expected
    assert spark.read.parquet(f"{table}/events").where("id = '3'").first().payload.ref == "r"
    bad = [tuple(r) for r in spark.read.parquet(f"{table}/quarantine").select("file_name", "reason").collect()]
    assert sorted(bad) == [("a", "not_json"), ("b", "blank"), ("c", "missing_field")]


@pytest.mark.parametrize("stop", [0.5, 1.0])
def test_walk_from_staff(spark, stop):
    rng = random.Random(6)
    pushes = [(f"u{rng.randrange(9)}", rng.randrange(7)) for _ in range(40)] + [("alone", 50)]
    staff = ["u1", "u4", "nobody"]
    logins, repos = sorted({p[0] for p in pushes}), sorted({p[1] for p in pushes})
    counts = np.zeros((len(logins), len(repos)))
    for login, repo in pushes:
        counts[logins.index(login), repos.index(repo)] += 1
    to_repo, to_login = counts / counts.sum(1, keepdims=True), (counts / counts.sum(0)).T
    start = np.array([login in staff for login in logins], float)
    start /= start.sum()
    # The walk stops after each number of steps: a geometric series of matrices.
    reached = start @ np.linalg.inv(np.eye(len(logins)) - (1 - stop) * to_repo @ to_login) @ to_repo * stop
    frame = spark.createDataFrame(pushes, "login string, repo_id long")
    found = {r.repo_id: r for r in walk_from_staff(frame, spark.createDataFrame([(s,) for s in staff], "login string"), stop).collect()}
    assert set(found) == set(repos)
    assert np.allclose([found[r].closeness for r in repos], reached, rtol=1e-9, atol=1e-12)
    assert found[50].closeness == 0 and found[50].other_pushes == 1 and sum(r.staff_pushes for r in found.values()) == sum(p[0] in staff for p in pushes)
    nobody = walk_from_staff(frame, spark.createDataFrame([], "login string"), stop)
    assert nobody.agg(F.sum("closeness")).first()[0] == 0
