"""Event leaderboards on small hand-built archives."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import write_allowlist, write_events
from tidemark.plans import activity

T0 = dt.datetime(2026, 3, 2, 10, 15)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("events"))
    events = [
        {"id": "1", "type": "PushEvent", "login": "ann", "created_at": T0, "size": 2},
        {"id": "1", "type": "PushEvent", "login": "ann", "created_at": T0, "size": 2},  # repeated delivery
        {"id": "2", "type": "PushEvent", "login": "ann", "created_at": T0, "size": 3},
        {"id": "3", "type": "PushEvent", "login": "Ann", "created_at": T0, "size": None},
        {"id": "4", "type": "PushEvent", "login": "cy", "created_at": T0, "size": 1},
        {"id": "5", "type": "PushEvent", "login": None, "created_at": T0, "size": 1},
        {"id": "6", "type": "WatchEvent", "login": "bob", "created_at": T0},
        {"id": "7", "type": "pushevent", "login": "bob", "created_at": T0},
    ]
    write_events(spark, folder, events)
    write_allowlist(spark, folder, ["ann", "ann", "bob", "cy ", ""])
    return folder


def test_counts_per_nested_login(spark, archive):
    got = {r.login: r.push_count for r in activity.count_by_nested_field(spark, archive).collect()}
    assert got == {"ann": 2, "Ann": 1, "cy": 1, None: 1}


def test_allowlist_is_exact(spark, archive):
    rows = activity.allowlisted_leaderboard(spark, archive).collect()
    assert [(r.position, r.login, r.push_count) for r in rows] == [(1, "ann", 2)]
    assert sorted(r.login for r in activity.scan_allowlist(spark, archive).collect()) == ["", "ann", "bob", "cy "]


def test_ranking_puts_null_last_among_ties(spark, archive):
    rows = activity.sort_by_count_desc(spark, archive).orderBy("position").collect()
    assert [(r.position, r.login) for r in rows] == [(1, "ann"), (2, "Ann"), (3, "cy"), (4, None)]


def test_unmatched_allowlist_entries(spark, archive):
    got = {r.login: r.near_match for r in activity.allowlist_unmatched(spark, archive).collect()}
    assert got == {"": False, "cy ": True}


def test_filter_is_case_sensitive(spark, archive):
    assert activity.filter_event_type(spark, archive, "pushevent").count() == 1
    assert activity.filter_event_type(spark, archive).count() == 5


def test_leaderboard_by_type_and_share(spark, archive):
    rows = activity.leaderboard_by_event_type(spark, archive).collect()
    assert sorted((r.type, r.position, r.login, r.event_count) for r in rows) == [
        ("PushEvent", 1, "ann", 2),
        ("WatchEvent", 1, "bob", 1),
        ("pushevent", 1, "bob", 1),
    ]
    share = {r.type: (r.events, r.staff_events, r.staff_actors) for r in activity.staff_activity_share(spark, archive).collect()}
    assert share["PushEvent"] == (5, 2, 1)


def test_missing_allowlist_is_an_error(spark, tmp_path):
    from tidemark.sources.allowlist import read_allowlist

    with pytest.raises(Exception):
        read_allowlist(spark, str(tmp_path / "no-such-file.txt")).collect()


def test_archive_line_reasons(spark, tmp_path):
    from tidemark.sources.events import classify_archive_lines

    # Made-up archive lines, most of them deliberately broken.
    ok = '{"id":"1","type":"PushEvent","actor":{"login":"a"},"created_at":"2026-03-02T00:27:55Z"}'
    cases = [
        (ok, None),
        ("   " + ok + "  ", None),
        ('{"id":"1","type":"PushEvent","actor":{"login":"a"},"created_at":"2026-03-02T00:27:55Z","_relay":1}', None),
        ("", "blank"),
        ("   ", "blank"),
        ("\t ", "blank"),
        ('{"id":"1","type":"PushEvent","actor":{"lo', "not_json"),
        ("[1, 2]", "not_json"),
        ('"text"', "not_json"),
        (ok + " " + ok, "not_json"),
        ('{"id":"1","actor":{"login":"a"},"created_at":"2026-03-02T00:27:55Z"}', "missing_field"),
        ('{"id":1,"type":"PushEvent","actor":{"login":"a"},"created_at":"2026-03-02T00:27:55Z"}', "missing_field"),
        ('{"id":"1","type":"PushEvent","actor":"a","created_at":"2026-03-02T00:27:55Z"}', "missing_field"),
        ('{"id":"1","type":"PushEvent","actor":{"login":"a"},"created_at":"2026-03-02 00:27:55"}', "missing_field"),
        ('{"id":"1","type":"PushEvent","actor":{"login":"a"},"created_at":"2026-13-02T00:27:55Z"}', "missing_field"),
    ]
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(cases)], "file_name string, n int, line string")
    got = {r.n: r.reason for r in classify_archive_lines(df).collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]


def test_archive_quarantine_matches_strict_python_parser(spark, sf001):
    import collections
    import datetime as dt_
    import json
    import re

    iso = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\Z")

    def reason(line):
        text = line.strip(" \t\n\r\f\v")
        if text == "":
            return "blank"
        try:
            obj = json.loads(text)
        except ValueError:
            return "not_json"
        if not isinstance(obj, dict):
            return "not_json"
        created = obj.get("created_at")
        ok = (
            isinstance(obj.get("id"), str)
            and isinstance(obj.get("type"), str)
            and isinstance(obj.get("actor"), dict)
            and isinstance(created, str)
            and iso.match(created) is not None
        )
        if ok:
            try:
                dt_.datetime.fromisoformat(created[:19])
            except ValueError:
                ok = False
        return None if ok else "missing_field"

    rows = spark.read.parquet(f"{sf001}/archive_lines.parquet").collect()
    expected = collections.Counter((r.file_name, reason(r.line)) for r in rows)
    expected = {k: v for k, v in expected.items() if k[1] is not None}
    got = {(r.file_name, r.reason): r.bad_lines for r in activity.archive_quarantine_report(spark, sf001).collect()}
    assert got == expected
