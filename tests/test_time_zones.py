"""Event times are UTC wall-clock values; results must not depend on the
session time zone, including across a daylight-saving change."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import activity
from tidemark.streaming import events as ev

JOBS = [activity.hourly_push_counts, activity.actor_daily_activity, activity.repo_activity_summary]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_ignore_session_zone(spark, sf001, job):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = job(spark, sf001).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, base)


def test_stream_type_hours_ignore_session_zone(spark, sf0001, tmp_path):
    base = ev.stream_archive_type_counts(spark, sf0001, out_dir=str(tmp_path / "utc")).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = ev.stream_archive_type_counts(spark, sf0001, out_dir=str(tmp_path / "ny")).collect()
        windows = ev.stream_hourly_push_windows(spark, sf0001, out_dir=str(tmp_path / "nyw")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, base)
    utc_windows = ev.stream_hourly_push_windows(spark, sf0001, out_dir=str(tmp_path / "utcw")).collect()
    assert_same_rows(windows, utc_windows)
