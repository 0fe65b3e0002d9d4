"""Whole jobs over raw files: JSON archives with an allowlist file, and the
daily retail job over folders of store and catalogue files."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import activity, reports


def _archive_rows(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/gh_events.parquet").collect()
    out = []
    for r in rows:
        d = r.asDict(recursive=True)
        d["created_at"] = d["created_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
        out.append(json.dumps({k: v for k, v in d.items() if v is not None}))
    return out


def test_push_leaderboard_job_over_gzip_files(spark, sf0001, tmp_path):
    lines = _archive_rows(spark, sf0001)
    arch = tmp_path / "archive"
    arch.mkdir()
    half = len(lines) // 2
    for i, chunk in enumerate([lines[:half], lines[half:]]):
        with gzip.open(arch / f"2026-03-02-{i:02d}-p0.json.gz", "wt", encoding="utf-8") as fh:
            fh.write("\n".join(chunk) + "\n")
    allow_file = tmp_path / "staff.txt"
    logins = [r.login for r in spark.read.parquet(f"{sf0001}/staff_logins.parquet").collect()]
    allow_file.write_text("\n".join(logins) + "\n", encoding="utf-8")
    paths = reports.run_push_leaderboard_job(spark, str(arch / "*.json.gz"), str(allow_file), str(tmp_path / "out"))
    assert_same_rows(
        spark.read.parquet(paths["leaderboard"]).collect(), activity.allowlisted_leaderboard(spark, sf0001).collect()
    )
    assert_same_rows(spark.read.parquet(paths["top_before_allowlist"]).collect(), activity.top_n(spark, sf0001).collect())
    assert spark.read.parquet(paths["preview"]).count() == 10
    with pytest.raises(Exception):
        reports.run_push_leaderboard_job(spark, str(arch / "*.json.gz"), str(tmp_path / "missing.txt"), str(tmp_path / "o2"))


def test_daily_retail_job_over_text_folders(spark, sf0001, tmp_path):
    day = "2026-03-05"
    stores = tmp_path / "stores"
    for r in spark.read.parquet(f"{sf0001}/txn_lines.parquet").dropDuplicates(["file_name", "line_no"]).orderBy(
        "file_name", "line_no"
    ).collect():
        target = stores / r.file_name
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "a", encoding="utf-8", newline="") as fh:
            fh.write(r.line + "\n")
    cat = tmp_path / "catalogue"
    for r in spark.read.parquet(f"{sf0001}/product_lines.parquet").dropDuplicates(["file_name", "line_no"]).orderBy(
        "file_name", "line_no"
    ).collect():
        target = cat / r.file_name
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "a", encoding="utf-8", newline="") as fh:
            fh.write(r.line + "\n")
    out = tmp_path / "out"
    paths = reports.run_daily_retail_job(spark, str(stores), str(cat), str(out), day)
    expected = reports.daily_retail_report(spark, sf0001, day).collect()
    text = [r.value for r in spark.read.text(paths["report"]).collect()]
    assert sorted(text) == sorted("\t".join("" if value is None else str(value) for value in r) for r in expected)
    # Running the whole job again changes nothing.
    reports.run_daily_retail_job(spark, str(stores), str(cat), str(out), day)
    assert sorted(r.value for r in spark.read.text(paths["report"]).collect()) == sorted(text)
    q = spark.read.parquet(paths["quarantine"])
    assert q.count() == q.select("file_name", "line_no").distinct().count()
    assert os.path.isdir(paths["catalogue"])
