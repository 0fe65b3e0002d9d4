"""The command line runs a job in its own Spark process and writes Parquet."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_job_command_writes_parquet(sf0001, tmp_path):
    out = tmp_path / "report"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "tidemark", "job", "product_revenue_report", sf0001, str(out)],
        cwd=root,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out))
    assert table.num_rows == 10
    assert table.column_names == ["position", "product_id", "name", "revenue", "total_value", "items_num"]


def test_unknown_job_is_rejected(sf0001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "tidemark", "job", "no_such_job", sf0001, str(tmp_path / "x")],
        cwd=root,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode != 0 and "unknown job" in (done.stderr + done.stdout)
