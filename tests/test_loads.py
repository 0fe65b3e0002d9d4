"""Loads are idempotent: reruns, repeated files and partial loads converge
on the table of one clean run."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.helpers import write_lines
from tidemark.plans import loads, retail
from tidemark.sources.tables import read_table
from tidemark.sources.text import read_text_lines


def test_transaction_load_converges(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "txn_lines")
    clean = str(tmp_path / "clean")
    loads.load_transactions(spark, lines, clean)
    expected = loads.read_transactions_table(spark, clean).collect()
    assert_same_rows(expected, retail.transactions(spark, sf0001).collect())

    staged = str(tmp_path / "staged")
    first_half = lines.where(F.col("file_name") < "txn/2026-03-05")
    loads.load_transactions(spark, first_half, staged)
    loads.load_transactions(spark, first_half, staged)  # the same files again
    loads.load_transactions(spark, lines, staged)  # everything, overlapping
    loads.load_transactions(spark, lines, staged)  # a rerun
    assert_same_rows(loads.read_transactions_table(spark, staged).collect(), expected)
    q = spark.read.parquet(f"{staged}/quarantine")
    assert q.count() == q.select("file_name", "line_no").distinct().count() > 0


def test_undated_files_load_once(spark, tmp_path):
    lines = spark.createDataFrame(
        [("store.txt", 1, "2026-03-02#10:00:00#1#2#3#4.00"), ("store.txt", 2, "bad")], "file_name string, line_no long, line string")
    for _ in range(3):
        loads.load_transactions(spark, lines, str(tmp_path / "t"))
    assert loads.read_transactions_table(spark, str(tmp_path / "t")).count() == 1
    assert spark.read.parquet(str(tmp_path / "t/quarantine")).count() == 1


def test_file_names_come_back_exactly(spark, tmp_path):
    root = tmp_path / "my store"
    names = ["a b.txt", "c%20d.txt", "e+f.txt", "été.txt", "txn/2026-03-02/x.txt"]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("one\ntwo\n")
    rows = read_text_lines(spark, str(root)).collect()
    assert sorted({r.file_name for r in rows}) == sorted(names) and len(rows) == 10
    day = read_text_lines(spark, str(root), within="txn/2026-03-02").collect()
    assert {r.file_name for r in day} == {"txn/2026-03-02/x.txt"}


def test_catalogue_upsert(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, "product_lines", {
        "catalogue/products-000.txt": ["1#Old#1.0#1", "2#Two#2.0#2", "bad line"],
        "catalogue/products-001.txt": ["1#New#1.5#1"],
    })
    lines = read_table(spark, folder, "product_lines")
    target = str(tmp_path / "cat")
    loads.load_catalogue(spark, lines.where(F.col("file_name").endswith("000.txt")), target)
    loads.load_catalogue(spark, lines, target)
    loads.load_catalogue(spark, lines, target)
    rows = {r.product_id: (r.name, r.lines_seen) for r in loads.read_catalogue_table(spark, target).collect()}
    assert rows == {1: ("New", 2), 2: ("Two", 1)}
    assert spark.read.parquet(f"{target}/quarantine").count() == 1


def test_text_folder_line_numbers(spark, tmp_path):
    root = tmp_path / "files"
    (root / "txn" / "d1").mkdir(parents=True)
    # Made-up file content: a blank line and a carriage return that must stay.
    (root / "txn" / "d1" / "a.txt").write_text("x\n\ny\r\nz\n", encoding="utf-8")
    (root / "b.txt").write_text("only\n", encoding="utf-8")
    rows = sorted(tuple(r) for r in read_text_lines(spark, str(root)).collect())
    assert rows == [("b.txt", 1, "only"), ("txn/d1/a.txt", 1, "x"), ("txn/d1/a.txt", 2, ""),
                    ("txn/d1/a.txt", 3, "y\r"), ("txn/d1/a.txt", 4, "z")]


def test_large_text_file_spans_splits(spark, tmp_path):
    root = tmp_path / "big"
    root.mkdir()
    n = 200000
    (root / "f.txt").write_text("".join(f"line-{i}\n" for i in range(n)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        rows = read_text_lines(spark, str(root)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == n
    assert all(r.line == f"line-{r.line_no - 1}" for r in rows)
