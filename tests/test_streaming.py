"""Streams processed in several batches, stopped and restarted, must equal
the batch jobs over the whole table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.plans import activity, retail
from tidemark.sources.allowlist import read_allowlist
from tidemark.streaming import events as ev
from tidemark.streaming import transactions as tx
from tidemark.streaming.sinks import read_table_stream


def _split(spark, source, folder, parts):
    """Write the table as ``parts`` files in shuffled order; every tenth row
    is also repeated in a later file, as a second delivery."""
    df = spark.read.parquet(source).withColumn("_r", F.rand(11))
    repeats = df.where(F.col("_r") < 0.1).withColumn("_r", F.lit(0.999))
    both = df.unionByName(repeats).withColumn("_part", F.floor(F.col("_r") * parts))
    for p in range(parts):
        both.where(F.col("_part") == p).drop("_r", "_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))


def _stream(spark, folder, schema, n_files):
    return read_table_stream(spark, folder + "/part-*", schema, max_files_per_trigger=n_files)


@pytest.fixture(scope="module")
def split_events(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ev-parts"))
    _split(spark, f"{sf0001}/gh_events.parquet", folder, 6)
    return folder


@pytest.fixture(scope="module")
def split_lines(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("txn-parts"))
    _split(spark, f"{sf0001}/txn_lines.parquet", folder, 5)
    return folder


def test_push_counts_across_batches_and_restart(spark, sf0001, split_events, tmp_path):
    schema = spark.read.parquet(f"{sf0001}/gh_events.parquet").schema
    out = str(tmp_path / "run")
    # First run sees only the first two part files, in one-file batches.
    staged = tmp_path / "visible"
    staged.mkdir()
    names = sorted(os.listdir(split_events))
    for name in names[:2]:
        os.symlink(os.path.join(split_events, name), staged / name)
    ev.run_push_counts(spark, _stream(spark, str(staged), schema, 1), out)
    # Restart from the checkpoint after the remaining files arrive.
    for name in names[2:]:
        os.symlink(os.path.join(split_events, name), staged / name)
    sink = ev.run_push_counts(spark, _stream(spark, str(staged), schema, 1), out)
    assert_same_rows(sink.read(spark).collect(), activity.count_by_nested_field(spark, sf0001).collect())


def test_change_log_snapshots(spark, sf0001, split_events, tmp_path):
    from tidemark.streaming.sinks import ChangeLogSink, run_to_end

    schema = spark.read.parquet(f"{sf0001}/gh_events.parquet").schema
    out = str(tmp_path / "snap")
    sink = ChangeLogSink(f"{out}/result", ["login"], snapshot_every=2)
    counts = ev.push_counts_stream(_stream(spark, split_events, schema, 1))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    assert spark.read.parquet(f"{out}/result/snapshots").select("batch_id").distinct().count() >= 2
    assert_same_rows(sink.read(spark).collect(), activity.count_by_nested_field(spark, sf0001).collect())


def test_change_log_replays(spark, tmp_path):
    """A replayed batch, also the first snapshot, changes nothing; an empty
    first snapshot loses nothing."""
    from tidemark.streaming.sinks import ChangeLogSink

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "login string, push_count long")

    sink = ChangeLogSink(str(tmp_path / "log"), ["login"], snapshot_every=2)
    batches = [rows(("a", 1)), rows(("b", 1)), rows(("a", 2)), rows(("c", 1)), rows(("b", 5))]
    for number, batch in enumerate(batches):
        sink(batch, number)
        sink(batch, number)
    assert {tuple(r) for r in sink.read(spark).collect()} == {("a", 2), ("b", 5), ("c", 1)}
    empty = ChangeLogSink(str(tmp_path / "empty"), ["login"], snapshot_every=2)
    for number, batch in enumerate([rows(), rows(), rows(), rows(("a", 1)), rows(("b", 2))]):
        empty(batch, number)
    assert {tuple(r) for r in empty.read(spark).collect()} == {("a", 1), ("b", 2)}


def test_leaderboard_and_type_hours(spark, sf0001, split_events, tmp_path):
    schema = spark.read.parquet(f"{sf0001}/gh_events.parquet").schema
    allow = read_allowlist(spark, f"{sf0001}/staff_logins.parquet", fmt="parquet")
    board = ev.run_allowlisted_leaderboard(spark, _stream(spark, split_events, schema, 2), allow, str(tmp_path / "lb"))
    assert_same_rows(board.read(spark).collect(), activity.allowlisted_leaderboard(spark, sf0001).collect())
    hours = ev.run_type_hour_counts(spark, _stream(spark, split_events, schema, 2), str(tmp_path / "th"))
    batch = (
        spark.read.parquet(f"{sf0001}/gh_events.parquet")
        .dropDuplicates(["id"])
        .groupBy("type", F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"))
        .count()
    )
    assert_same_rows(hours.read(spark).collect(), batch.collect())


def test_hourly_windows_close_and_count_once(spark, sf0001, split_events, tmp_path):
    schema = spark.read.parquet(f"{sf0001}/gh_events.parquet").schema
    sink = ev.run_hourly_push_windows(spark, _stream(spark, split_events, schema, 1), str(tmp_path / "hw"), "2 hours")
    rows = sink.read(spark).collect()
    exact = {
        r.hour: r.n
        for r in spark.read.parquet(f"{sf0001}/gh_events.parquet")
        .where("type = 'PushEvent'")
        .dropDuplicates(["id"])
        .groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"))
        .agg(F.count("*").alias("n"))
        .collect()
    }
    assert rows, "closed hours are emitted"
    assert len({r.hour for r in rows}) == len(rows)
    for r in rows:
        assert r.push_events <= exact[r.hour]


def test_promotions_and_spend_streams(spark, sf0001, split_lines, tmp_path):
    schema = spark.read.parquet(f"{sf0001}/txn_lines.parquet").schema
    out = str(tmp_path / "promo")
    sink = tx.run_txn_promotions(spark, _stream(spark, split_lines, schema, 2), out)
    # A second start from the same checkpoint finds nothing new.
    sink = tx.run_txn_promotions(spark, _stream(spark, split_lines, schema, 2), out)
    assert_same_rows(
        sink.rows.read(spark).collect(),
        retail.add_bonus_items(spark, sf0001).collect(),
    )
    quarantined = sink.quarantine.read(spark)
    assert quarantined.count() == quarantined.select("file_name", "line_no").distinct().count()
    spend = tx.run_spend_by_customer(spark, _stream(spark, split_lines, schema, 1), str(tmp_path / "spend"))
    batch = retail.count_by_key(spark, sf0001).join(retail.fold_sum_by_key(spark, sf0001), "customer_id")
    assert_same_rows(
        spend.read(spark).select("customer_id", "txn_count", "total_amount").collect(),
        batch.select("customer_id", "txn_count", "total_amount").collect(),
    )
