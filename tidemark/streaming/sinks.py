"""Stream sources and idempotent sinks.

Sinks write each micro-batch to its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure replaces its own output and a
restart from the checkpoint never repeats or drops rows.

* ``ChangeLogSink`` keeps an updatable result table: every batch appends the
  rows whose values changed, and the table is the latest row per key.
* ``ReplaceSink`` keeps a table that each batch replaces whole (small results
  such as a top-ten leaderboard).
* ``AppendSink`` keeps every row of every batch (append-only outputs).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch_id"


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files below ``path``; new files become new data.

    ``file_glob`` picks files by name, e.g. one table stored as a single
    ``<name>.parquet`` file next to others in the same folder.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the table ``<data_dir>/<name>.parquet`` with its stored schema.

    A table stored as one file is picked out of its folder by name; a table
    stored as a folder of part files is streamed as that folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.exists(local):
        single_file = os.path.isfile(local)
    else:
        files = batch.inputFiles()
        single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return read_table_stream(spark, data_dir, batch.schema, f"{name}.parquet", max_files_per_trigger)
    return read_table_stream(spark, path, batch.schema, None, max_files_per_trigger)


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


class ChangeLogSink:
    """Updatable result table: latest row per key across batches.

    Each batch appends its changed rows under ``changes/``; every
    ``snapshot_every`` batches the latest row per key is also written under
    ``snapshots/``, so readers combine the newest snapshot with the changes
    after it instead of rescanning the whole log.  A replayed batch
    overwrites its own change and snapshot folders.
    """

    def __init__(self, path: str, key: Sequence[str], snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{self.path}/changes", batch_id))
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            latest = self._latest(batch.sparkSession, upto=batch_id)
            latest.write.mode("overwrite").parquet(_batch_path(f"{self.path}/snapshots", batch_id))

    def _latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        changes = spark.read.parquet(f"{self.path}/changes")
        if upto is not None:
            changes = changes.where(F.col(BATCH) <= upto)
        try:
            snapshots = spark.read.parquet(f"{self.path}/snapshots")
        except AnalysisException:
            snapshots, newest = None, None
        else:
            if upto is not None:
                snapshots = snapshots.where(F.col(BATCH) < upto)
            newest = snapshots.agg(F.max(BATCH)).scalar()
        if newest is not None:  # its value is null if no earlier snapshot has rows
            base = snapshots.where(F.col(BATCH) == newest)
            changes = base.unionByName(changes.where(F.col(BATCH) > F.coalesce(newest, F.lit(-1))))
        values = [c for c in changes.columns if c not in self.key and c != BATCH]
        latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest")
        return changes.groupBy(*self.key).agg(latest, F.max(BATCH).alias(BATCH)).select(
            *self.key, *[F.col(f"_latest.{c}").alias(c) for c in values], BATCH
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._latest(spark).drop(BATCH)


class ReplaceSink:
    """A table each batch replaces; the newest complete batch is current."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        out.write.mode("overwrite").parquet(_batch_path(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        newest = log.agg(F.max(BATCH)).scalar()
        return log.where(F.col(BATCH) == newest).drop(BATCH)


class AppendSink:
    """Every row of every batch, each batch written exactly once."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(self.path, batch_id))

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        try:
            return spark.read.parquet(self.path).drop(BATCH)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
