"""Exactly-once, append-only sinks for streams.

``BatchTable`` stores the rows of each micro-batch in a folder that is named after
the batch. They are written elsewhere first and the folder is then moved to its name,
which is what commits the batch. A micro-batch that is run again after a failure finds
its folder and writes nothing, so no row is lost or stored twice; what an interrupted
attempt left is never read.

``ChangeLog`` holds keyed results. A streaming aggregation in update mode emits, per
micro-batch, the new value of every key it changed; the current table is the row of the
latest batch per key. Streams without state store what each micro-batch adds instead, and
``merge`` puts these parts together. Every so many batches the current table is stored as a snapshot,
also while the stream runs. Reads start from the newest snapshot, so neither a
micro-batch nor a read costs more the longer a stream has run. Nothing is deleted; older
folders simply stop being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches after the newest snapshot that make the next one due.
SNAPSHOT_AFTER_BATCHES = 50


@dataclass(frozen=True)
class BatchTable:
    spark: SparkSession
    root: str

    def folder(self, batch_id: int, kind: str = "batch") -> str:
        return f"{self.root}/{kind}-{batch_id:012d}"

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def has(self, batch_id: int, kind: str = "batch") -> bool:
        path, system = self._path(self.folder(batch_id, kind))
        return system.exists(path)

    def _store(self, rows: DataFrame, batch_id: int, kind: str = "batch") -> None:
        written = f"{self.root}/_writing-{uuid.uuid4().hex}"
        rows.write.parquet(written)
        (source, system), (target, _) = self._path(written), self._path(self.folder(batch_id, kind))
        if not system.rename(source, target):
            raise OSError(f"cannot move {written} to {target}")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows once; a batch that is there is skipped."""
        if not self.has(batch_id):
            self._store(rows, batch_id)


@dataclass(frozen=True)
class ChangeLog(BatchTable):
    keys: Sequence[str]
    snapshot_after: int = SNAPSHOT_AFTER_BATCHES
    merge: Callable[[DataFrame], DataFrame] | None = None

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        super().write_batch(rows.withColumn("_batch_id", F.lit(batch_id).cast("long")), batch_id)
        if batch_id - self.newest_snapshot() >= self.snapshot_after:
            self.take_snapshot()

    def newest_snapshot(self) -> int:
        """The last batch that a snapshot covers; -1 without one."""
        path, system = self._path(f"{self.root}/snapshot-*")
        return max((int(found.getPath().getName().rpartition("-")[2]) for found in system.globStatus(path)), default=-1)

    def live_folders(self) -> tuple[list[str], int]:
        """What a read needs, the newest snapshot and the batches after it, and the last batch."""
        last = self.newest_snapshot()
        folders = [self.folder(last, "snapshot")] if last >= 0 else []
        while self.has(last + 1):  # batches are numbered without gaps
            last += 1
            folders.append(self.folder(last))
        return folders, last

    def current(self) -> DataFrame | None:
        """One row per key, without the batch column; None before the first batch."""
        folders, _ = self.live_folders()
        if not folders:
            return None
        changes = self.spark.read.parquet(*folders)
        values = [c for c in changes.columns if c not in self.keys and c != "_batch_id"]
        if len(folders) == 1:  # a batch or snapshot holds each key once
            return changes.select(*self.keys, *values)
        if self.merge:
            return self.merge(changes)
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch_id").alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def take_snapshot(self) -> None:
        """Store the current table as a snapshot that stands for all batches so far."""
        _, last = self.live_folders()
        if last > self.newest_snapshot():
            self._store(self.current().withColumn("_batch_id", F.lit(last).cast("long")), last, "snapshot")
