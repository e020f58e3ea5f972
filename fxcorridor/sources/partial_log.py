"""A keyed state stored as a base plus appended partial states.

Merging a batch of new lines into a large keyed state by rewriting the
whole state costs as much as the state, batch after batch. Here each batch
only writes its own partial state (one row per key it touched) and the list
of the files it merged, then appends a row naming them to a commit log. The
current state is the merge of the newest base and the partials after it: one
aggregation by key, run when the state is read. From time to time the
partials are folded into a new base, so reads stay bounded. A batch that
stops before its commit row leaves folders nothing reads, and the next run
merges those files again; no file is lost or merged twice, and nothing
written is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_COMMITS_SCHEMA = "seq long, kind string, folder string, files_folder string"

# Partials after the newest base that make ``compact`` fold them into a new base.
COMPACT_AFTER_PARTIALS = 8


@dataclass(frozen=True)
class PartialStateLog:
    spark: SparkSession
    root: str

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> list:
        try:
            return self.spark.read.schema(_COMMITS_SCHEMA).parquet(self._commits_path).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def _live(self) -> tuple[list, int]:
        """Commit rows to read (the newest base, then later partials) and the
        next sequence number: one small row per batch."""
        rows = sorted(self._commits(), key=lambda r: r["seq"])
        bases = [r for r in rows if r["kind"] == "base"]
        start = bases[-1]["seq"] if bases else 0
        live = ([bases[-1]] if bases else []) + [r for r in rows if r["kind"] == "partial" and r["seq"] > start]
        return live, (rows[-1]["seq"] + 1 if rows else 1)

    def states(self) -> DataFrame | None:
        """The stacked base and partial states, not yet merged."""
        live, _ = self._live()
        return self.spark.read.parquet(*[r["folder"] for r in live]) if live else None

    def merged(self, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """The current state: the base and partial states put together by ``merge``. Each
        of them holds a key once, so one alone is read as it is."""
        live, _ = self._live()
        return merge(self.states()) if len(live) > 1 else self.states()

    def merged_files(self) -> DataFrame | None:
        """Names of every file merged so far."""
        live, _ = self._live()
        return self.spark.read.parquet(*[r["files_folder"] for r in live]) if live else None

    def _write(self, kind: str, state: DataFrame, files: DataFrame) -> int:
        _, seq = self._live()
        tag = f"{seq:08d}-{uuid.uuid4().hex}"
        folder, files_folder = f"{self.root}/{kind}-{tag}", f"{self.root}/files-{tag}"
        state.write.mode("errorifexists").parquet(folder)
        files.select("file_name").write.mode("errorifexists").parquet(files_folder)
        self.spark.createDataFrame([(seq, kind, folder, files_folder)], _COMMITS_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self._commits_path)
        return seq

    def append(self, partials: DataFrame, files: DataFrame) -> int:
        """Store one batch's partial state and the files it came from."""
        return self._write("partial", partials, files)

    def compact(self, merge: Callable[[DataFrame], DataFrame],
                min_partials: int = COMPACT_AFTER_PARTIALS) -> bool:
        """Fold the partials into a new base when at least ``min_partials``
        follow the newest base."""
        live, _ = self._live()
        pending = sum(1 for r in live if r["kind"] == "partial")
        if pending < max(min_partials, 1):
            return False
        self._write("base", merge(self.states()), self.merged_files().distinct())
        return True
