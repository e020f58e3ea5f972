"""Incremental loads and backfills of stored tables.

``incremental_curated_load`` appends the kept, typed lines of newly landed
extract files to a curated table partitioned by ``processed_date``. Files are
taken in arrival order, one step per span of arrival days. Each step writes
its lines and the names of its files to folders of its own and then records
the step in a load log; readers and later runs see only recorded steps. A
run stopped before the record leaves an unrecorded folder that nothing reads,
and the next run loads those files again into a new folder, so no file is
lost or loaded twice.

A file counts as loaded once its lines are there; one that is listed before its
lines land is taken by a later run.

``daily_report_backfill`` recomputes the stored daily report for a range of
processing days and stores a new version in which only those days changed. It
reads its lines from a curated table kept beside the report, so a backfill of
one day costs the new files and that day's lines, not all lines ever received.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxcorridor.functions import nan_to_null
from fxcorridor.operators import rates
from fxcorridor.operators.joins import semi_join_files
from fxcorridor.operators.lines import kept_lines, with_weights
from fxcorridor.session import checkpointed, run_folder
from fxcorridor.sources.extracts import DateLike, arrival_cutoffs, as_date, files_with_lines, newly_landed
from fxcorridor.sources.tables import load_tables
from fxcorridor.sources.versioned import VersionedTable

CURATED_COLUMNS = (
    "source_file", "txn_id", "dateprocessed", "processed_date", "status", "s_fx", "r_fx",
    "s_amount_s_fx", "r_amount_r_fx", "client_fx_rate", "base_ccy", "quote_ccy", "is_inverse",
)
CURATED_SCHEMA = (
    "source_file string, txn_id bigint, dateprocessed timestamp_ntz, status string, s_fx string, "
    "r_fx string, s_amount_s_fx double, r_amount_r_fx double, client_fx_rate double, base_ccy string, "
    "quote_ccy string, is_inverse boolean, processed_date date"
)
# Stored layout: data/step=<step>-<id>/processed_date=<day>/ for each step.
_STORED_SCHEMA = CURATED_SCHEMA.replace("processed_date date", "step string, processed_date date")
_LOG_SCHEMA = "step long, folder string, files_folder string"

# Days of file arrivals loaded per step. Each step reads the payments once, so by
# default everything that has landed is one step; a span bounds what a stop loses.
DEFAULT_BATCH_DAYS: int | None = None


def curated_lines(lines: DataFrame, corridors: DataFrame) -> DataFrame:
    """Kept lines in the curated layout: parsed processing time and day,
    amounts with NaN as null, corridor label and leg."""
    kept = kept_lines(lines, corridors)
    return kept.select(
        "source_file", "txn_id", F.col("processed_ts").alias("dateprocessed"), "processed_date",
        "status", "s_fx", "r_fx", nan_to_null("s_amount_s_fx").alias("s_amount_s_fx"),
        nan_to_null("r_amount_r_fx").alias("r_amount_r_fx"),
        nan_to_null("client_fx_rate").alias("client_fx_rate"), "base_ccy", "quote_ccy", "is_inverse")


@dataclass(frozen=True)
class CuratedTable:
    """The curated table: one data folder and one file-list folder per load
    step, visible once the step's row is in the load log."""

    spark: SparkSession
    root: str

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_load_log"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def _steps(self) -> list[tuple[str, str]]:
        """(data folder, file-list folder) of every recorded step: one small
        row per step."""
        return [(r["folder"], r["files_folder"]) for r in self.log().collect()]

    def loaded_files(self) -> DataFrame | None:
        """Names of the loaded files, read back from the recorded steps."""
        steps = self._steps()
        if not steps:
            return None
        return self.spark.read.schema("file_name string").parquet(*[f for _, f in steps])

    def next_step(self) -> int:
        row = self.log().agg(F.max("step").alias("m")).first()
        return 1 if row is None or row["m"] is None else row["m"] + 1

    def append(self, step: int, lines: DataFrame, files: DataFrame) -> None:
        """Write one step's lines and file list, then record the step (the commit)."""
        tag = f"{step:08d}-{uuid.uuid4().hex}"
        folder = f"{self.root}/data/step={tag}"
        files_folder = f"{self.root}/files/step={tag}"
        # Lines of one day go to few tasks, so that a day has few files; Spark splits large days.
        lines.hint("rebalance", "processed_date").write.mode("errorifexists").partitionBy(
            "processed_date").parquet(folder)
        files.select("file_name").write.mode("errorifexists").parquet(files_folder)
        self.spark.createDataFrame([(step, folder, files_folder)], _LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self._log_path)

    def read(self) -> DataFrame:
        folders = [d for d, _ in self._steps()]
        if not folders:
            return self.spark.createDataFrame([], CURATED_SCHEMA).select(*CURATED_COLUMNS)
        return (
            self.spark.read.schema(_STORED_SCHEMA).option("basePath", f"{self.root}/data")
            .parquet(*folders).select(*CURATED_COLUMNS)
        )


def load_new_files(spark: SparkSession, data_dir: str, table: CuratedTable,
                   batch_days: int | None = DEFAULT_BATCH_DAYS, max_steps: int | None = None) -> int:
    """Load files not yet loaded, one step per ``batch_days`` of arrival
    time in ``received_at`` order; returns the number of steps run.
    ``max_steps`` stops early (a later run resumes).

    File names never pass through the driver: each step selects its files
    with a filter and an anti-join against the loaded file lists.
    """
    t = load_tables(spark, data_dir)
    steps, step_no = 0, table.next_step()
    for cutoff in arrival_cutoffs(t.extract_files, batch_days):
        if max_steps is not None and steps >= max_steps:
            break
        files = newly_landed(t.extract_files, table.loaded_files(), cutoff, t.payments).select("file_name").cache()
        n_files = files.count()
        if n_files:
            lines = semi_join_files(t.payments, files, known_rows=n_files)
            table.append(step_no, curated_lines(lines, t.corridors), files)
            step_no += 1
            steps += 1
        files.unpersist()
    return steps


def incremental_curated_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             batch_days: int | None = DEFAULT_BATCH_DAYS) -> DataFrame:
    """Load every landed file once into the curated table; returns its content."""
    table = CuratedTable(spark, out_dir or run_folder(spark, "curated_lines"))
    load_new_files(spark, data_dir, table, batch_days)
    return table.read()


# --- daily report backfill ------------------------------------------------------

def load_unread_files(payments: DataFrame, corridors: DataFrame, table: CuratedTable) -> int:
    """Load every file that has lines and is not loaded yet in one step, also files
    that no manifest lists; returns how many there were."""
    names, loaded = files_with_lines(payments), table.loaded_files()
    new = checkpointed(names if loaded is None else names.join(loaded, "file_name", "left_anti"))
    n_files = new.count()
    if n_files:
        lines = semi_join_files(payments, new, known_rows=n_files)
        table.append(table.next_step(), curated_lines(lines, corridors), new)
    return n_files


def recompute_days(curated: DataFrame, table: VersionedTable, start: DateLike, end: DateLike) -> int:
    """Store a new version of the daily report in which the days in ``[start, end]``
    come from the ``curated`` lines; only the partitions of those days are read."""
    in_range = F.col("processed_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    fresh = rates.daily_weighted_rate(with_weights(curated.where(in_range)))
    stored = table.read("daily")
    report = fresh if stored is None else stored.where(~in_range).unionByName(fresh)
    return table.write_version({"daily": report})


def curated_beside(table: VersionedTable) -> CuratedTable:
    """The curated lines that a stored daily report is computed from. They carry the
    corridors configured when their file was loaded; after a change of the
    configuration, start a report in a new folder."""
    return CuratedTable(table.spark, f"{table.root}/_curated")


def backfill_daily_report(spark: SparkSession, data_dir: str, table: VersionedTable,
                          start: DateLike, end: DateLike) -> int:
    """Replace the stored daily report's days in ``[start, end]`` with rows recomputed
    from all lines received so far; other days are kept as stored."""
    t, curated = load_tables(spark, data_dir), curated_beside(table)
    load_unread_files(t.payments, t.corridors, curated)
    return recompute_days(curated.read(), table, start, end)


def daily_report_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill the stored daily report over the whole span of processing
    days, in two steps (the earlier half, then the rest), and return it."""
    t = load_tables(spark, data_dir)
    table = VersionedTable(spark, out_dir or run_folder(spark, "daily_report"))
    curated = curated_beside(table)
    load_unread_files(t.payments, t.corridors, curated)
    lines = curated.read()
    days = lines.agg(F.min("processed_date").alias("lo"), F.max("processed_date").alias("hi")).first()
    if days["lo"] is None:
        return rates.daily_weighted_rate(with_weights(lines))
    lo, hi = days["lo"], days["hi"]
    mid = lo + (hi - lo) / 2
    recompute_days(lines, table, lo, mid)
    recompute_days(lines, table, mid + dt.timedelta(days=1), hi)
    return table.read("daily")
