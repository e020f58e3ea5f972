"""Payment state jobs: current state, deduplicated rates, status history.

The merge jobs keep their tables between runs in a ``PartialStateLog``
(``sources.partial_log``). Each arrival batch picks up the files that have
landed and are not yet merged, writes only its own partial state (or per-file
statuses) with the list of its files and commits them, so a batch costs as
much as its new lines, not as the whole state. A stopped run can simply be
started again: uncommitted output is never read and no file is merged twice.
The state read back merges the stored parts in one aggregation by payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxcorridor.functions import SUCCESS, nan_to_null, parse_iso_timestamp
from fxcorridor.operators import rates, state
from fxcorridor.operators.corridors import corridor_lookup, match_corridors
from fxcorridor.operators.lines import with_processed_time, with_weights
from fxcorridor.operators.quality import normalized_status
from fxcorridor.session import run_folder
from fxcorridor.sources.extracts import arrival_cutoffs, newly_landed
from fxcorridor.sources.partial_log import PartialStateLog
from fxcorridor.sources.tables import load_tables

# Days of file arrivals merged at a time. Each batch reads the payments once, so
# by default everything that has landed is one batch.
DEFAULT_BATCH_DAYS: int | None = None


def lines_of(payments: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files, each with its file's ``received_at``."""
    return state.with_file_order(payments, files).where(F.col("received_at").isNotNull())


# --- payment_latest_state -------------------------------------------------

def merge_latest_state(spark: SparkSession, payments: DataFrame, files: DataFrame,
                       log: PartialStateLog, cutoff: dt.datetime) -> bool:
    """Merge the files landed by ``cutoff`` into the state table by
    appending their partial state; False when there was nothing new."""
    new_files = newly_landed(files, log.merged_files(), cutoff, payments).select("file_name", "received_at").cache()
    if new_files.isEmpty():
        new_files.unpersist()
        return False
    log.append(state.state_partials(lines_of(payments, new_files)), new_files)
    new_files.unpersist()
    return True


def current_state(log: PartialStateLog) -> DataFrame | None:
    """The merged state: one row per payment."""
    return log.merged(state.merge_partials)


def payment_latest_state(spark: SparkSession, data_dir: str, batch_days: int | None = DEFAULT_BATCH_DAYS,
                         table_dir: str | None = None) -> DataFrame:
    """One current row per payment, merged from the files in arrival order.

    Each arrival batch appends only its own partial state; the state read
    back merges them, and partials are folded into a base now and then.
    """
    t = load_tables(spark, data_dir)
    log = PartialStateLog(spark, table_dir or run_folder(spark, "payment_latest_state"))
    for cutoff in arrival_cutoffs(t.extract_files, batch_days):
        merge_latest_state(spark, t.payments, t.extract_files, log, cutoff)
    log.compact(state.merge_partials)
    current = current_state(log)
    if current is None:
        return latest_state_at_once(t.payments.limit(0), t.extract_files)
    return state.state_view(current)


def latest_state_at_once(payments: DataFrame, files: DataFrame) -> DataFrame:
    """The same state computed from all lines in one aggregation."""
    return state.state_view(state.state_partials(state.with_file_order(payments, files)))


# --- reports over the current lines ----------------------------------------

_CURRENT_COLUMNS = ("source_file", "status", "s_fx", "r_fx", "dateprocessed",
                    "s_amount_s_fx", "client_fx_rate", "sender_id")


def _current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = load_tables(spark, data_dir)
    ordered = state.with_file_order(t.payments, t.extract_files)
    return state.current_lines(ordered, _CURRENT_COLUMNS), t.corridors


def daily_weighted_rate_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weighted rate counting each payment once, by its current line."""
    current, corridors = _current(spark, data_dir)
    kept = match_corridors(current.where(F.col("status") == SUCCESS), corridor_lookup(corridors))
    return rates.daily_weighted_rate(with_weights(with_processed_time(kept)))


def failure_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments by final status and the failure rate, per day and corridor."""
    current, corridors = _current(spark, data_dir)
    labelled = with_processed_time(match_corridors(current, corridor_lookup(corridors)))
    dated = labelled.where(F.col("processed_date").isNotNull())
    norm = normalized_status("status")
    count_if = lambda v: F.sum(F.when(norm == v, 1).otherwise(0)).cast("bigint")
    sums = dated.groupBy(*rates.DAILY_KEY).agg(
        F.count("*").alias("payments"),
        count_if("success").alias("success_count"),
        count_if("failed").alias("failed_count"),
        count_if("pending").alias("pending_count"),
        count_if("reversed").alias("reversed_count"),
    )
    sums = sums.withColumn("other_count", F.col("payments") - F.col("success_count") - F.col("failed_count")
                           - F.col("pending_count") - F.col("reversed_count"))
    decided = F.col("success_count") + F.col("failed_count")
    return sums.withColumn("failure_rate", F.when(decided > 0, F.col("failed_count") / decided))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments counted by their first and final reported status."""
    t = load_tables(spark, data_dir)
    ordered = state.with_file_order(t.payments, t.extract_files)
    return state.first_and_final_status(state.file_statuses(ordered)).groupBy("first_status", "final_status").agg(
        F.count("*").alias("txn_count"))


def pending_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For payments first reported Pending and since resolved: the final
    status and the hours between the pending file and the final file."""
    t = load_tables(spark, data_dir)
    ordered = state.with_file_order(t.payments, t.extract_files)
    pending = F.coalesce(F.col("status") == F.lit("Pending"), F.lit(False))
    per_file = ordered.groupBy("txn_id", "file_order").agg(F.min("status").alias("status"), F.bool_or(pending).alias("pending"))
    final = F.struct("status", "file_order.source_file", "file_order.received_at")
    per_txn = per_file.groupBy("txn_id").agg(
        F.min(F.when(F.col("pending"), F.col("file_order"))).alias("pending_order"),
        F.max_by(final, "file_order").alias("final"),
    )
    resolved = per_txn.where(
        F.col("pending_order").isNotNull()
        & ~F.coalesce(F.col("final.status") == F.lit("Pending"), F.lit(False)))
    micros = F.timestamp_diff("MICROSECOND", F.col("pending_order.received_at"), F.col("final.received_at"))
    return resolved.select(
        "txn_id",
        F.col("pending_order.source_file").alias("pending_file"),
        F.col("final.source_file").alias("final_file"),
        F.col("final.status").alias("final_status"),
        (micros / F.lit(3_600_000_000.0)).alias("resolution_hours"),
    )


# --- payment_status_history ----------------------------------------------

def merge_status_history(spark: SparkSession, payments: DataFrame, files: DataFrame,
                         log: PartialStateLog, cutoff: dt.datetime) -> bool:
    """Merge the files landed by ``cutoff`` into the status history by
    appending their per-file statuses; False when there was nothing new."""
    new_files = newly_landed(files, log.merged_files(), cutoff, payments).select("file_name", "received_at").cache()
    if new_files.isEmpty():
        new_files.unpersist()
        return False
    log.append(state.file_statuses(lines_of(payments, new_files)), new_files)
    new_files.unpersist()
    return True


def whole_history(per_file: DataFrame) -> DataFrame:
    """The base that the stored history is folded into: every file's status. One that only
    repeats the status before it counts too, as a file merged later may come between them."""
    return per_file


def current_history(log: PartialStateLog) -> DataFrame | None:
    stacked = log.states()
    if stacked is None:
        return None
    return state.status_versions(stacked).select(
        "txn_id", "valid_from", "valid_to", "status", "source_file", "is_current")


def payment_status_history(spark: SparkSession, data_dir: str, batch_days: int | None = DEFAULT_BATCH_DAYS,
                           table_dir: str | None = None) -> DataFrame:
    """Versioned status history per payment, merged file batch by file batch.

    Each batch appends its per-file statuses; the history read back opens a
    version at every change and closes the previous one. Files may be merged in
    any order.
    """
    t = load_tables(spark, data_dir)
    log = PartialStateLog(spark, table_dir or run_folder(spark, "payment_status_history"))
    for cutoff in arrival_cutoffs(t.extract_files, batch_days):
        merge_status_history(spark, t.payments, t.extract_files, log, cutoff)
    log.compact(whole_history)
    history = current_history(log)
    if history is None:
        return status_history_at_once(t.payments.limit(0), t.extract_files)
    return history


def status_history_at_once(payments: DataFrame, files: DataFrame) -> DataFrame:
    """The same history computed from all files at once."""
    per_file = state.file_statuses(state.with_file_order(payments, files))
    return state.status_versions(per_file).select(
        "txn_id", "valid_from", "valid_to", "status", "source_file", "is_current")


__all__ = [
    "daily_weighted_rate_deduplicated", "failure_rate_daily", "payment_latest_state",
    "payment_status_history", "pending_resolution_time", "status_transition_counts",
    "parse_iso_timestamp", "nan_to_null",
]
