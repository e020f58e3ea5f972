"""Streaming jobs over a folder of payment tables.

Each job streams the ``payments`` (or ``extract_files``) table, processes
everything available now, stops and returns its result table. Checkpoint
and output live in ``out_dir`` (a fresh folder under the shared checkpoint
root by default); calling a job again with the same ``out_dir`` resumes from
the saved progress, neither losing nor repeating input. Static inputs
(corridors, the file manifest) are joined to the stream as small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxcorridor.operators import rates, state
from fxcorridor.operators.lines import kept_lines
from fxcorridor.plans.quality import DISPOSITIONS, read_quarantine
from fxcorridor.session import run_folder, unsorted_partitions
from fxcorridor.sources.tables import MANIFEST_SCHEMA, PAYMENT_SCHEMA, load_tables, table_path
from fxcorridor.streaming import jobs, replacements
from fxcorridor.streaming.sinks import BatchTable, ChangeLog
from fxcorridor.streaming.sources import parquet_stream


def _lines(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, table_path(data_dir, "payments"), max_files_per_trigger, PAYMENT_SCHEMA)


def _run_keyed(spark: SparkSession, stream: jobs.KeyedStream, out: str) -> DataFrame:
    log = ChangeLog(spark, f"{out}/table", stream.keys, merge=stream.merge)
    jobs.run_keyed(stream, log, f"{out}/checkpoint").awaitTermination()
    return jobs.current_table(spark, stream, log)


def streaming_daily_weighted_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  lines_dir: str | None = None) -> DataFrame:
    """Daily weighted rate per corridor kept current from the line stream.

    ``lines_dir`` names a landing folder to stream instead of the table.
    """
    t = load_tables(spark, data_dir)
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    out = out_dir or run_folder(spark, "streaming_daily_weighted_rate")
    return _run_keyed(spark, jobs.daily_rate_stream(lines, t.corridors), out)


def streaming_daily_weighted_rate_deduplicated(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                               lines_dir: str | None = None) -> DataFrame:
    """Daily weighted rate with each payment counted once, by its line in the latest
    file; a newer line takes out what the older one added."""
    t = load_tables(spark, data_dir)
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    out = out_dir or run_folder(spark, "streaming_daily_weighted_rate_deduplicated")
    held, log = ChangeLog(spark, f"{out}/lines", ("txn_id",)), ChangeLog(spark, f"{out}/table", rates.DAILY_KEY)
    write = replacements.replace_lines(held, log, lambda: load_tables(spark, data_dir).extract_files, t.corridors)
    jobs.run_batches(lines, write, f"{out}/checkpoint").awaitTermination()
    totals = log.current()
    if totals is None:
        return rates.daily_weighted_rate(kept_lines(t.payments.limit(0), t.corridors))
    return replacements.reported_rates(totals)


def streaming_hourly_corridor_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                     lines_dir: str | None = None) -> DataFrame:
    """Kept-line count and send volume per processing hour and corridor."""
    t = load_tables(spark, data_dir)
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    out = out_dir or run_folder(spark, "streaming_hourly_corridor_volume")
    return _run_keyed(spark, jobs.hourly_volume_stream(lines, t.corridors), out)


def streaming_latest_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           lines_dir: str | None = None) -> DataFrame:
    """One current row per payment, upserted from the line stream."""
    t = load_tables(spark, data_dir)
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    out = out_dir or run_folder(spark, "streaming_latest_state")
    # An older table directly in ``out`` holds whole states, which can't be added to these parts;
    # its stream starts again from the first line.
    per_file = _run_keyed(spark, jobs.latest_state_stream(lines), f"{out}/parts")
    return state.state_view(state.merge_file_partials(per_file, t.extract_files))


def streaming_sender_velocity_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                     lines_dir: str | None = None) -> DataFrame:
    """Sender-hours with more than 20 distinct successful payments."""
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    out = out_dir or run_folder(spark, "streaming_sender_velocity_alerts")
    return _run_keyed(spark, jobs.velocity_stream(lines), out)


def streaming_file_arrival_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   files_dir: str | None = None) -> DataFrame:
    """Per partner: files received, re-sends, first and last extract day."""
    files = parquet_stream(spark, files_dir or table_path(data_dir, "extract_files"), schema=MANIFEST_SCHEMA)
    out = out_dir or run_folder(spark, "streaming_file_arrival_monitor")
    return _run_keyed(spark, jobs.file_arrival_stream(files), out)


def streaming_late_line_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               lines_dir: str | None = None) -> DataFrame:
    """Alerts for lines reaching a file two or more days after processing, each
    appended to the alert table once the line and its manifest row are both there."""
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    files = parquet_stream(spark, table_path(data_dir, "extract_files"), schema=MANIFEST_SCHEMA)
    out = out_dir or run_folder(spark, "streaming_late_line_alerts")
    alerts = BatchTable(spark, f"{out}/alerts")
    write = jobs.append_late_lines(alerts, lambda: load_tables(spark, data_dir).extract_files)
    jobs.run_batches(jobs.late_line_batches(lines, files), write, f"{out}/checkpoint").awaitTermination()
    return jobs.late_line_alerts(alerts)


def streaming_overdue_payment_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                     lines_dir: str | None = None, limit_hours: int = jobs.PENDING_LIMIT_HOURS) -> DataFrame:
    """Payments that stay pending too long, with the time they settled if they have.

    Each micro-batch stores the whole alert table anew, as time alone makes payments
    overdue, and lines read later can settle or withdraw an alert."""
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    out = out_dir or run_folder(spark, "streaming_overdue_payment_alerts")
    stream = jobs.status_facts_stream(lines)
    log, alerts = ChangeLog(spark, f"{out}/table", stream.keys), BatchTable(spark, f"{out}/alerts")
    overdue = lambda: jobs.overdue_payments(jobs.current_table(spark, stream, log), load_tables(spark, data_dir).extract_files, limit_hours)
    jobs.run_keyed(stream, log, f"{out}/checkpoint", then=lambda batch: alerts.write_batch(overdue(), batch)).awaitTermination()
    _, last = log.live_folders()
    return spark.read.parquet(alerts.folder(last)) if last >= 0 else overdue()


def streaming_quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   lines_dir: str | None = None) -> DataFrame:
    """Route streamed lines to quarantine (with reasons) or clean, in one
    file sink partitioned by disposition; returns the quarantine."""
    lines = parquet_stream(spark, lines_dir, schema=PAYMENT_SCHEMA) if lines_dir else _lines(spark, data_dir)
    out = out_dir or run_folder(spark, "streaming_quarantine")
    routed = jobs.routed_lines(lines)
    with unsorted_partitions(spark, DISPOSITIONS):
        jobs.run_files(routed, f"{out}/lines", f"{out}/checkpoint",
                       partition_by=("disposition",)).awaitTermination()
    return read_quarantine(spark, f"{out}/lines", routed.schema)
