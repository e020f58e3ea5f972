"""Streaming reports over extract lines as they land.

Each job is a streaming DataFrame plus a sink. Keyed results (rates,
volumes, alert counts, partner arrival facts) are stateful
aggregations in update mode whose changed rows go to a ``ChangeLog``; no
watermark is set, because a line may arrive days after it was processed and
must still update its own day or hour. Their state is bounded by the keys:
days x corridors, hours x corridors, partners, sender-hours and, for overdue
payments, payments (for which a RocksDB state store is the right
choice on a cluster). The payment state itself needs no streaming state: each
micro-batch stores its own part, and reading merges the parts. Alerts on late lines are appended to a table; lines whose
manifest row is still missing wait beside them. The quarantine is stateless and
goes to a Parquet file sink, which is exactly-once with a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxcorridor.functions import SUCCESS, hour_start, parse_iso_timestamp, total
from fxcorridor.operators import quality, rates, state
from fxcorridor.operators.joins import broadcast_if_small
from fxcorridor.operators.lines import kept_lines
from fxcorridor.streaming.sinks import BatchTable, ChangeLog

VELOCITY_LIMIT = 20
PENDING_LIMIT_HOURS = 60
LATE_LINE_ALERT = "txn_id long, source_file string, processed_date date, lag_days int"


@dataclass(frozen=True)
class KeyedStream:
    """A streaming aggregation and the key of its rows.

    A stream of single lines keeps no state of its own: ``summarize`` reduces the lines
    of a micro-batch to one row per key, and ``merge`` does so with the rows of several
    micro-batches when the table is read."""

    frame: DataFrame
    keys: tuple[str, ...]
    summarize: Callable[[DataFrame], DataFrame] = lambda rows: rows
    merge: Callable[[DataFrame], DataFrame] | None = None


def run_keyed(stream: KeyedStream, log: ChangeLog, checkpoint: str,
              available_now: bool = True, trigger_seconds: int | None = None,
              then: Callable[[int], None] = lambda batch_id: None) -> StreamingQuery:
    """Start ``stream`` in update mode, storing changed rows in ``log``. After each
    micro-batch ``then`` is called with its number; after a failure that may be again."""
    def write(rows: DataFrame, batch_id: int) -> None:
        log.write_batch(stream.summarize(rows), batch_id)
        then(batch_id)

    writer = (
        stream.frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds or 60} seconds")
    return writer.start()


def run_files(frame: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
              available_now: bool = True, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start an append-only stream into a Parquet file sink at ``path``."""
    writer = (
        frame.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds or 60} seconds")
    return writer.start()


def daily_rate_stream(lines: DataFrame, corridors: DataFrame) -> KeyedStream:
    """Daily weighted rate per corridor, updated as lines arrive."""
    return KeyedStream(rates.daily_weighted_rate(kept_lines(lines, corridors)), rates.DAILY_KEY)


def hourly_volume_stream(lines: DataFrame, corridors: DataFrame) -> KeyedStream:
    """Kept-line count and send volume per processing hour and corridor."""
    kept = kept_lines(lines, corridors).where(F.col("processed_ts").isNotNull())
    frame = kept.groupBy(hour_start("processed_ts").alias("processed_hour"), *rates.CORRIDOR).agg(
        F.count("*").alias("line_count"), total("weight").alias("send_volume"))
    return KeyedStream(frame, ("processed_hour", *rates.CORRIDOR))


def latest_state_stream(lines: DataFrame) -> KeyedStream:
    """State of each payment per file. The manifest, whose rows may arrive after
    a file's lines, is joined only when the state is read.

    There are about as many keys as lines. As streaming state they would all be held
    in memory; here a micro-batch holds no more than its own lines."""
    needed = lines.select("txn_id", *state.STATE_LINE_COLUMNS)
    return KeyedStream(needed, ("txn_id", "source_file"), state.file_partials, state.merge_parts_of_files)


def file_arrival_stream(files: DataFrame) -> KeyedStream:
    """Per partner: files and re-sends received, first and last extract day,
    last arrival."""
    frame = files.groupBy("partner_code").agg(
        F.count("*").alias("files_received"),
        F.count(F.when(F.col("delivery_no") == 2, 1)).alias("resends"),
        F.min("extract_date").alias("first_extract_date"),
        F.max("extract_date").alias("last_extract_date"),
        F.max("received_at").alias("last_received_at"),
    )
    return KeyedStream(frame, ("partner_code",))


def velocity_stream(lines: DataFrame, limit: int = VELOCITY_LIMIT) -> KeyedStream:
    """Sender-hours with more than ``limit`` distinct successful payments.

    Each (sender, hour, payment) is kept once by streaming de-duplication,
    so repeated lines and re-sent files add nothing; the count per sender
    and hour is then a streaming aggregation and a raised count replaces
    the earlier alert row.
    """
    paid = lines.where((F.col("status") == SUCCESS) & F.col("sender_id").isNotNull()).select(
        "sender_id", hour_start(parse_iso_timestamp("dateprocessed")).alias("hour_start"), "txn_id"
    ).where(F.col("hour_start").isNotNull())
    counts = paid.dropDuplicates(["sender_id", "hour_start", "txn_id"]).groupBy(
        "sender_id", "hour_start").agg(F.count("*").alias("payment_count"))
    return KeyedStream(counts.where(F.col("payment_count") > limit), ("sender_id", "hour_start"))


def status_facts_stream(lines: DataFrame) -> KeyedStream:
    """Whether each payment was pending and whether it was settled in each file."""
    status = quality.normalized_status("status")
    is_one_of = lambda *names: F.coalesce(F.bool_or(status.isin(*names)), F.lit(False))
    frame = lines.groupBy("txn_id", "source_file").agg(
        is_one_of("pending").alias("pending"), is_one_of("success", "failed", "reversed").alias("settled"))
    return KeyedStream(frame, ("txn_id", "source_file"))


def overdue_payments(facts: DataFrame, files: DataFrame, limit_hours: int = PENDING_LIMIT_HOURS) -> DataFrame:
    """Payments not settled within ``limit_hours`` after they were first reported pending,
    as of the latest file that any line came from."""
    arrived = broadcast_if_small(files.select(F.col("file_name").alias("source_file"), "received_at"))
    placed = facts.join(arrived, "source_file")
    now = placed.agg(F.max("received_at")).first()[0]
    deadline = F.col("first.received_at") + F.make_dt_interval(hours=F.lit(limit_hours))
    return (placed.groupBy("txn_id").agg(F.min(F.when(F.col("pending"), F.struct("received_at", "source_file"))).alias("first"),
                                         F.min(F.when(F.col("settled"), F.col("received_at"))).alias("settled_at"))
            .where((deadline < F.lit(now).cast("timestamp_ntz")) & (F.col("settled_at").isNull() | (F.col("settled_at") > deadline)))
            .select("txn_id", F.col("first.source_file").alias("pending_file"), F.col("first.received_at").alias("pending_since"), "settled_at"))


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines with a processing day, reduced to what a late-line alert needs."""
    return lines.select("txn_id", "source_file", F.to_date(parse_iso_timestamp("dateprocessed")).alias("processed_date")
                        ).where(F.col("processed_date").isNotNull())


def late_line_batches(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Dated lines, and the names of files whose manifest row arrives: either may
    complete an alert, so either starts a micro-batch."""
    return dated_lines(lines).unionByName(files.select(F.col("file_name").alias("source_file")), allowMissingColumns=True)


def append_late_lines(table: BatchTable, manifest: Callable[[], DataFrame], min_lag_days: int = 2):
    """Writer of micro-batches that appends an alert for each line that reached a file
    ``min_lag_days`` or more after processing. Lines of files that ``manifest`` lacks
    are stored as ``waiting`` and looked at again with the next micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        lines = batch.where(F.col("processed_date").isNotNull())
        if batch_id > 0:
            before = table.spark.read.schema(f"{LATE_LINE_ALERT}, waiting boolean").parquet(table.folder(batch_id - 1))
            lines = lines.unionByName(before.where("waiting").select(*lines.columns))
        files = broadcast_if_small(manifest().select(F.col("file_name").alias("source_file"), "extract_date"))
        placed = lines.join(files, "source_file", "left").select(
            "txn_id", "source_file", "processed_date", F.datediff("extract_date", "processed_date").alias("lag_days"))
        table.write_batch(placed.withColumn("waiting", F.col("lag_days").isNull())
                          .where(F.col("waiting") | (F.col("lag_days") >= min_lag_days)), batch_id)
    return write


def run_batches(frame: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hand everything available now to ``write``, batch by batch."""
    return (frame.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def late_line_alerts(table: BatchTable) -> DataFrame:
    """All alerts appended so far."""
    if not table.has(0):
        return table.spark.createDataFrame([], LATE_LINE_ALERT)
    stored = table.spark.read.schema(f"{LATE_LINE_ALERT}, waiting boolean")
    return stored.parquet(f"{table.root}/batch-*").where("not waiting").drop("waiting")


def routed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its reasons and ``disposition`` (quarantine or clean)."""
    checked = quality.with_reasons(lines)
    return checked.withColumn(
        "disposition", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean")))


def current_table(spark: SparkSession, stream: KeyedStream, log: ChangeLog) -> DataFrame:
    """The keyed result as stored so far (empty before the first batch)."""
    current = log.current()
    if current is None:
        return stream.summarize(spark.createDataFrame([], stream.frame.schema))
    return current
