"""Distinct senders of any range of extract days, from small stored sketches.

One sketch per extract day and corridor is stored when the day's files land. Sketches of
several days merge into that of their union, so a sender active on several days counts
once and no payment is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxcorridor.operators import rates
from fxcorridor.operators.joins import broadcast_if_small
from fxcorridor.operators.lines import kept_dated_lines
from fxcorridor.session import checkpointed, run_folder
from fxcorridor.sources.extracts import newly_landed
from fxcorridor.sources.partial_log import PartialStateLog
from fxcorridor.sources.tables import load_tables

# 2 ** 14 registers: a standard error below one percent, 16 kB per sketch at most.
SKETCH_BITS = 14
SKETCH_KEY = ("extract_date", *rates.CORRIDOR)


def merge_sketches(stored: DataFrame, keys: tuple[str, ...] = SKETCH_KEY) -> DataFrame:
    return stored.groupBy(*keys).agg(F.hll_union_agg("senders").alias("senders"))


def add_new_days(payments: DataFrame, files: DataFrame, corridors: DataFrame, log: PartialStateLog) -> bool:
    """Store sketches for the files that landed since the last call; False if there are none."""
    latest = files.agg(F.max("received_at")).first()[0]
    new = checkpointed(newly_landed(files, log.merged_files(), latest, payments).select("file_name", "extract_date")) if latest else files
    if new.isEmpty():
        return False
    days = broadcast_if_small(new.withColumnRenamed("file_name", "source_file"))
    lines = kept_dated_lines(payments.join(days, "source_file"), corridors)
    log.append(lines.groupBy(*SKETCH_KEY).agg(F.hll_sketch_agg("sender_id", SKETCH_BITS).alias("senders")), new)
    return True


def senders_between(sketches: DataFrame, windows: DataFrame) -> DataFrame:
    """Approximate number of senders per named window (period_name, start_date, end_date) and corridor."""
    within = sketches.join(broadcast_if_small(windows), F.col("extract_date").between(F.col("start_date"), F.col("end_date")))
    return merge_sketches(within, ("period_name", *rates.CORRIDOR)).select(
        "period_name", *rates.CORRIDOR, F.hll_sketch_estimate("senders").alias("approx_senders"))


def active_senders_by_window(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Approximate number of senders per reporting window and corridor. Days that landed
    since the last run with the same ``table_dir`` are added first."""
    t = load_tables(spark, data_dir)
    log = PartialStateLog(spark, table_dir or run_folder(spark, "sender_sketches"))
    add_new_days(t.payments, t.extract_files, t.corridors, log)
    log.compact(merge_sketches)
    sketches = log.states()
    if sketches is None:
        sketches = spark.createDataFrame([], "extract_date date, base_ccy string, quote_ccy string, senders binary")
    return senders_between(sketches, t.report_periods.select("period_name", "start_date", "end_date"))
