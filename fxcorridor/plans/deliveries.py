"""Reports on what partners delivered and what they owe: control totals of extract
files, the monthly settlement statement, and the history of stored daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import SUCCESS, is_present, total
from fxcorridor.operators import rates, state
from fxcorridor.operators.lines import kept_dated_lines
from fxcorridor.sources.tables import load_tables, read_table

# Declared and landed sums that differ by no more than half a cent agree.
SUM_TOLERANCE = 0.005

RUN_ORDER = ("started_at", "run_id")


def delivery_control_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered or declared extract file against the totals its partner
    declared, with the first fault that applies.

    Lines are reduced to one row per file before they meet the manifest.
    """
    t = load_tables(spark, data_dir)
    landed = t.payments.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("landed_lines"), total("s_amount_usd").alias("landed_usd"))
    delivered = t.extract_files.select("file_name", F.lit(True).alias("delivered"))
    declared = read_table(spark, data_dir, "file_controls").select(
        "file_name", "declared_lines", "declared_usd", F.lit(True).alias("declared"))
    files = delivered.join(declared, "file_name", "full").join(landed, "file_name", "left").fillna(
        0, ["landed_lines", "landed_usd"])
    altered = is_present("declared_usd") & (F.abs(F.col("declared_usd") - F.col("landed_usd")) > SUM_TOLERANCE)
    result = (F.when(F.col("delivered").isNull(), "missing")
              .when(F.col("declared").isNull(), "undeclared")
              .when(F.col("landed_lines") < F.col("declared_lines"), "short")
              .when(F.col("landed_lines") > F.col("declared_lines"), "long")
              .when(altered, "altered").otherwise("complete"))
    return files.select("file_name", "declared_lines", "landed_lines", "declared_usd", "landed_usd", result.alias("result"))


def partner_settlement_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each partner owes per month and currency for its successful payments,
    each payment billed once by its current line.

    Currencies are billed in upper case without surrounding white space.
    """
    t = load_tables(spark, data_dir)
    ordered = state.with_file_order(t.payments, t.extract_files)
    billed = state.current_lines(ordered, ("source_file", "status", "s_fx", "s_amount_s_fx")).where(
        F.col("status") == SUCCESS)
    per_file = billed.groupBy(
        "source_file", F.upper(F.regexp_replace("s_fx", r"^\s+|\s+\z", "")).alias("currency")).agg(
        F.count("*").alias("payments"), total("s_amount_s_fx").alias("amount_due"),
        F.count_if(~is_present("s_amount_s_fx")).alias("unpriced_payments"))
    files = t.extract_files.select(F.col("file_name").alias("source_file"), "partner_code",
                                   F.trunc("extract_date", "month").alias("month"))
    return per_file.join(files, "source_file", "left").groupBy("month", "partner_code", "currency").agg(
        F.sum("payments").alias("payments"), F.sum("amount_due").alias("amount_due"),
        F.sum("unpriced_payments").alias("unpriced_payments"))


# --- stored daily reports, run by run ------------------------------------------------

def read_by_runs(per_file: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of ``per_file`` (source_file, processed_date, ...) as each report run
    reads them: from files received by its start, for the days of its range.

    Runs are spread over their days first, so they meet the rows by an equi-join.
    """
    run_days = runs.where("start_date <= end_date").select(
        *RUN_ORDER, F.explode(F.sequence("start_date", "end_date")).alias("processed_date"))
    arrived = per_file.join(files.select(F.col("file_name").alias("source_file"), "received_at"), "source_file")
    return arrived.join(run_days, "processed_date").where("received_at <= started_at")


def with_replaced_run(versions: DataFrame) -> DataFrame:
    """Add the latest earlier run that wrote the same day; one row per run and day."""
    return versions.withColumn("replaced_run_id", F.lag("run_id").over(
        Window.partitionBy("processed_date").orderBy(*RUN_ORDER)))


def report_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day that a run of the stored daily report wrote, with the run it
    replaced and the files it read. A run that wrote no day has one row."""
    t = load_tables(spark, data_dir)
    runs = read_table(spark, data_dir, "report_runs")
    file_days = kept_dated_lines(t.payments, t.corridors).select("source_file", "processed_date").distinct()
    written = with_replaced_run(read_by_runs(file_days, t.extract_files, runs).groupBy(*RUN_ORDER, "processed_date").agg(
        F.sort_array(F.collect_set("source_file")).alias("source_files")))
    return runs.select(*RUN_ORDER).join(written.drop("started_at"), "run_id", "left").select(
        "run_id", "started_at", "processed_date", "replaced_run_id",
        F.coalesce("source_files", F.array().cast("array<string>")).alias("source_files"))


def published_rate_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures that a later run of the stored report changed because more
    lines had landed: old and new volume and rate per run, day and corridor."""
    t = load_tables(spark, data_dir)
    runs = read_table(spark, data_dir, "report_runs")
    key = ("source_file", *rates.DAILY_KEY)
    per_file = kept_dated_lines(t.payments, t.corridors).groupBy(*key).agg(
        F.count("*").alias("lines"), total("weight").alias("send_volume"), total("term").alias("weighted_amount"))
    reports = rates.with_rate(read_by_runs(per_file, t.extract_files, runs).groupBy(*RUN_ORDER, *rates.DAILY_KEY).agg(
        F.sum("lines").alias("lines"), total("send_volume").alias("send_volume"),
        total("weighted_amount").alias("weighted_amount")))
    replaced = with_replaced_run(reports.select(*RUN_ORDER, "processed_date").distinct()).where(
        "replaced_run_id IS NOT NULL").drop("started_at")
    new = reports.select("run_id", *rates.DAILY_KEY, F.col("lines").alias("new_lines"),
                         F.col("send_volume").alias("new_send_volume"), F.col("weighted_rate").alias("new_rate"))
    old = reports.select(F.col("run_id").alias("replaced_run_id"), *rates.DAILY_KEY, F.col("lines").alias("old_lines"),
                         F.col("send_volume").alias("old_send_volume"), F.col("weighted_rate").alias("old_rate"))
    added = F.col("new_lines") - F.coalesce("old_lines", F.lit(0))
    return (new.join(replaced, ["run_id", "processed_date"]).join(old, ["replaced_run_id", *rates.DAILY_KEY], "left")
            .withColumn("added_lines", added).where("added_lines > 0")
            .select("run_id", *rates.DAILY_KEY, "replaced_run_id", "added_lines",
                    "old_send_volume", "new_send_volume", "old_rate", "new_rate"))
