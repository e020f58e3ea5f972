"""Release of the rate reports from verified deliveries only.

Each file is checked against the totals its partner declared. Of a partner's files for a
day one counts: the newest that passed or, if none did, the newest at all, which is held
back. So a corrected file that is sent again replaces the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import total
from fxcorridor.operators import rates, reports
from fxcorridor.operators.lines import kept_dated_lines
from fxcorridor.plans.deliveries import delivery_control_check
from fxcorridor.plans.reports import DAILY_CSV, PERIOD_CSV
from fxcorridor.session import run_folder
from fxcorridor.sources.tables import load_tables
from fxcorridor.sources.versioned import VersionedTable, replace_file

FILE_STATES, RELEASED = "file_states", "released_rates"


def file_states(files: DataFrame, checked: DataFrame) -> DataFrame:
    """Each file with its control ``result`` and ``state``: accepted, held or superseded."""
    passed = F.col("result") == "complete"
    newest = Window.partitionBy("partner_code", "extract_date").orderBy(
        passed.desc(), F.desc("delivery_no"), F.desc("received_at"), F.desc("file_name"))
    state = F.when(F.row_number().over(newest) > 1, "superseded").when(passed, "accepted").otherwise("held")
    return files.join(checked.select("file_name", "result"), "file_name").select(
        "file_name", "partner_code", "extract_date", "result", state.alias("state"))


def released_rates(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Daily weighted rate per corridor over accepted files, and how many lines of held
    files still wait. ``lines`` are kept and dated."""
    counts = lines.groupBy("source_file", *rates.DAILY_KEY).agg(
        total("weight").alias("send_volume"), total("term").alias("weighted_amount"), F.count("*").alias("lines"))
    counting = states.where("state <> 'superseded'").select(F.col("file_name").alias("source_file"), (F.col("state") == "accepted").alias("accepted"))
    released = lambda column: F.coalesce(F.sum(F.when(F.col("accepted"), F.col(column))), F.lit(0.0)).alias(column)
    sums = counts.join(counting, "source_file").groupBy(*rates.DAILY_KEY).agg(
        released("send_volume"), released("weighted_amount"),
        F.coalesce(F.sum(F.when(~F.col("accepted"), F.col("lines"))), F.lit(0)).alias("waiting_lines"))
    return rates.with_rate(sums).select(*rates.DAILY_KEY, "send_volume", "weighted_amount", "weighted_rate", "waiting_lines")


def verified_report_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check all files, record their states, and replace the released daily and period
    report (``daily_weighted_fx.csv``, ``period_weighted_fx.csv``) in ``out_dir``."""
    t = load_tables(spark, data_dir)
    table = VersionedTable(spark, out_dir or run_folder(spark, "verified_release"))
    version, folder = table.begin()
    states = spark.read.parquet(table.write_part(folder, FILE_STATES, file_states(t.extract_files, delivery_control_check(spark, data_dir))))
    released = spark.read.parquet(table.write_part(
        folder, RELEASED, released_rates(kept_dated_lines(t.payments, t.corridors), states)))
    daily = released.drop("waiting_lines")
    for name, report in ((DAILY_CSV, reports.exported_daily(daily)), (PERIOD_CSV, reports.exported_period(rates.rollup_daily(daily)))):
        table.write_part(folder, name, reports.sorted_single_file(report), "csv", reports.CSV_OPTIONS)
    table.commit(version, folder)
    for name in (DAILY_CSV, PERIOD_CSV):
        replace_file(spark, f"{folder}/{name}/part-*", f"{table.root}/{name}.csv")
    return released
