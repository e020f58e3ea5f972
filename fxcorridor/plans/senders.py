"""Sender behaviour reports: first payments, cohorts, sessions, possible
double payments, heavy senders, partner shares and the weighted median rate.

One bulk aggregator holds a large share of all lines, so no report groups
raw lines by sender alone in one task: lines are first reduced to one row per
sender and day (or week, or payment), sessions are cut per sender and hour
and stitched across hours from a small per-hour summary, and the search for
double payments joins on (sender, currencies, amount, ten-minute bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import (
    SUCCESS,
    is_finite_positive,
    is_present,
    minute_start,
    parse_created_timestamp,
    parse_iso_timestamp,
    second_start,
    total,
    week_start,
)
from fxcorridor.operators import rates
from fxcorridor.operators.lines import kept_lines, oriented_rate
from fxcorridor.operators.medians import weighted_medians
from fxcorridor.session import checkpointed
from fxcorridor.sources.tables import load_tables

SESSION_GAP_SECONDS = 30 * 60
# Time bucket within which sessions are cut in parallel before stitching.
DOUBLE_PAYMENT_WINDOW_SECONDS = 600
HEAVY_SHARE = 0.01
# Log-rate buckets per unit of ln(rate) for the weighted median: 0.01% wide.
MEDIAN_BUCKETS_PER_LOG_UNIT = 10_000


def _kept_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return kept_lines(t.payments, t.corridors).where(F.col("processed_date").isNotNull())


def _paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful lines of a known sender with a parsed processing time."""
    lines = load_tables(spark, data_dir).payments.where(
        (F.col("status") == SUCCESS) & F.col("sender_id").isNotNull())
    return lines.withColumn("processed_ts", parse_iso_timestamp("dateprocessed")).where(
        F.col("processed_ts").isNotNull())


def new_senders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and first-time senders per day and corridor, and the USD
    volume of the first-timers that day."""
    kept = _kept_dated(spark, data_dir).where(F.col("sender_id").isNotNull())
    per_day = kept.groupBy(*rates.DAILY_KEY, "sender_id").agg(total("s_amount_usd").alias("usd"))
    first = F.min("processed_date").over(Window.partitionBy(*rates.CORRIDOR, "sender_id"))
    flagged = per_day.withColumn("is_new", F.col("processed_date") == first)
    return flagged.groupBy(*rates.DAILY_KEY).agg(
        F.count("*").alias("active_senders"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_senders"),
        total(F.when(F.col("is_new"), F.col("usd"))).alias("new_sender_usd"),
    )


def sender_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts by first successful payment and their activity in
    each later week."""
    weeks = _paid(spark, data_dir).select(
        "sender_id", week_start(F.to_date("processed_ts")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("sender_id"))
    with_cohort = weeks.withColumn("cohort_week", cohort).withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    active = with_cohort.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("active_senders"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_senders"))).over(
        Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "week_offset", "cohort_size", "active_senders",
        (F.col("active_senders") / F.col("cohort_size")).alias("retention"))


def _seconds(ts: Column) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970-01-01 00:00:00."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def sender_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions per sender: payments at most ``gap_seconds`` after the
    previous one continue its session. The gap is a minute or more.

    Payments are first reduced to one row per sender and minute, so the window
    that numbers a sender's sessions sees minutes, not payments.
    """
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be 60 or more")
    pay = _paid(spark, data_dir).groupBy("sender_id", "txn_id").agg(F.min(second_start("processed_ts")).alias("t"))
    minutes = pay.groupBy("sender_id", minute_start("t").alias("minute")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("payments"))
    order = Window.partitionBy("sender_id").orderBy("minute")
    gap = _seconds(F.col("first")) - _seconds(F.lag("last").over(order))
    numbered = minutes.withColumn("starts", F.coalesce(gap > gap_seconds, F.lit(True)).cast("int")).withColumn(
        "session_no", F.sum("starts").over(order).cast("int"))
    return numbered.groupBy("sender_id", "session_no").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("payments").alias("payment_count"))


def possible_double_payments(spark: SparkSession, data_dir: str,
                             window_seconds: int = DOUBLE_PAYMENT_WINDOW_SECONDS) -> DataFrame:
    """Pairs of distinct successful payments of one sender with equal
    currencies and amount, created at most ``window_seconds`` apart.

    A band join: each line is keyed by (sender, currencies, amount) and a
    bucket of ``window_seconds``; its partner side is repeated into the
    neighbouring buckets, so every close pair meets in exactly one bucket
    and no group is ever crossed with itself as a whole.
    """
    lines = load_tables(spark, data_dir).payments.where(
        (F.col("status") == SUCCESS) & F.col("sender_id").isNotNull() & is_present("s_amount_s_fx")
        & F.col("s_fx").isNotNull() & F.col("r_fx").isNotNull())
    created = lines.withColumn("created", parse_created_timestamp("datecreated")).where(
        F.col("created").isNotNull())
    keys = ["sender_id", "s_fx", "r_fx", "s_amount_s_fx"]
    distinct = created.select(*keys, "txn_id", _seconds(F.col("created")).alias("secs")).distinct()
    bucket = F.floor(F.col("secs") / window_seconds)
    a = distinct.withColumn("bucket", bucket).select(
        *keys, "bucket", F.col("txn_id").alias("txn_id_a"), F.col("secs").alias("secs_a"))
    b = distinct.withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1))).select(
        *keys, "bucket", F.col("txn_id").alias("txn_id_b"), F.col("secs").alias("secs_b"))
    pairs = a.join(b, [*keys, "bucket"]).where(
        (F.col("txn_id_a") < F.col("txn_id_b"))
        & (F.abs(F.col("secs_a") - F.col("secs_b")) <= window_seconds))
    return pairs.groupBy("sender_id", "txn_id_a", "txn_id_b").agg(
        F.min(F.abs(F.col("secs_a") - F.col("secs_b"))).cast("bigint").alias("gap_seconds"))


def heavy_senders_approx(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Senders holding more than ``share`` of all successful lines.

    The counts are exact, which is within any allowed error: one
    aggregation combined on the map side, so the shuffle carries one row
    per sender and partition, and a hot sender is pre-counted everywhere.
    The total line count is one scalar computed first.
    """
    lines = load_tables(spark, data_dir).payments.where(
        (F.col("status") == SUCCESS) & F.col("sender_id").isNotNull())
    n = lines.count()
    counts = lines.groupBy("sender_id").agg(F.count("*").alias("approx_lines"))
    return counts.where(F.col("approx_lines") > F.lit(n * share))


def partner_corridor_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's share of a corridor's monthly kept USD volume."""
    t = load_tables(spark, data_dir)
    kept = kept_lines(t.payments, t.corridors).where(F.col("processed_date").isNotNull())
    month = F.trunc("processed_date", "month")
    per_file = kept.groupBy("source_file", month.alias("month"), *rates.CORRIDOR).agg(
        F.count("*").alias("line_count"), total("s_amount_usd").alias("usd_volume"))
    files = t.extract_files.select(F.col("file_name").alias("source_file"), "partner_code")
    per_partner = per_file.join(files, "source_file").groupBy("month", *rates.CORRIDOR, "partner_code").agg(
        F.sum("line_count").cast("bigint").alias("line_count"), F.sum("usd_volume").alias("usd_volume"))
    month_total = F.sum("usd_volume").over(Window.partitionBy("month", *rates.CORRIDOR))
    return per_partner.withColumn("_total", month_total).select(
        "month", *rates.CORRIDOR, "partner_code", "line_count", "usd_volume",
        F.when(F.col("_total") != 0, F.col("usd_volume") / F.col("_total")).alias("share"))


def daily_weighted_median_rate(spark: SparkSession, data_dir: str,
                               buckets_per_log_unit: int = MEDIAN_BUCKETS_PER_LOG_UNIT) -> DataFrame:
    """Volume-weighted median of the corridor-oriented rate per day.

    Exact, in two steps, so no task sorts all of a busy corridor-day's
    rates: weights are summed per rate and per narrow log-rate bucket; a
    running sum over the buckets finds the bucket where half the weight is
    reached, and only that bucket's rates are ordered to find the median.
    """
    kept = _kept_dated(spark, data_dir).where(
        is_finite_positive("weight") & is_finite_positive("client_fx_rate"))
    key = list(rates.DAILY_KEY)
    per_rate = checkpointed(kept.groupBy(*key, oriented_rate().alias("rate")).agg(
        F.count("*").alias("n"), F.sum("weight").alias("w")).withColumn(
        "bucket", F.floor(F.ln("rate") * buckets_per_log_unit)))
    return weighted_medians(per_rate, key, "rate").select(
        *key, "line_count", "total_weight", F.col("median").alias("weighted_median"))


# --- retries of failed payments ------------------------------------------------------

RETRY_WINDOW_SECONDS = 24 * 3600


def failed_payment_recovery(spark: SparkSession, data_dir: str, window: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    """Each failed payment with the sender's soonest successful payment of the same
    currencies and amount within ``window`` seconds, if there is one.

    Attempts are cut into spans as long as the window, and a success also joins
    the span before its own. So no task sorts more of one sender's attempts than
    two windows hold, and no pairs are listed.
    """
    lines = load_tables(spark, data_dir).payments
    same = ("sender_id", "s_fx", "r_fx", "s_amount_s_fx")
    created = parse_created_timestamp("datecreated")
    seconds = (F.unix_date(F.to_date("created")).cast("long") * 86400 + F.hour("created") * 3600
               + F.minute("created") * 60 + F.second("created"))
    attempts = (lines.where(F.col("status").isin(SUCCESS, "Failed")).withColumn("created", created)
                .where(F.col("created").isNotNull() & ~F.isnan("s_amount_s_fx")).dropna(subset=list(same))
                .select("txn_id", "status", *same, seconds.alias("at")))
    succeeded = lines.where(F.col("status") == SUCCESS).select("txn_id").distinct()
    span = F.floor(F.col("at") / window)
    failed = (attempts.where("status = 'Failed'").distinct().join(succeeded, "txn_id", "left_anti")
              .select(*same, "at", span.alias("span"), "txn_id", F.lit(None).cast("struct<at:bigint,txn_id:bigint>").alias("retry")))
    retries = (attempts.where(F.col("status") == SUCCESS).groupBy(*same, "at").agg(F.min("txn_id").alias("retry_id"))
               .select(*same, "at", F.explode(F.array(span - 1, span)).alias("span"), F.lit(None).cast("bigint").alias("txn_id"),
                       F.struct("at", F.col("retry_id").alias("txn_id")).alias("retry")))
    # From the latest attempt back: the last success seen is the first one at or after each failure.
    onward = Window.partitionBy(*same, "span").orderBy(F.col("at").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = failed.unionByName(retries).withColumn("next", F.last("retry", ignorenulls=True).over(onward))
    wait = F.col("next.at") - F.col("at")
    soonest = F.min(F.when(wait <= window, F.struct(wait.alias("wait"), F.col("next.txn_id").alias("txn_id"))))
    return following.where("txn_id IS NOT NULL").groupBy("txn_id").agg(soonest.alias("best")).select(
        "txn_id", F.col("best.txn_id").alias("retry_txn_id"), F.col("best.wait").alias("wait_seconds"))
