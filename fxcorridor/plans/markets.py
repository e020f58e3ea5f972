"""Market reports: volumes by channel, sender and currency, pricing checks
against the mid rate and the quoted rate, and approximate spreads.

Every report reduces lines with one aggregation (partial on the map side)
before anything else. Reports that need a per-line comparison with a daily
figure join the lines to that small daily table, broadcast after its size is
checked. Rankings inside a corridor are computed in two steps: a top list
per corridor and sender-hash bucket, then a top list over those few
candidates, so a corridor with millions of senders never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import SUCCESS, is_finite_positive, is_present, nan_to_null, parse_iso_timestamp, safe_div, total
from fxcorridor.operators import rates
from fxcorridor.operators.corridors import corridor_lookup, match_corridors
from fxcorridor.operators.joins import broadcast_if_small
from fxcorridor.operators.lines import kept_lines, oriented_rate, with_processed_time
from fxcorridor.session import checkpointed
from fxcorridor.sources.tables import load_tables

# Relative accuracy asked of percentile_approx: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of approx_count_distinct.
DISTINCT_RSD = 0.01
# Sender-hash buckets per corridor for the two-step top list.
RANK_BUCKETS = 64


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return kept_lines(t.payments, t.corridors)


def _kept_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir).where(F.col("processed_date").isNotNull())


def channel_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines and USD volume per processing day and payout channel."""
    return _kept_dated(spark, data_dir).groupBy("processed_date", "channel").agg(
        F.count("*").alias("line_count"), total("s_amount_usd").alias("usd_volume"))


def reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful send volume net of reversed volume per day and corridor."""
    t = load_tables(spark, data_dir)
    lines = t.payments.where(F.col("status").isin(SUCCESS, "Reversed"))
    labelled = with_processed_time(match_corridors(lines, corridor_lookup(t.corridors))).where(
        F.col("processed_date").isNotNull())
    amount = nan_to_null("s_amount_s_fx")
    sums = labelled.groupBy(*rates.DAILY_KEY).agg(
        total(F.when(F.col("status") == SUCCESS, amount)).alias("success_volume"),
        total(F.when(F.col("status") == "Reversed", F.abs(amount))).alias("reversed_volume"),
    )
    return sums.withColumn("net_volume", F.col("success_volume") - F.col("reversed_volume"))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, send and USD volume by day and corridor, by corridor and
    overall, from one aggregation with grouping sets."""
    kept = _kept_dated(spark, data_dir)
    keys = ["processed_date", "base_ccy", "quote_ccy"]
    sets = [keys, ["base_ccy", "quote_ccy"], []]
    agg = kept.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("_gid"),
        F.count("*").alias("line_count"),
        total("s_amount_s_fx").alias("send_volume"),
        total("s_amount_usd").alias("usd_volume"),
    )
    level = (F.when(F.col("_gid") == 0, "day_corridor").when(F.col("_gid") == 4, "corridor")
             .otherwise("all"))
    return agg.select(level.alias("level"), *keys, "line_count", "send_volume", "usd_volume")


def corridor_daily_usd_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, USD volume and distinct senders per day and corridor."""
    return _kept_dated(spark, data_dir).groupBy(*rates.DAILY_KEY).agg(
        F.count("*").alias("line_count"),
        total("s_amount_usd").alias("usd_volume"),
        F.count_distinct("sender_id").alias("distinct_senders"),
    )


def approx_distinct_senders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per day and corridor."""
    return _kept_dated(spark, data_dir).groupBy(*rates.DAILY_KEY).agg(
        F.approx_count_distinct("sender_id", DISTINCT_RSD).alias("approx_senders"))


def processing_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of seconds from creation
    to processing per corridor."""
    kept = _kept(spark, data_dir).withColumn("created_ts", parse_iso_timestamp("datecreated"))
    timed = kept.where(F.col("created_ts").isNotNull() & F.col("processed_ts").isNotNull()).withColumn(
        "latency", F.timestamp_diff("MICROSECOND", "created_ts", "processed_ts") / F.lit(1e6))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed.groupBy(*rates.CORRIDOR).agg(F.count("*").alias("line_count"), q.alias("q")).select(
        *rates.CORRIDOR, "line_count",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_rate_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the corridor-oriented
    client rate per day and corridor."""
    kept = _kept_dated(spark, data_dir).where(is_finite_positive("client_fx_rate"))
    q = F.percentile_approx(oriented_rate(), [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return kept.groupBy(*rates.DAILY_KEY).agg(F.count("*").alias("line_count"), q.alias("q")).select(
        *rates.DAILY_KEY, "line_count",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def top_n_per_group(scores: DataFrame, group: list[str], score: str, item: str, n: int,
                    buckets: int = RANK_BUCKETS) -> DataFrame:
    """The ``n`` best items per group by ``score`` descending, ties by
    ``item`` ascending, with ``rank`` from 1.

    Exact: the best ``n`` of a group are among the best ``n`` of each of its
    item-hash buckets, so the final ranking sees at most ``n x buckets``
    rows per group.
    """
    order = [F.col(score).desc(), F.col(item).asc()]
    bucket = F.pmod(F.xxhash64(item), F.lit(buckets))
    local = scores.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    candidates = local.where(F.col("_r") <= n).drop("_bucket", "_r")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def top_senders_by_corridor(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest senders per corridor by USD volume over all input."""
    kept = _kept(spark, data_dir).where(F.col("sender_id").isNotNull())
    per_sender = kept.groupBy(*rates.CORRIDOR, "sender_id").agg(total("s_amount_usd").alias("usd_volume"))
    top = top_n_per_group(per_sender, list(rates.CORRIDOR), "usd_volume", "sender_id", n)
    return top.select(*rates.CORRIDOR, F.col("rank").cast("int").alias("rank"), "sender_id", "usd_volume")


def sender_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and corridor: total USD, the largest sender and its share."""
    kept = _kept_dated(spark, data_dir)
    usd = F.coalesce(nan_to_null("s_amount_usd"), F.lit(0.0))
    per_sender = kept.groupBy(*rates.DAILY_KEY, "sender_id").agg(F.sum(usd).alias("usd"))
    has_sender = F.col("sender_id").isNotNull()
    best = F.struct(F.col("usd"), (-F.col("sender_id")).alias("neg_id"))
    per_day = per_sender.groupBy(*rates.DAILY_KEY).agg(
        F.sum("usd").alias("total_usd"),
        F.max_by(F.when(has_sender, F.col("sender_id")), F.when(has_sender, best)).alias("top_sender_id"),
        F.max(F.when(has_sender, best)).alias("_best"),
    )
    top_usd = F.coalesce(F.col("_best.usd"), F.lit(0.0))
    return per_day.select(
        *rates.DAILY_KEY, "total_usd", "top_sender_id", top_usd.alias("top_sender_usd"),
        F.when(F.col("total_usd") != 0, top_usd / F.col("total_usd")).alias("top_share"))


def currency_net_position_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD paid in and paid out per processing day and currency.

    Each successful dated line becomes two rows, its send side and its
    receive side, in one projection; one aggregation then sums both sides.
    """
    t = load_tables(spark, data_dir)
    dated = with_processed_time(t.payments.where(F.col("status") == SUCCESS)).where(
        F.col("processed_date").isNotNull())
    sides = dated.select("processed_date", F.inline(F.array(
        F.struct(F.col("s_fx").alias("currency"), F.lit(True).alias("is_in"),
                 nan_to_null("s_amount_usd").alias("usd")),
        F.struct(F.col("r_fx").alias("currency"), F.lit(False).alias("is_in"),
                 nan_to_null("r_amount_usd").alias("usd")),
    ))).where(F.col("currency").isNotNull())
    sums = sides.groupBy("processed_date", "currency").agg(
        F.count(F.when(F.col("is_in"), 1)).alias("lines_in"),
        F.count(F.when(~F.col("is_in"), 1)).alias("lines_out"),
        total(F.when(F.col("is_in"), F.col("usd"))).alias("usd_in"),
        total(F.when(~F.col("is_in"), F.col("usd"))).alias("usd_out"),
    )
    return sums.withColumn("net_usd", F.col("usd_in") - F.col("usd_out"))


def fee_shortfall_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and directed pair: received against what the quoted rate promises."""
    kept = _kept_dated(spark, data_dir).where(
        is_present("s_amount_s_fx") & is_present("r_amount_r_fx") & is_present("client_fx_rate"))
    expected = F.col("s_amount_s_fx") * F.col("client_fx_rate")
    sums = kept.groupBy("processed_date", "s_fx", "r_fx").agg(
        F.sum(expected).alias("expected_received"),
        F.sum("r_amount_r_fx").alias("received"),
        F.count(F.when((expected > 0) & (F.col("r_amount_r_fx") < 0.999 * expected), 1)).alias("short_lines"),
    )
    ratio = F.when(F.col("expected_received") != 0, 1 - F.col("received") / F.col("expected_received"))
    return sums.select("processed_date", "s_fx", "r_fx", "expected_received", "received",
                       ratio.alias("shortfall_ratio"), "short_lines")


def partner_margin_vs_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD-weighted margin of the client rate below the mid rate, per
    partner and directed pair. Lines are reduced per file and pair before
    meeting the manifest."""
    t = load_tables(spark, data_dir)
    ok = (F.col("status") == SUCCESS) & (F.col("s_fx") != F.col("r_fx"))
    for c in ("client_fx_rate", "s_fx_to_usd", "r_fx_to_usd", "s_amount_usd"):
        ok = ok & is_finite_positive(c)
    lines = t.payments.where(ok)
    margin = 1 - F.col("client_fx_rate") / (F.col("s_fx_to_usd") / F.col("r_fx_to_usd"))
    per_file = lines.groupBy("source_file", "s_fx", "r_fx").agg(
        F.count("*").alias("line_count"),
        F.sum("s_amount_usd").alias("usd_volume"),
        F.sum(F.col("s_amount_usd") * margin).alias("usd_margin"),
    )
    files = t.extract_files.select(F.col("file_name").alias("source_file"), "partner_code")
    per_partner = per_file.join(files, "source_file", "left").groupBy("partner_code", "s_fx", "r_fx").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("usd_volume").alias("usd_volume"),
        F.sum("usd_margin").alias("usd_margin"),
    )
    return per_partner.select("partner_code", "s_fx", "r_fx", "line_count", "usd_volume",
                              (F.col("usd_margin") / F.col("usd_volume")).alias("avg_margin"))


def rate_outlier_lines(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Kept lines whose oriented client rate strays more than ``tolerance``
    from their day's corridor weighted rate."""
    kept = _kept_dated(spark, data_dir)
    daily = checkpointed(rates.daily_weighted_rate(kept).where(is_finite_positive("weighted_rate")).select(
        *rates.DAILY_KEY, F.col("weighted_rate").alias("day_rate")))
    lines = kept.where(is_finite_positive("client_fx_rate")).withColumn("oriented_rate", oriented_rate())
    joined = lines.join(broadcast_if_small(daily), list(rates.DAILY_KEY))
    deviation = F.col("oriented_rate") / F.col("day_rate") - 1
    return joined.withColumn("deviation", deviation).where(F.abs("deviation") > tolerance).select(
        "txn_id", "source_file", *rates.DAILY_KEY, "oriented_rate", "day_rate", "deviation")


def inverted_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose client rate is nearer the reciprocal of the implied rate."""
    lines = load_tables(spark, data_dir).payments.where(
        is_finite_positive("s_amount_s_fx") & is_finite_positive("r_amount_r_fx")
        & is_finite_positive("client_fx_rate") & (F.col("s_fx") != F.col("r_fx")))
    implied = safe_div("r_amount_r_fx", "s_amount_s_fx")
    out = lines.withColumn("implied_rate", implied)
    inverted = F.abs(F.ln(F.col("client_fx_rate") * F.col("implied_rate"))) < F.abs(
        F.ln(F.col("client_fx_rate") / F.col("implied_rate")))
    return out.where(inverted).select("txn_id", "source_file", "s_fx", "r_fx", "client_fx_rate", "implied_rate")


def directed_daily_rates(lines: DataFrame) -> DataFrame:
    """Amount-weighted client rate per processing day and directed pair."""
    priced = with_processed_time(lines.where(F.col("status") == SUCCESS)).where(
        F.col("processed_date").isNotNull() & is_finite_positive("s_amount_s_fx")
        & is_finite_positive("client_fx_rate"))
    sums = priced.groupBy("processed_date", "s_fx", "r_fx").agg(
        F.sum(F.col("s_amount_s_fx") * F.col("client_fx_rate")).alias("amount_x_rate"),
        F.sum("s_amount_s_fx").alias("amount"))
    return sums.select("processed_date", "s_fx", "r_fx", (F.col("amount_x_rate") / F.col("amount")).alias("rate"))


def triangular_cross_rate_gap(spark: SparkSession, data_dir: str, via: str = "USD") -> DataFrame:
    """Each day's direct rate between two currencies other than ``via``
    against the cross rate through ``via``.

    The lines are reduced to one rate per day and directed pair first; the
    three-way match runs on that small table.
    """
    daily = directed_daily_rates(load_tables(spark, data_dir).payments)
    direct = daily.where((F.col("s_fx") != via) & (F.col("r_fx") != via) & (F.col("s_fx") != F.col("r_fx")))
    from_via = daily.where(F.col("s_fx") == via).select("processed_date", F.col("r_fx").alias("ccy"), "rate")
    leg_a = from_via.select("processed_date", F.col("ccy").alias("s_fx"), F.col("rate").alias("via_a"))
    leg_b = from_via.select("processed_date", F.col("ccy").alias("r_fx"), F.col("rate").alias("via_b"))
    joined = direct.join(leg_a, ["processed_date", "s_fx"]).join(leg_b, ["processed_date", "r_fx"])
    cross = F.col("via_b") / F.col("via_a")
    return joined.select(
        "processed_date", "s_fx", "r_fx", F.col("rate").alias("direct_rate"), cross.alias("cross_rate"),
        (F.col("rate") / cross - 1).alias("gap"))
