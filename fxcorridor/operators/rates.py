"""Volume-weighted exchange rates per corridor.

A weighted rate is a ratio of two sums over the same lines: the terms over the
weights. Both sums come from one aggregation, so each report is one partial
aggregation on the map side, one shuffle of (groups x partitions) small rows
and a final aggregation; a popular corridor cannot skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import hour_start, is_finite_nonzero, is_finite_positive, nan_to_null, safe_div, total

CORRIDOR = ("base_ccy", "quote_ccy")
DAILY_KEY = ("processed_date", *CORRIDOR)


def weighted_sums(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``send_volume`` and ``weighted_amount`` per key, from ``weight``/``term``."""
    return weighted.groupBy(*keys).agg(
        total("weight").alias("send_volume"),
        total("term").alias("weighted_amount"),
    )


def with_rate(sums: DataFrame, amount: str = "weighted_amount", volume: str = "send_volume",
              out: str = "weighted_rate") -> DataFrame:
    return sums.withColumn(out, safe_div(amount, volume))


def rate_report(weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weighted rate per key over dated lines."""
    dated = weighted.where(F.col("processed_date").isNotNull())
    return with_rate(weighted_sums(dated, keys)).select(
        *keys, "send_volume", "weighted_amount", "weighted_rate")


def daily_weighted_rate(weighted: DataFrame) -> DataFrame:
    """One row per processing day and corridor with a kept dated line."""
    return rate_report(weighted, DAILY_KEY)


def period_weighted_rate(weighted: DataFrame) -> DataFrame:
    """One row per corridor over all dated lines: a ratio of sums, not a mean
    of daily rates."""
    return rate_report(weighted, CORRIDOR)


def rollup_daily(daily: DataFrame, keys: Sequence[str] = CORRIDOR) -> DataFrame:
    """Roll daily sums up to coarser keys (sums of the daily sums)."""
    return with_rate(daily.groupBy(*keys).agg(
        total("send_volume").alias("send_volume"),
        total("weighted_amount").alias("weighted_amount"),
    )).select(*keys, "send_volume", "weighted_amount", "weighted_rate")


def hourly_weighted_rate(weighted: DataFrame) -> DataFrame:
    """Weighted rate per processing hour and corridor."""
    hourly = weighted.where(F.col("processed_ts").isNotNull()).withColumn(
        "processed_hour", hour_start("processed_ts"))
    return with_rate(weighted_sums(hourly, ("processed_hour", *CORRIDOR))).select(
        "processed_hour", *CORRIDOR, "send_volume", "weighted_amount", "weighted_rate")


def rolling_weighted_rate(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day weighted rate per corridor from daily sums.

    A range frame over the day number covers calendar days d-(days-1)..d, so
    missing days add nothing. The window partitions by corridor over the
    daily report, whose size is bounded by calendar days, not by lines.
    """
    day_no = F.unix_date("processed_date")
    w = Window.partitionBy(*CORRIDOR).orderBy(day_no).rangeBetween(-(days - 1), 0)
    return (
        daily.select(
            *DAILY_KEY,
            nan_to_null(F.sum("send_volume").over(w)).alias(f"send_volume_{days}d"),
            nan_to_null(F.sum("weighted_amount").over(w)).alias(f"weighted_amount_{days}d"),
        )
        .withColumn(f"weighted_rate_{days}d",
                    safe_div(f"weighted_amount_{days}d", f"send_volume_{days}d"))
    )


def period_to_date_rate(daily: DataFrame) -> DataFrame:
    """Running weighted rate per corridor from its first day up to each day."""
    w = Window.partitionBy(*CORRIDOR).orderBy("processed_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        daily.select(
            *DAILY_KEY,
            nan_to_null(F.sum("send_volume").over(w)).alias("cum_send_volume"),
            nan_to_null(F.sum("weighted_amount").over(w)).alias("cum_weighted_amount"),
        )
        .withColumn("cum_weighted_rate", safe_div("cum_weighted_amount", "cum_send_volume"))
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Each daily rate against the corridor's previous reported day."""
    w = Window.partitionBy(*CORRIDOR).orderBy("processed_date")
    out = daily.select(
        *DAILY_KEY, "weighted_rate",
        F.lag("processed_date").over(w).alias("prev_date"),
        F.lag("weighted_rate").over(w).alias("prev_rate"),
    )
    change = F.when(is_finite_nonzero("weighted_rate") & is_finite_nonzero("prev_rate"),
                    F.col("weighted_rate") / F.col("prev_rate") - 1)
    return out.withColumn("rate_change", change)


def rate_volatility(daily: DataFrame) -> DataFrame:
    """Day-to-day log-return volatility of each corridor's daily rate."""
    kept = daily.where(is_finite_positive("weighted_rate"))
    w = Window.partitionBy(*CORRIDOR).orderBy("processed_date")
    returns = kept.withColumn("ret", F.ln(F.col("weighted_rate") / F.lag("weighted_rate").over(w)))
    return returns.groupBy(*CORRIDOR).agg(
        F.count("*").alias("n_days"),
        F.count("ret").alias("n_returns"),
        F.avg("ret").alias("mean_return"),
        F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("volatility"),
    )
