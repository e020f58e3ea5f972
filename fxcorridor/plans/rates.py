"""Weighted-rate reports over a folder of payment tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Lines are read once; every report is a single aggregation (or
an aggregation followed by a window over the small daily result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxcorridor.functions import is_present, nan_to_null, safe_div, total
from fxcorridor.operators import rates
from fxcorridor.operators.lines import kept_dated_lines, kept_lines, oriented_rate
from fxcorridor.sources.tables import load_tables


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return kept_lines(t.payments, t.corridors)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.daily_weighted_rate(_kept(spark, data_dir))


def daily_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted client rate per processing day and corridor, both
    directions of a corridor counted as one market."""
    return _daily(spark, data_dir)


def period_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted client rate per corridor over all dated lines."""
    return rates.period_weighted_rate(_kept(spark, data_dir))


def hourly_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted client rate per corridor and processing hour."""
    return rates.hourly_weighted_rate(_kept(spark, data_dir))


def rolling_7day_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day weighted rate per corridor."""
    return rates.rolling_weighted_rate(_daily(spark, data_dir), 7)


def period_to_date_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weighted rate per corridor up to each reported day."""
    return rates.period_to_date_rate(_daily(spark, data_dir))


def day_over_day_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corridor's daily rate against its previous reported day."""
    return rates.day_over_day_change(_daily(spark, data_dir))


def corridor_rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard deviation of day-to-day log returns of each corridor's rate."""
    return rates.rate_volatility(_daily(spark, data_dir))


def daily_base_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily corridor rate weighted in the base currency on both legs.

    On an inverse leg the base amount is amount x rate and the quote amount is
    the amount sent; a line with either side missing adds to neither sum.
    """
    kept = _kept(spark, data_dir).where(F.col("processed_date").isNotNull())
    amount = nan_to_null("s_amount_s_fx")
    product = nan_to_null(amount * nan_to_null("client_fx_rate"))
    weight = F.when(F.col("is_inverse"), product).otherwise(amount)
    term = F.when(F.col("is_inverse"), amount).otherwise(product)
    both = weight.isNotNull() & term.isNotNull()
    sums = kept.groupBy(*rates.DAILY_KEY).agg(
        total(F.when(both, weight)).alias("base_volume"),
        total(F.when(both, term)).alias("quote_amount"),
    )
    return sums.withColumn("weighted_rate", safe_div("quote_amount", "base_volume"))


def daily_usd_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily corridor rate with each line weighted by its USD amount."""
    kept = _kept(spark, data_dir).where(
        F.col("processed_date").isNotNull() & is_present("s_amount_usd") & is_present("client_fx_rate"))
    usd = F.col("s_amount_usd")
    sums = kept.groupBy(*rates.DAILY_KEY).agg(
        total(usd).alias("usd_volume"),
        total(usd * oriented_rate()).alias("usd_weighted_amount"),
    )
    return sums.withColumn("usd_weighted_rate", safe_div("usd_weighted_amount", "usd_volume"))


def kept_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return kept_dated_lines(t.payments, t.corridors)
