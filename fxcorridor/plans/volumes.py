"""Volume, directional and implied-rate reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxcorridor.functions import safe_div, total
from fxcorridor.operators import volumes
from fxcorridor.operators.lines import kept_lines
from fxcorridor.operators.rates import CORRIDOR, DAILY_KEY
from fxcorridor.sources.tables import load_tables


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return kept_lines(t.payments, t.corridors)


def daily_standard_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount sent per day and directed pair on standard legs."""
    return volumes.leg_volume(_kept(spark, data_dir), inverse=False, dated=True)


def period_standard_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount sent per directed pair on standard legs, undated lines included."""
    return volumes.leg_volume(_kept(spark, data_dir), inverse=False, dated=False)


def daily_inverse_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount sent per day and directed pair on inverse legs."""
    return volumes.leg_volume(_kept(spark, data_dir), inverse=True, dated=True)


def period_inverse_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount sent per directed pair on inverse legs, undated lines included."""
    return volumes.leg_volume(_kept(spark, data_dir), inverse=True, dated=False)


def daily_directional_weighted_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-rate term sums per day and directed pair."""
    return volumes.directional_weighted_amount(_kept(spark, data_dir))


def implied_weighted_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept line: implied rate from the amounts and its weighted term."""
    return volumes.with_implied(_kept(spark, data_dir)).select(
        "txn_id", "source_file", "s_fx", "r_fx", "is_inverse", "implied_rate", "implied_weighted_amount")


def daily_implied_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate from amounts actually received, beside the quoted rate."""
    dated = volumes.with_implied(_kept(spark, data_dir)).where(F.col("processed_date").isNotNull())
    sums = dated.groupBy(*DAILY_KEY).agg(
        total("weight").alias("send_volume"),
        total("term").alias("weighted_amount"),
        total("implied_weighted_amount").alias("implied_weighted_amount"),
    )
    return sums.select(
        *DAILY_KEY, "send_volume",
        safe_div("weighted_amount", "send_volume").alias("weighted_rate"),
        "implied_weighted_amount",
        safe_div("implied_weighted_amount", "send_volume").alias("implied_weighted_rate"),
    )


def partner_daily_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weighted rate per corridor and sending partner.

    Lines are first summed per extract file, day and corridor (map-side
    partial aggregation), so only those small sums meet the file manifest in
    the join, never the lines themselves.
    """
    t = load_tables(spark, data_dir)
    dated = kept_lines(t.payments, t.corridors).where(F.col("processed_date").isNotNull())
    per_file = dated.groupBy("source_file", *DAILY_KEY).agg(
        F.count("*").alias("line_count"),
        F.sum(F.col("weight")).alias("send_volume"),
        F.sum(F.col("term")).alias("weighted_amount"),
    )
    files = t.extract_files.select(F.col("file_name").alias("source_file"), "partner_code")
    joined = per_file.join(files, "source_file", "left")
    sums = joined.groupBy("processed_date", "partner_code", *CORRIDOR).agg(
        F.sum("line_count").alias("line_count"),
        total("send_volume").alias("send_volume"),
        total("weighted_amount").alias("weighted_amount"),
    )
    return sums.withColumn("weighted_rate", safe_div("weighted_amount", "send_volume"))
