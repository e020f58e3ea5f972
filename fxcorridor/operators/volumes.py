"""Directional volumes and the composable pieces of the weighted-rate report.

The weighted rate can be computed in one aggregation (see ``rates``), or in
the step-by-step form the original report used: volumes per directed pair and
leg, term sums per directed pair, both relabelled to their corridor and joined.
These pieces are exposed for reports that need them on their own; their
composition gives the same result as the one-pass report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.functions import nan_to_null, safe_div, total
from fxcorridor.operators.corridors import label_pairs
from fxcorridor.operators.rates import CORRIDOR, DAILY_KEY

DIRECTED = ("s_fx", "r_fx")


def leg_volume(kept: DataFrame, inverse: bool, dated: bool) -> DataFrame:
    """Amount sent per directed pair on one leg, per day when ``dated``.

    Undated lines count in the whole-input version and drop out of the daily
    one.
    """
    legs = kept.where(F.col("is_inverse") == F.lit(inverse))
    keys: Sequence[str] = DIRECTED
    if dated:
        legs = legs.where(F.col("processed_date").isNotNull())
        keys = ("processed_date", *DIRECTED)
    return legs.groupBy(*keys).agg(total("s_amount_s_fx").alias("send_volume"))


def directional_weighted_amount(weighted: DataFrame) -> DataFrame:
    """Term sum per processing day and directed pair."""
    dated = weighted.where(F.col("processed_date").isNotNull())
    return dated.groupBy("processed_date", *DIRECTED).agg(total("term").alias("weighted_amount"))


def union_legs(standard: DataFrame, inverse: DataFrame) -> DataFrame:
    """Recombine standard and inverse legs (UNION ALL by column name)."""
    return standard.unionByName(inverse)


def corridor_daily_volume(daily_leg_volumes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Relabel directed daily volumes to their corridor and add them up."""
    labelled = label_pairs(daily_leg_volumes, lookup)
    return labelled.groupBy(*DAILY_KEY).agg(total("send_volume").alias("send_volume"))


def corridor_daily_weighted(directional: DataFrame, lookup: DataFrame) -> DataFrame:
    """Relabel directed daily term sums to their corridor and add them up."""
    labelled = label_pairs(directional, lookup)
    return labelled.groupBy(*DAILY_KEY).agg(total("weighted_amount").alias("weighted_amount"))


def join_totals(volumes: DataFrame, weighted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach term sums to weight sums one to one and divide."""
    joined = volumes.join(weighted, list(keys), "left")
    return joined.withColumn("weighted_rate", safe_div("weighted_amount", "send_volume")).select(
        *keys, "send_volume", "weighted_amount", "weighted_rate")


def stepwise_daily_rate(kept_weighted: DataFrame, lookup: DataFrame) -> DataFrame:
    """The daily report built the step-by-step way: leg volumes, union,
    relabel, sum, join with relabelled term sums, divide."""
    vols = union_legs(leg_volume(kept_weighted, False, True), leg_volume(kept_weighted, True, True))
    volume = corridor_daily_volume(vols, lookup)
    weighted = corridor_daily_weighted(directional_weighted_amount(kept_weighted), lookup)
    return join_totals(volume, weighted, DAILY_KEY)


def stepwise_period_rate(daily: DataFrame) -> DataFrame:
    """Period report from the daily sums, joined the step-by-step way."""
    volume = daily.groupBy(*CORRIDOR).agg(total("send_volume").alias("send_volume"))
    weighted = daily.groupBy(*CORRIDOR).agg(total("weighted_amount").alias("weighted_amount"))
    return join_totals(volume, weighted, CORRIDOR)


def with_implied(kept: DataFrame) -> DataFrame:
    """Add ``implied_rate`` (received / sent) and the term it gives on the
    line's leg, ``implied_weighted_amount``."""
    sent = nan_to_null("s_amount_s_fx")
    implied = safe_div(nan_to_null("r_amount_r_fx"), sent)
    out = kept.withColumn("implied_rate", implied)
    term = F.when(F.col("is_inverse"), safe_div(sent, F.col("implied_rate"))).otherwise(
        nan_to_null(sent * F.col("implied_rate")))
    return out.withColumn("implied_weighted_amount", term)
