"""Exact weighted medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.operators.joins import broadcast_if_small
from fxcorridor.session import checkpointed


def weighted_medians(per_value: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Per ``key`` the smallest ``value`` up to which half of the weight lies, with
    ``line_count`` and ``total_weight``.

    ``per_value`` is a stored table with the lines ``n`` and weight ``w`` of each value,
    in one row or a few, and a ``bucket`` that ascends with it. A running sum over the
    buckets finds the one in which half the weight is reached; only the values in that
    bucket are sorted.
    """
    per_bucket = per_value.groupBy(*key, "bucket").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    group = Window.partitionBy(*key)
    upto = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = per_bucket.select(
        *key, "bucket",
        F.sum("w").over(upto).alias("cum_w"),
        F.coalesce(F.sum("w").over(before), F.lit(0.0)).alias("before_w"),
        F.sum("w").over(group).alias("total_weight"),
        F.sum("n").over(group).alias("line_count"),
    )
    # Stored, as counting its rows would otherwise sum up all buckets once more.
    target = checkpointed(running.where(F.col("cum_w") >= F.col("total_weight") / 2).groupBy(*key).agg(
        F.min_by(F.struct("bucket", "before_w", "total_weight", "line_count"), "bucket").alias("t")
    ).select(*key, "t.*"))
    in_bucket = per_value.join(broadcast_if_small(target), [*key, "bucket"])
    cum = F.col("before_w") + F.sum("w").over(
        group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return in_bucket.withColumn("cum_w", cum).groupBy(*key).agg(
        F.first("line_count").cast("bigint").alias("line_count"),
        F.first("total_weight").alias("total_weight"),
        F.coalesce(F.min(F.when(F.col("cum_w") >= F.col("total_weight") / 2, F.col(value))),
                   F.max(value)).alias("median"),
    )
