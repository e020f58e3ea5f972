"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_KEY_BITS = 52


def random_fraction(*columns: Column) -> Column:
    """A fixed pseudo-random number in [0, 1) for the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _KEY_BITS) / F.lit(float(2**_KEY_BITS))


def add_running_total(rows: DataFrame, group: list[str], fraction: str, ties: list[str],
                      value: str, total: str, row_count: int) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``group``
    that come before a row in the order of ``fraction``, then ``ties``.

    ``fraction`` lies in [0, 1) and is spread evenly within each group. It is
    cut into about sqrt(row_count) ranges. The sums of whole ranges are added up
    first; then each range is sorted on its own. So neither step sees more than
    about the square root of a group's rows at once. ``group`` columns must not
    be null. Rows that agree in ``fraction`` and ``ties`` come in any order.
    """
    ranges = max(1, math.isqrt(row_count))
    rows = rows.withColumn("_range", F.floor(F.col(fraction) * ranges).cast("int"))
    keys = [*group, "_range"]
    before = W.partitionBy(*group).orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = W.partitionBy(*keys).orderBy(fraction, *ties).rowsBetween(W.unboundedPreceding, -1)
    return (rows.join(starts, keys)
            .withColumn(total, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_range", "_start"))
