"""From raw extract lines to the kept, typed, weighted lines of the reports.

*Kept* lines have status exactly ``Success`` (case-sensitive, untrimmed) and a
currency pair that matches a configured corridor. Their processing day comes
from ISO text; lines whose time does not parse stay in the row-level outputs
but join no dated group. Every line counts, repeats included.

Weights and terms follow the reports' definition: the weight is the amount
sent, in the sending currency of either leg; the term is weight x rate on a
standard leg and weight / rate on an inverse leg. NaN is read as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxcorridor.functions import SUCCESS, nan_to_null, parse_iso_timestamp, safe_div
from fxcorridor.operators.corridors import corridor_lookup, match_corridors


def successful(lines: DataFrame) -> DataFrame:
    """Lines whose status is exactly ``Success``; nulls and other spellings drop out."""
    return lines.where(F.col("status") == SUCCESS)


def with_processed_time(lines: DataFrame) -> DataFrame:
    """Add ``processed_ts`` (wall-clock ``timestamp_ntz``) and ``processed_date``."""
    return lines.withColumn("processed_ts", parse_iso_timestamp("dateprocessed")).withColumn(
        "processed_date", F.to_date("processed_ts")
    )


def oriented_rate(rate: Column | str = "client_fx_rate", inverse: Column | str = "is_inverse") -> Column:
    """Client rate in quote units per base unit: the rate itself on a standard
    leg, its reciprocal (1/0 is infinity) on an inverse leg."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    inverse = F.col(inverse) if isinstance(inverse, str) else inverse
    return F.when(inverse, safe_div(F.lit(1.0), rate)).otherwise(rate)


def with_weights(kept: DataFrame) -> DataFrame:
    """Add ``weight`` and ``term`` (NaN read as null) to corridor-labelled lines."""
    weight = nan_to_null("s_amount_s_fx")
    rate = nan_to_null("client_fx_rate")
    term = F.when(F.col("is_inverse"), safe_div(weight, rate)).otherwise(nan_to_null(weight * rate))
    return kept.withColumn("weight", weight).withColumn("term", term)


def kept_lines(payments: DataFrame, corridors: DataFrame) -> DataFrame:
    """Successful lines in configured corridors, labelled, dated and weighted.

    Adds ``base_ccy, quote_ccy, is_inverse, processed_ts, processed_date,
    weight, term`` to the payment columns. Undated lines are included.
    """
    lookup = corridor_lookup(corridors)
    return with_weights(with_processed_time(match_corridors(successful(payments), lookup)))


def kept_dated_lines(payments: DataFrame, corridors: DataFrame) -> DataFrame:
    """Kept lines that have a processing day."""
    return kept_lines(payments, corridors).where(F.col("processed_date").isNotNull())
