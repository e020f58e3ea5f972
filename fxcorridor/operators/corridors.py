"""Currency corridors: the configured pairs and how payment lines map to them.

A corridor is an unordered currency pair. Its label is the (base, quote)
order of its first configured line (lowest ``corridor_seq``); a repeated line
counts once. A line sent base -> quote is a *standard* leg, one sent quote ->
base an *inverse* leg.

The configuration is turned into a *lookup*: one row per configured direction,
``(s_fx, r_fx, base_ccy, quote_ccy, is_inverse)``. Matching lines to corridors
is then one equi-join on ``(s_fx, r_fx)`` with exact text comparison, so
lower-case, padded and null codes never match. The lookup has at most two rows
per configured corridor; it is broadcast after that bound has been checked,
and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup larger than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_LOOKUP_ROWS = 100_000

LOOKUP_COLUMNS = ("s_fx", "r_fx", "base_ccy", "quote_ccy", "is_inverse")


def corridor_labels(corridors: DataFrame) -> DataFrame:
    """One row per unordered pair: its label from the lowest ``corridor_seq``."""
    lo = F.least("base_ccy", "quote_ccy")
    hi = F.greatest("base_ccy", "quote_ccy")
    return (
        corridors.where(F.col("base_ccy").isNotNull() & F.col("quote_ccy").isNotNull())
        .groupBy(lo.alias("ccy_lo"), hi.alias("ccy_hi"))
        .agg(
            F.min("corridor_seq").alias("corridor_seq"),
            F.min_by(F.struct("base_ccy", "quote_ccy"), "corridor_seq").alias("label"),
        )
        .select("corridor_seq", "label.base_ccy", "label.quote_ccy")
    )


def corridor_lookup(corridors: DataFrame, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Directed lookup rows: the standard direction and, unless the pair is
    a single currency, the inverse direction.

    The lookup has at most twice as many rows as the configuration. That
    bound is checked by counting the configuration (a metadata-only count for
    a Parquet table), and the lookup is marked for broadcast only within it.
    """
    bounded = 2 * corridors.count() <= max_rows
    labels = corridor_labels(corridors)
    standard = labels.select(
        F.col("base_ccy").alias("s_fx"), F.col("quote_ccy").alias("r_fx"),
        "base_ccy", "quote_ccy", F.lit(False).alias("is_inverse"),
    )
    inverse = labels.where(F.col("base_ccy") != F.col("quote_ccy")).select(
        F.col("quote_ccy").alias("s_fx"), F.col("base_ccy").alias("r_fx"),
        "base_ccy", "quote_ccy", F.lit(True).alias("is_inverse"),
    )
    lookup = standard.unionByName(inverse)
    return F.broadcast(lookup) if bounded else lookup


def match_corridors(lines: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``base_ccy, quote_ccy, is_inverse`` to lines whose directed pair
    is configured in either direction.

    ``inner`` keeps only matching lines (the membership filter of the
    reports); ``left`` keeps every line, unmatched ones with null labels.
    """
    keyed = lookup.select(*LOOKUP_COLUMNS).withColumnsRenamed({"s_fx": "_lk_s_fx", "r_fx": "_lk_r_fx"})
    cond = (lines["s_fx"] == keyed["_lk_s_fx"]) & (lines["r_fx"] == keyed["_lk_r_fx"])
    return lines.join(keyed, cond, how).drop("_lk_s_fx", "_lk_r_fx")


def configured_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines whose currencies match a configured corridor in either direction."""
    return match_corridors(lines, lookup).drop("base_ccy", "quote_ccy", "is_inverse")


def standard_legs(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines sent in a corridor's configured direction."""
    return match_corridors(lines, lookup).where(~F.col("is_inverse"))


def inverse_legs(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines sent against a corridor's configured direction."""
    return match_corridors(lines, lookup).where(F.col("is_inverse"))


def unconfigured_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines whose directed pair matches no configured corridor."""
    return (
        match_corridors(lines, lookup.select("s_fx", "r_fx", "base_ccy", "quote_ccy", "is_inverse"), "left")
        .where(F.col("base_ccy").isNull())
        .drop("base_ccy", "quote_ccy", "is_inverse")
    )


def label_pairs(table: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace a directed pair by its corridor label; unmatched pairs keep
    their own currencies as the label."""
    return (
        match_corridors(table, lookup, "left")
        .withColumn("base_ccy", F.coalesce("base_ccy", "s_fx"))
        .withColumn("quote_ccy", F.coalesce("quote_ccy", "r_fx"))
    )
