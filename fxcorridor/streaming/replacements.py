"""A daily report over current lines, corrected as newer lines replace older ones.

A payment counts once, by its line in the latest file. When a newer line arrives, what
the older one added to its day and corridor has to be taken out again. Each micro-batch
looks up the stored lines of the payments it holds, takes their shares out, adds the
shares of the lines that count now, and stores new totals for those days and corridors.
Only the lines of these payments leave the scan of the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxcorridor.functions import nan_to_null
from fxcorridor.functions.expressions import POS_INF
from fxcorridor.operators import rates, state
from fxcorridor.operators.joins import broadcast_if_small
from fxcorridor.operators.lines import kept_dated_lines
from fxcorridor.session import checkpointed
from fxcorridor.streaming.sinks import ChangeLog

# What is stored of a payment's current line.
LINE_COLUMNS = ("received_at", "source_file", *state.TIE_COLUMNS)

# Finite amounts are added as decimals, so that taking one out leaves the sum as it was before.
AMOUNT = "decimal(38,10)"


def placed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with the arrival of their file. A line whose file the manifest lacks stops
    the stream; started again, it reads that line again."""
    arrived = broadcast_if_small(files.select(F.col("file_name").alias("source_file"), "received_at"))
    unlisted = F.raise_error(F.concat(F.lit("the manifest lacks the file "), F.col("source_file")))
    return lines.join(arrived, "source_file", "left").withColumn(
        "received_at", F.coalesce("received_at", unlisted.cast("timestamp_ntz"))).select("txn_id", *LINE_COLUMNS)


def current_lines(placed: DataFrame) -> DataFrame:
    """The line of each payment that counts."""
    ordered = placed.withColumn("file_order", F.struct("received_at", "source_file"))
    return state.current_lines(ordered, LINE_COLUMNS)


# Infinite amounts can't be taken out of a sum, so they are counted beside it.
_SUMS = ("line_count", *[f"{name}_{part}" for name in ("weight", "term") for part in ("sum", "above", "below")])


def _signed_sums() -> list[Column]:
    sums = [F.sum("sign").cast("long").alias("line_count")]
    for name in ("weight", "term"):
        value = nan_to_null(name)
        finite = F.when(F.abs(value) < POS_INF, value).cast(AMOUNT) * F.col("sign")
        sums += [F.coalesce(F.sum(finite), F.lit(0)).cast(AMOUNT).alias(f"{name}_sum"),
                 F.sum(F.when(value == POS_INF, F.col("sign")).otherwise(0)).cast("long").alias(f"{name}_above"),
                 F.sum(F.when(value == -POS_INF, F.col("sign")).otherwise(0)).cast("long").alias(f"{name}_below")]
    return sums


def replace_lines(held: ChangeLog, totals: ChangeLog, manifest: Callable[[], DataFrame],
                  corridors: DataFrame) -> Callable[[DataFrame, int], None]:
    """Writer of micro-batches of lines. ``held`` keeps each payment's current line and
    ``totals`` the sums per day and corridor.

    The totals are stored first: a batch that stops in between finds the lines as
    they were before it and only stores these."""
    def write(lines: DataFrame, batch_id: int) -> None:
        if held.has(batch_id):
            return
        new, stored = placed_lines(lines, manifest()), held.current()
        old = new.limit(0) if stored is None else checkpointed(stored.join(new.select("txn_id"), "txn_id", "left_semi"))
        current = checkpointed(current_lines(new.unionByName(old)))
        if not totals.has(batch_id):
            shares = [kept_dated_lines(rows, corridors).select(*rates.DAILY_KEY, "weight", "term", F.lit(sign).alias("sign"))
                      for rows, sign in ((old, -1), (current, 1))]
            changes = reduce(DataFrame.unionByName, shares).groupBy(*rates.DAILY_KEY).agg(*_signed_sums())
            totals.write_batch(with_stored_totals(changes, totals.current()), batch_id)
        held.write_batch(current, batch_id)
    return write


def with_stored_totals(changes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New totals of the days and corridors in ``changes``."""
    if stored is None:
        return changes
    key = list(rates.DAILY_KEY)
    touched = stored.join(changes.select(*key), key, "left_semi")
    return changes.unionByName(touched).groupBy(*key).agg(
        *[F.sum(name).cast(AMOUNT if name.endswith("_sum") else "long").alias(name) for name in _SUMS])


def reported_rates(totals: DataFrame) -> DataFrame:
    """The daily weighted rates that the stored totals give."""
    def amount(name: str) -> Column:
        above, below = F.col(f"{name}_above") > 0, F.col(f"{name}_below") > 0
        return (F.when(above & below, F.lit(float("nan"))).when(above, F.lit(POS_INF)).when(below, F.lit(-POS_INF))
                .otherwise(F.col(f"{name}_sum").cast("double")))

    sums = totals.where(F.col("line_count") > 0).select(
        *rates.DAILY_KEY, amount("weight").alias("send_volume"), amount("term").alias("weighted_amount"))
    return rates.with_rate(sums)
