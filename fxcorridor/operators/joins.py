"""Join helpers that keep broadcasts within a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side with more rows than this is joined by shuffle, not broadcast.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job over the (dimension) side. Beyond the bound
    the side is returned unmarked, so Spark plans a shuffle join and AQE may
    still switch to a broadcast from the measured size.
    """
    return F.broadcast(side) if side.count() <= max_rows else side


def semi_join_files(lines: DataFrame, files: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """Lines whose ``source_file`` is one of the ``file_name`` values of
    ``files``. ``known_rows`` passes an already counted size of ``files``."""
    names = files.select(F.col("file_name").alias("source_file")).distinct()
    if known_rows is None:
        names = broadcast_if_small(names, max_rows)
    elif known_rows <= max_rows:
        names = F.broadcast(names)
    return lines.join(names, "source_file", "left_semi")
