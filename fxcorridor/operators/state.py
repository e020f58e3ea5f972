"""Payment state across extract files: the current line, first and final
status, and a versioned status history.

A payment (``txn_id``) can appear in several files: Pending in one, final in a
later one, repeated inside a file, or copied by a re-sent file. Files are
ordered by ``(received_at, file_name)``; the *current* line of a payment is its
line in the latest file. Every state here is an aggregation keyed by
``txn_id`` whose partial aggregates merge associatively, so the state after
merging files batch by batch equals the state computed at once. Lines are reduced
per payment and file first, so a payment with very many lines does not meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import nan_to_null
from fxcorridor.operators.joins import broadcast_if_small

# Line values that settle which of several lines of a payment in one file counts:
# the first one in ascending order, null and NaN last.
TIE_COLUMNS = ("status", "dateprocessed", "s_fx", "r_fx", "s_amount_s_fx",
               "client_fx_rate", "sender_id", "r_amount_r_fx")
_NUMBERS = ("s_amount_s_fx", "client_fx_rate", "r_amount_r_fx")

# Columns of the current line kept in the payment state table.
STATE_LINE_COLUMNS = ("source_file", "status", "s_fx", "r_fx", "dateprocessed",
                      "s_amount_s_fx", "client_fx_rate")


def with_file_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the file's ``received_at`` and the file ordering struct ``file_order``.

    The manifest is joined on ``source_file``. It grows with partners and
    days, not lines, and is broadcast while its row count stays within the
    checked bound; beyond it the join shuffles, and AQE splits the partition
    of a file that holds a large share of the lines.
    """
    f = broadcast_if_small(files.select(F.col("file_name").alias("source_file"), "received_at"))
    return lines.join(f, "source_file", "left").withColumn("file_order", F.struct("received_at", "source_file"))


def _value(column: str) -> Column:
    return nan_to_null(column) if column in _NUMBERS else F.col(column)


def _line_of_file(columns: Sequence[str]) -> Column:
    """Aggregate: the given columns of the line that counts among a payment's lines in one file."""
    order = [part for c in TIE_COLUMNS for part in (_value(c).isNull(), _value(c))]
    return F.min_by(F.struct(*columns), F.struct(*[part.alias(f"_{k}") for k, part in enumerate(order)]))


def current_lines(ordered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per ``txn_id``, the given columns of its line in its latest file."""
    per_file = ordered.groupBy("txn_id", "file_order").agg(_line_of_file(columns).alias("cur"))
    return per_file.groupBy("txn_id").agg(F.max_by("cur", "file_order").alias("cur")).select("txn_id", "cur.*")


def _first_values(value: Callable[[str], Column]) -> Column:
    """Aggregate: ``cur`` of the line that counts among a payment's lines in one file.

    The smallest struct of values is the line itself, so nothing is held or shuffled
    beside it. Lines that differ only in other columns give the same ``cur``."""
    columns = [c for c in TIE_COLUMNS if c in STATE_LINE_COLUMNS]
    first = F.min(F.struct(*[part for c in columns for part in (value(c).isNull().alias(f"no_{c}"), value(c).alias(c))]))
    return F.struct("source_file", *[first[c].alias(c) for c in STATE_LINE_COLUMNS if c != "source_file"])


def file_partials(lines: DataFrame, *more_keys: str) -> DataFrame:
    """State of each payment within each file, which needs no manifest: lines of
    one file are ordered by their values alone.

    A file seldom repeats a payment. Grouping lines before the shuffle would sort each
    scanned block for next to nothing, so they are shuffled as they are; a payment id
    with very many lines is still spread by file."""
    needed = lines.select("txn_id", *STATE_LINE_COLUMNS, *more_keys)
    return needed.repartition("txn_id", "source_file").groupBy("txn_id", "source_file", *more_keys).agg(
        _first_values(_value).alias("cur"), F.count("*").alias("line_count"))


def merge_parts_of_files(partials: DataFrame) -> DataFrame:
    """One state per payment and file from the states of parts of its lines."""
    return partials.repartition("txn_id", "source_file").groupBy("txn_id", "source_file").agg(
        _first_values(lambda c: F.col(f"cur.{c}")).alias("cur"), F.sum("line_count").alias("line_count"))


def state_partials(ordered: DataFrame) -> DataFrame:
    """Mergeable per-payment state of all lines of a set of files."""
    file_order = F.struct("received_at", "source_file")
    return merge_partials(file_partials(ordered, "received_at").select(
        "txn_id", "cur", file_order.alias("cur_order"), file_order.alias("first_order"), "line_count"))


def merge_file_partials(partials: DataFrame, files: DataFrame) -> DataFrame:
    """One state row per payment from its states per file, with the files in the
    order that the manifest ``files`` gives now."""
    placed = with_file_order(partials, files)
    return merge_partials(placed.select("txn_id", "cur", F.col("file_order").alias("cur_order"),
                                        F.col("file_order").alias("first_order"), "line_count"))


def merge_state(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two mergeable states (or a state and new partials)."""
    return merge_partials(a.unionByName(b))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine any number of stacked partial states into one row per payment.

    A payment has at most one row for each batch or file, so grouping the rows before the
    shuffle would sort them for next to nothing. Most payments are in one file only; their
    first file is not sent beside the current one."""
    first = F.when(F.col("first_order") != F.col("cur_order"), F.col("first_order"))
    moved = partials.select("txn_id", "cur", F.col("cur_order.received_at").alias("received_at"),
                            first.alias("first_order"), "line_count").repartition("txn_id")
    order = F.struct("received_at", F.col("cur.source_file").alias("source_file"))
    last = F.max(F.struct("received_at", "cur"))  # cur begins with the file's name
    return moved.groupBy("txn_id").agg(
        last["cur"].alias("cur"),
        F.max(order).alias("cur_order"),
        F.min(F.coalesce("first_order", order)).alias("first_order"),
        F.sum("line_count").alias("line_count"),
    )


def state_view(state: DataFrame) -> DataFrame:
    """The state table as reported: one row per payment."""
    return state.select(
        "txn_id", *[F.col(f"cur.{c}").alias(c) for c in STATE_LINE_COLUMNS],
        F.col("first_order.source_file").alias("first_file"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


def first_and_final_status(per_file: DataFrame) -> DataFrame:
    """Per payment: status in its earliest and in its latest file."""
    order = F.struct("received_at", "source_file")
    return per_file.groupBy("txn_id").agg(
        F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("final_status"),
    )


def file_statuses(ordered: DataFrame) -> DataFrame:
    """One status per payment and file: the smallest text when the file's
    lines differ, null only when all are null."""
    return ordered.groupBy("txn_id", "source_file", "received_at").agg(F.min("status").alias("status"))


def status_versions(per_file: DataFrame) -> DataFrame:
    """Collapse a payment's per-file statuses into versions.

    A version starts at the first file and at each file whose status differs
    from the previous file's (null equal to null). The window runs per payment
    over its files only, a group bounded by the number of files.
    """
    order = Window.partitionBy("txn_id").orderBy("received_at", "source_file")
    marked = per_file.withColumn("prev_status", F.lag("status").over(order)).withColumn(
        "row_no", F.row_number().over(order))
    starts = marked.where((F.col("row_no") == 1) | ~F.col("status").eqNullSafe(F.col("prev_status")))
    nxt = Window.partitionBy("txn_id").orderBy("received_at", "source_file")
    return starts.select(
        "txn_id",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(nxt).alias("valid_to"),
        "status", "source_file",
        F.lead("received_at").over(nxt).isNull().alias("is_current"),
    )
