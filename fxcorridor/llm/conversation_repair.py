"""Repair the turn structure of conversations with as few edits as possible.

A well-formed conversation has an optional system turn, then pairs of user and
assistant turns. Blank and repeated turns go; others are kept, get the other role, or
go as well; missing turns are inserted empty.

The cheapest edits follow from a walk over each conversation from its last turn to its
first, which only carries four costs from one Arrow batch to the next. The best edit
in each state fits in one byte per turn. These bytes are written to a table instead of
being held in memory, so conversations of any length can be walked forwards again,
where the edits are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.storage import stored

# States: nothing yet, after a system, a user and an assistant turn.
EDITS = "DIKR"  # delete, insert, keep, change the role; in the order that settles ties
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
NEXT_STATE = (2, 2, 3, 2)
NEXT_ROLE = ("user", "user", "assistant", "user")
KEPT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COSTS_AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = float("inf")

_BLANK = r"[\x20\x09-\x0D]"
EDITED = ("conv_id long, turn long, old_role string, fault string, edit string, role string, text string, closes boolean")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def best_edits(initial: str, truncated: bool, after: tuple) -> tuple[int, tuple]:
    """Best edit in each state before a turn, two bits each, and the costs from there
    to the end, given the costs ``after`` it."""
    extra = TRUNCATED * truncated
    ways = []
    for state in range(4):
        keep = KEPT_STATE.get((state, initial))
        ways.append([DELETE + after[state], NEVER, NEVER if keep is None else extra + after[keep],
                     RENAME + extra + after[NEXT_STATE[state]]])
    plain = [min(way) for way in ways]
    paired = [min(plain[2], INSERT + plain[3]), min(plain[3], INSERT + plain[2])]
    costs = (min(plain[0], INSERT + paired[0]), min(plain[1], INSERT + paired[0]), *paired)
    packed = 0
    for state in range(4):
        ways[state][1] = INSERT + costs[NEXT_STATE[state]]
        packed |= ways[state].index(costs[state]) << 2 * state
    return packed, costs


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over turns from last to first."""
    current, costs = object(), COSTS_AT_END
    for batch in batches:
        chosen = []
        for conversation, initial, truncated in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "initial", "truncated"))):
            if conversation != current:
                current, costs = conversation, COSTS_AT_END
            packed, costs = best_edits(initial, truncated, costs)
            chosen.append(packed)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), pa.array(chosen, pa.int16())],
                                         ["conv_id", "place", "chosen"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over turns from first to last, each preceded by its chosen edits if it has any."""
    names = ["conv_id", "turn", "old_role", "fault", "edit", "role", "text", "closes"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 5, pa.bool_()]
    current, state, chosen = None, 0, None

    def end() -> Iterator[tuple]:
        last = state
        while last in (1, 2):
            yield current[0], None, None, None, "I", NEXT_ROLE[last], "", False
            last = NEXT_STATE[last]
        yield current[0], None, None, None, None, None, None, True

    for batch in batches:
        out = []
        for conversation, turn, role, text, fault, edits in zip(*(column.to_pylist() for column in batch.columns[:6])):
            if current != (conversation,):
                if current:
                    out += end()
                current, state, chosen = (conversation,), 0, None
            if edits is not None:
                chosen = edits
                continue
            if chosen is None:
                out.append((conversation, turn, role, "blank" if fault == "blank" else "duplicate", "D", None, None, False))
                continue
            while (edit := EDITS[chosen >> 2 * state & 3]) == "I":
                out.append((conversation, None, None, None, "I", NEXT_ROLE[state], "", False))
                state = NEXT_STATE[state]
            if edit == "D":
                role_now = text = None
            elif edit == "K":
                role_now, state = role, KEPT_STATE[state, role[:1]]
            else:
                role_now, state = NEXT_ROLE[state], NEXT_STATE[state]
            out.append((conversation, turn, role, fault, edit, role_now, text, False))
            chosen = None
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*out) if out else [()] * 8, types)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*end()), types)], names)


def _edited(conversations: DataFrame) -> DataFrame:
    """All edits, in order; a conversation lies in one partition and ends with a row that ``closes`` it."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    last = F.regexp_extract(F.col("text"), rf"([^\x20\x09-\x0D]){_BLANK}*\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    placed = stored(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                         role.alias("role"), text.alias("text"))
                    .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                    .withColumn("place", F.monotonically_increasing_id()).withColumn("fault", fault), "turns")
    # Of equal turns the first one counts; the others are deleted anyway.
    first = (placed.withColumn("words", F.md5("text")).filter("fault is null or fault <> 'blank'")
             .groupBy("conv_id", "role", "words").agg(F.min("place").alias("place"), F.any_value("fault").alias("fault")))
    chosen = stored(first.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), F.col("fault").isNotNull().alias("truncated"))
                    .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
                    .mapInArrow(_choose, "conv_id long, place long, chosen short"), "chosen_edits")
    nothing = F.lit(None).cast("string")
    turns = placed.select("conv_id", "turn", "role", "text", "fault", F.lit(None).cast("short").alias("chosen"), "place")
    before = chosen.select("conv_id", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"),
                           nothing.alias("fault"), "chosen", "place")
    return (turns.unionByName(before).repartition("conv_id").sortWithinPartitions("conv_id", "place", F.col("chosen").isNull())
            .mapInArrow(_edit, EDITED))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of the repaired ``conversations`` and every deleted one, with its edit.

    Returns conv_id, turn (null if inserted), old_role, fault (blank, duplicate,
    truncated or null), edit (K kept, R changed role, D deleted, I inserted), role and
    text (null if deleted). Turns are taken by turn, null first, then role and text.
    A null role or text counts as one space, a null conv_id as a conversation of its
    own. An empty table gives no rows.
    """
    return _edited(conversations).filter("not closes").drop("closes")


class ConversationReport:
    """Counts, edits and digest of one conversation, turn by turn."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.distinct = 0
        self.first = self.last = self.before = None
        self.audit, self.digest, self.started = bytearray(), sha256(), False

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if fault:
            self.faults[fault] += 1
        if old_role is not None:
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if role is not None:
            self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = ConversationReport()
    for batch in batches:
        done = []
        for conversation, *edit, closes in zip(*(column.to_pylist() for column in batch.columns)):
            if closes:
                done.append((conversation, *report.row()))
                report = ConversationReport()
            else:
                report.add(*edit)
        types = [*[pa.int64()] * 7, pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*done) if done else [()] * 9, types)],
                                         [field.split(" ")[0] for field in REPORT.split(", ")])


def repair_report(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """One row for each conv_id of ``expected``: what was wrong and how it was repaired.

    gaps counts turn numbers that are missing between the first and the last, blank,
    duplicate and truncated the turns with that fault, illegal the neighbours whose roles
    may not follow each other, all before the repair. cost and audit are the edits' cost
    and initials, repaired_sha256 the digest of the repaired turns. A conversation
    without turns has zeros, an empty audit and the digest of nothing.
    """
    reports = stored(_edited(conversations).mapInArrow(_report, REPORT), "repair_reports")
    ids = expected.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    joined = ids.alias("ids").join(reports.alias("found"), F.expr("ids.conv_id <=> found.conv_id"), "left")
    empty = ConversationReport().row()
    names = reports.columns[1:]
    return joined.select("ids.conv_id", *[F.coalesce(F.col(f"found.{name}"), F.lit(value)).alias(name) for name, value in zip(names, empty)])
