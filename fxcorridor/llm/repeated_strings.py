"""Remove every byte that lies in a long string found more than once.

Rolling-hash triggers cut texts into phrases at places that depend only on the
content nearby, so equal strings are cut alike wherever they stand. A phrase
owns the string starts that lead to its trigger:

* every string it owns contains its core, so a core found once settles them all;
* if all the bytes it spans are found again, cut the same way, so are all its strings;
* only at the edges of repeated passages are smaller blocks, and in the end
  single strings, hashed and counted in the same way.

So the work on single strings grows with the number of edges, not with the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.hashing import TextBatch, scramble, sliding_minimum, text_batches
from fxcorridor.llm.storage import small_side, stored

WIDTH = 200
# Unsettled phrases are looked at in blocks of so many string starts, and in the end one by one.
BLOCK_STARTS = (10, 1)
_SEEN = 8  # bytes that decide on a trigger


class Phrases:
    """Phrases of the texts in ``batch``: each owns ``count`` string starts from
    ``first`` on and has its trigger at ``trigger``."""

    def __init__(self, batch: TextBatch, width: int):
        self.batch, self.width = batch, width
        self.reach = width // 2  # a trigger lies this near behind each start it owns
        bounds, size = batch.bounds, len(batch.data)
        lengths = np.maximum(np.diff(bounds) - width + 1, 0)
        self.text = self.first = self.trigger = self.count = np.zeros(0, np.int64)
        if not lengths.sum():
            return
        grams = np.lib.stride_tricks.sliding_window_view(batch.data, _SEEN).copy().view("<u8").ravel()
        place_bits = int(size).bit_length()
        mask = np.uint64((1 << place_bits) - 1)
        # The least hash in reach is the trigger; its place in the low bits lets the first of equals win.
        marks = (scramble(grams) & ~mask) | np.arange(len(grams), dtype=np.uint64)
        least = (sliding_minimum(marks, self.reach) & mask).astype(np.int64)
        text = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + bounds[text]
        trigger = least[starts]
        new = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])])
        self.text, self.first, self.trigger = text[new], starts[new], trigger[new]
        self.count = np.diff(np.r_[new, len(text)])

    def cores(self) -> np.ndarray:
        """Hash of the bytes from the trigger on that every owned string contains."""
        return self.batch.substring_hashes(self.trigger, self.trigger + self.width - self.reach + 1)


UNITS = "key long, core long, span long, first int, count int, lead int"


def _units(keys: np.ndarray, cores: np.ndarray, whole: np.ndarray, first: np.ndarray, count: np.ndarray,
           lead: np.ndarray) -> pa.RecordBatch:
    """Rows of UNITS: ``count`` string starts from ``first`` on, with the trigger
    ``lead`` bytes later. ``core`` is the hash of the bytes in all those strings;
    ``span`` that of the bytes in any, and of where the strings lie in them."""
    spans = scramble(whole + lead.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(cores.view(np.int64)), pa.array(spans.view(np.int64)),
         *(pa.array(x.astype(np.int32)) for x in (first, count, lead))], ["key", "core", "span", "first", "count", "lead"])


def _lists(values: np.ndarray, owner: np.ndarray, owners: int) -> pa.ListArray:
    """One list per owner of its ``values``; ``owner`` is sorted."""
    bounds = np.searchsorted(owner, np.arange(owners + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def _core_lists(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches, 1):
            phrases = Phrases(texts, width)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), _lists(phrases.cores().view(np.int64), phrases.text, len(rows))], ["key", "cores"])
    return run


def _repeated_phrases(width: int):
    """The phrases of each text whose core is in its list of repeated cores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches, 1):
            phrases, listed = Phrases(texts, width), rows.column(2)
            cores = phrases.cores().view(np.int64)
            keep = np.flatnonzero(np.isin(cores, listed.flatten().to_numpy(zero_copy_only=False)))
            keys = rows.column(0).to_numpy(zero_copy_only=False)
            text = phrases.text[keep]
            whole = texts.substring_hashes(phrases.first[keep], phrases.first[keep] + phrases.count[keep] - 1 + width)
            yield _units(keys[text], cores[keep], whole, phrases.first[keep] - texts.bounds[text], phrases.count[keep],
                         phrases.trigger[keep] - phrases.first[keep])
    return run


def _blocks(width: int, step: int):
    """The listed phrases in blocks of ``step`` string starts, counted from their
    triggers, so that equal strings fall into equal blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches, 1):
            listed = rows.column(2)
            of = np.repeat(np.arange(len(rows)), np.diff(listed.offsets.to_numpy()))
            first, count, lead = (listed.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
            nearest = (lead - count + 1) // step
            blocks = lead // step - nearest + 1
            block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks) + np.repeat(nearest, blocks)
            of, first, count, lead = (np.repeat(x, blocks) for x in (of, first, count, lead))
            trigger = first + lead
            high = np.minimum(first + count - 1, trigger - block * step)
            low = np.maximum(first, trigger - block * step - step + 1)
            begin = texts.bounds[of]
            core = trigger - block * step + begin
            whole = texts.substring_hashes(low + begin, high + width + begin)
            keys = rows.column(0).to_numpy(zero_copy_only=False)
            yield _units(keys[of], texts.substring_hashes(core, core - step + 1 + width), whole,
                         low, high - low + 1, trigger - low)
    return run


def _cut(width: int):
    """Each text without the bytes of the strings that start in its listed runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                raw, kept, end, spans = text.encode(), [], 0, 0
                for first, count in sorted((r["first"], r["count"]) for r in runs):
                    if first > end or not spans:
                        kept.append(raw[end:first])
                        spans += 1
                    end = max(end, first + count - 1 + width)
                rest = b"".join([*kept, raw[end:]])
                out.append((doc_id, len(raw), len(raw) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
            kinds = (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)] if out else
                                             [pa.array([], t) for t in kinds],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def _settle(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs of string starts all of whose strings are found again, and one
    unit for each span that has to be looked at string by string: those that
    share a core with other spans, if not all of them are found again."""
    spans = stored(units.groupBy("span").agg(
        F.count("*").alias("found"), *[F.any_value(c).alias(c) for c in ("key", "core", "first", "count", "lead")]), "spans")
    again = units.select("span", "key", "first", "count").join(spans.filter("found > 1").select("span"), "span")
    mixed = spans.groupBy("core").agg(F.count("*").alias("spans"), F.count_if(F.col("found") == 1).alias("single"))
    return again.drop("span"), spans.join(mixed.filter("spans > 1 and single > 0").select("core"), "core")


def remove_repeated_strings(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut from every text each byte covered by a string of ``width`` bytes that
    also starts anywhere else, in the same or another text.

    Strings are judged on the input and never cross texts. Returns one row per
    input row: doc_id, n_bytes, n_removed, n_spans (maximal cut runs),
    kept_sha256 and kept (the remaining bytes, which may end inside a
    character). A null text counts as empty. Of repeated rows each is a place of
    its own, so all their strings go. Strings are compared by 64-bit hashes.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.xxhash64("doc_id", "text").alias("key"), "text", "doc_id")
    long_texts = texts.filter(F.octet_length("text") >= width)
    cores = stored(long_texts.select("key", "text").mapInArrow(_core_lists(width), "key long, cores array<long>"), "cores")
    each_core = cores.select("key", F.explode("cores").alias("core"))
    repeated = stored(each_core.groupBy("core").count().filter("count > 1").select("core"), "repeated_cores")
    listed = stored(each_core.join(repeated.hint("shuffle_hash"), "core").groupBy("key")
                    .agg(F.collect_set("core").alias("cores")), "texts_with_repeats")
    suspects = stored(long_texts.join(small_side(listed, lists="cores"), "key").select("key", "text", "cores", "doc_id"), "suspects")
    units = stored(suspects.select("key", "text", "cores").mapInArrow(_repeated_phrases(width), UNITS), "phrases")
    found, unsettled = _settle(units)
    whole_texts = suspects.select("key", "text").dropDuplicates(["key"])
    for step in BLOCK_STARTS:
        listed = unsettled.groupBy("key").agg(F.collect_list(F.struct("first", "count", "lead")).alias("runs"))
        units = stored(whole_texts.join(listed, "key").select("key", "text", "runs").mapInArrow(_blocks(width, step), UNITS),
                       f"blocks_of_{step}")
        more, unsettled = _settle(units)
        found = found.unionByName(more)
    runs = stored(found.groupBy("key")
                  .agg(F.collect_set(F.struct("first", "count")).alias("runs")), "runs")
    cut = suspects.join(runs, "key").select("doc_id", "text", "runs").mapInArrow(
        _cut(width), f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, "
                     "kept_sha256 string, kept binary")
    untouched = texts.join(small_side(runs.select("key")), "key", "left_anti").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"),
        F.col("text").cast("binary").alias("kept"))
    return untouched.unionByName(cut)
