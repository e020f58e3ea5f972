"""Near copies among documents by HyperMinHash sketches and exact confirmation.

A document is the set of its two-word shingles. Its sketch has one register per
bucket of hash values. A register holds how many zeros the least hash of its bucket
begins with and the bits after the first one, in two bytes. Documents that agree in
all registers of some band are candidates. One bit of each register then estimates
their similarity, corrected for bits that agree by chance, and sorts out
documents that only share common phrases. What remains forms groups in which links
are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.hashing import TextBatch, scramble, text_batches, window_hashes
from fxcorridor.llm.similar_groups import classes_within_groups, links_within_buckets, with_group
from fxcorridor.llm.similar_texts import shingle_sets
from fxcorridor.llm.storage import MAX_NARROW_ROWS, small_side, stored

SHINGLE_WORDS = 2
PERCENT = 80
# 48 bands of 7 registers miss a pair of similarity 0.8 once in 80,000 times.
BANDS, BAND_REGISTERS = 48, 7
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
ROUNDS = 16

_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_LOWER_CASE = (np.arange(256) + 32 * _UPPER).astype(np.uint8)
_NONE = np.uint64(2**64 - 1)


def least_hashes(shingles: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The least hash in each register of each set, one row per set.

    In every round each shingle falls into one register, and the first round that
    reaches a register fills it. Registers still empty after the last round take
    the least hash over the whole set. So any register of two sets agrees with a
    probability equal to their similarity, however small the sets are.
    """
    sizes, count = np.diff(bounds), len(bounds) - 1
    least = np.full(count * registers, _NONE)
    text = np.repeat(np.arange(count), sizes)
    for turn in range(1, ROUNDS + 1):
        drawn = scramble(shingles + np.uint64(turn << 48))
        place = text * registers + (drawn % np.uint64(registers)).astype(np.int64)
        free = least[place] == _NONE
        np.minimum.at(least, place[free], scramble(drawn[free]) >> np.uint64(1))
        unfinished = (least.reshape(count, registers) == _NONE).any(1)[text]
        if not unfinished.all():
            shingles, text = shingles[unfinished], text[unfinished]
        if not len(text):
            break
    left = np.flatnonzero(least == _NONE)
    starts, ends = np.searchsorted(text, (left // registers, left // registers + 1), side="left")
    left, starts, number = left[ends > starts], starts[ends > starts], (ends - starts)[ends > starts]
    for some in np.array_split(np.arange(len(left)), 1 + number.sum() // 2_000_000):
        if len(some):
            first = np.cumsum(number[some]) - number[some]
            at = np.arange(number[some].sum()) + np.repeat(starts[some] - first, number[some])
            seed = scramble((left[some] % registers + 1).astype(np.uint64))
            drawn = scramble(shingles[at] ^ np.repeat(seed, number[some])) >> np.uint64(1)
            least[left[some]] = np.minimum.reduceat(drawn, first)
    return least.reshape(count, registers)


def compress(least: np.ndarray) -> np.ndarray:
    """Registers of two bytes: the leading zeros and the first bits after them."""
    length = np.frexp(least.astype(np.float64))[1].astype(np.uint64)  # bits without leading zeros
    zeros = np.minimum(64 - length, 63)
    mantissa = (least << np.minimum(64 - length + 1, 63)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band of each document."""
    bands = registers.reshape(-1, BAND_REGISTERS).astype(np.uint64) + np.uint64(1)
    number = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), len(registers))
    return scramble(scramble(window_hashes(bands.ravel(), BAND_REGISTERS)[::BAND_REGISTERS]) + number).reshape(-1, BANDS)


def register_bits(registers: np.ndarray) -> np.ndarray:
    """One evenly spread bit of each register, eight to a byte."""
    return np.packbits((scramble(registers.astype(np.uint64) + np.uint64(1)) >> np.uint64(40)).astype(np.uint8) & 1, axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_batches(batches, 1):
        shingles, bounds = shingle_sets(TextBatch(_LOWER_CASE[texts.data], texts.bounds), SHINGLE_WORDS)
        total = np.r_[np.uint64(0), np.cumsum(scramble(shingles + np.uint64(1)))]
        registers = compress(least_hashes(shingles, bounds))
        keys = band_keys(registers).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            rows.column(0), pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)), pa.array(np.diff(bounds)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel())),
            pa.array([row.tobytes() for row in register_bits(registers)], pa.binary())],
            ["doc_id", "set_hash", "set_size", "buckets", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_batches(batches, 1):
        shingles, bounds = shingle_sets(TextBatch(_LOWER_CASE[texts.data], texts.bounds), SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(
            pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))], ["text_id", "shingles"])


def near_copy_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The component of near copies that each document belongs to.

    Two documents are linked if their common shingles are ``percent`` of all their
    shingles or more; A-Z count as a-z, and a text with fewer words than a shingle is
    one shingle. Returns one row per input row: doc_id, n_shingles, component_id (the
    least doc_id that links lead to, its own included) and kept (whether it is that
    one). Null, empty and blank texts have no shingles and are linked with nothing;
    rows without a doc_id take no part, and are kept. Repeated rows are one document.
    An empty table gives an empty result.
    """
    described = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _describe, "doc_id long, set_hash long, set_size long, buckets array<long>, bits binary"), "described")
    # Documents with equal sets are one text from here on.
    texts = stored(described.filter("set_size > 0 and doc_id is not null").groupBy("set_hash", "set_size").agg(
        F.min("doc_id").alias("text_id"), F.any_value("buckets").alias("buckets"), F.any_value("bits").alias("bits")), "texts")
    members = with_group(texts.select("text_id", "set_size"), links_within_buckets(texts))
    originals = documents.select(F.col("doc_id").cast("long").alias("text_id"), "text").join(
        small_side(members.select("text_id"), MAX_NARROW_ROWS), "text_id", "left_semi").distinct()
    sets = originals.mapInArrow(_sets, "text_id long, shingles array<long>")
    classes = classes_within_groups(members, sets, percent).toDF("text_id", "component_id")
    known = texts.select("set_hash", "set_size", "text_id").join(classes, "text_id", "left").select(
        "set_hash", "set_size", F.coalesce("component_id", "text_id").alias("component_id"))
    component = F.when((F.col("set_size") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return (described.select("doc_id", "set_hash", "set_size").join(known, ["set_hash", "set_size"], "left")
            .select("doc_id", F.col("set_size").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
