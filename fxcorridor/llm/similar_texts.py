"""Join texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from chosen paths: a text goes into a bucket for each of a few
shingles sampled from its own set, by a rule that all texts share, and each bucket is
split again and again in the same way. Similar texts sample mostly the same shingles,
so they stay together on some path; others part. Repeated runs bring the chance of
missing a pair below the wanted bound. Buckets are then compared in full by sketches,
and the groups so found exactly, on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.components import connected_components
from fxcorridor.llm.hashing import TextBatch, scramble, text_batches, window_hashes
from fxcorridor.llm.similar_groups import classes_within_groups, links_within_buckets, links_within_groups, with_group
from fxcorridor.llm.storage import MAX_NARROW_ROWS, small_side, stored

SHINGLE_WORDS = 5
PERCENT = 80
RECALL = 0.9995
# Shingles that a text samples at each split, on average.
BRANCHES = 1.6
SPLITS = 3
SKETCH_BITS = 256
MOST_SHINGLES = 500_000  # drawn from at a time
_SET_BITS = 48  # bits of a shingle's hash; those above hold the text's place in its batch


def runs_for(recall: float, similarity: float, branches: float = BRANCHES, splits: int = SPLITS) -> int:
    """Runs after which a pair of the given similarity has stayed together through
    all splits at least once, with probability ``recall``."""
    missed = 0.0
    for _ in range(splits):
        missed = math.exp(-branches * similarity * (1 - missed))
    return math.ceil(math.log(1 - recall) / math.log(missed))


def shingle_sets(texts: TextBatch, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ordered by text and hash, and the bounds
    of each text's part. A shorter text has one shingle of all its words."""
    words, _, _, bounds = texts.words()
    count = len(bounds) - 1
    windows = window_hashes(words, width)
    text = np.repeat(np.arange(count), np.diff(bounds))
    inside = np.arange(len(windows)) + width <= bounds[text[:len(windows)] + 1]
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < width))
    whole = np.array([np.bitwise_xor.reduce(scramble(words[bounds[i]:bounds[i + 1]]
                     + np.arange(bounds[i + 1] - bounds[i], dtype=np.uint64))) for i in short], np.uint64)
    owner = np.r_[text[:len(windows)][inside], short].astype(np.uint64)
    shift = np.uint64(64 - _SET_BITS)
    marked = np.unique((owner << np.uint64(_SET_BITS)) | (np.r_[windows[inside], whole] >> shift))
    return marked & np.uint64((1 << _SET_BITS) - 1), np.searchsorted(marked >> np.uint64(_SET_BITS), np.arange(count + 1))


def chosen_buckets(shingles: np.ndarray, bounds: np.ndarray, runs: int, branches: float = BRANCHES,
                   splits: int = SPLITS) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every path that the texts take."""
    sizes = np.diff(bounds)
    chance = np.minimum(branches / np.maximum(sizes, 1), 1.0) * float(2**53)
    text = np.tile(np.arange(len(sizes)), runs)
    path = scramble(np.repeat(np.arange(1, runs + 1, dtype=np.uint64), len(sizes)))
    for _ in range(splits):
        texts, paths = [], []
        # Few enough shingles at a time, so that long texts do not fill the memory.
        parts = np.flatnonzero(np.diff(np.cumsum(sizes[text]) // MOST_SHINGLES)) + 1
        for of, along in zip(np.split(text, parts), np.split(path, parts)):
            count = sizes[of]
            node = np.repeat(np.arange(len(of)), count)
            at = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count) + bounds[of][node]
            drawn = scramble(shingles[at] + along[node])
            taken = np.flatnonzero((drawn >> np.uint64(11)) < chance[of][node])
            texts.append(of[node[taken]])
            paths.append(scramble(drawn[taken]))
        text, path = np.concatenate(texts or [text]), np.concatenate(paths or [path])
    return text, path


def sketches(shingles: np.ndarray, bounds: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """One bit of the least shingle of each of ``bits`` hash ranges, eight to a byte.
    Empty ranges hold 0, so small sets look more alike than they are, never less."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = text * bits + (shingles * np.uint64(bits) >> np.uint64(_SET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(place)])
    made = np.zeros((len(bounds) - 1) * bits, np.uint8)
    made[place[first]] = (scramble(shingles[first]) >> np.uint64(40)).astype(np.uint8) & 1
    return np.packbits(made.reshape(-1, bits), axis=1)


def _describe(runs: int):
    """Set hash, size, buckets and sketch of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches, 2):
            shingles, bounds = shingle_sets(texts)
            total = np.r_[np.uint64(0), np.cumsum(scramble(shingles + np.uint64(1)))]
            text, bucket = chosen_buckets(shingles, bounds, runs)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(len(rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(1), pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket[order].view(np.int64))),
                pa.array([row.tobytes() for row in sketches(shingles, bounds)], pa.binary())],
                ["doc_id", "text_key", "set_hash", "set_size", "buckets", "bits"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_batches(batches, 1):
        shingles, bounds = shingle_sets(texts)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(
            pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))], ["text_id", "shingles"])


def _classified(documents: DataFrame, percent: int, recall: float, count_links: bool) -> DataFrame:
    """Rows (doc_id, text_key, class, class_id, n_links) for every row of ``documents``."""
    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    described = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), key, "text").mapInArrow(
        _describe(runs_for(recall, percent / 100)),
        "doc_id long, text_key long, set_hash long, set_size long, buckets array<long>, bits binary"), "described")
    # Documents with equal sets are one text from here on; one document stands for it.
    one = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    texts = stored(described.groupBy("set_hash", "set_size").agg(
        one.alias("one"), F.count("*").alias("copies"), F.any_value("buckets").alias("buckets"), F.any_value("bits").alias("bits"))
        .select(F.xxhash64("set_hash", "set_size").alias("text_id"), "set_hash", "set_size", "copies", "buckets", "bits",
                F.col("one.doc_id").alias("doc_id"), F.col("one.text_key").alias("text_key")), "texts")
    members = with_group(texts.select("text_id", "set_size", "copies", "doc_id", "text_key"), links_within_buckets(texts))
    originals = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), key, "text")
                 .join(small_side(members.select("text_id", "doc_id", "text_key"), MAX_NARROW_ROWS), ["doc_id", "text_key"])
                 .select("text_id", "text").distinct())
    sets = originals.mapInArrow(_sets, "text_id long, shingles array<long>")
    if count_links:
        compared = links_within_groups(members, sets, percent)
        classes = connected_components(compared.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
        links = compared.groupBy("text_id").agg(F.sum("links").alias("links"))
    else:
        classes = classes_within_groups(members, sets, percent)
        links = members.select("text_id", F.lit(None).cast("long").alias("links"))
    known = stored(texts.select("text_id", "set_hash", "set_size", "copies", "doc_id").join(links, "text_id", "left")
                   .join(classes.toDF("text_id", "class"), "text_id", "left")
                   .withColumn("class", F.coalesce("class", "text_id")), "text_classes")
    least = known.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    known = stored(known.join(least, "class").select("set_hash", "set_size", "class", "class_id",
                                                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "known")
    return described.select("doc_id", "text_key", "set_hash", "set_size").join(known, ["set_hash", "set_size"])


def similar_text_classes(documents: DataFrame, percent: int = PERCENT, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the common part of their shingle sets is ``percent`` of
    the union or more; classes are what links connect. Returns one row per input row:
    doc_id, class_id (the least doc_id of the class) and n_links (the other documents it
    is linked with, equal ones included). Texts without words, null ones among them,
    count as equal to each other. Words keep their case and punctuation. Rows may share a
    doc_id or lack one; each is judged by its own text. An empty table gives no rows.
    """
    return _classified(documents, percent, recall, True).select("doc_id", "class_id", "n_links")


def one_text_per_class(documents: DataFrame, percent: int = PERCENT, recall: float = RECALL) -> DataFrame:
    """The rows of ``documents`` without near copies: of each class, one row with the
    least doc_id stays, null counting as the greatest. Rows that share a doc_id but
    belong to different classes all stay."""
    row = ["doc_id", "text_key"]
    rows = stored(_classified(documents, percent, recall, False).groupBy("class", *row).agg(F.count("*").alias("rows")), "row_classes")
    first = rows.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), *row)).alias("first"))
    marked = rows.join(first, "class").select(*row, "rows", F.expr("doc_id <=> first.doc_id and text_key = first.text_key").alias("stays"))
    # Most rows stay as they are. Only the others are looked up.
    changed = stored(marked.filter("not stays or rows > 1").select(*[F.col(name).alias(f"_{name}") for name in row], "stays"), "changed_rows")
    keyed = documents.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_text_key"))
    kept = keyed.join(small_side(changed, MAX_NARROW_ROWS), same, "left_anti")
    repeated = keyed.join(small_side(changed.filter("stays"), MAX_NARROW_ROWS), same, "left_semi").dropDuplicates(["doc_id", "_key"])
    return kept.unionByName(repeated).select(*documents.columns)
