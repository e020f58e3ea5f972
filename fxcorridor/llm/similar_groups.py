"""Similar sets among candidates: groups that may hold some, and exact classes within them.

Sets that share a bucket are candidates. One bit of each of their sketches' registers
tells which of them may be similar, and a bucket hands on fewer links than it has
members. What the links connect is a group. A group is compared in blocks of bounded size. Every block of a larger group also
holds the same few texts of that group, its hubs, so most classes already meet
across blocks. Only texts outside a group's largest class are then compared with
all others, so the work does not grow with the square of a group of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxcorridor.llm.components import connected_components
from fxcorridor.llm.storage import MAX_NARROW_ROWS, small_side, stored

# Estimated similarity from which two sets of a bucket come into one group. With 250
# bits or more, the estimate of a pair at 0.8 has a standard error below 0.04.
GROUPING = 0.6
BUCKET_TEXTS = 20_000
BLOCK_SHINGLES = 1_000_000
HUBS = 16

_BIT_COUNT = np.array([bin(value).count("1") for value in range(256)], np.uint8)


def estimated_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of sets by the bits of their registers, of which unlike ones agree in half."""
    return 1 - 2 * _BIT_COUNT[one ^ other].sum(-1, dtype=np.int64) / (8 * one.shape[-1])


def joining_links(bits: np.ndarray, grouping: float = GROUPING) -> list[tuple[int, int]]:
    """Links that connect all members of a bucket that may be similar, fewer than members."""
    like = estimated_similarity(bits[0], bits) >= grouping
    links = [(k, 0) for k in np.flatnonzero(like[1:]) + 1]
    group = np.where(like, 0, np.arange(len(bits)))
    for one in np.flatnonzero(~like):
        partners = np.flatnonzero(estimated_similarity(bits[one], bits) >= grouping)
        groups, first = np.unique(group[partners], return_index=True)
        links += [(one, partners[k]) for k, of in zip(first, groups) if of != group[one]]
        group[np.isin(group, groups)] = group[one]
    return links


def _join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column(0)
        values, bounds = members.flatten(), np.r_[0, np.cumsum(members.value_lengths().to_numpy())]
        texts = values.field("text_id").to_numpy()
        bits = np.frombuffer(b"".join(values.field("bits").to_pylist()), np.uint8).reshape(len(texts), -1)
        first = np.repeat(bounds[:-1], np.diff(bounds))
        like = estimated_similarity(bits, bits[first]) >= GROUPING
        simple = np.logical_and.reduceat(like, bounds[:-1])
        star = np.repeat(simple, np.diff(bounds))
        pairs = [np.stack([texts[star], texts[first[star]]], 1)]
        for k in np.flatnonzero(~simple):
            links = joining_links(bits[bounds[k]:bounds[k + 1]])
            if links:
                pairs.append(texts[bounds[k]:bounds[k + 1]][np.array(links)])
        found = np.concatenate(pairs)
        found = np.unique(np.sort(found[found[:, 0] != found[:, 1]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 1]), pa.array(found[:, 0])], ["a", "b"])


def _share(shares: str) -> Column:
    """One of so many equal shares that a text falls into."""
    return F.pmod(F.xxhash64("text_id"), F.col(shares)).cast("int")


def links_within_buckets(texts: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Links (a, b) that connect all texts which share a bucket and may be similar.

    ``texts`` is a stored table (text_id, buckets, bits). A bucket of more than
    ``bucket_texts`` texts is compared part by part."""
    placed = texts.select("text_id", F.explode("buckets").alias("bucket"))
    shared = stored(placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
                    .select("bucket", F.ceil(F.col("size") / bucket_texts).cast("int").alias("parts")), "shared_buckets")
    members = (texts.select("text_id", "bits", F.explode("buckets").alias("bucket"))
               .join(small_side(shared, MAX_NARROW_ROWS), "bucket")
               .withColumn("part", _share("parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
               .agg(F.collect_list(F.struct("text_id", "bits")).alias("members")))
    return stored(members.select("members").mapInArrow(_join_buckets, "a long, b long"), "candidate_links")


def with_group(texts: DataFrame, links: DataFrame) -> DataFrame:
    """The ``texts`` that ``links`` connect, each with its ``group``."""
    stars = connected_components(links)
    groups = stars.unionByName(stars.select(F.col("b").alias("a"), "b").distinct()).toDF("text_id", "group")
    return stored(groups.join(texts, "text_id"), "members")


def similar_classes(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with, directly or in steps.
    Two sets are linked if their common part is ``percent`` of their union or more.

    Walks from set to set. Each is compared with those not reached before, so close
    copies of one text take few comparisons.
    """
    sizes, count = np.diff(bounds), len(bounds) - 1
    _, tokens = np.unique(shingles, return_inverse=True)
    marked = np.zeros(len(shingles) + 1, bool)
    owner, token = np.repeat(np.arange(count), sizes), tokens
    root, open_sets = np.full(count, -1), count
    for first in range(count):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting:
            one = waiting.pop()
            open_now = np.count_nonzero(root < 0)
            if not open_now:
                break
            if 2 * open_now <= open_sets:
                keep = root[owner] < 0
                owner, token, open_sets = owner[keep], token[keep], open_now
            own = tokens[bounds[one]:bounds[one + 1]]
            marked[own] = True
            common = np.bincount(owner[marked[token]], minlength=count)
            marked[own] = False
            linked = np.flatnonzero((root < 0) & (100 * common >= percent * (sizes[one] + sizes - common)))
            root[linked] = first
            waiting += linked.tolist()
    return root


def linked_texts(shingles: np.ndarray, bounds: np.ndarray, copies: np.ndarray, side: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first one that it is linked with, directly or in steps, and the
    copies of all linked sets. With two sides, only sets of different sides are compared."""
    sizes, count = np.diff(bounds), len(bounds) - 1
    _, tokens = np.unique(shingles, return_inverse=True)
    marked, owner = np.zeros(len(shingles) + 1, bool), np.repeat(np.arange(count), sizes)
    two_sided = side.any() and not side.all()
    root, links = np.arange(count), np.zeros(count, np.int64)
    for one in range(count):
        own = tokens[bounds[one]:bounds[one + 1]]
        marked[own] = True
        common = np.bincount(owner[marked[tokens]], minlength=count)
        marked[own] = False
        linked = 100 * common >= percent * (sizes[one] + sizes - common)
        linked[one] = False
        if two_sided:
            linked &= side != side[one]
        links[one] = copies[linked].sum()
        joined = np.unique(root[linked])
        if len(joined) and (len(joined) > 1 or joined[0] != root[one]):
            joined = np.append(joined, root[one])
            root[np.isin(root, joined)] = joined.min()
    return root, links


def _count(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 3), np.int64)]
            for members in batch.column(0):
                texts, copies, side = (members.values.field(name).to_numpy(zero_copy_only=False) for name in ("text_id", "copies", "side"))
                sets = members.values.field("shingles")
                bounds = sets.offsets.to_numpy().astype(np.int64)
                root, links = linked_texts(sets.values.to_numpy()[bounds[0]:bounds[-1]], bounds - bounds[0], copies, side, percent)
                found.append(np.stack([texts, texts[root], links], 1))
            rows = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["text_id", "root", "links"])
    return run


def links_within_groups(members: DataFrame, sets: DataFrame, percent: int,
                        block_shingles: int = BLOCK_SHINGLES // 2) -> DataFrame:
    """Rows (text_id, root, links) for each text and each block that it was compared
    with: one text of its class there, and the copies of all texts it is linked with.

    ``members`` (group, text_id, set_size, copies) and ``sets`` are as for
    ``classes_within_groups``. Every two texts of a group are compared once.
    """
    counted = members.groupBy("group").agg(F.ceil(F.sum("set_size") / block_shingles).cast("int").alias("blocks"))
    pairs = (members.join(counted, "group").withColumn("block", _share("blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_id",
                     "copies", (F.col("block") > F.col("other")).alias("side")))
    blocks = (pairs.join(sets, "text_id").groupBy("group", "low", "high")
              .agg(F.collect_list(F.struct("text_id", "copies", "side", "shingles")).alias("members")))
    return stored(blocks.select("members").mapInArrow(_count(percent), "text_id long, root long, links long"), "links")


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for members in batch.column(0):
                texts = members.values.field("text_id").to_numpy()
                sets = members.values.field("shingles")
                bounds = sets.offsets.to_numpy().astype(np.int64)
                root = similar_classes(sets.values.to_numpy()[bounds[0]:bounds[-1]], bounds - bounds[0], percent)
                found.append(np.stack([texts, texts[root]], 1))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _links(blocks: DataFrame, keys: list[str], percent: int, name: str) -> DataFrame:
    members = blocks.groupBy(*keys).agg(F.collect_list(F.struct("text_id", "shingles")).alias("members"))
    return stored(members.select("members").mapInArrow(_compare(percent), "a long, b long"), name)


def classes_within_groups(members: DataFrame, sets: DataFrame, percent: int,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Rows (a, b): text a belongs to the class whose least text is b; texts that
    are linked with no other have no row.

    ``members`` is a stored table (group, text_id, set_size) whose groups hold all
    texts that may be similar; ``sets`` has one row (text_id, shingles) for each.
    """
    counted = members.groupBy("group").agg(F.ceil(F.sum("set_size") / block_shingles).cast("int").alias("blocks"))
    placed = stored(members.join(counted, "group").withColumn("block", _share("blocks")), "placed")
    large = placed.filter("blocks > 1")
    order = W.partitionBy("group").orderBy("part_order", "text_id")
    # The least of each hash range first, so that no task ranks a whole group.
    near = W.partitionBy("group", "block").orderBy("part_order", "text_id")
    hubs = (large.withColumn("part_order", F.xxhash64("text_id", F.lit("hub")))
            .withColumn("turn", F.row_number().over(near)).filter(F.col("turn") <= HUBS)
            .withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= HUBS)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("other <> block")
            .select("group", F.col("other").alias("block"), "text_id"))
    places = placed.select("group", "block", "text_id")
    several = not large.isEmpty()
    if several:
        places = places.unionByName(hubs)
    links = _links(places.join(sets, "text_id"), ["group", "block"], percent, "block_links")
    classes = connected_components(links)
    if not several:
        return classes

    labelled = stored(large.join(classes.toDF("text_id", "class"), "text_id", "left")
                      .withColumn("class", F.coalesce("class", "text_id")), "labelled")
    sizes = labelled.groupBy("group", "class").agg(F.count("*").alias("texts"))
    main = sizes.groupBy("group").agg(F.max(F.struct("texts", "class"))["class"].alias("main"))
    outside = labelled.join(main, "group").filter("class <> main")
    rests = outside.groupBy("group").agg(F.ceil(F.sum("set_size") / block_shingles).cast("int").alias("rests"))
    outside = stored(outside.join(rests, "group").withColumn("rest", _share("rests")), "outside")
    if outside.isEmpty():
        return classes
    each_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    each_rest = F.explode(F.sequence(F.lit(0), F.col("rests") - 1))
    pairs = (outside.withColumn("block", each_block).select("group", "block", "rest", "text_id")
             .unionByName(large.join(rests, "group").withColumn("rest", each_rest).select("group", "block", "rest", "text_id"))
             .distinct())
    more = _links(pairs.join(sets, "text_id"), ["group", "block", "rest"], percent, "outside_links")
    return connected_components(classes.unionByName(more))
