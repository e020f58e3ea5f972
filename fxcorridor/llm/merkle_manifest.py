"""Merkle manifest of a dataset: one digest for all rows, and a witness for each row.

Rows of a source are the leaves of a tree in which up to three neighbours make one
node; the roots of all sources form a tree of the same kind. A row's witness lists
the digests beside its path, so its owner can prove that the row belongs to the
dataset without the other rows.

Trees grow by appending. An open subtree carries the witnesses of its leaves so far,
and each sibling that completes a run extends them. Blocks of a tree grow side by
side; the roots of blocks are appended to the next tree above in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxcorridor.llm.storage import small_side, stored

ARITY = 3
BLOCK_LEVELS = 7  # a block holds up to 3 ** 7 = 2187 leaves
MOST_WITNESSES = 10_000  # of about 2 kB each, for a broadcast
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each written with its length in bytes, null as ``-``."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
               for v in values]
    return F.sha2(F.concat(*written), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The dataset's root as it follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """Digest of all digests of a witness, from the leaf's neighbours upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


class GrowingTree:
    """A tree of fixed height that takes one leaf after the other."""

    def __init__(self, levels: int):
        self.witnesses: list[list[tuple[str, str]]] = []
        # Of each level, the open run: digest, first and last leaf of each node.
        self._open: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        place = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (digest, place, place + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        self._open[level].append(node)
        if len(self._open[level]) == ARITY and level + 1 < len(self._open):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _, _ in run]
        for k, (_, first, end) in enumerate(run):
            beside = "".join(digests[:k]), "".join(digests[k + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(beside)
        self._add(level + 1, (sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def close(self) -> str:
        """Complete all open runs and return the root."""
        for level in range(len(self._open) - 1):
            if self._open[level]:
                self._complete(level)
        return self._open[-1][0][0]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each block with their witnesses and the block's root."""
    for batch in batches:
        trees, levels, blocks = batch.columns
        nodes = blocks.flatten()
        ends, before, after, names, roots = [0], [], [], [], []
        for name, height, members in zip(trees.to_pylist(), levels.to_pylist(), blocks):
            tree = GrowingTree(height)
            for digest in members.values.field("digest").to_pylist():
                tree.append(digest)
            root = tree.close()
            for witness in tree.witnesses:
                before += [pair[0] for pair in witness]
                after += [pair[1] for pair in witness]
                ends.append(len(before))
            names += [name] * len(tree.witnesses)
            roots += [root] * len(tree.witnesses)
        pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), nodes.field("place"), pa.array(roots, pa.string()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs), nodes.field("row")],
            ["tree", "place", "root", "witness", "row"])


def levels_above(nodes: Column, most: int) -> Column:
    """Levels that so many nodes of a tree need above them, ``most`` at most."""
    return sum((F.when(nodes > ARITY**level, 1).otherwise(0) for level in range(most)), F.lit(0))


def grow_trees(nodes: DataFrame, name: str, block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """All nodes with their witnesses (tree, place, witness, row), and the trees'
    roots (tree, root).

    ``nodes`` has rows (tree, place, digest, nodes, row): places count from 0, ``nodes``
    is the number of nodes in the tree, and ``row`` is a struct to be kept.
    """
    size = ARITY**block_levels
    block = F.floor(F.col("place") / size)
    blocks = nodes.groupBy("tree", block.alias("block")).agg(
        F.max(levels_above(F.col("nodes"), block_levels)).alias("levels"), F.max("nodes").alias("nodes"),
        F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
    schema = T.StructType([T.StructField("tree", T.StringType()), T.StructField("place", T.LongType()),
                           T.StructField("root", T.StringType()), T.StructField("witness", T.DataType.fromDDL(WITNESS)),
                           T.StructField("row", nodes.schema["row"].dataType)])
    grown = stored(blocks.select("tree", "levels", "members").mapInArrow(_grow, schema), f"{name}_witnesses")
    firsts = grown.filter(F.col("place") % size == 0).select(
        "tree", F.floor(F.col("place") / size).alias("place"), F.col("root").alias("digest"), F.struct("root").alias("row"))
    counts = firsts.groupBy("tree").agg(F.count("*").alias("nodes"))
    above = stored(firsts.join(small_side(counts), "tree"), f"{name}_block_roots")
    if above.filter("nodes > 1").isEmpty():
        return grown.select("tree", "place", "witness", "row"), above.select("tree", F.col("digest").alias("root"))
    upper, roots = grow_trees(above, name + "_above", block_levels)
    upper = small_side(stored(upper.select("tree", F.col("place").alias("block"), F.col("witness").alias("upper")),
                              f"{name}_upper"), MOST_WITNESSES)
    return (grown.withColumn("block", block).join(upper, ["tree", "block"])
            .select("tree", "place", F.concat("witness", "upper").alias("witness"), "row"), roots)


def numbered(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """Add ``place``, a row's place from 0 in its ``tree`` by ``order``, and ``nodes``,
    the tree's number of rows. Only counts per tree and range of rows are summed up."""
    row = F.monotonically_increasing_id()
    sorted_rows = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                         .withColumn("_row", row).withColumn("_part", F.shiftright("_row", 33)), name)
    parts = sorted_rows.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = W.partitionBy(tree).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(parts.select(tree, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                                 F.sum("_rows").over(W.partitionBy(tree)).alias("nodes")), f"{name}_starts")
    return (sorted_rows.join(small_side(starts), [tree, "_part"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def dataset_manifest(documents: DataFrame, carried: dict[str, Column] | None = None,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, witness, subroot and root of every row of ``documents``.

    Returns doc_id, source, leaf, witness (from the leaf's neighbours up to the root:
    digests before and after the path), subroot (of the row's source), root (of all
    rows) and the ``carried`` columns, computed from the row. Leaves of a source ascend
    by doc_id, null first; rows that share it ascend by leaf, so repeated rows are all
    there and reruns agree. Sources ascend by their bytes, null first. Any value may be
    null. A single row is its own subroot. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    kept = F.struct("doc_id", "source", *[value.alias(f"_{name}") for name, value in (carried or {}).items()])
    leaves = stored(documents.select(tree.alias("tree"), F.col("doc_id").alias("id"), kept.alias("row"),
                                     row_digest(*[F.col(name) for name in FIELDS]).alias("digest")), "leaves")
    leaves = numbered(leaves, "tree", ["id", "digest"], "sorted_leaves")
    rows, subroots = grow_trees(leaves.select("tree", "place", "digest", "nodes", F.struct("digest", "row").alias("row")),
                                "rows", block_levels)
    sources = numbered(subroots.select(F.lit("").alias("all"), F.col("tree").alias("source_tree"), F.col("root").alias("digest")),
                       "all", ["source_tree"], "sorted_sources")
    above, root = grow_trees(sources.select(F.col("all").alias("tree"), "place", "digest", "nodes",
                                            F.struct("source_tree", "digest").alias("row")), "sources", block_levels)
    tops = stored(above.join(F.broadcast(root), "tree").select(
        F.col("row.source_tree").alias("tree"), F.col("row.digest").alias("subroot"), F.col("witness").alias("above"), "root"), "tops")
    return rows.join(small_side(tops, MOST_WITNESSES), "tree").select(
        "row.row.doc_id", "row.row.source", F.col("row.digest").alias("leaf"), F.concat("witness", "above").alias("witness"),
        "subroot", "root", *[F.col(f"row.row._{name}").alias(name) for name in carried or {}])
