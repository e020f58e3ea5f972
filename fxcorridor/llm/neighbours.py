"""Nearest neighbours by cosine with a vantage-point tree per shard.

Vectors go to the cell of their nearest pivot, and large cells are cut into shards of
bounded size. Each query first searches its own cell. The distance of the worst
neighbour found there then tells, by the triangle inequality, which other cells can hold
a nearer one; all others are skipped as a whole. Within a shard the tree skips subtrees
in the same way. On unit vectors the Euclidean distance orders like the cosine and obeys
the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxcorridor.llm.storage import stored

SHARD_ROWS = 4096
QUERY_BATCH = 1024  # searched together
MOST_PIVOTS = 256
LEAF_ROWS = 128
# A cell or subtree is skipped if this many times its least possible distance exceeds the
# distance of the worst neighbour kept. One gives exact results, more is faster.
PRUNING = 1.1
# Rounding error of a distance computed from a cosine near one.
SLACK = 1e-7


@dataclass
class Node:
    """A leaf with its ``rows``, or a vantage point with the nearer and the
    farther half of the rows and the range of their distances from it."""

    rows: np.ndarray
    point: np.ndarray | None = None
    halves: tuple = ()
    ranges: tuple = ()


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines of unit vectors. The order of additions is the same for every
    pair, so equal vectors have exactly equal scores."""
    return np.einsum("qd,vd->qv", queries, vectors, optimize=False)


def distances(queries: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (queries @ point)))


def build_tree(units: np.ndarray, rows: np.ndarray | None = None, leaf_rows: int = LEAF_ROWS) -> Node:
    rows = np.arange(len(units)) if rows is None else rows
    if len(rows) <= leaf_rows:
        return Node(rows)
    # The row farthest from the first one splits the others well.
    point = units[rows[np.argmax(distances(units[rows], units[rows[0]]))]]
    away = distances(units[rows], point)
    order = np.argsort(away, kind="stable")
    halves = np.array_split(order, 2)
    return Node(rows, point, tuple(build_tree(units, rows[h], leaf_rows) for h in halves),
                tuple((away[h[0]], away[h[-1]]) for h in halves))


class Search:
    """The ``k`` nearest rows of each query found so far in one tree."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, queries: np.ndarray, k: int, pruning: float):
        self.ids, self.units, self.queries, self.k, self.pruning = ids, units, queries, k, pruning
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, node: Node, asking: np.ndarray) -> None:
        """Search ``node`` for the queries ``asking``."""
        if not len(asking):
            return
        if node.point is None:
            self._compare(node.rows, asking)
            return
        away = distances(self.queries[asking], node.point)
        nearer_first = away < (node.ranges[0][1] + node.ranges[1][0]) / 2
        for group, order in ((nearer_first, (0, 1)), (~nearer_first, (1, 0))):
            for half in order:
                low, high = node.ranges[half]
                least = np.maximum(0, np.maximum(low - away[group], away[group] - high)) - SLACK
                worst = self.scores[asking[group], -1]
                reach = np.where(np.isinf(worst), np.inf, np.sqrt(np.maximum(0, 2 - 2 * worst)))
                self.visit(node.halves[half], asking[group][self.pruning * least <= reach])

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        scores = cosines(self.queries[asking], self.units[rows])
        scores = np.hstack([self.scores[asking], scores])
        ids = np.hstack([self.found[asking], np.broadcast_to(self.ids[rows], (len(asking), len(rows)))])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[asking] = np.take_along_axis(scores, best, 1)
        self.found[asking] = np.take_along_axis(ids, best, 1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, finite throughout, not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest_cell(pivots: np.ndarray) -> Callable:
    """Cell of each vector's nearest pivot, and the distance from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = np.sqrt(np.maximum(0, 2 - 2 * unit_rows(_matrix(batch.column("vector"))) @ pivots.T))
                cell = away.argmin(1)
                yield batch.append_column("cell", pa.array(cell, pa.int32())).append_column("away", pa.array(away.min(1)))
    return run


def _other_cells(pivots: np.ndarray, reach: np.ndarray, pruning: float) -> Callable:
    """The cells, besides its own, that may hold a nearer neighbour of each query.
    ``reach`` has the least and the greatest distance from each pivot in its cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = np.sqrt(np.maximum(0, 2 - 2 * unit_rows(_matrix(batch.column("vector"))) @ pivots.T))
                least = np.maximum(0, np.maximum(reach[:, 0] - away, away - reach[:, 1])) - SLACK
                worst = batch.column("worst").to_numpy(zero_copy_only=False)
                open_cells = pruning * least <= np.sqrt(np.maximum(0, 2 - 2 * worst))[:, None]
                open_cells[np.arange(len(worst)), batch.column("cell").to_numpy()] = False
                row, cell = np.nonzero(open_cells)
                found = batch.select(["query", "vector"]).take(pa.array(row))
                yield found.append_column("cell", pa.array(cell, pa.int32()))
    return run


def _search_shards(k: int, pruning: float) -> Callable:
    """Answer the queries of each shard. Its vectors come first, then its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, units, tree = None, [], [], None
        for batch in batches:
            shards = list(zip(batch.column("cell").to_pylist(), batch.column("part").to_pylist(), batch.column("asks").to_pylist()))
            cuts = [0, *(i for i in range(1, len(shards)) if shards[i] != shards[i - 1]), len(shards)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                *now, asks = shards[start]
                if now != shard:
                    shard, ids, units, tree = now, [], [], None
                rows = batch.slice(start, end - start)
                vectors, keys = unit_rows(_matrix(rows.column("vector"))), rows.column("id").to_numpy()
                if not asks:
                    ids.append(keys)
                    units.append(vectors)
                    continue
                if not ids:
                    continue
                if tree is None:
                    ids, units = [np.concatenate(ids)], [np.concatenate(units)]
                    tree = build_tree(units[0])
                for at in range(0, len(keys), QUERY_BATCH):
                    asking = vectors[at:at + QUERY_BATCH]
                    search = Search(ids[0], units[0], asking, k, pruning)
                    search.visit(tree, np.arange(len(asking)))
                    keep = np.isfinite(search.scores)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(keys[at:at + QUERY_BATCH], keep.sum(1))), pa.array(search.found[keep]),
                         pa.array(search.scores[keep])], ["query", "id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", pruning: float = PRUNING,
                       shard_rows: int = SHARD_ROWS, most_pivots: int = MOST_PIVOTS) -> DataFrame:
    """The ``k`` rows with the largest cosine to each query, without itself.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; all rows
    are candidates. Returns query_id, rank (from 1), id and score, ties to the
    smaller id. ``pruning`` of one gives exact results; see PRUNING. Vectors
    without a direction (see ``usable``) or id take no part. Vectors must have one
    length. Repeated rows count once; an empty table has no neighbours.
    """
    rows = stored(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks"))
                  .filter(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("query", F.xxhash64("vector")), "vectors")
    # Of equal vectors only the k + 1 with the least ids can be among the k nearest of
    # any query, and equal queries are searched once.
    least = W.partitionBy("query").orderBy("id")
    candidates = (rows.select("query", "id", "vector").distinct().withColumn("turn", F.row_number().over(least))
                  .filter(F.col("turn") <= k + 1).drop("turn"))
    count = rows.count()
    if not count:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    pivots = unit_rows(np.array([row["vector"] for row in candidates.select("query", "vector").distinct().orderBy("query")
                                 .limit(max(1, min(most_pivots, count // shard_rows))).collect()]))
    place = _nearest_cell(pivots)
    placed = stored(candidates.mapInArrow(place, "query long, id long, vector array<double>, cell int, away double"), "placed_vectors")
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("parts"),
                                       F.min("away").alias("low"), F.max("away").alias("high")).collect()
    reach = np.full((len(pivots), 2), [np.inf, -np.inf])
    for cell in cells:
        reach[cell["cell"]] = cell["low"], cell["high"]
    sizes = F.broadcast(rows.sparkSession.createDataFrame([(cell["cell"], cell["parts"]) for cell in cells], "cell int, parts int"))
    shards = placed.join(sizes, "cell").select("cell", F.pmod(F.xxhash64("id", "query"), F.col("parts")).cast("int").alias("part"),
                                               F.lit(False).alias("asks"), "id", "vector")

    def search(queries: DataFrame, name: str) -> DataFrame:
        """Best answers of (query, vector, cell) rows over all shards of these cells."""
        asking = queries.join(sizes, "cell").select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                                    F.lit(True).alias("asks"), F.col("query").alias("id"), "vector")
        return stored(shards.unionByName(asking).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
                      .mapInArrow(_search_shards(k + 1, pruning), "query long, id long, score double"), name)

    queries = stored(rows.filter("asks").select("query", "id", "vector").dropDuplicates(["query"])
                     .mapInArrow(place, "query long, id long, vector array<double>, cell int, away double"), "queries")
    near = search(queries, "own_cell")
    order = W.partitionBy("query").orderBy(F.col("score").desc(), "id")
    bounds = near.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") == k + 1).select("query", F.col("score").alias("worst"))
    others = (queries.join(bounds, "query", "left").withColumn("worst", F.coalesce("worst", F.lit(-1.0)))
              .mapInArrow(_other_cells(pivots, reach, pruning), "query long, vector array<double>, cell int"))
    best = (near.unionByName(search(others, "other_cells")).withColumn("turn", F.row_number().over(order))
            .filter(F.col("turn") <= k + 1))
    answers = (rows.filter("asks").select(F.col("id").alias("query_id"), "query").distinct().join(best, "query")
               .filter("id <> query_id"))
    ranked = W.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (answers.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
