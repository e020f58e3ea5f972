"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) as stars: rows (a, b) where b is the least node of a's
    component. Least nodes themselves, and nodes without an edge to another
    node, have no row.

    Each step links every node's neighbours to the least of them: first the
    greater ones, then the smaller ones. Steps repeat until nothing changes,
    which takes few rounds even for long chains.
    """
    stars, before = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        greater = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        downward = greater.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = downward.groupBy("a").agg(F.min("b").alias("least"))
        linked = downward.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(linked.unionByName(least.withColumnRenamed("least", "b")).filter("a <> b").distinct(), "stars")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return stars
        before = now
