"""Deal documents into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.running_totals import add_running_total, random_fraction
from fxcorridor.llm.storage import small_side, stored

SHARDS = 8
SEED = 10


def interleave_into_shards(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           source_column: str = "source", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Place every row in one of ``shards`` shards by proportional interleaving.

    Rows are ranked in a seeded random order within their source. Sorted by rank
    divided by the source's row count, the sources interleave in proportion
    everywhere, and equal cuts of that order form the shards. So shards differ
    by at most one row, and each holds its share of every source.

    Returns one row per input row: the id, size (UTF-8 bytes of the text plus
    1), text_crc32, source, shard and slot, the gapless place within the shard.
    A null text counts as empty, a null source is a source of its own, and
    repeated rows are dealt like any others.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                            (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Equal rows travel as one row with a count, so many copies cannot fill a task.
    rows = stored(rows.groupBy("id", "source", "size", "text_crc32").agg(F.count("*").alias("copies")), "document_sizes")
    sources = stored(rows.groupBy("source").agg(F.sum("copies").alias("source_rows"))
                     .withColumn("source_key", F.xxhash64(F.col("source").isNull(), "source")), "source_rows")
    total = sources.agg(F.sum("source_rows")).first()[0] or 0
    ranked = (rows.join(small_side(sources).withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("place", random_fraction(F.lit(seed), F.col("source_key"), F.col("id"), F.col("text_crc32"))))
    ranked = add_running_total(ranked, ["source_key"], "place", ["id", "text_crc32", "size"], "copies", "before", total)
    spread = (ranked.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
              .withColumn("rank_share", (F.col("before") + F.col("copy") + 0.5) / F.col("source_rows"))
              .withColumn("one", F.lit(1)))
    ordered = add_running_total(spread, [], "rank_share", ["source_key"], "one", "position", total)
    shard = F.floor(F.col("position") * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards).cast("long")
    return (ordered.withColumn("position", F.col("position").cast("long")).withColumn("shard", shard)
            .select(F.col("id").alias(id_column), "size", "text_crc32", F.col("source").alias(source_column), "shard",
                    (F.col("position") - first).alias("slot")))
