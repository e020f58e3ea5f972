"""Mix sources to target weights, measured in words.

Every document gets a hash-random place within its source. Running totals of
words along that order show where each source's budget ends; a budget above the
source's size repeats the source in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fxcorridor.llm.running_totals import add_running_total, random_fraction
from fxcorridor.llm.storage import MAX_NARROW_ROWS, small_side, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
SEED = 20


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Targets for ``sizes`` (source, source_size): one row per source.

    Sources take ``weights`` in turn, by code point order with null last, and
    share the total size by them. No target exceeds ``max_epochs`` times its
    source's size; what that frees goes to the others by weight. Adds source_no
    (from 0) and target. The table has one row per source, so one task orders it.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("source_no", (F.row_number().over(order) - 1).cast("int"))
              .withColumn("_weight", turn)
              .withColumn("_limit", F.col("source_size") * F.lit(max_epochs)))
    # Sources reach their limits in the order of limit per weight. The first one
    # that stays below its limit fixes the share per unit of weight for the rest.
    filling = W.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    leveled = ranked.withColumn("_share", share)
    level = F.min(F.when(F.col("_limit") >= F.col("_share") * F.col("_weight"), F.struct(
        F.col("_limit") / F.col("_weight"), F.col("source_no"), F.col("_share")))).over(everything)["_share"]
    return (leveled.withColumn("_level", level)
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
            .select("source", "source_no", "source_size", "target"))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = WEIGHTS,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: the id, size, source, source_size, target and
    taken. ``taken`` counts repeats: full epochs, and one more turn for the
    documents in front of the place where the budget ends. The document at that
    place is cut, so a source's words meet its target to within one word.

    A null text has size 0, a null source is a source of its own, and repeated
    rows each count. An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                            word_count(F.col(text_column)).alias("size"))
    # Equal rows travel as one row with a count, so many copies cannot fill a task.
    rows = stored(rows.groupBy("id", "source", "size").agg(F.count("*").alias("copies")), "document_sizes")
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_epochs), "source_targets")
    placed = (rows.join(small_side(targets).withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("place", random_fraction(F.lit(seed), F.col("source_no"), F.col("id"), F.col("size")))
              .withColumn("words", F.col("size") * F.col("copies")))
    placed = add_running_total(placed, ["source_no"], "place", ["id", "size"], "words", "before", rows.count())
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    room = budget - epochs * F.col("source_size") - F.col("before") - F.col("copy") * F.col("size")
    last_turn = F.greatest(F.lit(0), F.least(F.col("size"), room))
    return (placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .select(F.col("id").alias(id_column), "size", F.col("source").alias(source_column), "source_size",
                    "target", (epochs * F.col("size") + last_turn).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``documents``.

    A document taken for several epochs appears as often; of the one where a
    budget ends, the last copy holds only the words taken. Documents that the
    mix leaves out are absent.
    """
    keys = ["doc_id", "source"]
    taken = (mix_sources(documents, **options).groupBy(*keys, "size").agg(F.max("taken").alias("_high"),
             F.sum("taken").alias("_taken"), F.count("*").alias("_copies")))
    share = taken.select(F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_source"), F.col("size").alias("_mix_size"),
                         (F.col("_taken") / F.col("_copies")).alias("_mix_each"))
    share = small_side(stored(share, "shares"), MAX_NARROW_ROWS)
    joined = documents.join(share, F.col("doc_id").eqNullSafe(F.col("_mix_id")) & F.col("source").eqNullSafe(F.col("_mix_source"))
                            & (word_count(F.col("text")) == F.col("_mix_size")))
    turns = F.ceil(F.col("_mix_each") / F.greatest("_mix_size", F.lit(1))).cast("int")
    words_left = (F.round("_mix_each") - (F.col("_mix_turn") - 1) * F.col("_mix_size")).cast("int")
    # Pieces of a word and the white space after it; text before the first word stays with it.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    head = F.array_join(F.slice(pieces, 1, words_left), "")
    return (joined.filter("_mix_each >= 0.5").withColumn("_mix_turn", F.explode(F.sequence(F.lit(1), turns)))
            .withColumn("text", F.when(words_left < F.col("_mix_size"), head).otherwise(F.col("text")))
            .select(*documents.columns))
