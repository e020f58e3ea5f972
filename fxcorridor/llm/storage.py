"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.session import run_folder

# A side of a join with more rows than this is never marked for broadcast; rows
# of a few numbers may be more than rows with lists.
MAX_BROADCAST_ROWS = 200_000
MAX_NARROW_ROWS = 500_000

# Rows go to Python workers in batches of about this size. Whole texts in Spark's
# default batches of 64 MB would fill an executor's memory several times over.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read
    back, so later steps neither repeat its work nor lose it with an executor."""
    spark = df.sparkSession
    path = f"{run_folder(spark, 'llm')}/{name}"
    usual = spark.conf.get(ARROW_BATCH_SETTING)
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, most_rows: int = MAX_BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """A stored table, marked for broadcast if it has at most ``most_rows`` rows. Where
    rows hold ``lists``, each of their items counts as a row as well."""
    rows = table.agg(F.count("*") + F.coalesce(F.sum(F.size(lists)), F.lit(0))).first()[0] if lists else table.count()
    return F.broadcast(table) if rows <= most_rows else table
