"""Streaming sources: extract lines and file manifests landing as Parquet.

The file stream source watches a folder. A table that is a single Parquet
file is watched through a glob that matches exactly that file, so the same
code serves a landing folder and a one-file table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def watch_path(spark: SparkSession, path: str) -> str:
    """The path the file stream source should watch for ``path``, which may lie in any
    store that Spark reads."""
    path = path.rstrip("/")
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.exists(found) and system.getFileStatus(found).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   schema: StructType | str | None = None) -> DataFrame:
    """Stream the Parquet rows landing at ``path``. A streaming source needs
    a fixed schema: the given one (which also lets a stream start on an empty
    landing folder), else that of the rows already there."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))
