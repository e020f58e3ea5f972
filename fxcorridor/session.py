"""Session settings and the shared folder that jobs write their tables to.

Jobs that write (reports, curated tables, state tables, stream checkpoints)
put their output under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Each run takes a fresh, uniquely named sub-folder,
so a rerun never overwrites or deletes the output of an earlier one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "fxcorridor") -> SparkSession:
    """A session with the settings the reports are tuned for.

    AQE stays on so shuffle partitions coalesce at runtime and skewed join
    partitions are split; streaming state (overdue payments, de-duplication)
    lives in RocksDB so it can grow past executor memory; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    ``spark.checkpoint.dir`` names it. Where that is unset, a folder under the
    warehouse, which a cluster shares as well, is used and registered as the
    session's checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root, made
    through the file system that the path names."""
    path = f"{shared_root(spark)}/fxcorridor/{job}/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def checkpointed(table: DataFrame) -> DataFrame:
    """``table`` stored in the checkpoint folder, for tables that are read more than once."""
    shared_root(table.sparkSession)
    return table.checkpoint()


@contextmanager
def unsorted_partitions(spark: SparkSession, values: int) -> Iterator[None]:
    """Within this block, tasks that write a table partitioned into at most ``values``
    values keep a file open for each, instead of first sorting all their rows by value."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, values)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
