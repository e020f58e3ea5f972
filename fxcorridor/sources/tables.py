"""Reading the stacked payment tables from a folder of Parquet files.

The folder holds ``payments`` (every line of every extract file, stacked by
column name), ``extract_files`` (the manifest of delivered files),
``corridors`` (the configured currency pairs) and ``report_periods`` (named
reporting windows). Each is read lazily, so Catalyst prunes columns and pushes
filters into the Parquet scan of whichever query uses it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT_COLUMNS = (
    "txn_id", "source_file", "datecreated", "dateprocessed", "status",
    "s_fx", "s_amount_s_fx", "r_fx", "r_amount_r_fx", "client_fx_rate",
    "s_fx_to_usd", "r_fx_to_usd", "s_amount_usd", "r_amount_usd",
    "sender_id", "channel", "narration",
)

# Types of the payment columns once a line has been read and cleaned.
PAYMENT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("datecreated", T.StringType()),
    T.StructField("dateprocessed", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("s_fx", T.StringType()),
    T.StructField("s_amount_s_fx", T.DoubleType()),
    T.StructField("r_fx", T.StringType()),
    T.StructField("r_amount_r_fx", T.DoubleType()),
    T.StructField("client_fx_rate", T.DoubleType()),
    T.StructField("s_fx_to_usd", T.DoubleType()),
    T.StructField("r_fx_to_usd", T.DoubleType()),
    T.StructField("s_amount_usd", T.DoubleType()),
    T.StructField("r_amount_usd", T.DoubleType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("narration", T.StringType()),
])


# Types of the file manifest's columns.
MANIFEST_SCHEMA = (
    "file_name string, partner_code string, extract_date date, delivery_no int, "
    "received_at timestamp_ntz, header array<string>"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class PaymentTables:
    """The four project tables of one data folder."""

    spark: SparkSession
    data_dir: str

    @property
    def payments(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "payments")

    @property
    def extract_files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "extract_files")

    @property
    def corridors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "corridors")

    @property
    def report_periods(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "report_periods")


def load_tables(spark: SparkSession, data_dir: str) -> PaymentTables:
    return PaymentTables(spark, data_dir)
