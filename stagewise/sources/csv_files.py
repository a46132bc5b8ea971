"""Read order and status-log CSV files with a header into typed DataFrames.

Fields are read as text with the fixed column list, then typed: times with
``try_to_timestamp`` (a malformed time becomes null), numbers with
``try_cast``. Only empty fields are null, so text such as 'NA' is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stagewise.sources.sinks import CSV_READ_OPTIONS
from stagewise.sources.tables import ORDER_COLUMNS, path_exists

LOG_CSV_COLUMNS = ("order_id", "stage", "timestamp", "event", "notes")


def _text_schema(cols) -> StructType:
    return StructType([StructField(c, StringType()) for c in cols])


def _require(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input CSV not found: {path}")


def parse_time(col: str):
    return F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed order headers from CSV; a missing path fails before anything is read."""
    _require(spark, path)
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(_text_schema(ORDER_COLUMNS)).csv(path)
    return raw.select(
        *ORDER_COLUMNS[:6],
        parse_time("order_date").alias("order_date"),
        F.col("order_value_usd").try_cast("double").alias("order_value_usd"),
        F.col("total_units").try_cast("bigint").alias("total_units"),
    )


def read_logs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed status rows from CSV; empty notes become null."""
    _require(spark, path)
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(_text_schema(LOG_CSV_COLUMNS)).csv(path)
    return raw.select("order_id", "stage", parse_time("timestamp").alias("timestamp"), "event", "notes")
