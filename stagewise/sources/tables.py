"""Typed access to the input tables.

Every function takes the folder that holds the tables; nothing here knows
where a deployment keeps its data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_COLUMNS = (
    "order_id", "buyer_name", "region", "fulfillment_team", "priority",
    "product_category", "order_date", "order_value_usd", "total_units",
)
LOG_COLUMNS = ("order_id", "stage", "timestamp", "event", "notes", "loaded_at")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists where Spark would read it, also on a cluster's shared file system."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; a missing table is an error before any work starts."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")
    return spark.read.parquet(path)


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_headers").select(*ORDER_COLUMNS)


def status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_status_log").select(*LOG_COLUMNS)


def dashboard_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_selections")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_csv_lines")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
