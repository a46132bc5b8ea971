"""Small helpers that several corpus operators use."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.session import checkpoint_dir
from stagewise.sources.tables import read_table

# ASCII white space as a character class; everything else belongs to a word.
BLANKS = " \t\n\x0b\x0c\r"
LETTERS = re.compile(r"[^\W\d_]+")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so later steps survive lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_running_start(df: DataFrame, group: list[str], bucket: str, order: list[str], amount: str,
                       start: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over all earlier rows of the same ``group``.

    ``bucket`` cuts a group into ordered pieces. Rows are summed within their piece and pieces within their
    group, so a group of any size is spread over many tasks. ``row_in_bucket`` numbers the rows of a piece.
    """
    piece = Window.partitionBy(*group, bucket).orderBy(*order)
    pieces = Window.partitionBy(*group).orderBy(bucket)
    offsets = (
        df.groupBy(*group, bucket).agg(F.sum(amount).alias("_amount"))
        .select(*group, bucket, (F.sum("_amount").over(pieces) - F.col("_amount")).alias("_before"))
    )
    within = df.withColumn("row_in_bucket", F.row_number().over(piece)).withColumn(
        "_within", F.sum(amount).over(piece.rowsBetween(Window.unboundedPreceding, 0)) - F.col(amount))
    return (
        within.join(offsets, [*group, bucket])
        .withColumn(start, F.col("_before") + F.col("_within"))
        .drop("_before", "_within")
    )
