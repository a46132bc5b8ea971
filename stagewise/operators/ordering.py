"""Global positions (1, 2, 3, ...) over a sort order without a one-task window.

A window with no partition would pull every row into one task. Instead rows are
dealt to ranges of the sort order whose bounds Spark samples, and stored. A row's
position is the number of rows in earlier ranges plus its place in its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_desc_time(df: DataFrame, ts: str, tie: str, name: str = "position") -> DataFrame:
    """Add ``name``: 1-based place when sorted by ``ts`` descending (nulls last), then ``tie`` ascending."""
    order = [F.col(ts).desc_nulls_last(), F.col(tie).asc_nulls_last()]
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_place", within).join(offsets, "_range").withColumn(
        name, (F.col("_place") + F.col("_before")).cast("long")).drop("_range", "_place", "_before")
