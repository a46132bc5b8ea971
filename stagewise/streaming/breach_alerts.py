"""Alerts for orders that reach their SLA limit unshipped, raised while the status log arrives.

The log comes in the order of ``loaded_at``, so the latest value seen is the job's
clock. Once the clock has passed an order's limit, all rows that count for the order
are in. Until then the job keeps what each batch says about an order (was it closed,
what came last) in a folder for the day of the order's limit. A batch therefore reads
only the folders of the days that its clock has passed, and only headers whose limit
was still ahead.

Every write of a batch carries its number, and its alerts are written last. A batch that
is repeated after a failure replaces its own files or, if its alerts stand, does nothing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagewise.functions.scalars import add_hours, zoneless
from stagewise.operators.eventlog import with_log_order
from stagewise.operators.sla import DEFAULT_LIMIT_HOURS, SLA_LIMIT_HOURS, limit_hours
from stagewise.sources.tables import path_exists

# Stages after which an order needs no alert.
CLOSING_STAGES = ("Shipped", "Cancelled")
ALERTS = "order_id string, priority string, fulfillment_team string, limit_at timestamp_ntz, last_stage string"
CLOCK = "clock timestamp_ntz"


def _closed() -> Column:
    return F.coalesce(F.bool_or("closed"), F.lit(False)).alias("closed")


class BreachAlerts:
    """The alerts below ``root`` and the progress they need. One checkpoint folder belongs to one ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self) -> DataFrame:
        """All alerts raised so far, one row per order."""
        return self.spark.read.schema(ALERTS).option("recursiveFileLookup", "true").parquet(f"{self.root}/alerts")

    def _clock(self, batch: int) -> datetime | None:
        """The latest ``loaded_at`` up to the end of ``batch``."""
        return self.spark.read.schema(CLOCK).parquet(f"{self.root}/clock/batch={batch}").first()[0] if batch >= 0 else None

    def _open_orders(self, headers: DataFrame, since: datetime | None) -> DataFrame:
        """Orders whose limit lies at or after ``since``, with ``limit_at`` and its day ``due``."""
        orders = headers.where(F.col("order_date").isNotNull())
        if since is not None:
            # No limit is longer than this, so the scan can skip older orders.
            longest = max(DEFAULT_LIMIT_HOURS, *SLA_LIMIT_HOURS.values())
            orders = orders.where(F.col("order_date") >= zoneless(since - timedelta(hours=longest)))
        orders = orders.select("order_id", "priority", "fulfillment_team", add_hours("order_date", limit_hours()).alias("limit_at"))
        orders = orders.withColumn("due", F.unix_date(F.col("limit_at").cast("date")))
        return orders if since is None else orders.where(F.col("limit_at") >= zoneless(since))

    def _progress(self, since: datetime | None, now: datetime, schema) -> DataFrame:
        """What earlier batches and this one noted about orders due from ``since`` to ``now``."""
        root = f"{self.root}/progress"
        folders = [root]
        if since is not None:
            first, last = ((t.date() - date(1970, 1, 1)).days for t in (since, now))
            folders = [f"{root}/due={day}" for day in range(first, last + 1)]
        folders = [f for f in folders if path_exists(self.spark, f)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*folders)

    def advance(self, headers: DataFrame, rows: DataFrame, batch: int) -> None:
        """Take in the log rows of one batch, numbered from 0 without gaps, and raise the alerts that are due."""
        alerts = f"{self.root}/alerts/batch={batch}"
        if path_exists(self.spark, f"{alerts}/_SUCCESS"):
            return
        since = self._clock(batch - 1)
        now = max(filter(None, (since, rows.agg(F.max("loaded_at")).first()[0])), default=None)
        orders = self._open_orders(headers, since)

        keyed, order = with_log_order(rows.select("order_id", "stage", "timestamp", "loaded_at"))
        noted = (
            keyed.join(orders.select("order_id", "limit_at", "due"), "order_id").where("loaded_at <= limit_at")
            .withColumn("closed", F.col("stage").isin(*CLOSING_STAGES))
            .groupBy("order_id", "due").agg(_closed(), F.max(F.struct(*order)).alias("last"))
            .withColumn("batch", F.lit(batch)).hint("rebalance", "due")
        )
        noted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("due", "batch").parquet(
            f"{self.root}/progress")
        self.spark.createDataFrame([(now,)], CLOCK).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/clock/batch={batch}")

        if now is None:
            raised = self.spark.createDataFrame([], ALERTS)
        else:
            known = self._progress(since, now, noted.schema).groupBy("order_id").agg(_closed(), F.max("last").alias("last"))
            raised = (
                orders.where(F.col("limit_at") < zoneless(now)).join(known, "order_id", "left")
                .where(~F.coalesce("closed", F.lit(False)))
                .select("order_id", "priority", "fulfillment_team", "limit_at", F.col("last")[order[-1]].alias("last_stage"))
            )
        raised.write.mode("overwrite").parquet(alerts)


def start_breach_alerts(spark: SparkSession, log_stream: DataFrame, headers: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Raise one alert for each order of ``headers`` that reaches its SLA limit without a known shipment.

    An order counts as closed if a row loaded up to its limit says that it shipped or was cancelled. Its alert comes
    with the first batch that holds a row of any order loaded after the limit; nothing withdraws or repeats it.
    Orders without a date have no limit.
    """
    alerts = BreachAlerts(spark, root)
    writer = log_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, batch: alerts.advance(headers, rows, int(batch)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
