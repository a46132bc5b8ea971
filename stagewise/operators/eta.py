"""When an open order should be delivered, learned from delivered orders.

A delivered order tells of each stage it went through how long it stayed there and how
long delivery still took from then on. These visits are summed by stage, region and team
(teams differ before shipment, regions on the way) and by how long they lasted. An order
that has stood in its stage for a while is compared only with visits that lasted as long.
The sums are a small table whatever the number of orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.scalars import MICROS_PER_HOUR, add_hours, micros_between, zoneless
from stagewise.operators.eventlog import ORDER_LOG, intervals_with_order, stage_position, with_log_order
from stagewise.operators.sequence import DEFAULT_SKEW, SkewConfig

CELL_HOURS = 6
LAST_CELL = 80
# Few visits of a region and team are mixed with this many average ones of the same stage.
PRIOR_VISITS = 20
CLOSED = ("Delivered", "Cancelled")


def _hours(start, end):
    return micros_between(start, end) / MICROS_PER_HOUR


def _cell(hours):
    """The time spent in a stage in steps of ``CELL_HOURS``; all longer times share the last step."""
    return F.least(F.greatest(F.floor(hours / CELL_HOURS), F.lit(0)), F.lit(LAST_CELL)).cast("int")


def learn_remaining_times(headers: DataFrame, log: DataFrame, skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """``place, region, fulfillment_team, cell, visits, hours``: visits that lasted ``cell`` steps or longer.

    ``place`` is the stage's position in the plan and ``hours`` sums the time from entering it to the order's first
    delivery. Visits without a time and visits after the delivery teach nothing.
    """
    delivered = F.when(F.col("stage") == "Delivered", F.col("timestamp"))
    visits = (
        intervals_with_order(log, ORDER_LOG, skew, {"delivered_at": delivered})
        .where("entered_at < delivered_at")
        .select("order_id", stage_position("from_stage").alias("place"), _cell(_hours("entered_at", "exited_at")).alias("cell"),
                _hours("entered_at", "delivered_at").alias("hours"))
    )
    groups = ["place", "region", "fulfillment_team", "cell"]
    summed = (
        visits.join(headers.select("order_id", "region", "fulfillment_team"), "order_id")
        .groupBy(*groups).agg(F.count("*").alias("visits"), F.sum("hours").alias("hours"))
    )
    return (
        summed.withColumn("cell", F.explode(F.sequence(F.lit(0), "cell")))
        .groupBy(*groups).agg(F.sum("visits").alias("visits"), F.sum("hours").alias("hours"))
    )


def open_orders(headers: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Orders with log rows loaded before ``as_of``, none of which says delivered or cancelled.

    ``place`` and ``since`` are the last stage then known and its time, or the order's date if no time is known.
    ``delivered_at`` is the first delivery in the whole log, for comparison.
    """
    known = F.col("loaded_at") < zoneless(as_of)
    keyed, order = with_log_order(log.select("order_id", "stage", "timestamp", "loaded_at"))
    state = keyed.groupBy("order_id").agg(
        F.max(F.when(known, F.struct(*order))).alias("last"),
        F.coalesce(F.bool_or(known & F.col("stage").isin(*CLOSED)), F.lit(False)).alias("closed"),
        F.min(F.when(F.col("stage") == "Delivered", F.col("timestamp"))).alias("delivered_at"),
    ).where("last is not null and not closed")
    return headers.select("order_id", "region", "fulfillment_team", "order_date").join(state, "order_id").select(
        "order_id", "region", "fulfillment_team", F.col("last._o_rank").alias("place"),
        F.coalesce("last._o_ts", "order_date").alias("since"), "delivered_at")


def expected_delivery(orders: DataFrame, learned: DataFrame, as_of: datetime) -> DataFrame:
    """``orders`` from ``open_orders`` with ``expected_at``, which is never null and never before ``as_of``.

    Orders of an unknown region or team follow the average of their stage. Orders that have stood longer than any
    delivered one, or whose stage or time is unknown, get the average time from any stage, counted from ``as_of``.
    """
    now = zoneless(as_of)
    by_stage = learned.groupBy("place", "cell").agg((F.sum("hours") / F.sum("visits")).alias("stage_hours"))
    overall = learned.where("cell = 0").agg(F.coalesce(F.sum("hours") / F.sum("visits"), F.lit(0.0)).alias("any_hours"))
    placed = orders.withColumn("cell", _cell(_hours("since", now))).alias("o")
    own = learned.alias("l")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("place", "region", "fulfillment_team", "cell")]
    mixed = (F.coalesce("l.hours", F.lit(0.0)) + PRIOR_VISITS * F.col("stage_hours")) / (F.coalesce("l.visits", F.lit(0)) + PRIOR_VISITS)
    return (
        placed.join(own, same, "left").select("o.*", "l.hours", "l.visits").alias("l")
        .join(by_stage, ["place", "cell"], "left").crossJoin(F.broadcast(overall))
        .withColumn("expected_at", F.greatest(now, F.coalesce(add_hours("since", mixed), add_hours(now, F.col("any_hours")))))
        .select(*orders.columns, "expected_at")
    )
