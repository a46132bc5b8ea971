"""The gold performance fact: one row per non-cancelled order.

Plan: keep three log columns, pair each row with its successor in one window
(one shuffle of the log on ``order_id``), fold milestones, flags and the
bottleneck into a single per-order aggregation that reuses that partitioning,
drop cancelled orders, and join the result once to the order headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.scalars import hours_2dp
from stagewise.operators.bottleneck import bottleneck_agg
from stagewise.operators.eventlog import ORDER_LOG, intervals_with_order
from stagewise.operators.sequence import DEFAULT_SKEW, SkewConfig
from stagewise.operators.sla import breached_flag, sla_stage_default, sla_stage_nullable
from stagewise.operators.stage_totals import stage_totals
from stagewise.operators.timeline import flag_aggs, milestone_aggs
from stagewise.sources.tables import ORDER_COLUMNS

FACT_COLUMNS = (
    "order_id", "buyer_name", "region", "fulfillment_team", "priority", "product_category",
    "order_value_usd", "total_units", "order_date", "time_to_confirm_hours", "time_to_ship_hours",
    "time_to_deliver_hours", "was_backordered", "was_cancelled", "sla_stage", "sla_breached",
    "bottleneck_stage",
)
FACT_SCHEMA = (
    "order_id string, buyer_name string, region string, fulfillment_team string, priority string, "
    "product_category string, order_value_usd double, total_units bigint, order_date timestamp_ntz, "
    "time_to_confirm_hours double, time_to_ship_hours double, time_to_deliver_hours double, "
    "was_backordered int, was_cancelled int, sla_stage string, sla_breached int, bottleneck_stage string"
)
FACT_EXTENDED_COLUMNS = (
    "order_id", "buyer_name", "region", "fulfillment_team", "priority", "product_category",
    "order_date", "order_value_usd", "total_units", "confirmed_at", "shipped_at", "delivered_at",
    "time_to_confirm_hours", "time_to_ship_hours", "time_to_deliver_hours", "sla_stage",
    "sla_breached", "was_backordered", "bottleneck_stage", "bottleneck_hours",
)


def order_summary(log: DataFrame, skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """Per order in the log: milestones, flags and both bottleneck choices.

    ``_bn`` is the bottleneck among intervals with a successor; ``_bk`` among
    intervals with a known duration (it carries the hours too).
    """
    return summary_from_intervals(intervals_with_order(log, ORDER_LOG, skew))


def summary_from_intervals(iv: DataFrame) -> DataFrame:
    """``order_summary`` over intervals from ``eventlog.intervals_with_order``."""
    return iv.groupBy("order_id").agg(
        *milestone_aggs("from_stage", "entered_at"),
        *flag_aggs("from_stage"),
        bottleneck_agg(require_successor=True).alias("_bn"),
        bottleneck_agg(require_successor=False).alias("_bk"),
    )


def elapsed_columns():
    return [
        hours_2dp(F.col("order_date"), F.col("confirmed_at")).alias("time_to_confirm_hours"),
        hours_2dp(F.col("order_date"), F.col("shipped_at")).alias("time_to_ship_hours"),
        hours_2dp(F.col("order_date"), F.col("delivered_at")).alias("time_to_deliver_hours"),
    ]


def _active_orders(headers: DataFrame, log: DataFrame, skew: SkewConfig) -> DataFrame:
    summary = order_summary(log.select("order_id", "stage", "timestamp"), skew)
    return headers.select(*ORDER_COLUMNS).join(summary.filter(F.col("was_cancelled") == 0), "order_id", "inner")


def fact_order_performance(headers: DataFrame, log: DataFrame, skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """The 17-column fact; unshipped orders and unknown priorities get the default rules."""
    return _fact_rows(_active_orders(headers, log, skew))


def fact_with_stages(headers: DataFrame, log: DataFrame, skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """The fact with ``shipped_at`` and ``stages``, the order's totals per stage, from one pass over the log."""
    summary = stage_totals(log.select("order_id", "stage", "timestamp"), skew).where(F.col("was_cancelled") == 0)
    return _fact_rows(headers.select(*ORDER_COLUMNS).join(summary, "order_id"), "shipped_at", "stages")


def fact_from_state(rows: DataFrame) -> DataFrame:
    """The 17 fact columns from per-order rows holding header columns, milestones, flags and ``_bn``."""
    return _fact_rows(rows)


def _fact_rows(active: DataFrame, *more: str) -> DataFrame:
    rows = active.select("*", *elapsed_columns())
    rows = rows.withColumn("sla_stage", sla_stage_default())
    return rows.select(
        *ORDER_COLUMNS[:6], "order_value_usd", "total_units", "order_date",
        "time_to_confirm_hours", "time_to_ship_hours", "time_to_deliver_hours",
        "was_backordered", "was_cancelled", "sla_stage",
        breached_flag(F.col("sla_stage"), nullable=False).alias("sla_breached"),
        F.col("_bn.stage").alias("bottleneck_stage"), *more,
    )


def fact_order_performance_extended(headers: DataFrame, log: DataFrame,
                                    skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """The 20-column fact with milestone times, a nullable verdict and the bottleneck's hours."""
    rows = _active_orders(headers, log, skew).select("*", *elapsed_columns())
    rows = rows.withColumn("sla_stage", sla_stage_nullable())
    return rows.select(
        *ORDER_COLUMNS[:6], "order_date", "order_value_usd", "total_units",
        "confirmed_at", "shipped_at", "delivered_at",
        "time_to_confirm_hours", "time_to_ship_hours", "time_to_deliver_hours",
        "sla_stage", breached_flag(F.col("sla_stage"), nullable=True).alias("sla_breached"),
        "was_backordered",
        F.col("_bk.stage").alias("bottleneck_stage"), F.col("_bk.hours").alias("bottleneck_hours"),
    )


def elapsed_hours(headers: DataFrame, milestones: DataFrame) -> DataFrame:
    """Hours from order_date to each milestone for orders with a header and a log."""
    return headers.select("order_id", "order_date").join(milestones, "order_id").select("order_id", *elapsed_columns())


def sla_verdicts(headers: DataFrame, milestones: DataFrame, nullable: bool = False) -> DataFrame:
    """SLA verdict per order with a header and a log, cancelled orders included."""
    rows = headers.select("order_id", "priority", "order_date").join(milestones.select("order_id", "shipped_at"), "order_id")
    stage = sla_stage_nullable() if nullable else sla_stage_default()
    return rows.select("order_id", stage.alias("sla_stage")).withColumn(
        "sla_breached", breached_flag(F.col("sla_stage"), nullable))
