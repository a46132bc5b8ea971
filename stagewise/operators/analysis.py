"""Log analyses: dwell and transition profiles, anomalies, arrival lateness, approximations.

All of these are aggregations over the log or its intervals (partial plus final,
so a huge order is combined map-side) or narrow filters over intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.functions.scalars import (
    MICROS_PER_HOUR,
    from_hundredths,
    hours_2dp,
    hundredths_of_hour,
    mean_hundredths,
    micros_between,
)
from stagewise.operators.eventlog import PLAN_STAGES, last_in_log_order, stage_position
from stagewise.operators.metrics import hundredths
from stagewise.operators.sla import limit_hours

QUANTILE_ACCURACY = 10_000


def stage_dwell_summary(intervals: DataFrame) -> DataFrame:
    """Per stage: intervals, timed intervals, mean and max of rounded hours."""
    return (
        intervals.filter(F.col("from_stage").isNotNull())
        .groupBy(F.col("from_stage").alias("stage"))
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.count("_h").alias("timed_intervals"),
            F.sum("_h").alias("_hs"),
            F.max("_h").alias("_hmax"),
        )
        .select("stage", "intervals", "timed_intervals",
                mean_hundredths(F.col("_hs"), F.col("timed_intervals")).alias("avg_hours"),
                from_hundredths(F.col("_hmax")).alias("max_hours"))
    )


def transition_counts(intervals: DataFrame, key: str = "order_id", key_count: str = "orders") -> DataFrame:
    """Directly-follows counts between stages, with distinct keys and mean rounded hours."""
    return (
        intervals.filter(F.col("from_stage").isNotNull() & F.col("to_stage").isNotNull())
        .groupBy("from_stage", "to_stage")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.countDistinct(key).alias(key_count),
            F.sum("_h").alias("_hs"),
            F.count("_h").alias("_hn"),
        )
        .select("from_stage", "to_stage", "transitions", key_count,
                mean_hundredths(F.col("_hs"), F.col("_hn")).alias("avg_hours"))
    )


def _open_orders(headers: DataFrame, log: DataFrame) -> DataFrame:
    """Orders with a header and a log, never shipped nor cancelled, with ``_last`` (stage, timestamp).

    The last row per order comes from one aggregation over log-order keys, so
    the log is not sorted.
    """
    base = log.select("order_id", "stage", "timestamp")
    per_order = last_in_log_order(base, ["stage", "timestamp"], extra=(
        F.count_if(F.col("stage") == "Shipped").alias("_ship"),
        F.count_if(F.col("stage") == "Cancelled").alias("_cancel"),
    )).filter((F.col("_ship") == 0) & (F.col("_cancel") == 0))
    return headers.select("order_id", "priority", "fulfillment_team", "order_date").join(per_order, "order_id")


def open_orders_snapshot(headers: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Orders with a header and a log, never shipped nor cancelled, with their last stage and age."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    return _open_orders(headers, log).select(
        "order_id", "priority", "fulfillment_team",
        F.col("_last.stage").alias("current_stage"), F.col("_last.timestamp").alias("last_event_at"),
        hours_2dp(F.col("order_date"), as_of_col).alias("age_hours"),
    )


def sla_at_risk_orders(headers: DataFrame, log: DataFrame, as_of, warn_hours: int = 12) -> DataFrame:
    """Open orders judged against their SLA limit at ``as_of``.

    ``limit_hours`` is the tier's ship-time limit (72 for other priorities),
    ``hours_left`` the limit minus the 2-decimal age. ``sla_risk`` compares
    the exact age: Overdue past the limit, Due Soon within ``warn_hours`` of
    it, else On Track; all three are null without an order date.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    age = micros_between(F.col("order_date"), as_of_col)
    limit = limit_hours()
    risk = (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age > limit.cast("long") * MICROS_PER_HOUR, F.lit("Overdue"))
        .when(age > (limit - warn_hours).cast("long") * MICROS_PER_HOUR, F.lit("Due Soon"))
        .otherwise(F.lit("On Track"))
    )
    age_h = hundredths_of_hour(F.col("order_date"), as_of_col)
    return _open_orders(headers, log).select(
        "order_id", "priority", "fulfillment_team", F.col("_last.stage").alias("current_stage"),
        limit.cast("int").alias("limit_hours"),
        from_hundredths(age_h).alias("age_hours"),
        from_hundredths(limit.cast("long") * 100 - age_h).alias("hours_left"),
        risk.alias("sla_risk"),
    )


def repeated_stage_visits(log: DataFrame) -> DataFrame:
    return (
        log.filter(F.col("stage").isNotNull())
        .groupBy("order_id", "stage")
        .agg(F.count(F.lit(1)).alias("visits"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
        .filter(F.col("visits") >= 2)
    )


def out_of_order_stages(intervals: DataFrame) -> DataFrame:
    """Intervals whose next stage comes earlier in the fulfillment plan."""
    rf, rt = stage_position("from_stage"), stage_position("to_stage")
    n = len(PLAN_STAGES)
    return intervals.filter((rf <= n) & (rt <= n) & (rt < rf)).select(
        "order_id", "from_stage", "to_stage", "entered_at", "exited_at")


def late_arrival_profile(log: DataFrame) -> DataFrame:
    lag = micros_between(F.col("timestamp"), F.col("loaded_at"))
    return log.groupBy(F.to_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 24 * MICROS_PER_HOUR).alias("late_rows"),
        from_hundredths(F.max(hundredths_of_hour(F.col("timestamp"), F.col("loaded_at")))).alias("max_lag_hours"),
    )


def orphan_log_rows(log: DataFrame, headers: DataFrame) -> DataFrame:
    """Log rows whose order has no header.

    Orphan ids are found on distinct ids first, so that adaptive execution can
    broadcast them when they turn out to be few.
    """
    ids = log.select("order_id").distinct().join(headers.select("order_id"), "order_id", "left_anti")
    return log.join(ids, "order_id", "left_semi")


def orders_without_log(headers: DataFrame, log: DataFrame) -> DataFrame:
    ids = log.select("order_id").distinct()
    return headers.join(ids, "order_id", "left_anti").select("order_id", "order_date", "priority")


def cancelled_orders(headers: DataFrame, intervals: DataFrame) -> DataFrame:
    """Cancelled orders with a header: first cancellation time and the stage just before it."""
    is_c = F.col("from_stage") == "Cancelled"
    to_c = F.col("to_stage") == "Cancelled"
    per = intervals.groupBy("order_id").agg(
        F.count_if(is_c).alias("_nc"),
        F.min(F.when(is_c, F.col("entered_at"))).alias("cancelled_at"),
        F.min(F.when(is_c, F.col("_rn"))).alias("_first_c"),
        F.min_by(F.col("from_stage"), F.when(to_c, F.col("_rn"))).alias("_pred_stage"),
        F.min(F.when(to_c, F.col("_rn"))).alias("_pred_rn"),
    ).filter(F.col("_nc") > 0)
    return per.join(headers.select("order_id"), "order_id", "left_semi").select(
        "order_id", "cancelled_at",
        F.when(F.col("_pred_rn") + 1 == F.col("_first_c"), F.col("_pred_stage")).alias("last_stage"),
    )


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    cols = ["order_id", "stage", "timestamp", "event", "notes", "loaded_at"]
    return log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def approx_ship_time_quantiles(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx("time_to_ship_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        fact.filter(F.col("fulfillment_team").isNotNull() & F.col("time_to_ship_hours").isNotNull())
        .groupBy(F.col("fulfillment_team").alias("team"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("team", "orders", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                F.col("_q")[2].alias("p99_hours"))
    )


def approx_stage_dwell_quantiles(intervals: DataFrame) -> DataFrame:
    q = F.percentile_approx("hours_in_stage", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        intervals.filter(F.col("hours_in_stage").isNotNull() & F.col("from_stage").isin(*PLAN_STAGES))
        .groupBy(F.col("from_stage").alias("stage"))
        .agg(F.count(F.lit(1)).alias("intervals"), q.alias("_q"))
        .select("stage", "intervals", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"))
    )


def approx_distinct_buyers(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("buyer_name", 0.01).alias("buyers"))
    )


def key_milestones(events: DataFrame) -> DataFrame:
    """Per user: first activity, first signup, first purchase and hours to first purchase."""
    ev = events.filter(F.col("user_id").isNotNull())
    per = ev.groupBy("user_id").agg(
        F.min("ts").alias("first_seen_at"),
        F.min(F.when(F.col("event_type") == "signup", F.col("ts"))).alias("first_signup_at"),
        F.min(F.when(F.col("event_type") == "purchase", F.col("ts"))).alias("first_purchase_at"),
    )
    return per.withColumn("hours_to_first_purchase", hours_2dp(F.col("first_seen_at"), F.col("first_purchase_at")))
