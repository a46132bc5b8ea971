"""Per-order timeline: milestones, exception flags and active hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.scalars import from_hundredths
from stagewise.operators.eventlog import NON_WORK_STAGES, ORDER_LOG, LogSpec

MILESTONES = (("confirmed_at", "Confirmed"), ("shipped_at", "Shipped"), ("delivered_at", "Delivered"))
FLAGS = (("was_backordered", "Backordered"), ("was_cancelled", "Cancelled"))


def milestone_aggs(stage: str, ts: str) -> list[Column]:
    """Earliest time at each milestone stage, by exact stage text."""
    return [F.min(F.when(F.col(stage) == s, F.col(ts))).alias(name) for name, s in MILESTONES]


def flag_aggs(stage: str) -> list[Column]:
    """1 when any row has the exception stage, else 0."""
    return [
        F.max(F.when(F.col(stage) == s, F.lit(1)).otherwise(F.lit(0))).cast("int").alias(name)
        for name, s in FLAGS
    ]


def order_milestones(log: DataFrame, spec: LogSpec = ORDER_LOG) -> DataFrame:
    """First Confirmed, Shipped and Delivered time per key in the log."""
    return log.groupBy(spec.key).agg(*milestone_aggs(spec.stage, spec.ts))


def order_flags(log: DataFrame, spec: LogSpec = ORDER_LOG) -> DataFrame:
    """Whether each key was ever Backordered or Cancelled."""
    return log.groupBy(spec.key).agg(*flag_aggs(spec.stage))


def is_work_stage(stage_col: str = "from_stage") -> Column:
    c = F.col(stage_col)
    return c.isNotNull() & ~c.isin(*NON_WORK_STAGES)


def active_hundredths_agg(h: Column, stage_col: str = "from_stage") -> Column:
    """Sum of rounded stage hours (in hundredths) over work stages; others add 0."""
    return F.sum(F.when(is_work_stage(stage_col), h).otherwise(F.lit(0)))


def total_active_hours(intervals: DataFrame, key: str = "order_id") -> DataFrame:
    """Sum of each key's rounded stage hours, leaving out holds, cancellation and delivery.

    ``intervals`` comes from ``eventlog.intervals_with_order`` (hundredths in ``_h``).
    """
    return intervals.groupBy(key).agg(from_hundredths(active_hundredths_agg(F.col("_h"))).alias("total_active_hours"))
