"""SLA verdicts on order-to-ship time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.scalars import MICROS_PER_HOUR, micros_between

# Ship-time limit in hours for each priority tier.
SLA_LIMIT_HOURS = {"Critical": 24, "Expedited": 48, "Standard": 72}
DEFAULT_LIMIT_HOURS = 72
TIERS = ("Critical", "Expedited", "Standard")


def _ship_micros(order_date: str, shipped_at: str) -> Column:
    return micros_between(F.col(order_date), F.col(shipped_at))


def limit_hours(priority: str = "priority") -> Column:
    """Ship-time limit of the priority's tier in hours; 72 for any other priority."""
    p = F.col(priority)
    limit = F.lit(DEFAULT_LIMIT_HOURS)
    for tier, hours in SLA_LIMIT_HOURS.items():
        limit = F.when(p == tier, F.lit(hours)).otherwise(limit)
    return limit


def sla_stage_default(priority: str = "priority", order_date: str = "order_date",
                      shipped_at: str = "shipped_at") -> Column:
    """'Breached' over the tier limit (72 h for any other priority), else 'On-Time'."""
    limit = limit_hours(priority)
    over = _ship_micros(order_date, shipped_at) > limit.cast("long") * MICROS_PER_HOUR
    return F.when(over, F.lit("Breached")).otherwise(F.lit("On-Time"))


def sla_stage_nullable(priority: str = "priority", order_date: str = "order_date",
                       shipped_at: str = "shipped_at") -> Column:
    """Breached over a known tier's limit; null when unshipped; else 'On-Time'."""
    p = F.col(priority)
    d = _ship_micros(order_date, shipped_at)
    expr = None
    for tier, hours in SLA_LIMIT_HOURS.items():
        cond = (p == tier) & (d > F.lit(hours * MICROS_PER_HOUR))
        expr = F.when(cond, F.lit("Breached")) if expr is None else expr.when(cond, F.lit("Breached"))
    return expr.when(F.col(shipped_at).isNull(), F.lit(None).cast("string")).otherwise(F.lit("On-Time"))


def breached_flag(stage: Column, nullable: bool) -> Column:
    if nullable:
        return F.when(stage == "Breached", 1).when(stage == "On-Time", 0).cast("int")
    return F.when(stage == "Breached", 1).otherwise(0).cast("int")
