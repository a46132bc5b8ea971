"""Log-level and fact queries, each a function of (spark, data_dir).

Each function reads the tables it needs from ``data_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants restate the same result in DuckDB SQL over
views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import bottleneck as B
from stagewise.operators import eventlog as E
from stagewise.operators import fact as FT
from stagewise.operators import timeline as TL
from stagewise.plans.sql_fragments import (
    CANDIDATES_CTE,
    EXTENDED_BOTTLENECK_CTE,
    FACT_COLUMNS_SQL,
    FACT_CTE,
    INTERVALS_CTE,
    SLA_DEFAULT,
    SLA_NULLABLE,
    STAGE_POSITION,
    TIMELINE_CTE,
    hours,
)
from stagewise.sources import tables as T


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.status_log(spark, data_dir)


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.order_headers(spark, data_dir)


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold fact built from the order headers and status log in ``data_dir``."""
    return FT.fact_order_performance(_headers(spark, data_dir), _log(spark, data_dir))


# --- log order and intervals -------------------------------------------------

def ranked_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status row numbered by its position in its order's log order."""
    return E.ranked_logs(_log(spark, data_dir))


RANKED_LOGS_SQL = f"""
SELECT order_id, stage, timestamp,
       ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY timestamp ASC NULLS FIRST,
                          {STAGE_POSITION.format(c='stage')}, stage ASC NULLS LAST)::INTEGER AS rn
FROM order_status_log
"""


def stage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status row paired with its order's next row, with the hours between."""
    return E.stage_intervals(_log(spark, data_dir))


STAGE_INTERVALS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT order_id, from_stage, to_stage, entered_at, exited_at, hours_in_stage FROM iv
"""


def bottleneck_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage intervals that may count as an order's bottleneck."""
    return B.bottleneck_candidates(E.intervals_with_order(_log(spark, data_dir)))


BOTTLENECK_CANDIDATES_SQL = f"""
WITH {INTERVALS_CTE},{CANDIDATES_CTE}
SELECT order_id, from_stage, to_stage, entered_at, exited_at, hours_in_stage FROM cand
"""


def ranked_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate intervals ranked per order, longest first."""
    return B.ranked_stages(E.intervals_with_order(_log(spark, data_dir)))


RANKED_STAGES_SQL = f"""
WITH {INTERVALS_CTE},{CANDIDATES_CTE}
SELECT order_id, from_stage, hours_in_stage, stage_rank::INTEGER AS stage_rank FROM rk
"""


def bottleneck_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's longest candidate stage."""
    return B.bottleneck_stages(E.intervals_with_order(_log(spark, data_dir)))


BOTTLENECK_STAGES_SQL = f"""
WITH {INTERVALS_CTE},{CANDIDATES_CTE}
SELECT order_id, bottleneck_stage FROM bn
"""


def bottleneck_stages_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's longest stage with a known duration, with its hours."""
    return B.bottleneck_stages_extended(E.intervals_with_order(_log(spark, data_dir)))


BOTTLENECK_STAGES_EXTENDED_SQL = f"""
WITH {INTERVALS_CTE},{EXTENDED_BOTTLENECK_CTE}
SELECT order_id, bottleneck_stage, bottleneck_hours FROM bn2
"""


# --- per-order timeline ------------------------------------------------------

def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First confirmed, shipped and delivered time per order in the log."""
    return TL.order_milestones(_log(spark, data_dir))


ORDER_MILESTONES_SQL = f"""
WITH {TIMELINE_CTE}
SELECT order_id, confirmed_at, shipped_at, delivered_at FROM tl
"""


def order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each order in the log was ever backordered or cancelled."""
    return TL.order_flags(_log(spark, data_dir))


ORDER_FLAGS_SQL = f"""
WITH {TIMELINE_CTE}
SELECT order_id, was_backordered, was_cancelled FROM tl
"""


def total_active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each order's rounded work-stage hours."""
    return TL.total_active_hours(E.intervals_with_order(_log(spark, data_dir)))


TOTAL_ACTIVE_HOURS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT order_id,
       sum(CASE WHEN from_stage IS NULL OR from_stage IN ('Backordered', 'Cancelled', 'Delivered')
                THEN 0 ELSE h END)::DOUBLE / 100 AS total_active_hours
FROM iv GROUP BY order_id
"""


def elapsed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from order receipt to each milestone, for orders with a header and a log."""
    return FT.elapsed_hours(_headers(spark, data_dir), TL.order_milestones(_log(spark, data_dir)))


ELAPSED_HOURS_SQL = f"""
WITH {TIMELINE_CTE}
SELECT o.order_id,
       {hours('o.order_date', 't.confirmed_at')} AS time_to_confirm_hours,
       {hours('o.order_date', 't.shipped_at')} AS time_to_ship_hours,
       {hours('o.order_date', 't.delivered_at')} AS time_to_deliver_hours
FROM order_headers o JOIN tl t USING (order_id)
"""


def sla_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """SLA verdict with default rules for unshipped orders and unknown priorities."""
    return FT.sla_verdicts(_headers(spark, data_dir), TL.order_milestones(_log(spark, data_dir)), nullable=False)


SLA_VERDICT_SQL = f"""
WITH {TIMELINE_CTE}
SELECT o.order_id, {SLA_DEFAULT} AS sla_stage,
       (CASE WHEN {SLA_DEFAULT} = 'Breached' THEN 1 ELSE 0 END)::INTEGER AS sla_breached
FROM order_headers o JOIN tl t USING (order_id)
"""


def sla_verdict_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """SLA verdict that stays unknown for orders not yet shipped."""
    return FT.sla_verdicts(_headers(spark, data_dir), TL.order_milestones(_log(spark, data_dir)), nullable=True)


SLA_VERDICT_NULLABLE_SQL = f"""
WITH {TIMELINE_CTE}
SELECT o.order_id, {SLA_NULLABLE} AS sla_stage,
       (CASE {SLA_NULLABLE} WHEN 'Breached' THEN 1 WHEN 'On-Time' THEN 0 END)::INTEGER AS sla_breached
FROM order_headers o JOIN tl t USING (order_id)
"""


# --- the fact ----------------------------------------------------------------

def fact_order_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column gold performance fact."""
    return fact(spark, data_dir)


FACT_ORDER_PERFORMANCE_SQL = f"""
WITH {FACT_CTE}
SELECT {FACT_COLUMNS_SQL} FROM fact
"""


def fact_order_performance_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-column fact with milestones, a nullable verdict and the bottleneck's hours."""
    return FT.fact_order_performance_extended(_headers(spark, data_dir), _log(spark, data_dir))


FACT_ORDER_PERFORMANCE_EXTENDED_SQL = f"""
WITH {INTERVALS_CTE},{TIMELINE_CTE},{EXTENDED_BOTTLENECK_CTE}
SELECT o.order_id, o.buyer_name, o.region, o.fulfillment_team, o.priority, o.product_category,
       o.order_date, o.order_value_usd, o.total_units, t.confirmed_at, t.shipped_at, t.delivered_at,
       {hours('o.order_date', 't.confirmed_at')} AS time_to_confirm_hours,
       {hours('o.order_date', 't.shipped_at')} AS time_to_ship_hours,
       {hours('o.order_date', 't.delivered_at')} AS time_to_deliver_hours,
       {SLA_NULLABLE} AS sla_stage,
       (CASE {SLA_NULLABLE} WHEN 'Breached' THEN 1 WHEN 'On-Time' THEN 0 END)::INTEGER AS sla_breached,
       t.was_backordered, b.bottleneck_stage, b.bottleneck_hours
FROM order_headers o JOIN tl t USING (order_id) LEFT JOIN bn2 b USING (order_id)
WHERE t.was_cancelled = 0
"""
