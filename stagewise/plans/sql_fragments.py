"""Shared pieces of the DuckDB reference SQL used to check the Spark queries.

The reference statements restate each query's rules in plain SQL over views
named after the input tables. They are test oracles, not part of any job.
"""

from __future__ import annotations


def hund(a: str, b: str) -> str:
    """Hundredths of an hour from ``a`` to ``b``, half away from zero (DuckDB)."""
    d = f"(epoch_us({b}) - epoch_us({a}))"
    return f"(sign({d}) * ((abs({d}) * 2 + 36000000) // 72000000))"


def hours(a: str, b: str) -> str:
    return f"({hund(a, b)}::DOUBLE / 100)"


STAGE_POSITION = (
    "CASE {c} WHEN 'Received' THEN 1 WHEN 'Confirmed' THEN 2 WHEN 'Processing' THEN 3 "
    "WHEN 'Picking' THEN 4 WHEN 'Packed' THEN 5 WHEN 'Shipped' THEN 6 WHEN 'Delivered' THEN 7 "
    "WHEN 'Backordered' THEN 8 WHEN 'Cancelled' THEN 9 ELSE 10 END"
)

# Stage intervals of the order log with log position rn and hundredths h.
INTERVALS_CTE = f"""
lg AS (
    SELECT order_id, stage, timestamp, {STAGE_POSITION.format(c='stage')} AS srank
    FROM order_status_log
),
iv0 AS (
    SELECT order_id, stage AS from_stage, LEAD(stage) OVER w AS to_stage,
           timestamp AS entered_at, LEAD(timestamp) OVER w AS exited_at,
           ROW_NUMBER() OVER w AS rn
    FROM lg
    WINDOW w AS (PARTITION BY order_id ORDER BY timestamp ASC NULLS FIRST, srank, stage ASC NULLS LAST)
),
iv AS (
    SELECT *, {hund('entered_at', 'exited_at')} AS h, {hours('entered_at', 'exited_at')} AS hours_in_stage
    FROM iv0
)"""

TIMELINE_CTE = """
tl AS (
    SELECT order_id,
           min(timestamp) FILTER (WHERE stage = 'Confirmed') AS confirmed_at,
           min(timestamp) FILTER (WHERE stage = 'Shipped') AS shipped_at,
           min(timestamp) FILTER (WHERE stage = 'Delivered') AS delivered_at,
           max(CASE WHEN stage = 'Backordered' THEN 1 ELSE 0 END)::INTEGER AS was_backordered,
           max(CASE WHEN stage = 'Cancelled' THEN 1 ELSE 0 END)::INTEGER AS was_cancelled
    FROM order_status_log GROUP BY order_id
)"""

CANDIDATES_CTE = """
cand AS (
    SELECT * FROM iv
    WHERE to_stage IS NOT NULL AND from_stage IS NOT NULL
      AND from_stage NOT IN ('Backordered', 'Cancelled', 'Delivered')
),
rk AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY h DESC NULLS LAST, rn) AS stage_rank
    FROM cand
),
bn AS (SELECT order_id, from_stage AS bottleneck_stage FROM rk WHERE stage_rank = 1)"""

EXTENDED_BOTTLENECK_CTE = """
cand2 AS (
    SELECT * FROM iv
    WHERE h IS NOT NULL AND from_stage IS NOT NULL
      AND from_stage NOT IN ('Backordered', 'Cancelled', 'Delivered')
),
bn2 AS (
    SELECT order_id, from_stage AS bottleneck_stage, hours_in_stage AS bottleneck_hours
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY h DESC, rn) AS r FROM cand2)
    WHERE r = 1
)"""

SLA_DEFAULT = (
    "CASE WHEN epoch_us(t.shipped_at) - epoch_us(o.order_date) > "
    "(CASE o.priority WHEN 'Critical' THEN 24 WHEN 'Expedited' THEN 48 ELSE 72 END) * 3600000000::BIGINT "
    "THEN 'Breached' ELSE 'On-Time' END"
)
SLA_NULLABLE = (
    "CASE WHEN o.priority = 'Critical' AND epoch_us(t.shipped_at) - epoch_us(o.order_date) > 86400000000 THEN 'Breached' "
    "WHEN o.priority = 'Expedited' AND epoch_us(t.shipped_at) - epoch_us(o.order_date) > 172800000000 THEN 'Breached' "
    "WHEN o.priority = 'Standard' AND epoch_us(t.shipped_at) - epoch_us(o.order_date) > 259200000000 THEN 'Breached' "
    "WHEN t.shipped_at IS NULL THEN NULL ELSE 'On-Time' END"
)

FACT_CTE = f"""{INTERVALS_CTE},{TIMELINE_CTE},{CANDIDATES_CTE},
fact AS (
    SELECT o.order_id, o.buyer_name, o.region, o.fulfillment_team, o.priority, o.product_category,
           o.order_value_usd, o.total_units, o.order_date,
           {hours('o.order_date', 't.confirmed_at')} AS time_to_confirm_hours,
           {hours('o.order_date', 't.shipped_at')} AS time_to_ship_hours,
           {hours('o.order_date', 't.delivered_at')} AS time_to_deliver_hours,
           {hund('o.order_date', 't.shipped_at')} AS ship_h,
           {hund('o.order_date', 't.delivered_at')} AS deliver_h,
           t.was_backordered, t.was_cancelled,
           {SLA_DEFAULT} AS sla_stage,
           (CASE WHEN {SLA_DEFAULT} = 'Breached' THEN 1 ELSE 0 END)::INTEGER AS sla_breached,
           b.bottleneck_stage
    FROM order_headers o JOIN tl t USING (order_id) LEFT JOIN bn b USING (order_id)
    WHERE t.was_cancelled = 0
)"""

FACT_COLUMNS_SQL = (
    "order_id, buyer_name, region, fulfillment_team, priority, product_category, order_value_usd, "
    "total_units, order_date, time_to_confirm_hours, time_to_ship_hours, time_to_deliver_hours, "
    "was_backordered, was_cancelled, sla_stage, sla_breached, bottleneck_stage"
)

SELECTION_CTE = """
sel_rows AS (
    SELECT s.selection_id, f.*
    FROM dashboard_selections s JOIN fact f ON
        (s.regions IS NULL OR list_contains(s.regions, f.region))
        AND (s.priorities IS NULL OR list_contains(s.priorities, f.priority))
        AND (s.teams IS NULL OR list_contains(s.teams, f.fulfillment_team))
        AND (s.date_from IS NULL OR (f.order_date IS NOT NULL AND f.order_date::DATE >= s.date_from))
        AND (s.date_to IS NULL OR (f.order_date IS NOT NULL AND f.order_date::DATE <= s.date_to))
)"""


def pct_1dp(num: str, den: str) -> str:
    """100*num/den rounded half up to 1 decimal; null when den is 0."""
    return f"(CASE WHEN ({den}) > 0 THEN ((2000 * ({num})::BIGINT + ({den})) // (2 * ({den})))::DOUBLE / 10 END)"
