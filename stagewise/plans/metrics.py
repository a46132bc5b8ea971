"""KPI, breakdown and analysis queries over the fact, each a function of (spark, data_dir)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import drivers as D
from stagewise.operators import fact as FT
from stagewise.operators import metrics as M
from stagewise.operators import timeline as TL
from stagewise.operators.ordering import position_desc_time
from stagewise.plans.core import fact
from stagewise.plans.sql_fragments import FACT_CTE, TIMELINE_CTE, pct_1dp
from stagewise.sources import tables as T


def _with_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fact_with_stages(T.order_headers(spark, data_dir), T.status_log(spark, data_dir))


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent On-Time among fact orders with a known verdict."""
    return M.on_time_rate(fact(spark, data_dir))


ON_TIME_RATE_SQL = f"""
WITH {FACT_CTE}
SELECT coalesce({pct_1dp("count(*) FILTER (WHERE sla_stage = 'On-Time')", "count(sla_stage)")}, 0.0) AS on_time_rate
FROM fact
"""


def backorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of fact orders that were ever backordered."""
    return M.backorder_rate(fact(spark, data_dir))


BACKORDER_RATE_SQL = f"""
WITH {FACT_CTE}
SELECT coalesce({pct_1dp("sum(was_backordered)", "count(*)")}, 0.0) AS backorder_rate FROM fact
"""

_AVG_CYCLE = ("CASE WHEN count(deliver_h) > 0 THEN ((2 * sum(deliver_h) + 10 * count(deliver_h)) "
              "// (20 * count(deliver_h)))::DOUBLE / 10 END")


def avg_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery hours over delivered fact orders, to 1 decimal."""
    return M.avg_cycle_time(fact(spark, data_dir))


AVG_CYCLE_TIME_SQL = f"""
WITH {FACT_CTE}
SELECT {_AVG_CYCLE} AS avg_cycle_time_hrs FROM fact
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's four headline KPIs."""
    return M.kpi_summary(fact(spark, data_dir))


KPI_SUMMARY_SQL = f"""
WITH {FACT_CTE}
SELECT count(*)::BIGINT AS total_orders,
       coalesce({pct_1dp("count(*) FILTER (WHERE sla_stage = 'On-Time')", "count(sla_stage)")}, 0.0) AS on_time_rate,
       coalesce({pct_1dp("sum(was_backordered)", "count(*)")}, 0.0) AS backorder_rate,
       {_AVG_CYCLE} AS avg_cycle_time_hrs
FROM fact
"""


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order day in the fact."""
    return M.order_date_range(fact(spark, data_dir))


ORDER_DATE_RANGE_SQL = f"""
WITH {FACT_CTE}
SELECT min(order_date)::DATE AS date_from, max(order_date)::DATE AS date_to FROM fact
"""


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent cancelled among orders with a header and a log."""
    return M.cancellation_rate(T.order_headers(spark, data_dir), TL.order_flags(T.status_log(spark, data_dir)))


CANCELLATION_RATE_SQL = f"""
WITH {TIMELINE_CTE}
SELECT coalesce({pct_1dp("sum(was_cancelled)", "count(*)")}, 0.0) AS cancellation_rate
FROM tl WHERE order_id IN (SELECT order_id FROM order_headers)
"""


def team_ship_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours to ship per fulfillment team."""
    return M.team_ship_time(fact(spark, data_dir))


TEAM_SHIP_TIME_SQL = f"""
WITH {FACT_CTE}
SELECT fulfillment_team AS team, count(*)::BIGINT AS orders,
       CASE WHEN count(ship_h) > 0 THEN ((2 * sum(ship_h) + 10 * count(ship_h)) // (20 * count(ship_h)))::DOUBLE / 10 END
           AS avg_ship_time_hrs
FROM fact WHERE fulfillment_team IS NOT NULL GROUP BY fulfillment_team
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders received on each calendar day."""
    return M.daily_volume(fact(spark, data_dir))


DAILY_VOLUME_SQL = f"""
WITH {FACT_CTE}
SELECT order_date::DATE AS order_day, count(*)::BIGINT AS orders
FROM fact WHERE order_date IS NOT NULL GROUP BY 1
"""


def sla_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and breached counts for each of the three SLA tiers."""
    return M.sla_by_priority(fact(spark, data_dir))


SLA_BY_PRIORITY_SQL = f"""
WITH {FACT_CTE}
SELECT t.priority,
       count(f.order_id) FILTER (WHERE f.sla_stage = 'On-Time')::BIGINT AS on_time,
       count(f.order_id) FILTER (WHERE f.sla_stage = 'Breached')::BIGINT AS breached
FROM (VALUES ('Critical'), ('Expedited'), ('Standard')) t(priority)
LEFT JOIN fact f ON f.priority = t.priority
GROUP BY t.priority
"""


def sla_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active fact orders by priority and SLA verdict."""
    return M.sla_status_counts(fact(spark, data_dir))


SLA_STATUS_COUNTS_SQL = f"""
WITH {FACT_CTE}
SELECT priority, sla_stage AS sla_status, count(*)::BIGINT AS count
FROM fact WHERE was_cancelled = 0 AND priority IS NOT NULL AND sla_stage IS NOT NULL
GROUP BY priority, sla_stage
"""


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders per product category with each category's share."""
    return M.orders_by_category(fact(spark, data_dir))


ORDERS_BY_CATEGORY_SQL = f"""
WITH {FACT_CTE}, c AS (
    SELECT product_category AS category, count(*)::BIGINT AS orders
    FROM fact WHERE product_category IS NOT NULL GROUP BY 1
)
SELECT category, orders, (orders::DOUBLE * 100.0::DOUBLE) / (sum(orders) OVER ())::DOUBLE AS share_pct FROM c
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct regions and teams in the fact."""
    return M.filter_options(fact(spark, data_dir))


FILTER_OPTIONS_SQL = f"""
WITH {FACT_CTE}, v AS (
    SELECT DISTINCT 'region' AS dimension, region AS value FROM fact WHERE region IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'fulfillment_team', fulfillment_team FROM fact WHERE fulfillment_team IS NOT NULL
)
SELECT dimension, value, (ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary"))::INTEGER AS position
FROM v
"""


def team_stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and candidate stage: mean hours spent there and orders it bottlenecked."""
    return M.team_stage_bottlenecks(_with_stages(spark, data_dir))


TEAM_STAGE_BOTTLENECKS_SQL = f"""
WITH {FACT_CTE}, s AS (
    SELECT f.fulfillment_team AS team, c.from_stage AS stage, count(*)::BIGINT AS intervals,
           sum(c.h) AS hs, count(c.h) AS hn
    FROM cand c JOIN fact f USING (order_id)
    WHERE f.fulfillment_team IS NOT NULL
    GROUP BY 1, 2
), b AS (
    SELECT fulfillment_team AS team, bottleneck_stage AS stage, count(*)::BIGINT AS n
    FROM fact WHERE fulfillment_team IS NOT NULL AND bottleneck_stage IS NOT NULL GROUP BY 1, 2
)
SELECT s.team, s.stage, s.intervals,
       CASE WHEN hn > 0 THEN (sign(hs) * ((2 * abs(hs) + hn) // (2 * hn)))::DOUBLE / 100 END AS avg_hours,
       coalesce(b.n, 0)::BIGINT AS bottleneck_orders
FROM s LEFT JOIN b USING (team, stage)
"""


def region_transit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shipment-to-delivery hours per region for fact orders."""
    return M.region_transit_hours(_with_stages(spark, data_dir))


REGION_TRANSIT_HOURS_SQL = f"""
WITH {FACT_CTE}
SELECT f.region, count(*)::BIGINT AS intervals, sum(i.h)::DOUBLE / (count(*) * 100)::DOUBLE AS avg_transit_hours
FROM iv i JOIN fact f USING (order_id)
WHERE i.from_stage = 'Shipped' AND i.to_stage = 'Delivered' AND i.h IS NOT NULL AND f.region IS NOT NULL
GROUP BY f.region
"""


def stage_dwell_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and work stage: mean dwell hours next to all teams' mean, to spot a slow team."""
    return D.stage_dwell_by_team(_with_stages(spark, data_dir))


_MEAN_2DP = "CASE WHEN {n} > 0 THEN (sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})))::DOUBLE / 100 END"

STAGE_DWELL_BY_TEAM_SQL = f"""
WITH {FACT_CTE}, po AS (
    SELECT f.fulfillment_team AS team, i.order_id, i.from_stage AS stage, count(*) AS n, sum(i.h) AS hs
    FROM iv i JOIN fact f USING (order_id)
    WHERE f.fulfillment_team IS NOT NULL AND i.h IS NOT NULL
      AND i.from_stage IN ('Received', 'Confirmed', 'Processing', 'Picking', 'Packed', 'Shipped')
    GROUP BY 1, 2, 3
), ts AS (
    SELECT team, stage, count(*) AS orders, sum(n) AS visits, sum(hs) AS hs FROM po GROUP BY 1, 2
), st AS (
    SELECT stage, sum(visits) AS all_n, sum(hs) AS all_hs FROM ts GROUP BY 1
)
SELECT team, stage, orders::BIGINT AS orders, visits::BIGINT AS visits,
       {_MEAN_2DP.format(s='hs', n='visits')} AS avg_hours,
       {_MEAN_2DP.format(s='all_hs', n='all_n')} AS all_teams_avg_hours,
       CASE WHEN all_hs <> 0 THEN (hs::DOUBLE / visits::DOUBLE) / (all_hs::DOUBLE / all_n::DOUBLE) END AS ratio_to_all
FROM ts JOIN st USING (stage)
"""


def sla_breach_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SLA verdict and stage: hours spent before shipment and each stage's share of them."""
    return D.sla_breach_drivers(_with_stages(spark, data_dir))


SLA_BREACH_DRIVERS_SQL = f"""
WITH {FACT_CTE}, sh AS (
    SELECT f.order_id, f.sla_stage, t.shipped_at
    FROM fact f JOIN tl t USING (order_id) WHERE t.shipped_at IS NOT NULL
), vo AS (
    SELECT sla_stage, count(*) AS verdict_orders FROM sh GROUP BY 1
), pre AS (
    SELECT s.sla_stage, i.order_id, i.from_stage AS stage, sum(i.h) AS hs
    FROM iv i JOIN sh s USING (order_id)
    WHERE i.h IS NOT NULL AND i.from_stage IS NOT NULL AND i.exited_at <= s.shipped_at
    GROUP BY 1, 2, 3
), ps AS (
    SELECT sla_stage, stage, count(*) AS orders, sum(hs) AS hs FROM pre GROUP BY 1, 2
), vt AS (
    SELECT sla_stage, sum(hs) AS total_hs FROM ps GROUP BY 1
)
SELECT ps.sla_stage AS sla_status, stage, orders::BIGINT AS orders, verdict_orders::BIGINT AS verdict_orders,
       hs::DOUBLE / 100 AS total_hours,
       {_MEAN_2DP.format(s='hs', n='verdict_orders')} AS avg_hours_per_order,
       CASE WHEN total_hs <> 0 THEN hs::DOUBLE / total_hs::DOUBLE END AS share_of_time
FROM ps JOIN vo USING (sla_stage) JOIN vt USING (sla_stage)
"""


def monthly_sla_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate per order month and SLA tier."""
    return M.monthly_sla_trend(fact(spark, data_dir))


MONTHLY_SLA_TREND_SQL = f"""
WITH {FACT_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, priority, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE sla_stage = 'Breached')::BIGINT AS breached,
       {pct_1dp("count(*) FILTER (WHERE sla_stage = 'On-Time')", "count(*)")} AS on_time_rate
FROM fact WHERE order_date IS NOT NULL AND priority IN ('Critical', 'Expedited', 'Standard')
GROUP BY 1, 2
"""


def team_priority_sla_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach counts and rates per team and priority."""
    return M.team_priority_sla_matrix(fact(spark, data_dir))


TEAM_PRIORITY_SLA_MATRIX_SQL = f"""
WITH {FACT_CTE}
SELECT fulfillment_team AS team, priority, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE sla_breached = 1)::BIGINT AS breached,
       (count(*) FILTER (WHERE sla_breached = 1))::DOUBLE / count(*)::DOUBLE AS breach_rate
FROM fact WHERE fulfillment_team IS NOT NULL AND priority IS NOT NULL GROUP BY 1, 2
"""


def backorder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship and delivery times and breach rate of backordered versus other fact orders."""
    return M.backorder_impact(fact(spark, data_dir))


BACKORDER_IMPACT_SQL = f"""
WITH {FACT_CTE}
SELECT was_backordered, count(*)::BIGINT AS orders,
       CASE WHEN count(ship_h) > 0 THEN sum(ship_h)::DOUBLE / (count(ship_h) * 100)::DOUBLE END AS avg_ship_hours,
       CASE WHEN count(deliver_h) > 0 THEN sum(deliver_h)::DOUBLE / (count(deliver_h) * 100)::DOUBLE END AS avg_deliver_hours,
       sum(sla_breached)::DOUBLE / count(sla_breached)::DOUBLE AS breach_rate
FROM fact GROUP BY was_backordered
"""


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact order, newest first, with its ship time to one decimal."""
    rows = position_desc_time(M.report_rows(fact(spark, data_dir)), "order_date", "order_id")
    return rows.select("position", "order_id", "buyer", "region", "team", "priority", "ship_time_hrs",
                       "sla_status", "bottleneck_stage", "was_backordered")


REPORT_TABLE_SQL = f"""
WITH {FACT_CTE}
SELECT ROW_NUMBER() OVER (ORDER BY order_date DESC NULLS LAST, order_id)::BIGINT AS position,
       order_id, buyer_name AS buyer, region, fulfillment_team AS team, priority,
       (sign(ship_h) * ((abs(ship_h) + 5) // 10))::DOUBLE / 10 AS ship_time_hrs,
       sla_stage AS sla_status, bottleneck_stage, was_backordered
FROM fact
"""


def report_meta(spark: SparkSession, data_dir: str, generated_at: str | None = None) -> DataFrame:
    """Generation time, order count and order date range of the report."""
    stamp = generated_at or datetime.now(timezone.utc).isoformat()
    return M.report_meta(fact(spark, data_dir), stamp)


def report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's fixed lists of regions, priorities, teams and categories."""
    return M.report_filters(T.order_headers(spark, data_dir))


REPORT_FILTERS_SQL = """
SELECT ['Northeast', 'Southeast', 'Midwest', 'Southwest', 'West'] AS regions,
       ['Critical', 'Expedited', 'Standard'] AS priorities,
       ['Team A', 'Team B', 'Team C', 'Team D'] AS teams,
       ['Electronics', 'Apparel', 'Industrial', 'Food & Bev', 'Home Goods'] AS categories
"""
