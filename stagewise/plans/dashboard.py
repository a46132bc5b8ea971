"""Dashboard queries: every saved filter set applied to the fact, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import selections as S
from stagewise.plans.batch import export_filtered_csv
from stagewise.plans.core import fact
from stagewise.plans.flow import stored_fact
from stagewise.plans.sql_fragments import FACT_CTE, SELECTION_CTE, pct_1dp
from stagewise.session import output_dir
from stagewise.sources import sinks
from stagewise.sources import tables as T


def _inputs(spark: SparkSession, data_dir: str):
    return fact(spark, data_dir), T.dashboard_selections(spark, data_dir)


def selection_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fact orders each saved filter set keeps."""
    return S.selection_fact_rows(*_inputs(spark, data_dir))


SELECTION_FACT_ROWS_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}
SELECT selection_id, order_id FROM sel_rows
"""


BREAKDOWNS = {
    "team_ship_time": S.team_ship_time,
    "daily_volume": S.daily_volume,
    "sla_status_counts": S.sla_status_counts,
    "category_counts": S.category_counts,
}


def dashboard_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Refresh everything the dashboard shows for every saved filter set, and return the KPI tiles.

    The fact is built and stored once under ``out``; the tiles, one table per chart and the filtered CSV exports
    are all made from it.
    """
    out = out or output_dir(spark, "dashboard_refresh")
    stored, selections = stored_fact(spark, data_dir, out), T.dashboard_selections(spark, data_dir)
    for name, breakdown in BREAKDOWNS.items():
        sinks.write_table(breakdown(stored, selections), f"{out}/{name}")
    export_filtered_csv(spark, stored, selections, f"{out}/filtered_csv")
    return S.dashboard_kpis(stored, selections)


DASHBOARD_REFRESH_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}, g AS (
    SELECT selection_id, count(*) AS kept,
           count(*) FILTER (WHERE was_cancelled = 0) AS active,
           count(*) FILTER (WHERE was_cancelled = 0 AND sla_stage = 'On-Time') AS ontime,
           sum(was_backordered) AS bo,
           sum(deliver_h) FILTER (WHERE was_cancelled = 0) AS dh,
           count(deliver_h) FILTER (WHERE was_cancelled = 0) AS dn
    FROM sel_rows GROUP BY selection_id
)
SELECT s.selection_id, coalesce(g.kept, 0)::BIGINT AS total_orders,
       {pct_1dp("g.ontime", "g.active")} AS on_time_rate,
       {pct_1dp("g.bo", "coalesce(g.kept, 0)")} AS backorder_rate,
       CASE WHEN g.dn > 0 THEN floor((2 * g.dh + 100 * g.dn)::DOUBLE / (200 * g.dn))::DOUBLE END AS avg_cycle_time_hrs
FROM dashboard_selections s LEFT JOIN g USING (selection_id)
"""


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, selected, active and cancelled fact orders per saved filter set."""
    return S.order_counts(*_inputs(spark, data_dir))


ORDER_COUNTS_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}, g AS (
    SELECT selection_id, count(*) AS kept, count(*) FILTER (WHERE was_cancelled = 0) AS active,
           count(*) FILTER (WHERE was_cancelled = 1) AS cancelled
    FROM sel_rows GROUP BY selection_id
)
SELECT s.selection_id, (SELECT count(*) FROM fact)::BIGINT AS all_orders,
       coalesce(g.kept, 0)::BIGINT AS selected_orders, coalesce(g.active, 0)::BIGINT AS active_orders,
       coalesce(g.cancelled, 0)::BIGINT AS cancelled_orders
FROM dashboard_selections s LEFT JOIN g USING (selection_id)
"""


def on_time_rate_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's on-time tile per saved filter set; unknown verdicts count against it."""
    return S.on_time_rate_active(*_inputs(spark, data_dir))


ON_TIME_RATE_ACTIVE_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}, g AS (
    SELECT selection_id, count(*) FILTER (WHERE was_cancelled = 0) AS active,
           count(*) FILTER (WHERE was_cancelled = 0 AND sla_stage = 'On-Time') AS ontime
    FROM sel_rows GROUP BY selection_id
)
SELECT s.selection_id, {pct_1dp("g.ontime", "g.active")} AS on_time_rate
FROM dashboard_selections s LEFT JOIN g USING (selection_id)
"""


def selection_team_ship_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours to ship per team within each saved filter set."""
    return S.team_ship_time(*_inputs(spark, data_dir))


SELECTION_TEAM_SHIP_TIME_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}, g AS (
    SELECT selection_id, fulfillment_team AS team, count(*)::BIGINT AS orders,
           CASE WHEN count(ship_h) > 0 THEN sum(ship_h)::DOUBLE / (count(ship_h) * 100)::DOUBLE END AS avg_hours
    FROM sel_rows WHERE was_cancelled = 0 AND fulfillment_team IS NOT NULL GROUP BY 1, 2
)
SELECT selection_id, team, orders, avg_hours,
       (ROW_NUMBER() OVER (PARTITION BY selection_id ORDER BY avg_hours ASC NULLS LAST, team))::INTEGER AS position
FROM g
"""


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail table's nine columns for every kept row of every saved filter set."""
    return S.order_detail(*_inputs(spark, data_dir))


ORDER_DETAIL_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}
SELECT selection_id, order_id, buyer_name AS buyer, region, fulfillment_team AS team, priority,
       time_to_ship_hours AS ship_time_h, sla_stage AS sla, bottleneck_stage AS bottleneck,
       was_backordered AS backordered
FROM sel_rows
"""


def selection_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fact order counts within each saved filter set."""
    return S.daily_volume(*_inputs(spark, data_dir))


SELECTION_DAILY_VOLUME_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}
SELECT selection_id, order_date::DATE AS order_day, count(*)::BIGINT AS orders
FROM sel_rows WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def selection_sla_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active orders by priority and SLA verdict within each saved filter set."""
    return S.sla_status_counts(*_inputs(spark, data_dir))


SELECTION_SLA_STATUS_COUNTS_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}
SELECT selection_id, priority, sla_stage AS sla_status, count(*)::BIGINT AS count
FROM sel_rows WHERE was_cancelled = 0 AND priority IS NOT NULL AND sla_stage IS NOT NULL GROUP BY 1, 2, 3
"""


def selection_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active orders per product category within each saved filter set."""
    return S.category_counts(*_inputs(spark, data_dir))


SELECTION_CATEGORY_COUNTS_SQL = f"""
WITH {FACT_CTE},{SELECTION_CTE}
SELECT selection_id, product_category AS category, count(*)::BIGINT AS orders
FROM sel_rows WHERE was_cancelled = 0 AND product_category IS NOT NULL GROUP BY 1, 2
"""
