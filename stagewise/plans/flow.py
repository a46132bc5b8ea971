"""Queries on how orders move over time and on a fact that is stored once, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import cleaning, flow, summary, typical
from stagewise.plans.core import fact
from stagewise.plans.sql_fragments import FACT_CTE, SLA_DEFAULT, STAGE_POSITION, hund, pct_1dp
from stagewise.session import output_dir
from stagewise.sources import sinks
from stagewise.sources import tables as T
from stagewise.sources.versions import Versions


def stored_fact(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Build the fact once, replace the stored one under ``out`` and read it back."""
    sinks.write_table(fact(spark, data_dir), f"{out}/fact_order_performance")
    return spark.read.parquet(f"{out}/fact_order_performance")


def stored_fact_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the fact, summarise it by day, region, team, priority and category, and store the summary."""
    out = out or output_dir(spark, "stored_fact_summary")
    sinks.write_table(summary.fact_summary(stored_fact(spark, data_dir, out)), f"{out}/fact_summary")
    return spark.read.parquet(f"{out}/fact_summary")


STORED_FACT_SUMMARY_SQL = f"""
WITH {FACT_CTE}
SELECT order_date::DATE AS order_day, region, fulfillment_team, priority, product_category, count(*)::BIGINT AS orders,
       sum(sla_breached)::BIGINT AS breached, sum(was_backordered)::BIGINT AS backordered,
       count(ship_h)::BIGINT AS shipped, sum(ship_h)::DOUBLE / 100 AS ship_hours,
       count(deliver_h)::BIGINT AS delivered, sum(deliver_h)::DOUBLE / 100 AS deliver_hours,
       sum(order_value_usd) AS value_usd
FROM fact GROUP BY ALL
"""


def selection_typical_times(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typical and slow times and distinct buyers per saved filter set, from daily summaries stored under ``out``."""
    out = out or output_dir(spark, "selection_typical_times")
    sinks.write_table(typical.daily_sketches(fact(spark, data_dir)), f"{out}/daily_sketches")
    return typical.selection_typical_times(spark.read.parquet(f"{out}/daily_sketches"), T.dashboard_selections(spark, data_dir))


def clean_status_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the cleaned status log and the rows set aside as one version under ``out``; return the cleaned log."""
    out = out or output_dir(spark, "clean_status_log")
    log = T.status_log(spark, data_dir)

    def write(folder: str) -> None:
        sinks.write_table(cleaning.unusable_rows(log), f"{folder}/quarantine")
        sinks.write_table(cleaning.clean_log(log), f"{folder}/status_log")

    return spark.read.parquet(f"{Versions(spark, out).publish(write)}/status_log")


CLEAN_STATUS_LOG_SQL = """
WITH names AS (
    SELECT unnest(['Received', 'Confirmed', 'Processing', 'Picking', 'Packed', 'Shipped', 'Delivered', 'Backordered', 'Cancelled']) AS name
)
SELECT order_id, name AS stage, timestamp, event, notes, min(loaded_at) AS loaded_at, count(*)::BIGINT AS copies
FROM order_status_log JOIN names ON lower(trim(stage, ' ')) = lower(name)
WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def ordered_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's four charts as rows in chart order, from one stored fact."""
    return summary.ordered_breakdowns(stored_fact(spark, data_dir, output_dir(spark, "ordered_breakdowns")))


ORDERED_BREAKDOWNS_SQL = f"""
WITH {FACT_CTE}, teams AS (
    SELECT fulfillment_team AS label, sum(ship_h) AS s, count(ship_h) AS n
    FROM fact WHERE fulfillment_team IS NOT NULL GROUP BY 1
), days AS (SELECT order_date::DATE AS day, count(*) AS n FROM fact WHERE order_date IS NOT NULL GROUP BY 1),
cats AS (SELECT product_category AS label, count(*) AS n FROM fact WHERE product_category IS NOT NULL GROUP BY 1),
tiers AS (
    SELECT label, count(*) FILTER (WHERE sla_stage = 'On-Time') AS on_time,
           count(*) FILTER (WHERE sla_stage = 'Breached') AS breached
    FROM (VALUES ('Critical'), ('Expedited'), ('Standard')) t(label) LEFT JOIN fact ON priority = label GROUP BY 1
)
SELECT 'team_ship_time' AS chart, (row_number() OVER (ORDER BY s / n DESC NULLS LAST, label))::INTEGER AS position, label,
       NULL::BIGINT AS orders, CASE WHEN n > 0 THEN ((2 * s + 10 * n) // (20 * n))::DOUBLE / 10 END AS avg_hours,
       NULL::BIGINT AS on_time, NULL::BIGINT AS breached FROM teams
UNION ALL SELECT 'daily_volume', row_number() OVER (ORDER BY day), day::VARCHAR, n, NULL, NULL, NULL FROM days
UNION ALL SELECT 'sla_by_priority', row_number() OVER (ORDER BY label), label, NULL, NULL, on_time, breached FROM tiers
UNION ALL SELECT 'orders_by_category', row_number() OVER (ORDER BY n DESC, label), label, n, NULL, NULL, NULL FROM cats
"""


def stage_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes that orders take through the stages, with their orders, share and mean duration."""
    return flow.stage_path_variants(T.status_log(spark, data_dir))


STAGE_PATH_VARIANTS_SQL = f"""
WITH v AS (
    SELECT order_id, stage, min(timestamp) AS a, max(timestamp) AS z FROM order_status_log
    WHERE stage IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
), p AS (
    SELECT order_id, string_agg(stage, ' > ' ORDER BY a, {STAGE_POSITION.format(c='stage')}, stage) AS path,
           (epoch_us(max(z)) - epoch_us(min(a))) / 3600000000 AS h
    FROM v GROUP BY 1
)
SELECT path, count(*)::BIGINT AS orders, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM p) AS share_pct, avg(h) AS avg_hours
FROM p GROUP BY path
"""


def daily_stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders stood in each stage at the end of each day, per team."""
    return flow.daily_stage_backlog(T.order_headers(spark, data_dir), T.status_log(spark, data_dir))


DAILY_STAGE_BACKLOG_SQL = f"""
WITH l AS (SELECT * FROM order_status_log WHERE stage IS NOT NULL AND timestamp IS NOT NULL),
d AS (SELECT DISTINCT timestamp::DATE AS day FROM l),
s AS (
    SELECT d.day, l.order_id, arg_max(l.stage, (l.timestamp, {STAGE_POSITION.format(c='l.stage')}, l.stage)) AS stage
    FROM d JOIN l ON l.timestamp::DATE <= d.day GROUP BY 1, 2
)
SELECT day, fulfillment_team, stage, count(*)::BIGINT AS orders
FROM s LEFT JOIN order_headers USING (order_id) GROUP BY 1, 2, 3
"""


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline KPIs as they stood after each day's load."""
    return flow.kpi_history(T.order_headers(spark, data_dir), T.status_log(spark, data_dir))


KPI_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT loaded_at::DATE AS load_day FROM order_status_log),
t AS (
    SELECT load_day, order_id, min(timestamp) FILTER (WHERE stage = 'Shipped') AS shipped_at,
           min(timestamp) FILTER (WHERE stage = 'Delivered') AS delivered_at,
           count(*) FILTER (WHERE stage = 'Backordered') > 0 AS held, count(*) FILTER (WHERE stage = 'Cancelled') > 0 AS gone
    FROM d JOIN order_status_log ON loaded_at::DATE <= load_day GROUP BY 1, 2
), f AS (
    SELECT load_day, held, {SLA_DEFAULT} AS sla, {hund('o.order_date', 't.delivered_at')} AS h
    FROM t JOIN order_headers o USING (order_id) WHERE NOT gone
)
SELECT load_day, count(f.held)::BIGINT AS total_orders,
       coalesce({pct_1dp("count(*) FILTER (WHERE sla = 'On-Time')", "count(f.held)")}, 0.0) AS on_time_rate,
       coalesce({pct_1dp("count(*) FILTER (WHERE held)", "count(f.held)")}, 0.0) AS backorder_rate,
       CASE WHEN count(h) > 0 THEN ((2 * sum(h) + 10 * count(h)) // (20 * count(h)))::DOUBLE / 10 END AS avg_cycle_time_hrs
FROM d LEFT JOIN f USING (load_day) GROUP BY load_day
"""
