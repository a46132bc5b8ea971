"""Checks, anomaly listings, log analyses and approximate summaries, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import analysis as A
from stagewise.operators import eventlog as E
from stagewise.operators import quality as Qy
from stagewise.plans.core import fact
from stagewise.plans.sql_fragments import FACT_CTE, INTERVALS_CTE, STAGE_POSITION, hours, hund
from stagewise.sources import tables as T

DEFAULT_AS_OF = "2024-07-04 00:00:00"


def _log(spark, data_dir):
    return T.status_log(spark, data_dir)


def _intervals(spark, data_dir):
    return E.intervals_with_order(_log(spark, data_dir))


# --- checks ------------------------------------------------------------------

_REPORT_CTE = f"""{FACT_CTE}, a AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE time_to_ship_hours < 0) AS neg,
           coalesce(list_sort(list(DISTINCT sla_stage) FILTER (
               WHERE sla_stage IS NOT NULL AND sla_stage NOT IN ('On-Time', 'Breached'))), []) AS bad
    FROM fact
), r AS (
    SELECT 'not_empty' AS "check", (CASE WHEN n = 0 THEN 1 ELSE 0 END)::BIGINT AS violations, NULL::VARCHAR AS detail FROM a
    UNION ALL SELECT 'non_negative_ship_time', neg::BIGINT, NULL FROM a
    UNION ALL SELECT 'accepted_sla_values', len(bad)::BIGINT, CASE WHEN len(bad) > 0 THEN array_to_string(bad, ', ') END FROM a
    UNION ALL SELECT 'all_checks', ((n = 0)::INT + (neg > 0)::INT + (len(bad) > 0)::INT)::BIGINT, NULL FROM a
)"""


def fact_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data-quality check on the fact with its verdict, violations and detail."""
    return Qy.validation_report(fact(spark, data_dir))


FACT_VALIDATION_REPORT_SQL = f"""
WITH {_REPORT_CTE}
SELECT "check", violations = 0 AS passed, violations, detail FROM r
"""


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails when the fact has no rows."""
    return Qy.single_check(fact(spark, data_dir), "not_empty")


CHECK_NOT_EMPTY_SQL = FACT_VALIDATION_REPORT_SQL + " WHERE \"check\" = 'not_empty'"


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts fact rows with negative hours to ship."""
    return Qy.single_check(fact(spark, data_dir), "non_negative_ship_time")


CHECK_NON_NEGATIVE_SQL = FACT_VALIDATION_REPORT_SQL + " WHERE \"check\" = 'non_negative_ship_time'"


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists SLA verdicts other than On-Time and Breached."""
    return Qy.single_check(fact(spark, data_dir), "accepted_sla_values")


CHECK_ACCEPTED_VALUES_SQL = FACT_VALIDATION_REPORT_SQL + " WHERE \"check\" = 'accepted_sla_values'"


def fact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listing: each fact row and rule it breaks, with the offending value."""
    return Qy.rule_violations(fact(spark, data_dir))


FACT_RULE_VIOLATIONS_SQL = f"""
WITH {FACT_CTE}
SELECT order_id, 'negative_ship_time' AS rule, printf('%.2f', time_to_ship_hours) AS value
FROM fact WHERE time_to_ship_hours < 0
UNION ALL
SELECT order_id, 'unaccepted_sla_value', sla_stage FROM fact
WHERE sla_stage IS NOT NULL AND sla_stage NOT IN ('On-Time', 'Breached')
"""


# --- anomalies ---------------------------------------------------------------

def orphan_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows whose order has no header."""
    return A.orphan_log_rows(_log(spark, data_dir), T.order_headers(spark, data_dir))


ORPHAN_LOG_ROWS_SQL = """
SELECT order_id, stage, timestamp, event, notes, loaded_at FROM order_status_log l
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = l.order_id)
"""


def orders_without_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with no status rows."""
    return A.orders_without_log(T.order_headers(spark, data_dir), _log(spark, data_dir))


ORDERS_WITHOUT_LOG_SQL = """
SELECT order_id, order_date, priority FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_status_log l WHERE l.order_id = o.order_id)
"""


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled orders with a header: when, and after which stage."""
    return A.cancelled_orders(T.order_headers(spark, data_dir), _intervals(spark, data_dir))


CANCELLED_ORDERS_SQL = f"""
WITH {INTERVALS_CTE}, fc AS (
    SELECT order_id, min(entered_at) FILTER (WHERE from_stage = 'Cancelled') AS cancelled_at,
           min(rn) FILTER (WHERE from_stage = 'Cancelled') AS first_rn
    FROM iv GROUP BY order_id HAVING count(*) FILTER (WHERE from_stage = 'Cancelled') > 0
)
SELECT fc.order_id, fc.cancelled_at, p.from_stage AS last_stage
FROM fc LEFT JOIN iv p ON p.order_id = fc.order_id AND p.rn = fc.first_rn - 1
WHERE fc.order_id IN (SELECT order_id FROM order_headers)
"""


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows that arrived more than once, with their number of copies."""
    return A.duplicate_log_rows(_log(spark, data_dir))


DUPLICATE_LOG_ROWS_SQL = """
SELECT order_id, stage, timestamp, event, notes, loaded_at, count(*)::BIGINT AS copies
FROM order_status_log GROUP BY ALL HAVING count(*) >= 2
"""


# --- log analyses ------------------------------------------------------------

def stage_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long visits last in each stage over the whole log."""
    return A.stage_dwell_summary(_intervals(spark, data_dir))


STAGE_DWELL_SUMMARY_SQL = f"""
WITH {INTERVALS_CTE}
SELECT from_stage AS stage, count(*)::BIGINT AS intervals, count(h)::BIGINT AS timed_intervals,
       CASE WHEN count(h) > 0 THEN sum(h)::DOUBLE / (count(h) * 100)::DOUBLE END AS avg_hours,
       max(h)::DOUBLE / 100 AS max_hours
FROM iv WHERE from_stage IS NOT NULL GROUP BY from_stage
"""


def stage_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directly-follows counts between stages within orders."""
    return A.transition_counts(_intervals(spark, data_dir))


STAGE_TRANSITION_COUNTS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT from_stage, to_stage, count(*)::BIGINT AS transitions, count(DISTINCT order_id)::BIGINT AS orders,
       CASE WHEN count(h) > 0 THEN sum(h)::DOUBLE / (count(h) * 100)::DOUBLE END AS avg_hours
FROM iv WHERE from_stage IS NOT NULL AND to_stage IS NOT NULL GROUP BY 1, 2
"""


def open_orders_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders neither shipped nor cancelled, with their current stage and age at ``as_of``."""
    return A.open_orders_snapshot(T.order_headers(spark, data_dir), _log(spark, data_dir), as_of)


OPEN_ORDERS_SNAPSHOT_SQL = f"""
WITH {INTERVALS_CTE}, last AS (
    SELECT order_id, arg_max_null(from_stage, rn) AS current_stage, arg_max_null(entered_at, rn) AS last_event_at
    FROM iv GROUP BY order_id
    HAVING count(*) FILTER (WHERE from_stage IN ('Shipped', 'Cancelled')) = 0
)
SELECT o.order_id, o.priority, o.fulfillment_team, l.current_stage, l.last_event_at,
       {hours('o.order_date', "TIMESTAMP '" + DEFAULT_AS_OF + "'")} AS age_hours
FROM order_headers o JOIN last l USING (order_id)
"""


def sla_at_risk_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       warn_hours: int = 12) -> DataFrame:
    """Open orders at ``as_of`` with their SLA limit, hours left and risk: Overdue, Due Soon or On Track."""
    return A.sla_at_risk_orders(T.order_headers(spark, data_dir), _log(spark, data_dir), as_of, warn_hours)


_AGE_US = "(epoch_us(TIMESTAMP '" + DEFAULT_AS_OF + "') - epoch_us(o.order_date))"
_LIMIT = "(CASE o.priority WHEN 'Critical' THEN 24 WHEN 'Expedited' THEN 48 ELSE 72 END)"

SLA_AT_RISK_ORDERS_SQL = f"""
WITH lg AS (
    SELECT order_id, stage, timestamp, {STAGE_POSITION.format(c='stage')} AS srank FROM order_status_log
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                                 ORDER BY timestamp DESC NULLS LAST, srank DESC, stage DESC NULLS FIRST) AS r
    FROM lg
), open AS (
    SELECT order_id FROM lg GROUP BY order_id
    HAVING count(*) FILTER (WHERE stage IN ('Shipped', 'Cancelled')) = 0
)
SELECT o.order_id, o.priority, o.fulfillment_team, l.stage AS current_stage,
       {_LIMIT}::INTEGER AS limit_hours,
       {hours('o.order_date', "TIMESTAMP '" + DEFAULT_AS_OF + "'")} AS age_hours,
       ({_LIMIT} * 100 - {hund('o.order_date', "TIMESTAMP '" + DEFAULT_AS_OF + "'")})::DOUBLE / 100 AS hours_left,
       CASE WHEN o.order_date IS NULL THEN NULL
            WHEN {_AGE_US} > {_LIMIT} * 3600000000::BIGINT THEN 'Overdue'
            WHEN {_AGE_US} > ({_LIMIT} - 12) * 3600000000::BIGINT THEN 'Due Soon'
            ELSE 'On Track' END AS sla_risk
FROM order_headers o JOIN open USING (order_id) JOIN ranked l ON l.order_id = o.order_id AND l.r = 1
"""


def repeated_stage_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that entered the same stage more than once."""
    return A.repeated_stage_visits(_log(spark, data_dir))


REPEATED_STAGE_VISITS_SQL = """
SELECT order_id, stage, count(*)::BIGINT AS visits, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM order_status_log WHERE stage IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def out_of_order_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage visits followed by an earlier stage of the plan."""
    return A.out_of_order_stages(_intervals(spark, data_dir))


OUT_OF_ORDER_STAGES_SQL = f"""
WITH {INTERVALS_CTE}
SELECT order_id, from_stage, to_stage, entered_at, exited_at FROM iv
WHERE {STAGE_POSITION.format(c='from_stage')} <= 7 AND {STAGE_POSITION.format(c='to_stage')} <= 7
  AND {STAGE_POSITION.format(c='to_stage')} < {STAGE_POSITION.format(c='from_stage')}
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows arrived and rows that arrived more than a day late."""
    return A.late_arrival_profile(_log(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT loaded_at::DATE AS load_day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(timestamp) > 86400000000)::BIGINT AS late_rows,
       max({hours('timestamp', 'loaded_at')}) AS max_lag_hours
FROM order_status_log GROUP BY 1
"""


# --- approximate summaries ---------------------------------------------------

def approx_ship_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile hours to ship per team."""
    return A.approx_ship_time_quantiles(fact(spark, data_dir))


def approx_stage_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile dwell hours per plan stage."""
    return A.approx_stage_dwell_quantiles(E.stage_intervals(_log(spark, data_dir)))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per region among fact orders."""
    return A.approx_distinct_buyers(fact(spark, data_dir))
