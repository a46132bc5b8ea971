"""The shared events table read as a keyed status log (user, event type, time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.operators import analysis as A
from stagewise.operators import bottleneck as B
from stagewise.operators import eventlog as E
from stagewise.plans.sql_fragments import hours
from stagewise.sources import tables as T


def _intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.intervals_with_order(T.events(spark, data_dir), E.EVENT_LOG)


def events_stage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event paired with the same user's next event, with the hours between."""
    iv = _intervals(spark, data_dir)
    return iv.select("user_id", "from_event_id", "from_stage", "to_stage", "entered_at", "exited_at",
                     "hours_in_stage")


_EVENT_INTERVALS_CTE = f"""
ev AS (
    SELECT user_id, event_id AS from_event_id, event_type AS from_stage,
           LEAD(event_type) OVER w AS to_stage, ts AS entered_at, LEAD(ts) OVER w AS exited_at,
           ROW_NUMBER() OVER w AS rn
    FROM events WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST,
                 event_type ASC NULLS LAST)
), eiv AS (
    SELECT *, {hours('entered_at', 'exited_at')} AS hours_in_stage FROM ev
)"""

EVENTS_STAGE_INTERVALS_SQL = f"""
WITH {_EVENT_INTERVALS_CTE}
SELECT user_id, from_event_id, from_stage, to_stage, entered_at, exited_at, hours_in_stage FROM eiv
"""


def events_bottleneck_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the event type followed by the longest gap to the next event."""
    return B.bottleneck_stages_extended(_intervals(spark, data_dir), key="user_id", excluded=(),
                                        require_successor=True)


EVENTS_BOTTLENECK_STAGES_SQL = f"""
WITH {_EVENT_INTERVALS_CTE}
SELECT user_id, from_stage AS bottleneck_stage, hours_in_stage AS bottleneck_hours
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY hours_in_stage DESC NULLS LAST, rn) AS r
      FROM eiv WHERE from_stage IS NOT NULL AND to_stage IS NOT NULL)
WHERE r = 1
"""


def events_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first activity, signup and purchase, and hours to first purchase."""
    return A.key_milestones(T.events(spark, data_dir))


EVENTS_MILESTONES_SQL = f"""
WITH m AS (
    SELECT user_id, min(ts) AS first_seen_at,
           min(ts) FILTER (WHERE event_type = 'signup') AS first_signup_at,
           min(ts) FILTER (WHERE event_type = 'purchase') AS first_purchase_at
    FROM events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *, {hours('first_seen_at', 'first_purchase_at')} AS hours_to_first_purchase FROM m
"""


def events_stage_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directly-follows counts between event types."""
    return A.transition_counts(_intervals(spark, data_dir), key="user_id", key_count="users")


EVENTS_STAGE_TRANSITION_COUNTS_SQL = f"""
WITH {_EVENT_INTERVALS_CTE}
SELECT from_stage, to_stage, count(*)::BIGINT AS transitions, count(DISTINCT user_id)::BIGINT AS users,
       CASE WHEN count(hours_in_stage) > 0
            THEN sum(round(hours_in_stage * 100))::DOUBLE / (count(hours_in_stage) * 100)::DOUBLE END AS avg_hours
FROM eiv WHERE from_stage IS NOT NULL AND to_stage IS NOT NULL GROUP BY 1, 2
"""
