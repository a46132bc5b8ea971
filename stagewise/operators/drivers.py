"""Where fulfillment time goes: per-team stage dwell and what precedes SLA breaches.

Both analyses start from ``fact.fact_with_stages``, in which each order carries its
totals per stage, so a huge order adds only a handful of rows to the groupings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.scalars import mean_hundredths_2dp
from stagewise.operators.eventlog import PLAN_STAGES

# Plan stages whose dwell is work done before delivery; Delivered ends the plan.
WORK_STAGES = tuple(s for s in PLAN_STAGES if s != "Delivered")


def _ratio(num_h, num_n, den_h, den_n):
    """(num_h / num_n) / (den_h / den_n) in doubles; null when the denominator mean is 0 or unknown."""
    den = F.col(den_h).cast("double") / F.col(den_n).cast("double")
    return F.when(F.col(den_h) != 0, (F.col(num_h).cast("double") / F.col(num_n).cast("double")) / den)


def stage_dwell_by_team(facts: DataFrame) -> DataFrame:
    """Per team and work stage: orders, visits, mean dwell, all-teams mean and the ratio of the two.

    Only visits of known duration count. A ratio well above 1 marks a stage where one team is slower than the
    rest, such as a team that needs three times as long to move orders out of Processing.
    """
    rows = facts.where(F.col("fulfillment_team").isNotNull()).select(F.col("fulfillment_team").alias("team"), F.inline("stages"))
    team_stage = rows.where(F.col("stage").isin(*WORK_STAGES) & (F.col("timed_n") > 0)).groupBy("team", "stage").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("timed_n").alias("visits"), F.sum("timed_h").alias("_hs"))
    # At most (teams x stages) rows: the per-stage totals are a small window.
    by_stage = Window.partitionBy("stage")
    withall = team_stage.select(
        "*",
        F.sum("visits").over(by_stage).alias("_all_n"),
        F.sum("_hs").over(by_stage).alias("_all_hs"),
    )
    return withall.select(
        "team", "stage",
        F.col("orders").cast("long").alias("orders"),
        F.col("visits").cast("long").alias("visits"),
        mean_hundredths_2dp(F.col("_hs"), F.col("visits")).alias("avg_hours"),
        mean_hundredths_2dp(F.col("_all_hs"), F.col("_all_n")).alias("all_teams_avg_hours"),
        _ratio("_hs", "visits", "_all_hs", "_all_n").alias("ratio_to_all"),
    )


def sla_breach_drivers(facts: DataFrame) -> DataFrame:
    """Per SLA verdict and stage: where shipped orders spent their time before shipping.

    An interval counts when its duration is known and it ended no later than
    the order's first shipment. ``avg_hours_per_order`` spreads a stage's hours
    over all shipped orders of the verdict, and ``share_of_time`` is the
    stage's part of the verdict's pre-shipment hours; comparing Breached with
    On-Time shows which stages drive breaches.
    """
    # An empty stage stands for the order itself, so that one grouping also counts the orders of a verdict.
    stages = F.filter("stages", lambda s: s["stage"].isNotNull() & (s["before_n"] > 0))
    named = F.transform(stages, lambda s: F.struct(s["stage"].alias("stage"), s["before_h"].alias("h")))
    order = F.array(F.struct(F.lit(None).cast("string").alias("stage"), F.lit(0).cast("long").alias("h")))
    per_stage = (
        facts.where(F.col("shipped_at").isNotNull()).select("sla_stage", F.inline(F.concat(named, order)))
        .groupBy("sla_stage", "stage").agg(F.count(F.lit(1)).alias("orders"), F.sum("h").alias("_hs"))
    )
    by_verdict = Window.partitionBy("sla_stage")  # at most (verdicts x stages) rows
    rows = per_stage.select(
        "*", F.sum("_hs").over(by_verdict).alias("_total_hs"),
        F.max(F.when(F.col("stage").isNull(), F.col("orders"))).over(by_verdict).alias("verdict_orders"))
    return rows.where(F.col("stage").isNotNull()).select(
        F.col("sla_stage").alias("sla_status"), "stage", "orders", "verdict_orders",
        (F.col("_hs").cast("double") / F.lit(100.0)).alias("total_hours"),
        mean_hundredths_2dp(F.col("_hs"), F.col("verdict_orders")).alias("avg_hours_per_order"),
        F.when(F.col("_total_hs") != 0, F.col("_hs").cast("double") / F.col("_total_hs").cast("double"))
        .alias("share_of_time"),
    )
