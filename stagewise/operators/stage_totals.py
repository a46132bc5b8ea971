"""What each order did in each stage, as totals that add up.

One window over the log pairs rows with their successors. Its intervals are reduced
to a row per order and stage, and those to a row per order, all within the window's
partitioning: the log is read and shuffled once, whatever metrics follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.operators.bottleneck import bottleneck_choice
from stagewise.operators.eventlog import ORDER_LOG, intervals_with_order
from stagewise.operators.sequence import DEFAULT_SKEW, SkewConfig
from stagewise.operators.timeline import flag_aggs, milestone_aggs


def _counted(name: str, condition) -> list:
    """How many intervals of known duration meet a condition, and their hundredths of hours."""
    return [F.count(F.when(condition, F.col("_h"))).alias(f"{name}_n"), F.sum(F.when(condition, F.col("_h"))).alias(f"{name}_h")]


def stage_totals(log: DataFrame, skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """Per order: milestones, flags, the bottleneck ``_bn`` and ``stages``, an array with a struct for each stage text.

    Its fields count intervals and add up their hundredths of hours: all of known duration (``timed``), those that
    another stage followed (``moves`` also counts unknown durations), those that ended in delivery, and those that
    ended no later than the order's first shipment.
    """
    shipped = F.when(F.col("stage") == "Shipped", F.col("timestamp"))
    iv = intervals_with_order(log, ORDER_LOG, skew, {"_first_shipped": shipped})
    followed = F.col("to_stage").isNotNull()
    per_stage = iv.groupBy("order_id", "from_stage").agg(
        F.min("entered_at").alias("entered_at"), bottleneck_choice(True).alias("_bn"), F.count_if(followed).alias("moves"),
        *_counted("timed", F.lit(True)), *_counted("moved", followed), *_counted("delivered", F.col("to_stage") == "Delivered"),
        *_counted("before", F.col("exited_at") <= F.col("_first_shipped")))
    fields = [c for c in per_stage.columns if c not in ("order_id", "from_stage", "entered_at", "_bn")]
    return per_stage.groupBy("order_id").agg(
        *milestone_aggs("from_stage", "entered_at"), *flag_aggs("from_stage"), F.min("_bn").alias("_bn"),
        F.collect_list(F.struct(F.col("from_stage").alias("stage"), *fields)).alias("stages"))
