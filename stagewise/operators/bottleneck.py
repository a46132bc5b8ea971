"""Bottleneck stages: where each order spent the longest.

The bottleneck is chosen with ``min_by`` inside the per-order aggregation, so
it needs no ranking window. The explicit ranking (``ranked_stages``) is one
window per order; only hot orders are ranked apart, in slices, so a huge order
is still ranked across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.operators.eventlog import NON_WORK_STAGES
from stagewise.operators.sequence import DEFAULT_SKEW, SkewConfig, sequence

_INTERVAL_COLUMNS = ["from_stage", "to_stage", "entered_at", "exited_at", "hours_in_stage"]


def is_candidate(excluded: tuple[str, ...] = NON_WORK_STAGES, require_successor: bool = True) -> Column:
    """Intervals that may be a bottleneck.

    With ``require_successor`` an interval needs a non-null next stage;
    otherwise it needs a known duration.
    """
    st = F.col("from_stage")
    base = st.isNotNull() & ~st.isin(*excluded) if excluded else st.isNotNull()
    return base & (F.col("to_stage").isNotNull() if require_successor else F.col("_h").isNotNull())


def rank_order(h: str = "_h") -> Column:
    """Ordering value for min_by: longest rounded time first, null hours last, then log order."""
    return F.struct(F.col(h).isNull(), -F.col(h), F.col("_rn"))


def bottleneck_agg(require_successor: bool = True, excluded: tuple[str, ...] = NON_WORK_STAGES) -> Column:
    """min_by over candidate intervals; yields a struct(stage, hours) or null."""
    value = F.struct(F.col("from_stage").alias("stage"), F.col("hours_in_stage").alias("hours"))
    return F.min_by(value, F.when(is_candidate(excluded, require_successor), rank_order()))


def bottleneck_choice(require_successor: bool, position: Column | None = None) -> Column:
    """The bottleneck as a struct whose minimum is the ranking's first place, so choices of parts can be merged."""
    key = F.struct(
        F.col("_h").isNull().alias("k_unknown"), (-F.col("_h")).alias("k_hours"),
        (F.col("_rn") if position is None else position).alias("k_pos"),
        F.col("from_stage").alias("stage"), F.col("hours_in_stage").alias("hours"),
    )
    return F.min(F.when(is_candidate(require_successor=require_successor), key))


def bottleneck_candidates(intervals: DataFrame) -> DataFrame:
    """Intervals with a successor whose stage is known and not a hold, cancellation or delivery."""
    return intervals.filter(is_candidate()).select("order_id", *_INTERVAL_COLUMNS)


def bottleneck_stages(intervals: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key with a candidate: the stage of its longest candidate interval."""
    b = intervals.groupBy(key).agg(bottleneck_agg().alias("_b"))
    return b.filter(F.col("_b").isNotNull()).select(key, F.col("_b.stage").alias("bottleneck_stage"))


def bottleneck_stages_extended(intervals: DataFrame, key: str = "order_id",
                               excluded: tuple[str, ...] = NON_WORK_STAGES,
                               require_successor: bool = False) -> DataFrame:
    """Longest candidate interval per key, with its hours.

    By default candidates need a known duration; with ``require_successor``
    they need a next stage instead, and unknown durations rank last.
    """
    b = intervals.groupBy(key).agg(bottleneck_agg(require_successor, excluded).alias("_b"))
    return b.filter(F.col("_b").isNotNull()).select(
        key, F.col("_b.stage").alias("bottleneck_stage"), F.col("_b.hours").alias("bottleneck_hours")
    )


def ranked_stages(intervals: DataFrame, key: str = "order_id", skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """Rank each key's candidate intervals, longest first, ties by log order.

    ``intervals`` comes from ``eventlog.intervals_with_order``. One window per
    key ranks the candidates; it reuses the key partitioning of the interval
    window, so it adds no shuffle. Only the candidates of hot keys, whose
    intervals lie in slices of the log order, are stored and cut into slices of
    the ranking order, so no single task holds a whole huge key.
    """
    cands = intervals.filter(is_candidate()).withColumn(
        "_hsort", F.coalesce(-F.col("_h"), F.lit(2**62).cast("long"))
    )
    sliced = "_slice" in intervals.columns
    whole = cands.filter("_slice = 0") if sliced else cands
    w = Window.partitionBy(key, *(["_slice"] if sliced else [])).orderBy("_hsort", "_rn")
    ranked = _ranks(whole.withColumn("stage_rank", F.row_number().over(w)), key)
    if sliced:
        hot = cands.filter("_slice > 0").select(key, "from_stage", "hours_in_stage", "_hsort", "_rn").checkpoint()
        ranked = ranked.union(_ranks(sequence(hot, [key], ["_hsort", "_rn"], [], skew).withColumn("stage_rank", F.col("_rn")), key))
    return ranked


def _ranks(ranked: DataFrame, key: str) -> DataFrame:
    return ranked.select(key, "from_stage", "hours_in_stage", F.col("stage_rank").cast("int").alias("stage_rank"))
