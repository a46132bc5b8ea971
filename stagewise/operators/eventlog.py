"""Keyed status logs: log order, ranked rows and stage intervals.

A status log is any table with a key (an order, a user), a stage label and a
time. ``LogSpec`` names those columns and the tie-break rules, so the same
operators serve the order status log and other keyed event tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.scalars import from_hundredths, hundredths_of_hour
from stagewise.operators.sequence import DEFAULT_SKEW, SkewConfig, sequence

# The fulfillment plan, in order, followed by the two exception stages.
PLAN_STAGES = ("Received", "Confirmed", "Processing", "Picking", "Packed", "Shipped", "Delivered")
EXCEPTION_STAGES = ("Backordered", "Cancelled")
# Stages that never count as a bottleneck or as active work.
NON_WORK_STAGES = ("Backordered", "Cancelled", "Delivered")


@dataclass(frozen=True)
class LogSpec:
    """Column names and ordering rules of a keyed status log.

    Rows of one key are ordered by time (nulls first), then by ``id_col``
    ascending (nulls first) when given, then by the stage's place in the plan
    when ``plan_rank`` is set, then by stage text (nulls last).
    """

    key: str = "order_id"
    stage: str = "stage"
    ts: str = "timestamp"
    id_col: str | None = None
    plan_rank: bool = True


ORDER_LOG = LogSpec()
EVENT_LOG = LogSpec(key="user_id", stage="event_type", ts="ts", id_col="event_id", plan_rank=False)


def stage_position(stage) -> Column:
    """1-7 for the plan stages, 8 Backordered, 9 Cancelled, 10 anything else or null."""
    c = F.col(stage) if isinstance(stage, str) else stage
    expr = F.lit(10)
    for i, name in reversed(list(enumerate(PLAN_STAGES + EXCEPTION_STAGES, start=1))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def with_log_order(df: DataFrame, spec: LogSpec = ORDER_LOG) -> tuple[DataFrame, list[str]]:
    """Add ascending sort-key columns ``_o*`` that encode log order."""
    cols: list[tuple[str, Column]] = [
        ("_o_tsset", F.col(spec.ts).isNotNull()),
        ("_o_ts", F.col(spec.ts)),
    ]
    if spec.id_col:
        cols += [("_o_idset", F.col(spec.id_col).isNotNull()), ("_o_id", F.col(spec.id_col))]
    if spec.plan_rank:
        cols.append(("_o_rank", stage_position(spec.stage)))
    cols += [("_o_stnull", F.col(spec.stage).isNull()), ("_o_st", F.col(spec.stage))]
    return df.select("*", *[c.alias(n) for n, c in cols]), [n for n, _ in cols]


def _with_sort_columns(df: DataFrame, spec: LogSpec) -> tuple[DataFrame, list[str]]:
    """Log order by the log's own columns and one more, ``_place``, so that rows stay narrow while they are sorted."""
    place = stage_position(spec.stage) if spec.plan_rank else F.lit(10)
    unknown_last = F.when(F.col(spec.stage).isNull(), 11).otherwise(place)
    return df.withColumn("_place", unknown_last), [spec.ts, *([spec.id_col] if spec.id_col else []), "_place", spec.stage]


def ranked_logs(log: DataFrame, spec: LogSpec = ORDER_LOG, skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """Each log row with ``rn``, its 1-based position within its key in log order."""
    base = log.select(spec.key, spec.stage, spec.ts, *([spec.id_col] if spec.id_col else []))
    base = base.filter(F.col(spec.key).isNotNull()) if spec.key != ORDER_LOG.key else base
    keyed, order = _with_sort_columns(base, spec)
    seq = sequence(keyed, [spec.key], order, [], skew)
    return seq.select(spec.key, spec.stage, spec.ts, F.col("_rn").cast("int").alias("rn"))


def last_in_log_order(log: DataFrame, carry: list[str], spec: LogSpec = ORDER_LOG,
                      extra: tuple[Column, ...] = ()) -> DataFrame:
    """Per key, ``_last``: a struct of the ``carry`` columns of the key's last row in log order.

    ``extra`` aggregates are computed in the same pass.

    One partial-plus-final aggregation with ``max_by`` over the log-order sort
    keys, so it needs no sort of the log and a huge key is combined map-side.
    Rows tied on every sort key agree on stage and time, so ties do not matter
    for those columns.
    """
    keyed, order = with_log_order(log, spec)
    return keyed.groupBy(spec.key).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order)).alias("_last"), *extra
    )


def intervals_with_order(log: DataFrame, spec: LogSpec = ORDER_LOG, skew: SkewConfig = DEFAULT_SKEW,
                         lowest: dict[str, Column] | None = None) -> DataFrame:
    """Stage intervals that keep the log-order position ``_rn`` and hundredths ``_h``.

    One row per log row: from_stage/entered_at are the row's own stage and
    time, to_stage/exited_at those of the key's next row in log order (null for
    the last row), and hours_in_stage the difference rounded to 2 decimals.
    ``lowest`` names further columns, see ``sequence``, which also tells when there is a column ``_slice``.
    """
    extra = [spec.id_col] if spec.id_col else []
    base = log.select(spec.key, spec.stage, spec.ts, *extra)
    if spec.key != ORDER_LOG.key:
        base = base.filter(F.col(spec.key).isNotNull())
    keyed, order = _with_sort_columns(base, spec)
    seq = sequence(keyed, [spec.key], order, [spec.stage, spec.ts], skew, lowest)
    h = hundredths_of_hour(F.col(spec.ts), F.col(f"_next_{spec.ts}"))
    return seq.select(
        spec.key,
        *[F.col(c).alias(f"from_{c}") for c in extra],
        F.col(spec.stage).alias("from_stage"),
        F.col(f"_next_{spec.stage}").alias("to_stage"),
        F.col(spec.ts).alias("entered_at"),
        F.col(f"_next_{spec.ts}").alias("exited_at"),
        from_hundredths(h).alias("hours_in_stage"),
        h.alias("_h"),
        F.col("_rn"),
        F.col("_has_next"),
        *(lowest or {}),
        *[c for c in seq.columns if c == "_slice"],
    )


def stage_intervals(log: DataFrame, spec: LogSpec = ORDER_LOG, skew: SkewConfig = DEFAULT_SKEW) -> DataFrame:
    """Pair each status row with its key's next row; the last row has null successors."""
    iv = intervals_with_order(log, spec, skew)
    return iv.drop("_rn", "_has_next", "_h", "_slice")
