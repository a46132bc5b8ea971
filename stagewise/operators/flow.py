"""How orders move over time: routes through the stages, daily backlog, and KPIs after each day's load.

Each operator first reduces the log to one row per order and stage, or per order
and day, with an aggregation that is combined before the shuffle. An order with
very many log rows therefore counts like any other from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.scalars import MICROS_PER_HOUR, hundredths_of_hour, mean_hundredths_1dp, micros_between, pct_1dp
from stagewise.operators.eventlog import stage_position
from stagewise.operators.sla import sla_stage_default


def _placed(log: DataFrame) -> DataFrame:
    return log.where(F.col("stage").isNotNull() & F.col("timestamp").isNotNull())


def stage_path_variants(log: DataFrame) -> DataFrame:
    """Each route through the stages: ``path, orders, share_pct, avg_hours``.

    A path names an order's distinct stages by first entry; stages entered at the same time go by their place in
    the fulfillment plan, then by text. Rows without a stage or time are left out. ``avg_hours`` is the mean time
    from an order's first to its last row.
    """
    visits = _placed(log).groupBy("order_id", "stage").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    entries = F.sort_array(F.collect_list(F.struct("first", stage_position("stage").alias("place"), "stage")))
    routes = visits.groupBy("order_id").agg(
        F.array_join(F.transform(entries, lambda e: e["stage"]), " > ").alias("path"),
        micros_between(F.min("first"), F.max("last")).cast("decimal(20,0)").alias("micros"))
    variants = routes.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.sum("micros").alias("micros"))
    total = variants.agg(F.sum("orders").alias("all_orders"))  # one row
    return variants.crossJoin(F.broadcast(total)).select(
        "path", "orders", (F.lit(100.0) * F.col("orders") / F.col("all_orders")).alias("share_pct"),
        (F.col("micros").cast("double") / F.col("orders") / MICROS_PER_HOUR).alias("avg_hours"))


def daily_stage_backlog(headers: DataFrame, log: DataFrame) -> DataFrame:
    """Orders standing in each stage at the end of each day: ``day, fulfillment_team, stage, orders``.

    An order stands in the stage of its last row so far, by the row's own time. Days are those on which any row
    falls. Orders without a header or team are counted under a null team.
    """
    closing = _placed(log).groupBy("order_id", F.to_date("timestamp").alias("day")).agg(
        F.max(F.struct("timestamp", stage_position("stage").alias("place"), "stage")).alias("last"))
    moves = closing.select(
        "order_id", "day", F.col("last.stage").alias("stage"),
        F.lag("last.stage").over(Window.partitionBy("order_id").orderBy("day")).alias("before"),
    ).join(headers.select("order_id", "fulfillment_team"), "order_id", "left")
    steps = F.array(F.struct(F.col("stage"), F.lit(1).alias("change")), F.struct(F.col("before").alias("stage"), F.lit(-1).alias("change")))
    changes = (
        moves.select("day", "fulfillment_team", F.inline(steps)).where("stage IS NOT NULL")
        .groupBy("day", "fulfillment_team", "stage").agg(F.sum("change").alias("change"))
    )
    days = closing.select("day").distinct()
    by_day = Window.partitionBy("fulfillment_team", "stage").orderBy("day")
    levels = changes.select(
        "day", "fulfillment_team", "stage", F.sum("change").over(by_day).alias("orders"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
    ).where("orders > 0").crossJoin(F.broadcast(days.agg(F.max("day").alias("last_day"))))  # one row
    return levels.select(
        F.explode(F.sequence("day", F.coalesce("until", "last_day"))).alias("day"), "fulfillment_team", "stage", "orders",
    ).join(days, "day", "left_semi")


def kpi_history(headers: DataFrame, log: DataFrame) -> DataFrame:
    """The headline KPIs as they stood after each day's load: one row per calendar day of ``loaded_at``.

    Every order's milestones and flags are carried from load day to load day. What changes in an order's share of
    the KPIs is summed per day, and the days are added up.
    """
    first = lambda stage: F.min(F.when(F.col("stage") == stage, F.col("timestamp")))
    ever = lambda stage: F.max((F.coalesce(F.col("stage"), F.lit("")) == stage).cast("int"))
    loads = log.groupBy("order_id", F.to_date("loaded_at").alias("load_day")).agg(
        first("Shipped").alias("shipped"), first("Delivered").alias("delivered"),
        ever("Backordered").alias("backordered"), ever("Cancelled").alias("cancelled"))
    in_turn = Window.partitionBy("order_id").orderBy("load_day")
    states = loads.select(
        "order_id", "load_day", F.min("shipped").over(in_turn).alias("shipped_at"),
        F.min("delivered").over(in_turn).alias("delivered_at"), F.max("backordered").over(in_turn).alias("backordered"),
        F.max("cancelled").over(in_turn).alias("cancelled"),
    ).join(headers.select("order_id", "priority", "order_date", F.lit(True).alias("known")), "order_id", "left")
    hours = hundredths_of_hour("order_date", "delivered_at")
    shares = {
        "orders": F.lit(1), "on_time": (sla_stage_default() == "On-Time").cast("int"), "held": F.col("backordered"),
        "delivered": hours.isNotNull().cast("int"), "hours": F.coalesce(hours, F.lit(0)),
    }
    counts = F.col("known").isNotNull() & (F.col("cancelled") == 0)
    states = states.select("order_id", "load_day", *[
        F.when(counts, share).otherwise(0).cast("long").alias(name) for name, share in shares.items()])
    changes = states.select("load_day", *[
        (F.col(name) - F.lag(name, 1, 0).over(in_turn)).alias(name) for name in shares])
    daily = changes.groupBy("load_day").agg(*[F.sum(name).alias(name) for name in shares])
    so_far = Window.orderBy("load_day")  # one row per calendar day
    totals = daily.select("load_day", *[F.sum(name).over(so_far).alias(name) for name in shares])
    return totals.select(
        "load_day", F.col("orders").alias("total_orders"),
        F.coalesce(pct_1dp("on_time", "orders"), F.lit(0.0)).alias("on_time_rate"),
        F.coalesce(pct_1dp("held", "orders"), F.lit(0.0)).alias("backorder_rate"),
        mean_hundredths_1dp("hours", "delivered").alias("avg_cycle_time_hrs"))
