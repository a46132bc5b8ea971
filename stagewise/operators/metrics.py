"""KPIs and breakdowns over the performance fact.

Every metric is a single partial-plus-final aggregation, so a hot group never
lands whole on one task. Hour values in the fact are exact hundredths; means
are taken over those integers and rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.scalars import (
    mean_hundredths,
    mean_hundredths_1dp,
    mean_hundredths_2dp,
    pct_1dp,
    tenths_from_hundredths,
)
from stagewise.operators.sla import TIERS
from stagewise.operators.timeline import is_work_stage

REGIONS = ("Northeast", "Southeast", "Midwest", "Southwest", "West")
PRIORITIES = ("Critical", "Expedited", "Standard")
TEAMS = ("Team A", "Team B", "Team C", "Team D")
CATEGORIES = ("Electronics", "Apparel", "Industrial", "Food & Bev", "Home Goods")
FILTERS = {"regions": REGIONS, "priorities": PRIORITIES, "teams": TEAMS, "categories": CATEGORIES}


def hundredths(col: str) -> Column:
    """A 2-decimal hour column back as exact integer hundredths."""
    return F.round(F.col(col) * 100).cast("long")


def on_time_count() -> Column:
    return F.count_if(F.col("sla_stage") == "On-Time")


def kpi_columns() -> list[Column]:
    """The report's four headline KPIs as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(pct_1dp(on_time_count(), F.count("sla_stage")), F.lit(0.0)).alias("on_time_rate"),
        F.coalesce(pct_1dp(F.sum("was_backordered"), F.count(F.lit(1))), F.lit(0.0)).alias("backorder_rate"),
        mean_hundredths_1dp(F.sum(hundredths("time_to_deliver_hours")), F.count("time_to_deliver_hours"))
        .alias("avg_cycle_time_hrs"),
    ]


def kpi_summary(fact: DataFrame) -> DataFrame:
    return fact.agg(*kpi_columns())


def on_time_rate(fact: DataFrame) -> DataFrame:
    return kpi_summary(fact).select("on_time_rate")


def backorder_rate(fact: DataFrame) -> DataFrame:
    return kpi_summary(fact).select("backorder_rate")


def avg_cycle_time(fact: DataFrame) -> DataFrame:
    return kpi_summary(fact).select("avg_cycle_time_hrs")


def order_date_range(fact: DataFrame) -> DataFrame:
    d = F.to_date("order_date")
    return fact.agg(F.min(d).alias("date_from"), F.max(d).alias("date_to"))


def cancellation_rate(headers: DataFrame, flags: DataFrame) -> DataFrame:
    """Percent cancelled among orders that have both a header and a log."""
    base = flags.join(headers.select("order_id"), "order_id", "left_semi")
    return base.agg(
        F.coalesce(pct_1dp(F.sum("was_cancelled"), F.count(F.lit(1))), F.lit(0.0)).alias("cancellation_rate")
    )


def team_ship_time(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("fulfillment_team").isNotNull())
        .groupBy(F.col("fulfillment_team").alias("team"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            mean_hundredths_1dp(F.sum(hundredths("time_to_ship_hours")), F.count("time_to_ship_hours"))
            .alias("avg_ship_time_hrs"),
        )
    )


def daily_volume(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def sla_by_priority(fact: DataFrame) -> DataFrame:
    """Exactly one row per SLA tier, zero-filled, from a single aggregation."""
    p, s = F.col("priority"), F.col("sla_stage")
    counts = [
        F.struct(F.lit(t).alias("priority"),
                 F.count_if((p == t) & (s == "On-Time")).alias("on_time"),
                 F.count_if((p == t) & (s == "Breached")).alias("breached"))
        for t in TIERS
    ]
    return fact.agg(F.array(*counts).alias("_t")).select(F.inline("_t"))


def sla_status_counts(fact: DataFrame) -> DataFrame:
    return (
        fact.filter((F.col("was_cancelled") == 0) & F.col("priority").isNotNull() & F.col("sla_stage").isNotNull())
        .groupBy("priority", F.col("sla_stage").alias("sla_status"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def orders_by_category(fact: DataFrame) -> DataFrame:
    """Orders and share per category; the share's denominator is computed on the grouped rows."""
    grouped = (
        fact.filter(F.col("product_category").isNotNull())
        .groupBy(F.col("product_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    total = F.sum("orders").over(Window.partitionBy())
    return grouped.select("category", "orders",
                          ((F.col("orders").cast("double") * 100.0) / total.cast("double")).alias("share_pct"))


def filter_options(fact: DataFrame) -> DataFrame:
    """Distinct regions and teams with their place in code-point order."""
    pairs = fact.select(
        F.explode(F.array(
            F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
            F.struct(F.lit("fulfillment_team").alias("dimension"), F.col("fulfillment_team").alias("value")),
        )).alias("p")
    ).select("p.*").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return pairs.withColumn("position", F.row_number().over(w))


def team_stage_bottlenecks(facts: DataFrame) -> DataFrame:
    """Per team and candidate stage: intervals, mean hours and orders it bottlenecked.

    ``facts`` comes from ``fact.fact_with_stages``: an order adds one row for each of its stages.
    """
    rows = facts.where(F.col("fulfillment_team").isNotNull()).select("fulfillment_team", "bottleneck_stage", F.inline("stages"))
    return (
        rows.where(is_work_stage("stage") & (F.col("moves") > 0)).groupBy(F.col("fulfillment_team").alias("team"), "stage")
        .agg(F.sum("moves").alias("intervals"), mean_hundredths_2dp(F.sum("moved_h"), F.sum("moved_n")).alias("avg_hours"),
             F.count_if(F.col("stage") == F.col("bottleneck_stage")).alias("bottleneck_orders"))
    )


def region_transit_hours(facts: DataFrame) -> DataFrame:
    """Mean Shipped-to-Delivered interval hours per region, over the orders of ``fact.fact_with_stages``."""
    legs = facts.where(F.col("region").isNotNull()).select("region", F.inline("stages"))
    return (
        legs.where((F.col("stage") == "Shipped") & (F.col("delivered_n") > 0)).groupBy("region")
        .agg(F.sum("delivered_n").alias("intervals"),
             mean_hundredths(F.sum("delivered_h"), F.sum("delivered_n")).alias("avg_transit_hours"))
    )


def monthly_sla_trend(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("order_date").isNotNull() & F.col("priority").isin(*TIERS))
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "priority")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("sla_stage") == "Breached").alias("breached"),
            on_time_count().alias("_on"),
        )
        .select("month", "priority", "orders", "breached", pct_1dp(F.col("_on"), F.col("orders")).alias("on_time_rate"))
    )


def team_priority_sla_matrix(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("fulfillment_team").isNotNull() & F.col("priority").isNotNull())
        .groupBy(F.col("fulfillment_team").alias("team"), "priority")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("sla_breached") == 1).alias("breached"))
        .withColumn("breach_rate", F.col("breached").cast("double") / F.col("orders").cast("double"))
    )


def backorder_impact(fact: DataFrame) -> DataFrame:
    return fact.groupBy("was_backordered").agg(
        F.count(F.lit(1)).alias("orders"),
        mean_hundredths(F.sum(hundredths("time_to_ship_hours")), F.count("time_to_ship_hours")).alias("avg_ship_hours"),
        mean_hundredths(F.sum(hundredths("time_to_deliver_hours")), F.count("time_to_deliver_hours"))
        .alias("avg_deliver_hours"),
        (F.sum("sla_breached").cast("double") / F.count("sla_breached").cast("double")).alias("breach_rate"),
    )


def report_filters(headers: DataFrame) -> DataFrame:
    """The report's fixed filter lists; one row whatever the input holds."""
    spark = headers.sparkSession
    return spark.range(1).select(*[F.array(*map(F.lit, values)).alias(name) for name, values in FILTERS.items()])


def report_meta(fact: DataFrame, generated_at: str) -> DataFrame:
    d = F.to_date("order_date")
    return fact.agg(
        F.lit(generated_at).alias("generated_at"),
        F.count(F.lit(1)).alias("total_orders"),
        F.date_format(F.min(d), "yyyy-MM-dd").alias("date_from"),
        F.date_format(F.max(d), "yyyy-MM-dd").alias("date_to"),
    )


def report_rows(fact: DataFrame) -> DataFrame:
    """The report's order table columns, before positions are attached."""
    return fact.select(
        "order_id", F.col("buyer_name").alias("buyer"), "region", F.col("fulfillment_team").alias("team"),
        "priority", tenths_from_hundredths(hundredths("time_to_ship_hours")).alias("ship_time_hrs"),
        F.col("sla_stage").alias("sla_status"), "bottleneck_stage", "was_backordered", "order_date",
    )
