"""Summaries of a stored fact: additive totals per day and dimension, and the report's charts as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.scalars import from_hundredths, mean_hundredths
from stagewise.operators import metrics as M


def fact_summary(fact: DataFrame) -> DataFrame:
    """Counts and sums per order day, region, team, priority and category; they add up over any rows."""
    total = lambda name: from_hundredths(F.sum(M.hundredths(name)))
    return fact.groupBy(
        F.to_date("order_date").alias("order_day"), "region", "fulfillment_team", "priority", "product_category",
    ).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("sla_breached") == 1).alias("breached"),
        F.count_if(F.col("was_backordered") == 1).alias("backordered"),
        F.count("time_to_ship_hours").alias("shipped"), total("time_to_ship_hours").alias("ship_hours"),
        F.count("time_to_deliver_hours").alias("delivered"), total("time_to_deliver_hours").alias("deliver_hours"),
        F.sum("order_value_usd").alias("value_usd"))


def _chart(rows: DataFrame, chart: str, label: Column, order: list[Column], **values: str) -> DataFrame:
    kinds = {"orders": "long", "avg_hours": "double", "on_time": "long", "breached": "long"}
    place = F.row_number().over(Window.orderBy(*order, label))  # a chart has few bars or points
    return rows.select(
        F.lit(chart).alias("chart"), place.alias("position"), label.alias("label"),
        *[F.col(values[name]).alias(name) if name in values else F.lit(None).cast(kind).alias(name)
          for name, kind in kinds.items()])


def ordered_breakdowns(fact: DataFrame) -> DataFrame:
    """The report's four charts, one row per bar or point with its position in the chart."""
    exact = fact.groupBy(F.col("fulfillment_team").alias("team")).agg(
        mean_hundredths(F.sum(M.hundredths("time_to_ship_hours")), F.count("time_to_ship_hours")).alias("exact"))
    charts = [
        _chart(M.team_ship_time(fact).join(exact, "team"), "team_ship_time", F.col("team"),
               [F.col("exact").desc_nulls_last()], avg_hours="avg_ship_time_hrs"),
        _chart(M.daily_volume(fact), "daily_volume", F.date_format("order_day", "yyyy-MM-dd"), [F.col("order_day")],
               orders="orders"),
        _chart(M.sla_by_priority(fact), "sla_by_priority", F.col("priority"), [], on_time="on_time", breached="breached"),
        _chart(M.orders_by_category(fact), "orders_by_category", F.col("category"), [F.desc("orders")], orders="orders"),
    ]
    return charts[0].union(charts[1]).union(charts[2]).union(charts[3])
