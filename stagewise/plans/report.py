"""The report: a document with its metadata, KPIs, charts and filters, and the order table.

The document comes from one aggregation over the fact, as a single row of nested
values whose size follows the number of teams, days and categories. The order table
grows with the data, so it is written as JSON lines next to the document.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.scalars import mean_hundredths_1dp, pct_1dp
from stagewise.operators import metrics as M
from stagewise.operators.ordering import position_desc_time
from stagewise.plans.core import fact as built_fact
from stagewise.sources import sinks

# The document's parts, by what they are grouped by; the last one is the whole fact.
GROUPS = ("team", "day", "priority", "category")


def report_table(fact: DataFrame) -> DataFrame:
    rows = position_desc_time(M.report_rows(fact), "order_date", "order_id")
    return rows.select("position", "order_id", "buyer", "region", "team", "priority", "ship_time_hrs",
                       "sla_status", "bottleneck_stage", "was_backordered")


def report_document(fact: DataFrame, generated_at: str | None = None) -> DataFrame:
    """The report as one row: ``meta``, ``kpis``, ``charts`` with ordered arrays, and ``filters``.

    Teams stand by their exact mean ship time, slowest first and unknown last, days by date, tiers by urgency and
    categories by orders; ties are in text order. Null teams, days and categories have no place in a chart.
    """
    stamp = generated_at or datetime.now(timezone.utc).isoformat()
    ship, deliver = M.hundredths("time_to_ship_hours"), M.hundredths("time_to_deliver_hours")
    grouped = (
        fact.select(F.col("fulfillment_team").alias("team"), F.to_date("order_date").alias("day"), "priority",
                    F.col("product_category").alias("category"), "sla_stage", "was_backordered", ship.alias("ship"), deliver.alias("deliver"))
        .groupingSets([[g] for g in GROUPS] + [[]], *GROUPS)
        .agg(F.grouping_id().alias("part"), F.count("*").alias("orders"), F.count("sla_stage").alias("judged"),
             M.on_time_count().alias("on_time"), F.count_if(F.col("sla_stage") == "Breached").alias("breached"),
             F.sum("was_backordered").alias("held"), F.sum("ship").alias("ship_h"), F.count("ship").alias("ship_n"),
             F.sum("deliver").alias("deliver_h"), F.count("deliver").alias("deliver_n"))
    )
    # A part's id has a bit for every column that it is not grouped by.
    part = {g: F.col("part") == 15 - (8 >> i) for i, g in enumerate(GROUPS)}
    total = lambda name, where=F.col("part") == 15: F.coalesce(F.sum(F.when(where, F.col(name))), F.lit(0))

    def chart(group: str, order: list[Column], **fields: Column) -> Column:
        bar = F.struct(*[o.alias(f"o{i}") for i, o in enumerate([*order, F.col(group)])], F.struct(*[c.alias(n) for n, c in fields.items()]).alias("bar"))
        bars = F.collect_list(F.when(part[group] & F.col(group).isNotNull(), bar))
        return F.transform(F.array_sort(bars), lambda b: b["bar"])

    tiers = [F.struct(F.lit(t).alias("priority"), *[total(n, part["priority"] & (F.col("priority") == t)).alias(n) for n in ("on_time", "breached")])
             for t in M.PRIORITIES]
    day = F.when(part["day"], F.col("day"))
    mean = F.col("ship_h") / F.col("ship_n")
    return grouped.agg(
        F.struct(F.lit(stamp).alias("generated_at"), total("orders").alias("total_orders"),
                 F.struct(F.date_format(F.min(day), "yyyy-MM-dd").alias("from"), F.date_format(F.max(day), "yyyy-MM-dd").alias("to"))
                 .alias("date_range")).alias("meta"),
        F.struct(total("orders").alias("total_orders"),
                 F.coalesce(pct_1dp(total("on_time"), total("judged")), F.lit(0.0)).alias("on_time_rate"),
                 F.coalesce(pct_1dp(total("held"), total("orders")), F.lit(0.0)).alias("backorder_rate"),
                 mean_hundredths_1dp(total("deliver_h"), total("deliver_n")).alias("avg_cycle_time_hrs")).alias("kpis"),
        F.struct(
            chart("team", [(F.col("ship_n") == 0), F.when(F.col("ship_n") > 0, -mean)], team=F.col("team"),
                  avg_hours=mean_hundredths_1dp(F.col("ship_h"), F.col("ship_n"))).alias("team_ship_time"),
            chart("day", [], date=F.date_format("day", "yyyy-MM-dd"), orders=F.col("orders")).alias("daily_volume"),
            F.array(*tiers).alias("sla_by_priority"),
            chart("category", [-F.col("orders")], category=F.col("category"), count=F.col("orders")).alias("orders_by_category"),
        ).alias("charts"),
        F.struct(*[F.array(*map(F.lit, values)).alias(name) for name, values in M.FILTERS.items()]).alias("filters"),
    )


def export_report_json(fact: DataFrame, path: str, generated_at: str | None = None) -> None:
    """Write ``path``/summary (one JSON document) and ``path``/table (JSON lines)."""
    sinks.write_json_lines(report_document(fact, generated_at), f"{path}/summary")
    sinks.write_json_lines(report_table(fact), f"{path}/table")


def fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report document over the fact built from the tables in ``data_dir``."""
    return report_document(built_fact(spark, data_dir))
