"""Saved dashboard filter sets applied to the fact.

A selection keeps fact rows whose region, priority and team are in its lists
(a null list means no restriction, an empty list keeps nothing) and whose order
day lies in its inclusive date range. Matching is an equality join on the columns
a selection restricts. The per-selection metrics first aggregate the fact by the
filter dimensions, the order day and the metric's own keys, match selections
against those groups, and add the groups up per selection. Only the row-level
outputs (kept rows, detail table, export) match rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.functions.scalars import mean_hundredths, mean_hundredths_whole, pct_1dp
from stagewise.operators.metrics import hundredths

# A selection's lists and the fact columns they restrict.
LISTS = (("regions", "region"), ("priorities", "priority"), ("teams", "fulfillment_team"))

DETAIL_COLUMNS = (
    ("order_id", "order_id", "Order"),
    ("buyer_name", "buyer", "Buyer"),
    ("region", "region", "Region"),
    ("fulfillment_team", "team", "Team"),
    ("priority", "priority", "Priority"),
    ("time_to_ship_hours", "ship_time_h", "Ship Time (h)"),
    ("sla_stage", "sla", "SLA"),
    ("bottleneck_stage", "bottleneck", "Bottleneck"),
    ("was_backordered", "backordered", "Backordered"),
)


def _date_ok(day: Column) -> Column:
    return (F.col("date_from").isNull() | (day.isNotNull() & (day >= F.col("date_from")))) & (
        F.col("date_to").isNull() | (day.isNotNull() & (day <= F.col("date_to"))))


def match_selections(rows: DataFrame, selections: DataFrame, day: Column) -> DataFrame:
    """``rows`` with the ``selection_id`` of every selection that keeps them.

    Selections are told apart by which of the three lists they set, and their lists are exploded. Each row is
    offered once for each such kind with the values that the kind restricts, so the match is an equality on
    exactly those columns, whatever the number of selections or values. The date range is checked on the matches.
    """
    kind = sum((F.when(F.col(lst).isNull(), 0).otherwise(1 << i) for i, (lst, _) in enumerate(LISTS)), F.lit(0))
    wanted = selections.select("selection_id", "date_from", "date_to", kind.alias("_kind"), *[lst for lst, _ in LISTS])
    kinds = [r[0] for r in wanted.select("_kind").distinct().collect()]  # at most 8
    offered = rows.withColumn("_kind", F.explode(F.array(*map(F.lit, kinds or [0]))))
    for i, (lst, col) in enumerate(LISTS):
        given = F.array_distinct(F.filter(lst, lambda x: x.isNotNull()))
        wanted = wanted.withColumn(f"_want_{col}", F.explode(F.when(F.col(lst).isNull(), F.array(F.lit(""))).otherwise(given)))
        restricted = F.col("_kind").bitwiseAND(1 << i) != 0
        offered = offered.withColumn(f"_want_{col}", F.when(restricted, F.col(col)).otherwise(F.lit("")))
    matched = offered.join(wanted.drop(*[lst for lst, _ in LISTS]), ["_kind", *[f"_want_{col}" for _, col in LISTS]])
    return matched.where(_date_ok(day)).select("selection_id", *rows.columns)


def selected_rows(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """(selection_id, fact columns...) for every fact row each selection keeps."""
    return match_selections(fact, selections, F.to_date("order_date"))


def selection_fact_rows(fact: DataFrame, selections: DataFrame) -> DataFrame:
    return selected_rows(fact, selections).select("selection_id", "order_id")


def selected_groups(fact: DataFrame, selections: DataFrame, keys: list[Column], partials: list[Column]) -> DataFrame:
    """Partial aggregates of the fact per filter group and ``keys``, repeated for every selection that keeps the group.

    A group is one combination of region, priority, team, order day and
    ``keys``; every row of a group is kept by the same selections, so summing
    the ``partials`` of the kept groups per selection equals aggregating the
    kept rows.
    """
    day = F.to_date(F.col("order_date")).alias("_day")
    grouped = fact.groupBy("region", "priority", "fulfillment_team", day, *keys).agg(*partials)
    return match_selections(grouped, selections, F.col("_day"))


def _sums(names: list[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _per_selection(fact: DataFrame, selections: DataFrame, **partials: Column) -> DataFrame:
    """Additive aggregates (counts and sums) per selection, with a row for every selection (empty ones too)."""
    named = [c.alias(n) for n, c in partials.items()]
    grouped = selected_groups(fact, selections, [], named).groupBy("selection_id").agg(*_sums(list(partials)))
    return selections.select("selection_id").join(grouped, "selection_id", "left")


def _active() -> Column:
    return F.coalesce(F.col("was_cancelled"), F.lit(0)) == 0


def dashboard_kpis(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """KPI tiles per selection: total, on-time rate, backorder rate and mean cycle time."""
    active = _active()
    g = _per_selection(
        fact, selections,
        _kept=F.count(F.lit(1)),
        _active=F.count_if(active),
        _on=F.count_if(active & (F.col("sla_stage") == "On-Time")),
        _bo=F.sum("was_backordered"),
        _dh=F.sum(F.when(active, hundredths("time_to_deliver_hours"))),
        _dn=F.count(F.when(active, F.col("time_to_deliver_hours"))),
    )
    kept = F.coalesce(F.col("_kept"), F.lit(0))
    return g.select(
        "selection_id",
        kept.cast("long").alias("total_orders"),
        pct_1dp(F.col("_on"), F.col("_active")).alias("on_time_rate"),
        pct_1dp(F.col("_bo"), kept).alias("backorder_rate"),
        mean_hundredths_whole(F.col("_dh"), F.col("_dn")).alias("avg_cycle_time_hrs"),
    )


def order_counts(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """All, selected, active and cancelled fact orders per selection."""
    g = _per_selection(
        fact, selections,
        _kept=F.count(F.lit(1)),
        _active=F.count_if(_active()),
        _cancelled=F.count_if(F.col("was_cancelled") == 1),
    )
    total = fact.agg(F.count(F.lit(1)).alias("all_orders"))
    return g.join(F.broadcast(total), F.lit(True), "inner").select(
        "selection_id",
        F.col("all_orders").cast("long"),
        F.coalesce(F.col("_kept"), F.lit(0)).cast("long").alias("selected_orders"),
        F.coalesce(F.col("_active"), F.lit(0)).cast("long").alias("active_orders"),
        F.coalesce(F.col("_cancelled"), F.lit(0)).cast("long").alias("cancelled_orders"),
    )


def on_time_rate_active(fact: DataFrame, selections: DataFrame) -> DataFrame:
    return dashboard_kpis(fact, selections).select("selection_id", "on_time_rate")


def team_ship_time(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """Mean ship hours per team within each selection, with the chart's ascending position."""
    rows = fact.filter(_active() & F.col("fulfillment_team").isNotNull())
    g = selected_groups(rows, selections, [], [
        F.count(F.lit(1)).alias("orders"),
        F.sum(hundredths("time_to_ship_hours")).alias("_hs"),
        F.count("time_to_ship_hours").alias("_hn"),
    ]).groupBy("selection_id", F.col("fulfillment_team").alias("team")).agg(*_sums(["orders", "_hs", "_hn"]))
    g = g.select("selection_id", "team", "orders", mean_hundredths(F.col("_hs"), F.col("_hn")).alias("avg_hours"))
    w = Window.partitionBy("selection_id").orderBy(F.col("avg_hours").asc_nulls_last(), F.col("team"))
    return g.withColumn("position", F.row_number().over(w))


def daily_volume(fact: DataFrame, selections: DataFrame) -> DataFrame:
    rows = fact.filter(F.col("order_date").isNotNull())
    g = selected_groups(rows, selections, [], [F.count(F.lit(1)).alias("orders")])
    return g.groupBy("selection_id", F.col("_day").alias("order_day")).agg(F.sum("orders").alias("orders"))


def sla_status_counts(fact: DataFrame, selections: DataFrame) -> DataFrame:
    rows = fact.filter(_active() & F.col("priority").isNotNull() & F.col("sla_stage").isNotNull())
    g = selected_groups(rows, selections, [F.col("sla_stage").alias("sla_status")], [F.count(F.lit(1)).alias("_n")])
    return g.groupBy("selection_id", "priority", "sla_status").agg(F.sum("_n").alias("count"))


def category_counts(fact: DataFrame, selections: DataFrame) -> DataFrame:
    rows = fact.filter(_active() & F.col("product_category").isNotNull())
    g = selected_groups(rows, selections, [F.col("product_category").alias("category")], [F.count(F.lit(1)).alias("_n")])
    return g.groupBy("selection_id", "category").agg(F.sum("_n").alias("orders"))


def order_detail(fact: DataFrame, selections: DataFrame, labels: bool = False) -> DataFrame:
    """The nine detail columns per kept row; with ``labels`` the columns carry display labels."""
    rows = selected_rows(fact, selections)
    return rows.select("selection_id", *[F.col(src).alias(label if labels else name)
                                         for src, name, label in DETAIL_COLUMNS])


def detail_export_rows(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """The nine detail columns under their original names, for CSV export."""
    return selected_rows(fact, selections).select("selection_id", *[src for src, _, _ in DETAIL_COLUMNS])


def active_rows(fact: DataFrame) -> DataFrame:
    """Rows of orders never cancelled; a fact without ``was_cancelled`` counts as all active."""
    if "was_cancelled" not in fact.columns:
        return fact
    return fact.filter(F.coalesce(F.col("was_cancelled"), F.lit(0)) == 0)


def filter_dimensions(fact: DataFrame, regions=None, priorities=None, teams=None) -> DataFrame:
    """Keep rows whose region, priority and team are in the given lists (None = no restriction)."""
    out = fact
    for col, values in (("region", regions), ("priority", priorities), ("fulfillment_team", teams)):
        if values is not None:
            out = out.filter(F.col(col).isin(list(values))) if values else out.filter(F.lit(False))
    return out


def filter_date_range(fact: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Keep order days between two dates, both inclusive, as range predicates Parquet can push down."""
    out = fact
    if date_from is not None:
        out = out.filter(F.col("order_date") >= F.lit(date_from).cast("date").cast("timestamp_ntz"))
    if date_to is not None:
        out = out.filter(F.col("order_date") < F.date_add(F.lit(date_to).cast("date"), 1).cast("timestamp_ntz"))
    return out


def normalize_sla_column(fact: DataFrame) -> DataFrame:
    """Expose the verdict as ``sla_status``, keeping an existing ``sla_status`` column."""
    if "sla_status" in fact.columns or "sla_stage" not in fact.columns:
        return fact
    return fact.withColumnRenamed("sla_stage", "sla_status")
