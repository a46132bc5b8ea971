import pytest

from stagewise.plans import metrics as Q
from tests.oracle import assert_same

CASES = [
    ("on_time_rate", Q.on_time_rate, Q.ON_TIME_RATE_SQL),
    ("backorder_rate", Q.backorder_rate, Q.BACKORDER_RATE_SQL),
    ("avg_cycle_time", Q.avg_cycle_time, Q.AVG_CYCLE_TIME_SQL),
    ("kpi_summary", Q.kpi_summary, Q.KPI_SUMMARY_SQL),
    ("order_date_range", Q.order_date_range, Q.ORDER_DATE_RANGE_SQL),
    ("cancellation_rate", Q.cancellation_rate, Q.CANCELLATION_RATE_SQL),
    ("team_ship_time", Q.team_ship_time, Q.TEAM_SHIP_TIME_SQL),
    ("daily_volume", Q.daily_volume, Q.DAILY_VOLUME_SQL),
    ("sla_by_priority", Q.sla_by_priority, Q.SLA_BY_PRIORITY_SQL),
    ("sla_status_counts", Q.sla_status_counts, Q.SLA_STATUS_COUNTS_SQL),
    ("orders_by_category", Q.orders_by_category, Q.ORDERS_BY_CATEGORY_SQL),
    ("filter_options", Q.filter_options, Q.FILTER_OPTIONS_SQL),
    ("team_stage_bottlenecks", Q.team_stage_bottlenecks, Q.TEAM_STAGE_BOTTLENECKS_SQL),
    ("region_transit_hours", Q.region_transit_hours, Q.REGION_TRANSIT_HOURS_SQL),
    ("stage_dwell_by_team", Q.stage_dwell_by_team, Q.STAGE_DWELL_BY_TEAM_SQL),
    ("sla_breach_drivers", Q.sla_breach_drivers, Q.SLA_BREACH_DRIVERS_SQL),
    ("monthly_sla_trend", Q.monthly_sla_trend, Q.MONTHLY_SLA_TREND_SQL),
    ("team_priority_sla_matrix", Q.team_priority_sla_matrix, Q.TEAM_PRIORITY_SLA_MATRIX_SQL),
    ("backorder_impact", Q.backorder_impact, Q.BACKORDER_IMPACT_SQL),
    ("report_table", Q.report_table, Q.REPORT_TABLE_SQL),
    ("report_filters", Q.report_filters, Q.REPORT_FILTERS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql)


def test_report_meta_counts_and_range(spark, odd):
    row = Q.report_meta(spark, odd, "2024-07-04T00:00:00+00:00").collect()[0]
    kpi = Q.kpi_summary(spark, odd).collect()[0]
    rng = Q.order_date_range(spark, odd).collect()[0]
    assert row["total_orders"] == kpi["total_orders"]
    assert row["date_from"] == rng["date_from"].isoformat()
    assert row["date_to"] == rng["date_to"].isoformat()
    assert row["generated_at"] == "2024-07-04T00:00:00+00:00"


def test_daily_and_category_counts_sum_to_fact(spark, sf001):
    total = Q.kpi_summary(spark, sf001).collect()[0]["total_orders"]
    dated = sum(r["orders"] for r in Q.daily_volume(spark, sf001).collect())
    cats = sum(r["orders"] for r in Q.orders_by_category(spark, sf001).collect())
    assert dated <= total and cats <= total and dated > 0.99 * total


def test_breach_drivers_count_time_up_to_the_first_shipment(spark):
    import datetime as dt

    from stagewise.operators import drivers as D
    from stagewise.operators import fact as FT
    from stagewise.operators.sequence import SkewConfig

    # Made-up orders: A (Critical) ships after 30 h and breaches; B (Standard) ships after 10 h.
    t = dt.datetime(2024, 2, 1, 0, 0)
    h = dt.timedelta(hours=1)
    headers = spark.createDataFrame(
        [(o, "Buyer", "West", "Team A", p, "Apparel", t, 1.0, 1) for o, p in (("A", "Critical"), ("B", "Standard"))],
        "order_id string, buyer_name string, region string, fulfillment_team string, priority string, "
        "product_category string, order_date timestamp_ntz, order_value_usd double, total_units bigint")
    log = spark.createDataFrame(
        [("A", "Received", t), ("A", "Processing", t + 2 * h), ("A", "Shipped", t + 30 * h),
         ("A", "Shipped", t + 31 * h), ("A", "Delivered", t + 50 * h),
         ("B", "Received", t), ("B", "Processing", t + 4 * h), ("B", "Shipped", t + 10 * h)],
        "order_id string, stage string, timestamp timestamp_ntz")
    whole, split = (FT.fact_with_stages(headers, log, skew) for skew in (None, SkewConfig(hot_rows=4, slice_rows=2)))
    assert sorted(D.sla_breach_drivers(whole).collect()) == sorted(D.sla_breach_drivers(split).collect())
    got = {(r["sla_status"], r["stage"]): r for r in D.sla_breach_drivers(whole).collect()}
    # Intervals ending at or before the first shipment count; later ones (Shipped -> Shipped, -> Delivered) do not.
    assert set(got) == {("Breached", "Received"), ("Breached", "Processing"),
                        ("On-Time", "Received"), ("On-Time", "Processing")}
    a = got[("Breached", "Processing")]
    assert (a["orders"], a["verdict_orders"], a["total_hours"], a["avg_hours_per_order"]) == (1, 1, 28.0, 28.0)
    assert abs(a["share_of_time"] - 28 / 30) < 1e-12
    b = got[("On-Time", "Received")]
    assert (b["total_hours"], b["share_of_time"]) == (4.0, 0.4)
