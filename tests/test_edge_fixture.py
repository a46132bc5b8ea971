"""Hand-built orders covering SLA limits, ties, holds, cancellations and missing logs."""

from datetime import datetime, timedelta

import pytest

from stagewise.operators import fact as FT
from stagewise.operators import metrics as M

PLAN = ["Received", "Confirmed", "Processing", "Picking", "Packed", "Shipped", "Delivered"]

# Made-up orders: (id, priority, team, region, category, order_date, events as (stage, hours after order_date)).
ORDERS = [
    ("ORD-00001", "Critical", "Team A", "Northeast", "Electronics", "2024-01-01 08:00:00",
     list(zip(PLAN, [0, 2, 6, 16, 19, 24, 54]))),
    ("ORD-00002", "Critical", "Team A", "West", "Apparel", "2024-01-01 23:59:59",
     list(zip(PLAN, [0, 2, 6, 16, 19, 24 + 1 / 3600, 54]))),
    ("ORD-00003", "Expedited", "Team C", "Midwest", "Electronics", "2024-01-02 08:00:00",
     list(zip(PLAN, [0, 2, 6, 68, 71, 76, 106]))),
    ("ORD-00004", "Standard", "Team B", "Southeast", "Industrial", "2024-01-02 09:00:00",
     [("Received", 0), ("Confirmed", 2), ("Backordered", 50), ("Processing", 54), ("Picking", 64),
      ("Packed", 67), ("Shipped", 72), ("Delivered", 102)]),
    ("ORD-00005", "Standard", "Team D", "Southwest", "Home Goods", "2024-01-03 08:00:00",
     [("Received", 0), ("Confirmed", 2), ("Cancelled", 2)]),
    ("ORD-00006", "Expedited", "Team D", "West", "Food & Bev", "2024-01-03 09:00:00",
     [("Received", 0), ("Confirmed", 3), ("Processing", 6)]),
    ("ORD-00007", "Rush", "Team B", "Midwest", "Apparel", "2024-01-04 08:00:00",
     list(zip(PLAN, [0, 2, 6, 16, 19, 80, 110]))),
    ("ORD-00008", "Standard", "Team A", "Northeast", "Electronics", "2024-01-04 09:00:00", [("Received", 0)]),
    ("ORD-00009", "Standard", "Team C", "West", "Industrial", "2024-01-05 08:00:00", []),
]


@pytest.fixture(scope="module")
def edge(spark):
    headers, log = [], []
    for oid, pr, team, region, cat, day, events in ORDERS:
        t0 = datetime.fromisoformat(day)
        headers.append((oid, "Buyer " + oid, region, team, pr, cat, t0, 1000.0, 10))
        for stage, hrs in events:
            ts = t0 + timedelta(seconds=round(hrs * 3600))
            log.append((oid, stage, ts, "stage_entered", None, ts))
    log.append(("ORD-99999", "Received", datetime(2024, 1, 1), "stage_entered", None, datetime(2024, 1, 1)))
    h = spark.createDataFrame(headers, "order_id string, buyer_name string, region string, fulfillment_team string, "
                              "priority string, product_category string, order_date timestamp_ntz, "
                              "order_value_usd double, total_units bigint")
    lg = spark.createDataFrame(log, "order_id string, stage string, timestamp timestamp_ntz, event string, "
                               "notes string, loaded_at timestamp_ntz")
    return h, lg


def test_variant_a(spark, edge):
    rows = {r["order_id"]: r for r in FT.fact_order_performance(*edge).collect()}
    assert sorted(rows) == ["ORD-00001", "ORD-00002", "ORD-00003", "ORD-00004", "ORD-00006", "ORD-00007", "ORD-00008"]
    want = {
        "ORD-00001": (2.0, 24.0, 54.0, "On-Time", 0, "Shipped"),
        "ORD-00002": (2.0, 24.0, 54.0, "Breached", 0, "Shipped"),
        "ORD-00003": (2.0, 76.0, 106.0, "Breached", 0, "Processing"),
        "ORD-00004": (2.0, 72.0, 102.0, "On-Time", 1, "Confirmed"),
        "ORD-00006": (3.0, None, None, "On-Time", 0, "Received"),
        "ORD-00007": (2.0, 80.0, 110.0, "Breached", 0, "Packed"),
        "ORD-00008": (None, None, None, "On-Time", 0, None),
    }
    for oid, (c, s, d, sla, bo, bn) in want.items():
        r = rows[oid]
        assert (r["time_to_confirm_hours"], r["time_to_ship_hours"], r["time_to_deliver_hours"], r["sla_stage"],
                r["was_backordered"], r["bottleneck_stage"]) == (c, s, d, sla, bo, bn), oid


def test_variant_b(spark, edge):
    rows = {r["order_id"]: r for r in FT.fact_order_performance_extended(*edge).collect()}
    want = {
        "ORD-00001": ("On-Time", "Shipped", 30.0), "ORD-00002": ("Breached", "Shipped", 30.0),
        "ORD-00003": ("Breached", "Processing", 62.0), "ORD-00004": ("On-Time", "Confirmed", 48.0),
        "ORD-00006": (None, "Received", 3.0), "ORD-00007": ("On-Time", "Packed", 61.0),
        "ORD-00008": (None, None, None),
    }
    for oid, (sla, bn, hrs) in want.items():
        assert (rows[oid]["sla_stage"], rows[oid]["bottleneck_stage"], rows[oid]["bottleneck_hours"]) == (sla, bn, hrs)


def test_kpis_and_breakdowns(spark, edge):
    fact = FT.fact_order_performance(*edge)
    k = M.kpi_summary(fact).collect()[0]
    assert (k["total_orders"], k["on_time_rate"], k["backorder_rate"], k["avg_cycle_time_hrs"]) == (7, 57.1, 14.3, 85.2)
    teams = {r["team"]: r["avg_ship_time_hrs"] for r in M.team_ship_time(fact).collect()}
    assert teams == {"Team A": 24.0, "Team B": 76.0, "Team C": 76.0, "Team D": None}
    days = sorted((r["order_day"].isoformat(), r["orders"]) for r in M.daily_volume(fact).collect())
    assert days == [("2024-01-01", 2), ("2024-01-02", 2), ("2024-01-03", 1), ("2024-01-04", 2)]
    tiers = {r["priority"]: (r["on_time"], r["breached"]) for r in M.sla_by_priority(fact).collect()}
    assert tiers == {"Critical": (1, 1), "Expedited": (1, 1), "Standard": (2, 0)}
    ext = FT.fact_order_performance_extended(*edge)
    tiers_b = {r["priority"]: (r["on_time"], r["breached"]) for r in M.sla_by_priority(ext).collect()}
    assert tiers_b == {"Critical": (1, 1), "Expedited": (0, 1), "Standard": (1, 0)}


def test_cancellation_rate(spark, edge):
    from stagewise.operators import timeline as TL

    h, lg = edge
    assert M.cancellation_rate(h, TL.order_flags(lg)).collect()[0]["cancellation_rate"] == 12.5


def test_report_document(spark, edge):
    from stagewise.plans.report import report_document

    report = report_document(FT.fact_order_performance(*edge), "2024-02-01T00:00:00").first().asDict(recursive=True)
    assert report["meta"] == {"generated_at": "2024-02-01T00:00:00", "total_orders": 7, "date_range": {"from": "2024-01-01", "to": "2024-01-04"}}
    assert report["kpis"] == {"total_orders": 7, "on_time_rate": 57.1, "backorder_rate": 14.3, "avg_cycle_time_hrs": 85.2}
    assert report["charts"] == {
        "team_ship_time": [{"team": "Team B", "avg_hours": 76.0}, {"team": "Team C", "avg_hours": 76.0},
                           {"team": "Team A", "avg_hours": 24.0}, {"team": "Team D", "avg_hours": None}],
        "daily_volume": [{"date": f"2024-01-0{d}", "orders": n} for d, n in ((1, 2), (2, 2), (3, 1), (4, 2))],
        "sla_by_priority": [{"priority": "Critical", "on_time": 1, "breached": 1}, {"priority": "Expedited", "on_time": 1, "breached": 1},
                            {"priority": "Standard", "on_time": 2, "breached": 0}],
        "orders_by_category": [{"category": "Electronics", "count": 3}, {"category": "Apparel", "count": 2},
                               {"category": "Food & Bev", "count": 1}, {"category": "Industrial", "count": 1}],
    }
    assert report["filters"]["teams"] == ["Team A", "Team B", "Team C", "Team D"]
    empty = report_document(FT.fact_order_performance(*edge).limit(0)).first()
    assert empty.kpis.asDict() == {"total_orders": 0, "on_time_rate": 0.0, "backorder_rate": 0.0, "avg_cycle_time_hrs": None}
    assert empty.charts.daily_volume == [] and len(empty.charts.sla_by_priority) == 3
