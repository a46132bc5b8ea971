import pytest

from stagewise.plans import analysis as A
from stagewise.plans import dashboard as D
from stagewise.plans import events as EV
from tests.oracle import assert_same

CASES = [
    ("selection_fact_rows", D.selection_fact_rows, D.SELECTION_FACT_ROWS_SQL),
    ("dashboard_refresh", D.dashboard_refresh, D.DASHBOARD_REFRESH_SQL),
    ("order_counts", D.order_counts, D.ORDER_COUNTS_SQL),
    ("on_time_rate_active", D.on_time_rate_active, D.ON_TIME_RATE_ACTIVE_SQL),
    ("selection_team_ship_time", D.selection_team_ship_time, D.SELECTION_TEAM_SHIP_TIME_SQL),
    ("order_detail", D.order_detail, D.ORDER_DETAIL_SQL),
    ("fact_validation_report", A.fact_validation_report, A.FACT_VALIDATION_REPORT_SQL),
    ("check_not_empty", A.check_not_empty, A.CHECK_NOT_EMPTY_SQL),
    ("check_non_negative", A.check_non_negative, A.CHECK_NON_NEGATIVE_SQL),
    ("check_accepted_values", A.check_accepted_values, A.CHECK_ACCEPTED_VALUES_SQL),
    ("fact_rule_violations", A.fact_rule_violations, A.FACT_RULE_VIOLATIONS_SQL),
    ("orphan_log_rows", A.orphan_log_rows, A.ORPHAN_LOG_ROWS_SQL),
    ("orders_without_log", A.orders_without_log, A.ORDERS_WITHOUT_LOG_SQL),
    ("cancelled_orders", A.cancelled_orders, A.CANCELLED_ORDERS_SQL),
    ("duplicate_log_rows", A.duplicate_log_rows, A.DUPLICATE_LOG_ROWS_SQL),
    ("stage_dwell_summary", A.stage_dwell_summary, A.STAGE_DWELL_SUMMARY_SQL),
    ("stage_transition_counts", A.stage_transition_counts, A.STAGE_TRANSITION_COUNTS_SQL),
    ("open_orders_snapshot", A.open_orders_snapshot, A.OPEN_ORDERS_SNAPSHOT_SQL),
    ("sla_at_risk_orders", A.sla_at_risk_orders, A.SLA_AT_RISK_ORDERS_SQL),
    ("repeated_stage_visits", A.repeated_stage_visits, A.REPEATED_STAGE_VISITS_SQL),
    ("out_of_order_stages", A.out_of_order_stages, A.OUT_OF_ORDER_STAGES_SQL),
    ("late_arrival_profile", A.late_arrival_profile, A.LATE_ARRIVAL_PROFILE_SQL),
    ("events_stage_intervals", EV.events_stage_intervals, EV.EVENTS_STAGE_INTERVALS_SQL),
    ("events_bottleneck_stages", EV.events_bottleneck_stages, EV.EVENTS_BOTTLENECK_STAGES_SQL),
    ("events_milestones", EV.events_milestones, EV.EVENTS_MILESTONES_SQL),
    ("events_stage_transition_counts", EV.events_stage_transition_counts, EV.EVENTS_STAGE_TRANSITION_COUNTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql)


EXTRA = [
    ("selection_daily_volume", D.selection_daily_volume, D.SELECTION_DAILY_VOLUME_SQL),
    ("selection_sla_status_counts", D.selection_sla_status_counts, D.SELECTION_SLA_STATUS_COUNTS_SQL),
    ("selection_category_counts", D.selection_category_counts, D.SELECTION_CATEGORY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", EXTRA, ids=[c[0] for c in EXTRA])
def test_selection_breakdowns_match_reference(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql)


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_ship_time_quantiles_within_rank_error(spark, odd):
    from stagewise.plans import core

    fact = core.fact_order_performance(spark, odd).collect()
    by_team = {}
    for r in fact:
        if r["fulfillment_team"] is not None and r["time_to_ship_hours"] is not None:
            by_team.setdefault(r["fulfillment_team"], []).append(r["time_to_ship_hours"])
    got = {r["team"]: r for r in A.approx_ship_time_quantiles(spark, odd).collect()}
    assert set(got) == set(by_team)
    for team, vals in by_team.items():
        r = got[team]
        assert r["orders"] == len(vals)
        for col, q in (("p50_hours", 0.5), ("p90_hours", 0.9), ("p99_hours", 0.99)):
            assert _rank_ok(vals, r[col], q), (team, col)


def test_approx_distinct_buyers_within_five_percent(spark, odd):
    from stagewise.plans import core

    exact = {}
    for r in core.fact_order_performance(spark, odd).collect():
        if r["region"] is not None:
            exact.setdefault(r["region"], set()).add(r["buyer_name"])
    for r in A.approx_distinct_buyers(spark, odd).collect():
        n = len(exact[r["region"]])
        assert abs(r["buyers"] - n) <= 0.05 * n


def test_approx_stage_dwell_quantiles_within_rank_error(spark, odd):
    from stagewise.plans import core

    by_stage = {}
    for r in core.stage_intervals(spark, odd).collect():
        if r["hours_in_stage"] is not None and r["from_stage"] in (
                "Received", "Confirmed", "Processing", "Picking", "Packed", "Shipped", "Delivered"):
            by_stage.setdefault(r["from_stage"], []).append(r["hours_in_stage"])
    for r in A.approx_stage_dwell_quantiles(spark, odd).collect():
        vals = by_stage[r["stage"]]
        assert r["intervals"] == len(vals)
        assert _rank_ok(vals, r["p50_hours"], 0.5) and _rank_ok(vals, r["p95_hours"], 0.95)


def test_any_number_of_selections_and_values(spark):
    from stagewise.operators import selections as S

    # Made-up orders in 2,000 regions and 12,000 saved filter sets.
    fact = spark.range(2000).selectExpr(
        "concat('O', id) AS order_id", "concat('R', id) AS region", "'Critical' AS priority", "'Team A' AS fulfillment_team",
        "TIMESTAMP_NTZ '2024-05-01 09:00:00' AS order_date")
    sel = spark.range(12_000).selectExpr(
        "id AS selection_id", "array(concat('R', id % 2000), 'none') AS regions", "cast(null AS array<string>) AS priorities",
        "cast(null AS array<string>) AS teams", "cast(null AS date) AS date_from", "cast(null AS date) AS date_to")
    got = S.selection_fact_rows(fact, sel)
    assert got.count() == 12_000 and got.where("order_id <> concat('O', selection_id % 2000)").count() == 0


def test_positions_of_rows_without_time(spark):
    from stagewise.operators.ordering import position_desc_time

    rows = spark.range(3000).selectExpr("concat('ORD-00000', lpad(id, 6, '0')) AS id", "cast(null AS timestamp_ntz) AS at")
    got = position_desc_time(rows, "at", "id").orderBy("id").collect()
    assert [r["position"] for r in got] == list(range(1, 3001))


def test_null_inside_a_list_keeps_no_null_rows(spark):
    import datetime as dt

    from stagewise.operators import selections as S

    # Made-up fact rows and saved filter sets.
    t = dt.datetime(2024, 5, 1, 9, 0)
    fact = spark.createDataFrame(
        [("A", "West", "Critical", "Team A", t), ("B", None, "Critical", "Team A", t),
         ("C", "East", None, "Team B", None)],
        "order_id string, region string, priority string, fulfillment_team string, order_date timestamp_ntz")
    sel = spark.createDataFrame(
        [(1, ["West", None], None, None, None, None),
         (2, None, ["Critical", "Critical"], None, dt.date(2024, 5, 1), dt.date(2024, 5, 1)),
         (3, None, None, None, None, None),
         (4, [], None, None, None, None)],
        "selection_id int, regions array<string>, priorities array<string>, teams array<string>, "
        "date_from date, date_to date")
    got = sorted((r["selection_id"], r["order_id"]) for r in S.selection_fact_rows(fact, sel).collect())
    assert got == [(1, "A"), (2, "A"), (2, "B"), (3, "A"), (3, "B"), (3, "C")]
