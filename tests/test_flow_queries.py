import os

import pytest
from stagewise.plans import dashboard, flow, metrics
from stagewise.sources import tables as T
from tests.oracle import assert_same

CASES = [
    (flow.stored_fact_summary, flow.STORED_FACT_SUMMARY_SQL),
    (flow.ordered_breakdowns, flow.ORDERED_BREAKDOWNS_SQL),
    (flow.stage_path_variants, flow.STAGE_PATH_VARIANTS_SQL),
    (flow.daily_stage_backlog, flow.DAILY_STAGE_BACKLOG_SQL),
    (flow.kpi_history, flow.KPI_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, tables, fn, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_last_day_of_the_history_is_the_kpi_summary(spark, sf001):
    last = flow.kpi_history(spark, sf001).orderBy("load_day").collect()[-1]
    assert tuple(last)[1:] == tuple(metrics.kpi_summary(spark, sf001).first())


def test_refresh_stores_every_breakdown_and_export(spark, odd, scratch):
    assert_same(dashboard.dashboard_refresh(spark, odd, scratch), odd, dashboard.DASHBOARD_REFRESH_SQL)
    assert_same(spark.read.parquet(f"{scratch}/team_ship_time"), odd, dashboard.SELECTION_TEAM_SHIP_TIME_SQL)
    assert_same(spark.read.parquet(f"{scratch}/daily_volume"), odd, dashboard.SELECTION_DAILY_VOLUME_SQL)
    assert_same(spark.read.parquet(f"{scratch}/sla_status_counts"), odd, dashboard.SELECTION_SLA_STATUS_COUNTS_SQL)
    assert_same(spark.read.parquet(f"{scratch}/category_counts"), odd, dashboard.SELECTION_CATEGORY_COUNTS_SQL)
    ids = {r.selection_id for r in spark.read.parquet(f"{odd}/dashboard_selections.parquet").collect()}
    assert {f"selection_id={i}" for i in ids} <= set(os.listdir(f"{scratch}/filtered_csv"))


def landed(spark, *files):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# Made-up files: the second orders file corrects A's priority, and one log line has a broken time.
ORDERS = "order_id,buyer_name,region,fulfillment_team,priority,product_category,order_date,order_value_usd,total_units"
LOGS = "order_id,stage,timestamp,event,notes"


def test_cleaned_log_and_rows_set_aside_add_up(spark, odd, scratch):
    from stagewise.operators import cleaning

    assert_same(flow.clean_status_log(spark, odd, scratch), odd, flow.CLEAN_STATUS_LOG_SQL)
    log = T.status_log(spark, odd)
    copies = cleaning.clean_log(log).agg({"copies": "sum"}).first()[0]
    assert copies + cleaning.unusable_rows(log).count() == log.count()
    # Made-up spellings: only case and plain spaces are mended.
    stages = [" shipped ", "SHIPPED", "Packing", "", None, "Shipped\t", "ſhipped"]
    rows = spark.createDataFrame([(s,) for s in stages], "stage string").select(cleaning.mended_stage()).collect()
    assert [r[0] for r in rows] == ["Shipped", "Shipped", None, None, None, None, None]


def test_typical_times_are_within_the_promised_ranks(spark, sf01, scratch):
    from stagewise.operators import selections as S
    from stagewise.plans.core import fact

    got = {r.selection_id: r for r in flow.selection_typical_times(spark, sf01, scratch).collect()}
    kept = S.selected_rows(fact(spark, sf01), T.dashboard_selections(spark, sf01)).toPandas().groupby("selection_id")
    assert len(got) == T.dashboard_selections(spark, sf01).count()
    for sid, r in got.items():
        if sid not in kept.groups:
            assert tuple(r)[1:] == (0, None, None, None, None, 0)
            continue
        rows = kept.get_group(sid)
        assert r.orders == len(rows) and abs(r.buyers - rows.buyer_name.nunique()) <= max(1, 0.05 * rows.buyer_name.nunique())
        for name, column in (("ship", "time_to_ship_hours"), ("deliver", "time_to_deliver_hours")):
            values = sorted(rows[column].dropna())
            for q, value in ((0.5, r[f"{name}_p50"]), (0.9, r[f"{name}_p90"])):
                if not values:
                    assert value is None
                    continue
                first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
                room = 0.01 * len(values) + 1
                assert first - room <= q * len(values) <= last + room
