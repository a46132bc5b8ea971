import pytest

from stagewise.plans import core
from tests.oracle import assert_same

CASES = [
    ("ranked_logs", core.ranked_logs, core.RANKED_LOGS_SQL),
    ("stage_intervals", core.stage_intervals, core.STAGE_INTERVALS_SQL),
    ("bottleneck_candidates", core.bottleneck_candidates, core.BOTTLENECK_CANDIDATES_SQL),
    ("ranked_stages", core.ranked_stages, core.RANKED_STAGES_SQL),
    ("bottleneck_stages", core.bottleneck_stages, core.BOTTLENECK_STAGES_SQL),
    ("bottleneck_stages_extended", core.bottleneck_stages_extended, core.BOTTLENECK_STAGES_EXTENDED_SQL),
    ("order_milestones", core.order_milestones, core.ORDER_MILESTONES_SQL),
    ("order_flags", core.order_flags, core.ORDER_FLAGS_SQL),
    ("total_active_hours", core.total_active_hours, core.TOTAL_ACTIVE_HOURS_SQL),
    ("elapsed_hours", core.elapsed_hours, core.ELAPSED_HOURS_SQL),
    ("sla_verdict", core.sla_verdict, core.SLA_VERDICT_SQL),
    ("sla_verdict_nullable", core.sla_verdict_nullable, core.SLA_VERDICT_NULLABLE_SQL),
    ("fact_order_performance", core.fact_order_performance, core.FACT_ORDER_PERFORMANCE_SQL),
    ("fact_order_performance_extended", core.fact_order_performance_extended,
     core.FACT_ORDER_PERFORMANCE_EXTENDED_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql)


@pytest.mark.parametrize("name,fn,sql", CASES[:6] + CASES[12:], ids=[c[0] for c in CASES[:6] + CASES[12:]])
def test_matches_reference_sql_sf001(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)
