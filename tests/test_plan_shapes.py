"""Physical-plan properties the jobs rely on to scale: shuffles, pruning and join strategies."""

import contextlib
import io
import re

import pytest

from stagewise.operators import analysis as analysis_ops
from stagewise.operators import bottleneck as B
from stagewise.operators import eventlog as E
from stagewise.operators import fact as FT
from stagewise.operators import selections as S
from stagewise.operators import timeline as TL
from stagewise.operators.sequence import SkewConfig
from stagewise.plans import analysis, core
from stagewise.plans import metrics as Q
from stagewise.sources import tables as T

# Splits the standing order of the smallest tables.
SPLIT = SkewConfig(hot_rows=40, slice_rows=25)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _log_read_schemas(plan: str) -> list[str]:
    return [m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "timestamp" in m and "stage" in m]


def test_fact_shuffles_the_log_once_and_reads_three_log_columns(spark, sf001):
    plan = _plan(core.fact_order_performance(spark, sf001))
    # At this size the header table is broadcast, so the log's shuffle is the only one.
    assert len(re.findall(r"Arguments: hashpartitioning\(order_id", plan)) == 1
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1
    assert plan.count("Window") >= 1
    schemas = _log_read_schemas(plan)
    assert schemas and all(s == "struct<order_id:string,stage:string,timestamp:timestamp_ntz>" for s in schemas)


def test_ranked_stages_reuses_the_interval_partitioning(spark, sf001):
    plan = _plan(core.ranked_stages(spark, sf001))
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1


def test_a_hot_order_is_shuffled_once_and_only_in_slices(spark, sf001):
    keys = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", _plan(E.stage_intervals(T.status_log(spark, sf001), skew=SPLIT)))
    assert len(keys) == 1 and "_slice" in keys[0]


def _shuffles(plan: str) -> list[tuple[str, str]]:
    """The columns of every shuffle by hash and the operator whose rows it moves."""
    keys = dict(re.findall(r"\((\d+)\) Exchange\nInput[^\n]*\nArguments: hashpartitioning\(([^)]*)\)", plan))
    return [(columns, _first_child(plan, f" Exchange ({number})")) for number, columns in keys.items()]


@pytest.mark.parametrize("query", [
    analysis_ops.approx_stage_dwell_quantiles, analysis_ops.out_of_order_stages, B.bottleneck_candidates, B.bottleneck_stages,
    B.bottleneck_stages_extended, TL.total_active_hours, FT.summary_from_intervals,
])
def test_only_aggregates_of_a_hot_order_meet_in_one_task(spark, sf001, query):
    log, *rest = _shuffles(_plan(query(E.intervals_with_order(T.status_log(spark, sf001), skew=SPLIT))))
    assert "_slice" in log[0] and all("Aggregate" in rows for _, rows in rest)


def test_ranking_a_hot_order_shuffles_the_log_once(spark, sf001):
    ranked = B.ranked_stages(E.intervals_with_order(T.status_log(spark, sf001), skew=SPLIT), skew=SPLIT)
    keys = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", _plan(ranked))
    # One shuffle of the log and one of the hot order's stored candidates.
    assert len(keys) == 2 and all("_slice" in k for k in keys)
    assert len(_log_read_schemas(_plan(ranked))) == 1


def test_open_orders_need_no_window(spark, sf001):
    for df in (analysis.open_orders_snapshot(spark, sf001), analysis.sla_at_risk_orders(spark, sf001)):
        assert "Window" not in _plan(df)


def _first_child(plan: str, operator: str) -> str:
    """The operator name of the first child under the first node called ``operator`` in the plan tree."""
    lines = plan.split("\n")
    i = next(k for k, line in enumerate(lines) if operator in line)
    return re.sub(r"^[\s:|+-]*", "", lines[i + 1])


def test_selection_metrics_match_groups_and_rows_by_hash(spark, sf001):
    fact, sel = core.fact(spark, sf001), T.dashboard_selections(spark, sf001)
    kpis, rows = _plan(S.dashboard_kpis(fact, sel)), _plan(S.selected_rows(fact, sel))
    for plan in (kpis, rows):
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan and "BroadcastHashJoin" in plan
    # Per-group aggregates, not fact rows, are offered to the selections.
    assert _first_child(kpis, "Generate").startswith("HashAggregate")


def test_interval_metrics_read_and_pair_the_log_once(spark, sf001):
    for query in (Q.team_stage_bottlenecks, Q.region_transit_hours, Q.stage_dwell_by_team, Q.sla_breach_drivers):
        plan = _plan(query(spark, sf001))
        nodes = plan[: plan.index("\n(1) ")]
        assert len(_log_read_schemas(plan)) == 1, query
        # One window pairs the log's rows; a second one may add up the few rows of the result.
        assert len(re.findall(r"Arguments: .*lead\(", plan)) == 1 and nodes.count("Window") <= 2, query
        assert len(re.findall(r"Arguments: hashpartitioning\(order_id", plan)) == 1, query
