"""Hot keys split into slices must give exactly the unsplit results."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stagewise.operators import bottleneck as B
from stagewise.operators import eventlog as E
from stagewise.operators import fact as FT
from stagewise.operators.sequence import SkewConfig, hot_keys, slice_cuts
from stagewise.plans import core
from stagewise.sources import tables as T
from tests.oracle import assert_same

TINY = SkewConfig(hot_rows=40, slice_rows=25)
# Detects hot keys in a 10% sample, so counts and time bounds are estimates.
SAMPLED = SkewConfig(hot_rows=2000, slice_rows=500, sample_rows=200)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf001"])
def test_sliced_intervals_and_ranks_match(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    log = T.status_log(spark, d)
    _same(E.stage_intervals(log, skew=TINY), E.stage_intervals(log, skew=None))
    _same(E.ranked_logs(log, skew=TINY), E.ranked_logs(log, skew=None))
    assert_same(E.stage_intervals(log, skew=TINY), d, core.STAGE_INTERVALS_SQL)
    assert_same(E.ranked_logs(log, skew=TINY), d, core.RANKED_LOGS_SQL)


def test_sliced_ranked_stages_match_reference(spark, odd):
    iv = E.intervals_with_order(T.status_log(spark, odd), skew=TINY)
    assert_same(B.ranked_stages(iv, skew=TINY), odd, core.RANKED_STAGES_SQL)


def test_sliced_fact_matches_reference(spark, odd):
    f = FT.fact_order_performance(T.order_headers(spark, odd), T.status_log(spark, odd), skew=TINY)
    assert_same(f, odd, core.FACT_ORDER_PERFORMANCE_SQL)


def test_hot_key_is_split(spark, odd):
    slices = hot_keys(T.status_log(spark, odd), ["order_id"], TINY).collect()
    top = max(slices, key=lambda r: r["_k"])
    assert top["order_id"] == "ORD-000000000" and top["_k"] > 10


def test_partition_count_does_not_change_results(spark, sf001):
    log = T.status_log(spark, sf001)
    a = FT.fact_order_performance(T.order_headers(spark, sf001), log)
    b = FT.fact_order_performance(T.order_headers(spark, sf001).repartition(3), log.repartition(11))
    _same(a, b)


def test_sampled_detection_splits_and_matches(spark, odd):
    log = T.status_log(spark, odd)
    slices = hot_keys(log, ["order_id"], SAMPLED).collect()
    assert [r["order_id"] for r in slices] == ["ORD-000000000"] and slices[0]["_k"] > 5
    _same(E.stage_intervals(log, skew=SAMPLED), E.stage_intervals(log, skew=None))
    _same(E.ranked_logs(log, skew=SAMPLED), E.ranked_logs(log, skew=None))
    iv = E.intervals_with_order(log, skew=SAMPLED)
    assert_same(B.ranked_stages(iv, skew=SAMPLED), odd, core.RANKED_STAGES_SQL)


def test_sliced_stage_totals_match(spark, odd):
    headers, log = T.order_headers(spark, odd), T.status_log(spark, odd)
    sliced, whole = (FT.fact_with_stages(headers, log, skew).selectExpr("* EXCEPT (stages)", "inline(stages)") for skew in (TINY, None))
    _same(sliced, whole)


@pytest.mark.parametrize("skew", [SkewConfig(hot_rows=4000, slice_rows=500, sample_rows=4000), SkewConfig(hot_rows=4000, slice_rows=500, sample_rows=2000)])
def test_a_burst_in_a_hot_order_is_spread_evenly(spark, skew):
    # A made-up standing order with nine tenths of its rows in one minute of a year, and a small order beside it.
    start = datetime(2024, 1, 1)
    times = [start + timedelta(milliseconds=7 * i) for i in range(7200)] + [start + timedelta(hours=11 * i) for i in range(700)] + [None] * 100
    rows = [("standing", E.PLAN_STAGES[i % 7], t) for i, t in enumerate(times)] + [("small", "Received", start), ("small", None, None)]
    log = spark.createDataFrame(rows, "order_id string, stage string, timestamp timestamp_ntz")
    keyed, order = E.with_log_order(log)
    cuts = slice_cuts(keyed, ["order_id"], order, hot_keys(log, ["order_id"], skew), skew)
    place = F.size(F.filter("_cuts", lambda cut: cut <= F.struct(*order)))
    sizes = Counter(r[0] for r in keyed.join(cuts, "order_id").select(place).collect())
    assert len(sizes) >= 15 and max(sizes.values()) < 800
    _same(E.stage_intervals(log, skew=skew), E.stage_intervals(log, skew=None))
    _same(E.ranked_logs(log, skew=skew), E.ranked_logs(log, skew=None))
