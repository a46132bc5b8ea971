"""Breach alerts against their rule in plain Python; all orders and log rows are made up."""

import random
from datetime import datetime, timedelta

import pytest

from stagewise.operators.eventlog import EXCEPTION_STAGES, PLAN_STAGES
from stagewise.streaming.breach_alerts import BreachAlerts

START = datetime(2024, 3, 1)
HEADERS = "order_id string, priority string, fulfillment_team string, order_date timestamp_ntz, limit_at string"
LOG = "order_id string, stage string, timestamp timestamp_ntz, loaded_at timestamp_ntz, due int"
STAGES = PLAN_STAGES + EXCEPTION_STAGES


def made_up(seed):
    pick = random.Random(seed)
    hour = lambda n: START + timedelta(hours=pick.randrange(n))
    headers = [(f"o{i}", pick.choice(["Critical", "Expedited", "Standard", "critical", None]), pick.choice(["A", None]),
                None if i % 17 == 0 else hour(200), "x") for i in range(120)]
    log = [(f"o{pick.randrange(130)}", pick.choice([*STAGES[:5] * 3, *STAGES, None, "shipped"]), pick.choice([None, hour(300)]), hour(300), 1)
           for _ in range(500)]
    return headers, sorted(log + log[::7], key=lambda r: r[3])


def expected(headers, log):
    clock, out = max((r[3] for r in log), default=START), set()
    place = lambda r: (r[2] is not None, r[2] or START, STAGES.index(r[1]) if r[1] in STAGES else 9, r[1] is None, r[1] or "")
    for order, priority, team, received, _ in headers:
        if received is None:
            continue
        limit = received + timedelta(hours={"Critical": 24, "Expedited": 48}.get(priority, 72))
        known = [r for r in log if r[0] == order and r[3] <= limit]
        if clock > limit and not any(r[1] in ("Shipped", "Cancelled") for r in known):
            out.add((order, priority, team, limit, max(known, key=place)[1] if known else None))
    return out


@pytest.mark.parametrize("batches", [1, 4])
def test_alerts_follow_the_rule_in_any_batches(spark, scratch, batches):
    headers, log = made_up(batches)
    orders, job = spark.createDataFrame(headers, HEADERS), BreachAlerts(spark, scratch)
    size = -(-len(log) // batches)
    for i in range(batches):
        job.advance(orders, spark.createDataFrame(log[i * size:(i + 1) * size], LOG), i)
        # What is raised by now follows from the rows seen by now.
        raised = [tuple(r) for r in job.read().collect()]
        assert len(raised) == len(set(raised)) and set(raised) == expected(headers, log[:(i + 1) * size])
    assert len(raised) > 20


def test_a_repeated_batch_changes_nothing(spark, scratch, monkeypatch):
    headers, log = made_up(9)
    orders, job = spark.createDataFrame(headers, HEADERS), BreachAlerts(spark, scratch)
    first, second = (spark.createDataFrame(rows, LOG) for rows in (log[:300], log[300:]))
    job.advance(orders, first, 0)
    with monkeypatch.context() as broken:
        # The batch fails after its progress is written and before its alerts are.
        broken.setattr(BreachAlerts, "_progress", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.advance(orders, second, 1)
    for _ in range(2):
        job.advance(orders, second, 1)
    rows = [tuple(r) for r in job.read().collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(headers, log)


def test_empty_tables_raise_nothing(spark, scratch):
    job = BreachAlerts(spark, scratch)
    job.advance(spark.createDataFrame([], HEADERS), spark.createDataFrame([], LOG), 0)
    job.advance(spark.createDataFrame([], HEADERS), spark.createDataFrame(made_up(1)[1], LOG), 1)
    assert job.read().isEmpty()
