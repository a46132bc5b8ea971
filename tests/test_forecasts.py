"""Forecasts against held-out orders and their promises on made-up rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stagewise.operators import eta, risk
from stagewise.plans import forecast
from stagewise.sources import sinks
from stagewise.sources import tables as T

SCHEMA = "priority string, fulfillment_team string, region string, product_category string, sla_breached int"


def test_breach_scores_beat_the_mean_rate_and_ignore_the_scored_log(spark, sf01, scratch):
    scores = forecast.breach_risk_scores(spark, sf01, out=f"{scratch}/risk").cache()
    orders = T.order_headers(spark, sf01)
    past = spark.read.parquet(f"{scratch}/risk/orders").where("order_date < '2024-05-01' AND shipped_at < '2024-05-01'")
    rate = past.agg(F.avg("sla_breached")).first()[0]
    n, own, mean, low, high, unknown = scores.agg(
        F.count("sla_breached"), F.avg(F.pow(F.col("breach_probability") - F.col("sla_breached"), 2)),
        F.avg(F.pow(F.lit(rate) - F.col("sla_breached"), 2)), F.min("breach_probability"), F.max("breach_probability"),
        F.count_if(F.col("breach_probability").isNull())).first()
    assert n > 1000 and own < 0.7 * mean and 0 <= low and high <= 1 and unknown == 0
    # The saved model gives the same scores from the headers alone.
    again = risk.breach_probability(orders, PipelineModel.load(f"{scratch}/risk/breach_model")).select(
        "order_id", F.col("breach_probability").alias("again"))
    assert scores.join(again, "order_id").where("abs(again - breach_probability) > 1e-12").isEmpty()


@pytest.mark.parametrize("past, low, high", [([], 0.4, 0.6), ([("Critical", "Team A", None, None, 1)] * 50, 0.9, 1.0)])
def test_breach_risk_of_null_and_unseen_values(spark, past, low, high):
    model = risk.learn_breach_risk(spark.createDataFrame(past, SCHEMA))
    new = spark.createDataFrame([("Critical", "Team A", None, None, None), (None, None, None, None, None), ("?", "", "x", "y", None)], SCHEMA)
    scores = [r.breach_probability for r in risk.breach_probability(new, model).collect()]
    assert low <= scores[0] <= high and all(0 <= s <= 1 for s in scores)


def test_a_learned_model_scores_orders_after_a_table_was_written(spark, scratch):
    sinks.write_table(spark.range(3), f"{scratch}/rows")
    order = spark.createDataFrame([("Critical", "Team A", None, None, 1)], SCHEMA)
    scores = risk.breach_probability(order, risk.learn_breach_risk(order)).collect()
    assert len(scores) == 1 and 0.5 < scores[0].breach_probability <= 1


def test_expected_deliveries_beat_the_mean_time_and_ignore_later_rows(spark, sf01, scratch):
    expected = forecast.delivery_eta(spark, sf01, out=f"{scratch}/eta").cache()
    headers, log, now = T.order_headers(spark, sf01), T.status_log(spark, sf01), datetime(2024, 5, 1)
    known = log.where("loaded_at < '2024-05-01'")
    hours = lambda a, b: F.timestamp_diff("SECOND", a, b) / 3600
    delivered = known.where("stage = 'Delivered'").groupBy("order_id").agg(F.min("timestamp").alias("at")).join(headers, "order_id")
    mean = delivered.agg(F.avg(hours(F.col("order_date"), F.col("at")))).first()[0]
    judged = expected.join(headers, "order_id").where("order_date is not null and delivered_at >= '2024-05-01'")
    n, own, plain = judged.agg(
        F.count("*"), F.avg(F.abs(hours(F.col("expected_at"), F.col("delivered_at")))),
        F.avg(F.abs(hours(F.col("order_date"), F.col("delivered_at")) - mean))).first()
    assert n > 100 and own < 0.8 * plain
    again = eta.expected_delivery(eta.open_orders(headers, known, now), spark.read.parquet(f"{scratch}/eta/remaining_times"), now)
    both = expected.join(again.select("order_id", F.col("expected_at").alias("again")), "order_id", "full")
    assert both.where("not expected_at <=> again").isEmpty()


def test_expected_delivery_by_hand(spark):
    """Made-up orders: ten delivered ones that left after 10 hours and took 20 or 50 more, and open ones of every kind."""
    now, day = datetime(2024, 5, 1), datetime(2024, 4, 1)
    at = lambda hours: day + timedelta(hours=hours)
    headers, log = [], []
    for i in range(10):
        headers.append((f"d{i}", "North", "A", day))
        log += [(f"d{i}", s, at(h), at(h)) for s, h in (("Received", 0), ("Shipped", 10), ("Delivered", 30 if i < 5 else 60))]
    before = lambda hours: now - timedelta(hours=hours)
    kinds = {"fresh": ("Shipped", before(1)), "stands": ("Shipped", before(30)), "stuck": ("Shipped", before(2000)), "odd": ("Lost", before(1)),
             "timeless": (None, None), "done": ("Delivered", before(1)), "gone": ("Cancelled", before(1)), "later": ("Shipped", now)}
    for name, (stage, time) in kinds.items():
        headers.append((name, None, "new", None))
        log.append((name, stage, time, now if name == "later" else before(0.5)))
    log.append(("fresh", "Delivered", now + timedelta(hours=3), now + timedelta(hours=3)))
    headers = spark.createDataFrame(headers, "order_id string, region string, fulfillment_team string, order_date timestamp_ntz")
    log = spark.createDataFrame(log, "order_id string, stage string, timestamp timestamp_ntz, loaded_at timestamp_ntz")
    learned = eta.learn_remaining_times(headers, log.where("loaded_at < '2024-05-01'"))
    got = {r.order_id: r for r in eta.expected_delivery(eta.open_orders(headers, log, now), learned, now).collect()}
    assert got.keys() == {"fresh", "stands", "stuck", "odd", "timeless"}
    after = lambda name: (got[name].expected_at - now).total_seconds() / 3600
    # Shipped orders take 35 hours on average, those still on the way after 30 hours take 50; any stage takes 40.
    assert [round(after(name), 6) for name in ("fresh", "stands", "stuck", "odd", "timeless")] == [34, 20, 40, 40, 40]
    assert got["fresh"].delivered_at == now + timedelta(hours=3) and got["odd"].delivered_at is None
    nothing = eta.expected_delivery(eta.open_orders(headers, log, now), learned.limit(0), now)
    assert {r.expected_at for r in nothing.collect()} == {now}
