"""Forecasts learned from past orders and kept for later use, each a function of (spark, data_dir)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.operators import eta, risk
from stagewise.operators import fact as FT
from stagewise.session import output_dir
from stagewise.sources import sinks
from stagewise.sources import tables as T

SPLIT = "2024-05-01 00:00:00"


def _time(text: str):
    return F.lit(text).cast("timestamp_ntz")


def breach_risk_scores(spark: SparkSession, data_dir: str, split: str = SPLIT, out: str | None = None) -> DataFrame:
    """Score each order received from ``split`` on by how likely it is to breach its SLA.

    The model learns from orders received and shipped before ``split``, is saved to ``out``/breach_model and read
    back for scoring. A score depends on it and on the order's header alone; the log only tells, for comparison,
    whether the order breached.
    """
    out = out or output_dir(spark, "breach_risk_scores")
    wanted = FT.fact_order_performance_extended(T.order_headers(spark, data_dir), T.status_log(spark, data_dir)).where(
        F.col("order_date").isNotNull()).select("order_id", "order_date", "shipped_at", "sla_breached", *risk.SIGNALS)
    sinks.write_table(wanted, f"{out}/orders")
    orders = spark.read.parquet(f"{out}/orders")
    past = orders.where((F.col("order_date") < _time(split)) & (F.col("shipped_at") < _time(split)))
    risk.learn_breach_risk(past).write().save(f"{out}/breach_model")
    scored = risk.breach_probability(orders.where(F.col("order_date") >= _time(split)), PipelineModel.load(f"{out}/breach_model"))
    return scored.select("order_id", "sla_breached", "breach_probability")


def delivery_eta(spark: SparkSession, data_dir: str, as_of: str = SPLIT, out: str | None = None) -> DataFrame:
    """Tell for every order open at ``as_of`` when it should be delivered.

    Only headers and log rows loaded before ``as_of`` are used. What delivered orders teach is saved to
    ``out``/remaining_times and read back. ``delivered_at`` is the first delivery in the whole log, for comparison.
    """
    out, now = out or output_dir(spark, "delivery_eta"), datetime.fromisoformat(as_of)
    headers, log = T.order_headers(spark, data_dir), T.status_log(spark, data_dir)
    sinks.write_table(eta.learn_remaining_times(headers, log.where(F.col("loaded_at") < _time(as_of))), f"{out}/remaining_times")
    expected = eta.expected_delivery(eta.open_orders(headers, log, now), spark.read.parquet(f"{out}/remaining_times"), now)
    return expected.select("order_id", "expected_at", "delivered_at")
