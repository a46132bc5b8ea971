"""CSV file readers, single-selection filters and scalar helpers."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stagewise.functions import add_hours, hours_2dp, order_label, pct_1dp
from stagewise.operators import fact as FT
from stagewise.operators import selections as S
from stagewise.sources import csv_files as CF
from stagewise.sources import sinks
from stagewise.sources import tables as T


def test_orders_csv_round_trip(spark, odd, scratch):
    headers = T.order_headers(spark, odd)
    path = os.path.join(scratch, "orders_csv")
    sinks.write_csv(headers, path)
    back = CF.read_orders_csv(spark, path)
    assert back.exceptAll(headers).count() == 0 and headers.exceptAll(back).count() == 0


def test_logs_csv_round_trip(spark, odd, scratch):
    log = T.status_log(spark, odd).drop("loaded_at")
    path = os.path.join(scratch, "logs_csv")
    sinks.write_csv(log, path)
    back = CF.read_logs_csv(spark, path)
    # An empty field means missing, so empty notes come back as null.
    want = log.withColumn("notes", F.when(F.col("notes") != "", F.col("notes")))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_missing_csv_fails_early(spark, scratch):
    with pytest.raises(FileNotFoundError):
        CF.read_orders_csv(spark, os.path.join(scratch, "absent.csv"))


def test_single_selection_filters(spark, odd):
    fact = FT.fact_order_performance(T.order_headers(spark, odd), T.status_log(spark, odd))
    rows = fact.collect()
    got = S.filter_date_range(S.filter_dimensions(fact, regions=["West"], teams=["Team C"]),
                              "2024-01-11", "2024-01-11").collect()
    want = [r for r in rows if r["region"] == "West" and r["fulfillment_team"] == "Team C"
            and r["order_date"] is not None and r["order_date"].date() == date(2024, 1, 11)]
    assert sorted(r["order_id"] for r in got) == sorted(r["order_id"] for r in want)
    assert S.filter_dimensions(fact, regions=[]).count() == 0
    assert S.active_rows(fact).count() == fact.count()
    assert "sla_status" in S.normalize_sla_column(fact).columns


def test_scalars(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0), datetime(2024, 1, 1, 0, 8, 42), 7)],
                               "a timestamp_ntz, b timestamp_ntz, n bigint")
    r = df.select(hours_2dp("a", "b").alias("h"), add_hours("a", 1.5).alias("t"), order_label("n").alias("id"),
                  pct_1dp(F.lit(1), F.lit(3)).alias("p"), pct_1dp(F.lit(1), F.lit(0)).alias("z")).collect()[0]
    assert r["h"] == 0.15  # 522 s is an exact tie and rounds away from zero
    assert r["t"] == datetime(2024, 1, 1, 1, 30) and r["id"] == "ORD-00007"
    assert r["p"] == 33.3 and r["z"] is None
