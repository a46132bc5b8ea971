"""Landed CSV parsing, CSV export round trips, validated publishing and incremental merges."""

import csv
import io
import os
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from stagewise.sources import csv_landing as CL
from stagewise.sources import tables as T

LOG_COLS = "order_id string, stage string, timestamp timestamp_ntz, event string, notes string, loaded_at timestamp_ntz"


def brute_force(rows, marker, width):
    """Reference parse with Python's csv module and the same validity rules."""
    out = {}
    for file_name, line_no, line in rows:
        if marker not in file_name:
            continue
        text = line[:-1] if line.endswith("\r") else line
        text = text[1:] if text.startswith("\ufeff") else text
        if text.strip() == "" or text.count('"') % 2 == 1:
            continue
        fields = next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True, strict=True))
        if len(fields) != width:
            continue
        out[(file_name, line_no)] = [None if f == "" else f for f in fields]
    return out


def test_orders_ingest_matches_brute_force(spark, odd):
    lines = T.landing_lines(spark, odd)
    rows = [tuple(r) for r in lines.collect()]
    ref = brute_force(rows, "/orders_", 9)
    got = {(r["file_name"], r["line_no"]): r for r in CL.ingest_orders(lines)[0].collect()}
    header = ",".join(CL.ORDER_FIELDS)
    for key, fields in ref.items():
        if ",".join(f or "" for f in fields) == header:
            continue
        order_date, value, units = fields[6], fields[7], fields[8]
        valid = fields[0] is not None
        if order_date is not None:
            try:
                datetime.strptime(order_date, "%Y-%m-%d %H:%M:%S")
                valid = valid and bool(re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", order_date))
            except ValueError:
                valid = False
        valid = valid and (value is None or re.fullmatch(r"-?\d+(\.\d+)?", value) is not None)
        valid = valid and (units is None or re.fullmatch(r"-?\d+", units) is not None)
        assert (key in got) == valid, (key, fields)
        if valid:
            r = got[key]
            assert [r["order_id"], r["buyer_name"], r["region"], r["fulfillment_team"], r["priority"],
                    r["product_category"]] == fields[:6]
            assert r["order_value_usd"] == (float(value) if value is not None else None)
            assert r["total_units"] == (int(units) if units is not None else None)
    assert set(got) <= set(ref)


def test_ingest_handles_odd_lines(spark):
    # Made-up landed lines exercising quoting, BOM, carriage returns and bad values.
    lines = [
        ("exports/20240101/orders_00001.csv", 1, "\ufefforder_id,buyer_name,region,fulfillment_team,priority,"
         "product_category,order_date,order_value_usd,total_units"),
        ("exports/20240101/orders_00001.csv", 2, 'ORD-0000000001,"Lee, ""Q"" Co",West,Team A,Rush,Apparel,'
         '2024-01-02 03:04:05,12.50,7\r'),
        ("exports/20240101/orders_00001.csv", 3, ""),
        ("exports/20240101/orders_00001.csv", 4, "ORD-0000000002,X,West,Team A,Standard,Apparel,2024-02-30 10:00:00,1,1"),
        ("exports/20240101/orders_00001.csv", 5, "ORD-0000000003,X,West,Team A,Standard,Apparel,,N/A,1"),
        ("exports/20240101/orders_00001.csv", 6, 'ORD-0000000004,"cut inside'),
        ("exports/20240101/orders_00001.csv", 7, "ORD-0000000005,, West ,,,,,,"),
        ("exports/20240101/order_logs_00001.csv", 1, "order_id,stage,timestamp,event,notes"),
        ("exports/20240101/order_logs_00001.csv", 2, "ORD-0000000001,Shipped,2024-01-02 03:04:05,stage_entered,NA"),
        ("exports/20240101/order_logs_00001.csv", 3, "ORD-0000000001,Shipped,yesterday,stage_entered,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    orders, bad = CL.ingest_orders(df)
    got = {r["line_no"]: r for r in orders.collect()}
    assert sorted(got) == [2, 7]
    assert got[2]["buyer_name"] == 'Lee, "Q" Co' and got[2]["total_units"] == 7 and got[2]["order_value_usd"] == 12.5
    assert got[2]["order_date"] == datetime(2024, 1, 2, 3, 4, 5)
    assert got[7]["region"] == " West " and got[7]["buyer_name"] is None
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "bad_order_date", 5: "bad_order_value", 6: "unbalanced_quote"}
    logs, bad_logs = CL.ingest_logs(df)
    assert [(r["line_no"], r["notes"]) for r in logs.collect()] == [(2, "NA")]
    assert [r["reason"] for r in bad_logs.collect()] == ["bad_timestamp"]


def test_long_and_odd_quoted_fields(spark):
    # Made-up log lines: a very long quoted note, quotes inside a plain field, and many commas.
    notes = ['"' + 'a,""' * 25_000 + '"', 'said "no, never" twice', '","']
    lines = [("exports/1/order_logs_1.csv", i, f"ORD-1,Shipped,2024-01-02 03:04:05,stage_entered,{n}") for i, n in enumerate(notes)]
    logs, bad = CL.ingest_logs(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    got = {r["line_no"]: r["notes"] for r in logs.collect()}
    assert got == {0: 'a,"' * 25_000, 1: notes[1], 2: ","} and bad.count() == 0


def test_cut_off_times_ignore_the_system_zone(spark, monkeypatch):
    import time

    from stagewise.functions.scalars import zoneless

    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        at = datetime(2024, 3, 4, 5, 6, 7, 890000)
        assert spark.range(1).select(zoneless(at).cast("string")).first()[0] == "2024-03-04 05:06:07.89"
    finally:
        monkeypatch.undo()
        time.tzset()


def _slice(log, lower, upper):
    cond = F.col("loaded_at") <= F.lit(upper)
    return log.filter(cond if lower is None else cond & (F.col("loaded_at") > F.lit(lower)))
