"""Parse landed CSV export lines into typed rows, quarantining what cannot be parsed.

Each input row is one line of a landed file (file name, line number, text).
Lines are split on commas outside double quotes with a Java regular expression,
so parsing is a projection over the lines and runs wherever they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_FIELDS = (
    "order_id", "buyer_name", "region", "fulfillment_team", "priority",
    "product_category", "order_date", "order_value_usd", "total_units",
)
LOG_FIELDS = ("order_id", "stage", "timestamp", "event", "notes")

# Marks field borders while a line is split; it is no character and cannot occur in text.
BORDER = "\uffff"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DECIMAL_TEXT = r"^-?\d+(\.\d+)?$"
INTEGER_TEXT = r"^-?\d+$"


def clean_line(col: str = "line") -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(F.col(col), "\r$", "")
    return F.regexp_replace(no_cr, "^\\x{FEFF}", "")


def _unquote(raw: Column) -> Column:
    body = F.substring(raw, F.lit(2), F.length(raw) - 2)
    quoted = (F.length(raw) > 1) & raw.startswith('"') & raw.endswith('"') & ~F.replace(body, F.lit('""'), F.lit("")).contains('"')
    text = F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(raw)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def split_outside_quotes(line: Column) -> Column:
    """The fields of a line, cut at commas outside double quotes: in every second piece between quotes."""
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(BORDER))).otherwise(piece))
    return F.split(F.array_join(pieces, '"'), BORDER, -1)


def parse_lines(lines: DataFrame, file_marker: str, fields: tuple[str, ...]) -> DataFrame:
    """Split records of files whose name contains ``file_marker``; blank and header lines are dropped.

    Returns file_name, line_no, line (cleaned), ``_raw`` (the raw field texts)
    and ``_reason`` (null for a well-formed record of the right width).
    """
    header = ",".join(fields)
    text = clean_line()
    picked = lines.filter(F.col("file_name").contains(file_marker)).select(
        "file_name", "line_no", text.alias("line"))
    records = picked.filter((F.trim(F.col("line")) != "") & (F.col("line") != header))
    raw = split_outside_quotes(F.col("line"))
    quotes = F.length(F.col("line")) - F.length(F.regexp_replace(F.col("line"), '"', ""))
    with_raw = records.withColumn("_raw", raw)
    reason = (
        F.when(quotes % 2 == 1, F.lit("unbalanced_quote"))
        .when(F.size("_raw") != len(fields), F.lit("wrong_field_count"))
    )
    return with_raw.withColumn("_reason", reason)


def _typed_time(text: Column) -> Column:
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(text.rlike(TIME_TEXT), parsed)


def _split_valid(parsed: DataFrame, fields: tuple[str, ...], checks: list[tuple[str, Column]],
                 typed: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    cols = parsed.select("file_name", "line_no", "line", "_reason",
                         *[_unquote(F.get(F.col("_raw"), i)).alias(f) for i, f in enumerate(fields)])
    reason = F.col("_reason")
    for name, bad in checks:
        reason = F.when(reason.isNull() & bad, F.lit(name)).otherwise(reason)
    judged = cols.withColumn("_reason", reason)
    valid = judged.filter(F.col("_reason").isNull()).select(
        "file_name", "line_no", *[typed.get(f, F.col(f)).alias(f) for f in fields])
    quarantine = judged.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return valid, quarantine


def ingest_orders(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed order rows, quarantined lines) from landed orders files."""
    parsed = parse_lines(lines, "/orders_", ORDER_FIELDS)
    od, val, units = F.col("order_date"), F.col("order_value_usd"), F.col("total_units")
    checks = [
        ("missing_order_id", F.col("order_id").isNull()),
        ("bad_order_date", od.isNotNull() & _typed_time(od).isNull()),
        ("bad_order_value", val.isNotNull() & ~val.rlike(DECIMAL_TEXT)),
        ("bad_total_units", units.isNotNull() & (~units.rlike(INTEGER_TEXT) | units.try_cast("bigint").isNull())),
    ]
    typed = {"order_date": _typed_time(od), "order_value_usd": val.try_cast("double"),
             "total_units": units.try_cast("bigint")}
    return _split_valid(parsed, ORDER_FIELDS, checks, typed)


def ingest_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed status rows, quarantined lines) from landed order-log files."""
    parsed = parse_lines(lines, "/order_logs_", LOG_FIELDS)
    ts = F.col("timestamp")
    checks = [
        ("missing_order_id", F.col("order_id").isNull()),
        ("bad_timestamp", ts.isNotNull() & _typed_time(ts).isNull()),
    ]
    return _split_valid(parsed, LOG_FIELDS, checks, {"timestamp": _typed_time(ts)})
