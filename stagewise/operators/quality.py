"""Data-quality checks on the fact, computed in one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED_SLA = ("On-Time", "Breached")


class FactValidationError(ValueError):
    """Raised when one or more checks fail; ``failed`` names them all."""

    def __init__(self, failed: list[str], report: list):
        self.failed = failed
        self.report = report
        super().__init__("fact validation failed: " + "; ".join(failed))


def _bad_sla():
    s = F.col("sla_stage")
    return F.when(s.isNotNull() & ~s.isin(*ACCEPTED_SLA), s)


def validation_report(fact: DataFrame) -> DataFrame:
    """Four rows (check, passed, violations, detail): the three checks and their summary."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("time_to_ship_hours") < 0).alias("_neg"),
        F.array_sort(F.collect_set(_bad_sla())).alias("_bad"),
    )
    not_empty = F.when(F.col("_rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    neg = F.col("_neg").cast("long")
    bad_n = F.size("_bad").cast("long")
    detail = F.when(bad_n > 0, F.array_join("_bad", ", "))
    failed = (not_empty > 0).cast("long") + (neg > 0).cast("long") + (bad_n > 0).cast("long")

    def row(name, v, d=None):
        return F.struct(F.lit(name).alias("check"), (v == 0).alias("passed"), v.alias("violations"),
                        (d if d is not None else F.lit(None).cast("string")).alias("detail"))

    return agg.select(F.inline(F.array(
        row("not_empty", not_empty),
        row("non_negative_ship_time", neg),
        row("accepted_sla_values", bad_n, detail),
        row("all_checks", failed),
    )))


def single_check(fact: DataFrame, name: str) -> DataFrame:
    return validation_report(fact).filter(F.col("check") == name)


def _violations() -> Column:
    """The rules that a fact row breaks, with the offending value as text."""
    ship = F.col("time_to_ship_hours")
    neg = F.when(ship < 0, F.struct(F.lit("negative_ship_time").alias("rule"),
                                     F.format_string("%.2f", ship).alias("value")))
    bad = F.when(_bad_sla().isNotNull(), F.struct(F.lit("unaccepted_sla_value").alias("rule"),
                                                  F.col("sla_stage").alias("value")))
    return F.array_compact(F.array(neg, bad))


def rule_violations(fact: DataFrame) -> DataFrame:
    """One row per (fact row, broken rule) with the offending value as text."""
    return fact.select("order_id", F.inline(_violations()))


def valid_rows(fact: DataFrame) -> DataFrame:
    """The fact rows that break no rule."""
    return fact.where(F.size(_violations()) == 0)


def enforce(report_rows: list) -> None:
    """Raise one error naming every failed check in collected report rows."""
    failed = [f"{r['check']} ({r['violations']} violations{', ' + r['detail'] if r['detail'] else ''})"
              for r in report_rows if r["check"] != "all_checks" and not r["passed"]]
    if failed:
        raise FactValidationError(failed, report_rows)
