"""Clean the status log: mend misspelled stages, merge repeated rows and set aside unusable ones."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.operators.eventlog import EXCEPTION_STAGES, PLAN_STAGES

STAGES = PLAN_STAGES + EXCEPTION_STAGES


def mended_stage(stage: str = "stage") -> Column:
    """The known stage that differs only in the case of A-Z and in spaces around it, or null."""
    plain = F.translate(F.trim(stage), string.ascii_uppercase, string.ascii_lowercase)
    names = F.create_map(*[F.lit(x) for name in STAGES for x in (name.lower(), name)])
    return F.try_element_at(names, plain)


def clean_log(log: DataFrame) -> DataFrame:
    """One row per distinct usable status change, with the earliest ``loaded_at`` and the number of ``copies``."""
    usable = log.withColumn("stage", mended_stage()).where(F.col("stage").isNotNull() & F.col("timestamp").isNotNull())
    return usable.groupBy("order_id", "stage", "timestamp", "event", "notes").agg(
        F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies"))


def unusable_rows(log: DataFrame) -> DataFrame:
    """The rows that ``clean_log`` leaves out, as they are, with the ``reason``."""
    reason = F.when(mended_stage().isNull(), "unknown_stage").when(F.col("timestamp").isNull(), "missing_time")
    return log.withColumn("reason", reason).where("reason IS NOT NULL")
