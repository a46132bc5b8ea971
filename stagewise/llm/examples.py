"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, per_class: int, seed: int = 11) -> DataFrame:
    """At most ``per_class`` documents of each class (0 and 1): ``example_id, example_label``.

    Documents are chosen by a keyed hash of their id, so the sample does not depend on order or partitioning.
    Rows without an id or label are left out; a document labelled twice counts once, with its higher label.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    parts = [
        known.where(F.col("y") == y).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(per_class) for y in (0, 1)
    ]
    return parts[0].union(parts[1]).select(
        F.col("doc_id").alias("example_id"), F.col("y").cast("int").alias("example_label"))


def held_out(column: str, folds: int, fold: int):
    """Whether a document belongs to the part of the ids that a classifier must not learn from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))
