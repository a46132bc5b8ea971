"""Per-key ordered sequences that stay balanced when one key is huge.

Status logs are keyed by order, and one standing order can hold a large share
of all rows. A plain ``Window.partitionBy(key)`` would send every row of such a
key to one task. Here a key whose row count passes ``SkewConfig.hot_rows`` is
split into slices of about ``slice_rows`` rows; the window runs per
(key, slice), and a small table of per-slice counts and first rows, with a row
for each slice, stitches the slices back together. Slices are cut at sampled
quantiles of the full row order, so a burst of rows within one minute is spread
as evenly as a steady flow. The cuts are stored before use, so every branch of
the plan and every retried task assigns the same slice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SkewConfig:
    """When and how finely a hot key is split.

    hot_rows: a key with at least this many rows is split. One task sorts a
        few million rows in seconds, so only keys well beyond that are worth
        the extra stitching work.
    slice_rows: target rows per slice of a hot key. Several slices can meet in
        one task, so they are much smaller than ``hot_rows``.
    sample_rows: expected sampled rows of a key exactly at ``hot_rows``. Hot
        keys are found in a seeded Bernoulli sample of fraction
        ``sample_rows / hot_rows``, so the detection pass shuffles a small
        fraction of the log; at fraction 1 the counts are exact.
    seed: seed of that sample, so reruns pick the same keys.
    """

    hot_rows: int = 2_000_000
    slice_rows: int = 250_000
    sample_rows: int = 400
    seed: int = 17

    @property
    def sample_fraction(self) -> float:
        return min(1.0, self.sample_rows / self.hot_rows)


DEFAULT_SKEW = SkewConfig()


def _sampled(df: DataFrame, skew: SkewConfig) -> DataFrame:
    fraction = skew.sample_fraction
    return df if fraction >= 1.0 else df.sample(withReplacement=False, fraction=fraction, seed=skew.seed)


def hot_keys(df: DataFrame, keys: list[str], skew: SkewConfig) -> DataFrame | None:
    """The hot keys with their sampled rows ``_cnt`` and number of slices ``_k``, or None when no key is hot.

    Counts keys in a seeded sample (partially aggregated, so the shuffle
    carries at most one row per sampled key and task). Every key over the
    threshold is split, into slices whose number follows from its own size.
    There is at most one such key per ``skew.hot_rows`` log rows, so the table stays small. With sampling, a key is taken when its sampled
    count reaches half the expected count at the threshold, so a key at the
    threshold is missed only with negligible probability; keys somewhat below
    it may be split too, which changes no result.
    """
    fraction = skew.sample_fraction
    cutoff = skew.hot_rows if fraction >= 1.0 else max(1, math.ceil(skew.hot_rows * fraction / 2))
    hot = (
        _sampled(df.select(*keys), skew).groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
        .filter(F.col("_cnt") >= cutoff)
        .withColumn("_k", F.greatest(F.ceil(F.col("_cnt") / (fraction * skew.slice_rows)), F.lit(1)).cast("long"))
        .checkpoint()
    )
    return None if hot.isEmpty() else hot


def slice_cuts(df: DataFrame, keys: list[str], order: list[str], hot: DataFrame, skew: SkewConfig) -> DataFrame:
    """For each hot key ``_cuts``, sorted: the places in the row order at which its second and later slices begin.

    One task orders the sampled rows of a key, by default one in 5,000. Rows that are equal in ``order`` share a slice.
    """
    ranked = F.row_number().over(Window.partitionBy(*keys).orderBy("_at")) - 1
    return (
        _sampled(df.select(*keys, F.struct(*order).alias("_at")), skew).join(hot, keys)
        .withColumn("_slice", F.floor(ranked * F.col("_k") / F.col("_cnt")))
        .groupBy(*keys, "_slice").agg(F.min("_at").alias("_at"))
        .groupBy(*keys).agg(F.sort_array(F.collect_set(F.when(F.col("_slice") > 0, F.col("_at")))).alias("_cuts"))
        .checkpoint()
    )


def _slice_number(order: list[str]) -> Column:
    """How many of the sorted ``_cuts`` a row has reached, plus one; 0 for rows without cuts.

    The cuts are searched by halving, in ``_steps``, so that a key with many slices costs little more per row than one
    with few.
    """
    here = F.struct(*order)
    reached = F.aggregate("_steps", F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) <= here, at + step).otherwise(at))
    return F.when(F.col("_cuts").isNotNull(), reached + 1).otherwise(0)


def _paired(df: DataFrame, by: list[str], order: list[str], carry: list[str], lowest: dict[str, Column]) -> DataFrame:
    """Rows with their place, successor and smallest values among the rows that are equal in ``by``."""
    w = Window.partitionBy(*by).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.select(
        *[c for c in df.columns if c not in ("_rn", "_has_next")],
        F.row_number().over(w).alias("_rn"), F.lead(F.lit(True)).over(w).isNotNull().alias("_has_next"),
        *[F.lead(c).over(w).alias(f"_next_{c}") for c in carry],
        *[F.min(e).over(whole).alias(name) for name, e in lowest.items()],
    )


def sequence(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    skew: SkewConfig = DEFAULT_SKEW,
    lowest: dict[str, Column] | None = None,
) -> DataFrame:
    """Number rows within ``keys`` by ``order`` and attach each row's successor.

    ``order`` names columns that already sort ascending in the wanted order
    (null handling made explicit by the caller). Adds ``_rn`` (1-based
    position), ``_has_next`` and ``_next_<c>`` for every ``c`` in ``carry``. Each name in ``lowest`` becomes a column
    with the smallest value of its expression among all rows of the key. If any key is hot, ``_slice`` tells the slice
    of its rows, from 1, and is 0 for the rows of all other keys.
    """
    lowest = lowest or {}
    hot = hot_keys(df, keys, skew) if skew is not None else None
    if hot is None:
        return _paired(df, keys, order, carry, lowest)

    # Cuts and stitches have a row per hot key and per slice. Broadcasting them leaves the log's rows where they are;
    # a shuffle by key would bring all rows of a hot key to one task.
    halves = F.array(*[F.lit(2**i) for i in reversed(range(24))])
    cuts = F.broadcast(slice_cuts(df, keys, order, hot, skew).withColumn("_steps", F.filter(halves, lambda step: step <= F.size("_cuts"))))
    sliced, hot_rows = (df.join(cuts, keys, how).withColumn("_slice", _slice_number(order)).drop("_cuts", "_steps") for how in ("left", "inner"))
    first = F.min_by(F.struct(F.lit(True).alias("_any"), *carry), F.struct(*order))
    per_slice = hot_rows.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), first.alias("_first"), *[F.min(e).alias(f"_all_{name}") for name, e in lowest.items()])
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    stitches = per_slice.select(
        *keys, "_slice",
        (F.sum("_n").over(by_slice) - F.col("_n")).alias("_before"),
        F.lead("_first").over(by_slice).alias("_next_first"),
        *[F.min(f"_all_{name}").over(Window.partitionBy(*keys)).alias(f"_all_{name}") for name in lowest],
    ).checkpoint()

    paired = _paired(sliced, [*keys, "_slice"], order, carry, lowest)
    added = {"_rn", "_has_next", *lowest, *[f"_next_{c}" for c in carry]}
    return paired.join(F.broadcast(stitches), [*keys, "_slice"], "left").select(
        *[c for c in paired.columns if c not in added],
        (F.col("_rn") + F.coalesce("_before", F.lit(0))).alias("_rn"),
        (F.col("_has_next") | F.col("_next_first").isNotNull()).alias("_has_next"),
        *[F.when(F.col("_has_next"), F.col(f"_next_{c}")).otherwise(F.col("_next_first").getField(c)).alias(f"_next_{c}") for c in carry],
        *[F.coalesce(f"_all_{name}", name).alias(name) for name in lowest],
    )
