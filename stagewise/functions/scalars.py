"""Exact duration and rounding helpers.

Durations are kept as integer microseconds and rounded with integer arithmetic,
so results never depend on floating-point ties: 522 s is 0.15 h, and an exact
half always rounds the same way on every engine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MICROS_PER_HOUR",
    "micros_between",
    "hundredths_of_hour",
    "hours_2dp",
    "from_hundredths",
    "floor_div",
    "round_half_away",
    "pct_1dp",
    "mean_hundredths",
    "mean_hundredths_1dp",
    "mean_hundredths_whole",
    "mean_hundredths_2dp",
    "tenths_from_hundredths",
    "add_hours",
    "order_label",
]

MICROS_PER_HOUR = 3_600_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def zoneless(time: datetime) -> Column:
    """A zone-less time as a literal. It travels as text, since ``F.lit`` would apply the operating system's zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_div(num: Column, den: Column | int) -> Column:
    """Floor of ``num / den`` for integer columns with ``den`` > 0."""
    d = (den if isinstance(den, Column) else F.lit(den)).cast("long")
    return F.call_function("div", (num - F.pmod(num, d)).cast("long"), d)


def round_half_away(num: Column, den: int | Column) -> Column:
    """Integer ``num / den`` rounded half away from zero (``den`` > 0)."""
    d = den if isinstance(den, Column) else F.lit(den)
    return F.signum(num).cast("long") * floor_div(F.abs(num) * 2 + d, d * 2)


def hundredths_of_hour(start, end) -> Column:
    """Elapsed hours from ``start`` to ``end`` in hundredths, half away from zero."""
    return round_half_away(micros_between(start, end), 36_000_000)


def from_hundredths(h) -> Column:
    """Hundredths as a double number of hours."""
    return _c(h).cast("double") / F.lit(100.0)


def hours_2dp(start, end) -> Column:
    """Elapsed hours rounded half away from zero to 2 decimals, as a double."""
    return from_hundredths(hundredths_of_hour(start, end))


def pct_1dp(num, den) -> Column:
    """``100 * num / den`` rounded half up to 1 decimal; null when ``den`` is 0."""
    n, d = _c(num).cast("long"), _c(den).cast("long")
    return F.when(d > 0, floor_div(n * 2000 + d, d * 2) / F.lit(10.0))


def mean_hundredths(sum_h, count) -> Column:
    """Mean of hundredth values as unrounded hours; null when ``count`` is 0."""
    s, n = _c(sum_h).cast("long"), _c(count).cast("long")
    return F.when(n > 0, s.cast("double") / (n * 100).cast("double"))


def mean_hundredths_1dp(sum_h, count) -> Column:
    """Mean of hundredth values rounded half up to 1 decimal of an hour."""
    s, n = _c(sum_h).cast("long"), _c(count).cast("long")
    return F.when(n > 0, floor_div(s * 2 + n * 10, n * 20) / F.lit(10.0))


def mean_hundredths_whole(sum_h, count) -> Column:
    """Mean of hundredth values rounded half up to whole hours."""
    s, n = _c(sum_h).cast("long"), _c(count).cast("long")
    return F.when(n > 0, floor_div(s * 2 + n * 100, n * 200).cast("double"))


def mean_hundredths_2dp(sum_h, count) -> Column:
    """Mean of hundredth values rounded half away from zero to 2 decimals."""
    s, n = _c(sum_h).cast("long"), _c(count).cast("long")
    return F.when(n > 0, round_half_away(s, n) / F.lit(100.0))


def tenths_from_hundredths(h) -> Column:
    """A 2-decimal hour value, given in hundredths, rounded half away from zero to 1 decimal."""
    return round_half_away(_c(h).cast("long"), 10) / F.lit(10.0)


def add_hours(ts, hours) -> Column:
    """A zone-less time moved by a (fractional) number of hours, to the microsecond."""
    h = F.lit(hours) if not isinstance(hours, Column) else hours
    return F.timestamp_add("MICROSECOND", F.round(h * MICROS_PER_HOUR).cast("long"), _c(ts))


def order_label(n, width: int = 5) -> Column:
    """'ORD-' and the number zero-padded to ``width`` digits; longer numbers are kept whole."""
    return F.format_string(f"ORD-%0{width}d", _c(n))
