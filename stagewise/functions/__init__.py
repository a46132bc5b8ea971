"""Scalar column functions: exact hour arithmetic and rounding rules."""

from stagewise.functions.scalars import (
    MICROS_PER_HOUR,
    add_hours,
    floor_div,
    from_hundredths,
    hours_2dp,
    hundredths_of_hour,
    mean_hundredths,
    mean_hundredths_1dp,
    mean_hundredths_2dp,
    mean_hundredths_whole,
    micros_between,
    order_label,
    pct_1dp,
    round_half_away,
    tenths_from_hundredths,
)

__all__ = [
    "MICROS_PER_HOUR",
    "add_hours",
    "floor_div",
    "from_hundredths",
    "hours_2dp",
    "hundredths_of_hour",
    "mean_hundredths",
    "mean_hundredths_1dp",
    "mean_hundredths_2dp",
    "mean_hundredths_whole",
    "micros_between",
    "order_label",
    "pct_1dp",
    "round_half_away",
    "tenths_from_hundredths",
]
