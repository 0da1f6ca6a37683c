"""Column expressions shared by the operators: the minute axis, zone-free
timestamp arithmetic and code normalisation."""

from shiftwise.functions.text import clean_code, clean_id
from shiftwise.functions.timeaxis import (
    add_minutes,
    add_seconds,
    at_minute,
    epoch_us,
    floor_to,
    from_epoch_us,
    minute_index,
    minutes_between,
    minute_of_axis,
    round_to_second,
    seconds_of_axis,
    trunc_hour,
    trunc_minute,
    week_start,
)

__all__ = [
    "add_minutes", "add_seconds", "at_minute", "clean_code", "clean_id", "epoch_us",
    "floor_to", "from_epoch_us", "minute_index", "minutes_between", "minute_of_axis",
    "round_to_second", "seconds_of_axis", "trunc_hour", "trunc_minute", "week_start",
]
