"""Zone-free time arithmetic and the minute axis.

Clock values are wall-clock ``timestamp_ntz``.  ``date_trunc`` on such values
goes through the session time zone and shifts them across daylight-saving
gaps, so truncation here is done on epoch microseconds with
``timestampdiff``/``timestampadd``, which treat NTZ values as zone-less.

The *minute axis* counts minutes from a work date's midnight; a value above
1440 lies on the next calendar day, a negative one on the previous day.
Minute differences count minute boundaries crossed: both sides are truncated
to the minute before subtracting, so 08:00:59 to 08:01:00 is one minute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_US_PER_S = 1_000_000
_US_PER_MIN = 60 * _US_PER_S
_US_PER_HOUR = 60 * _US_PER_MIN


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_us(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _c(ts))


def from_epoch_us(us) -> Column:
    return F.timestamp_add("MICROSECOND", _c(us), F.expr(_EPOCH))


def _floor_us(ts, unit_us: int) -> Column:
    us = epoch_us(ts)
    return from_epoch_us(us - F.pmod(us, F.lit(unit_us)))


def round_to_second(ts) -> Column:
    """Add half a second, then truncate to the second."""
    return _floor_us(F.timestamp_add("MICROSECOND", F.lit(500_000), _c(ts)), _US_PER_S)


def trunc_minute(ts) -> Column:
    return _floor_us(ts, _US_PER_MIN)


def trunc_hour(ts) -> Column:
    return _floor_us(ts, _US_PER_HOUR)


def floor_to(ts, minutes: int) -> Column:
    return _floor_us(ts, minutes * _US_PER_MIN)


def minute_index(ts) -> Column:
    """Whole minutes since the epoch, truncating seconds."""
    us = epoch_us(ts)
    return ((us - F.pmod(us, F.lit(_US_PER_MIN))) / _US_PER_MIN).cast("long")


def minutes_between(a, b) -> Column:
    """Minute boundaries crossed from a to b (b - a, both truncated)."""
    return (minute_index(b) - minute_index(a)).cast("int")


def minute_of_axis(ts, work_date) -> Column:
    """Minute of ts on the work date's axis, seconds dropped."""
    t = _c(ts)
    return (F.datediff(F.to_date(t), _c(work_date)) * 1440
            + F.hour(t) * 60 + F.minute(t)).cast("int")


def seconds_of_axis(ts, work_date) -> Column:
    """Second of ts on the work date's axis (fractions dropped)."""
    t = _c(ts)
    return (F.datediff(F.to_date(t), _c(work_date)).cast("long") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def at_minute(work_date, minute) -> Column:
    """Wall-clock timestamp of a minute on a work date's axis."""
    midnight = F.to_timestamp_ntz(_c(work_date).cast("string"))
    return F.timestamp_add("MINUTE", _c(minute).cast("long"), midnight)


def add_minutes(ts, minutes) -> Column:
    return F.timestamp_add("MINUTE", _c(minutes).cast("long") if not isinstance(minutes, int)
                           else F.lit(minutes), _c(ts))


def add_seconds(ts, seconds) -> Column:
    return F.timestamp_add("SECOND", _c(seconds).cast("long") if not isinstance(seconds, int)
                           else F.lit(seconds), _c(ts))


def week_start(work_date) -> Column:
    """The Sunday that starts the week of a date (Sunday = 1)."""
    d = _c(work_date)
    return F.date_sub(d, F.dayofweek(d) - 1)
