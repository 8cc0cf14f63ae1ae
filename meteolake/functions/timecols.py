"""Time expressions on TIMESTAMP_NTZ columns holding UTC wall-clock time.

Arithmetic goes through ``timestamp_diff`` and ``timestamp_add`` on
TIMESTAMP_NTZ values and literals are cast from text, so no result depends
on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observation keys: ISO local date-time, minutes required, seconds optional.
OBSERVATION_KEY_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss]"

_EPOCH = _dt.datetime(1970, 1, 1)


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock literal, cast from text so that no time zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch() -> Column:
    return ntz_literal(_EPOCH)


def parse_observation_key(key: Column) -> Column:
    """Observation time from its document key; a key that does not parse raises an error.

    Under ANSI mode the parse itself fails; otherwise the explicit check does.
    """
    ts = F.to_timestamp_ntz(key, F.lit(OBSERVATION_KEY_FORMAT))
    return F.when(key.isNotNull() & ts.isNull(), F.raise_error(F.concat(F.lit("invalid time key: "), key))).otherwise(ts)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes, as a fraction."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(60_000_000.0)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a fraction."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3_600_000_000.0)


def hour_index(ts: Column) -> Column:
    """Whole clock hours since the epoch: equal for times within one clock hour."""
    return F.floor(epoch_micros(ts) / F.lit(3_600_000_000)).cast("long")


def truncate_to_hour(ts: Column) -> Column:
    """The clock hour containing ``ts``, still without a time zone."""
    return from_hour_index(hour_index(ts))


def from_hour_index(idx: Column) -> Column:
    """The clock hour with a given hour index."""
    return F.timestamp_add("HOUR", idx, _epoch())


def day_index(d: Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.datediff(d, F.lit(_EPOCH.date()))


def from_day_index(idx: Column) -> Column:
    """The date with a given day index."""
    return F.date_add(F.lit(_EPOCH.date()), idx.cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
