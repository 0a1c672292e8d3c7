"""Calendar expressions over zone-less timestamps.

Every function here works on ``timestamp_ntz`` values and gives the same
answer in any session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0


def to_ntz(value: str | dt.datetime | dt.date | Column | None) -> Column:
    """A zone-less timestamp column from text, a datetime or a column; None means now."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def monday_week_label(day: Column) -> Column:
    """``YYYY-Www`` with weeks starting on Monday and days before the first Monday in week 00.

    This is the ``%W`` week of C's strftime, not the ISO week: the year is the
    calendar year, so 2024-12-30 is 2024-W53 and 2026-01-04 is 2026-W00.
    """
    week = F.floor((F.dayofyear(day) + F.lit(6) - F.weekday(day)) / F.lit(7)).cast("int")
    return F.concat(
        F.year(day).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0")
    )


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as an unrounded double; negative when ``end`` is earlier."""
    return micros_between(start, end).cast("double") / F.lit(MICROS_PER_HOUR)


def timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, with ``.ffffff`` only when the time has a fraction of a second."""
    base = F.replace(F.substring(ts.cast("string"), 1, 19), F.lit(" "), F.lit("T"))
    fraction = F.pmod(
        (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long"), F.lit(1_000_000)
    )
    return F.when(
        fraction != 0, F.concat(base, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    ).otherwise(base)
