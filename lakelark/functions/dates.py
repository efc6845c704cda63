"""Calendar expressions: keys, parts, offsets and epoch conversions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The integer calendar key yyyyMMdd of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_parts(d: Column) -> dict[str, Column]:
    """Day of month, month, year and calendar quarter of a date."""
    return {
        "day": F.dayofmonth(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
    }


def date_offset(base: _dt.date | Column, days: Column) -> Column:
    """A base date plus a number of days.

    The offset is range-checked before the int cast so an out-of-range id
    fails loudly instead of wrapping.
    """
    base_col = F.lit(base) if isinstance(base, _dt.date) else base
    safe = F.when(days.between(-2_000_000_000, 2_000_000_000), days.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("day offset out of range: "), days.cast("string"))))
    return F.date_add(base_col, safe)


def epoch_millis_to_date(c: Column) -> Column:
    """Epoch milliseconds to a UTC calendar date; a date passes through unchanged."""
    return F.to_date(F.timestamp_millis(c.cast("bigint")))


def day_floor(ts: Column) -> Column:
    """The calendar day of a timestamp, dropping the time of day."""
    return F.to_date(ts)


def snapshot_stamp(run_ts: _dt.datetime | Column) -> Column:
    """The UTC day label yyyyMMdd of a landing run.

    Takes a datetime (naive ones are read as UTC) or a zone-free UTC
    wall-clock column.
    """
    c = ntz_literal(run_ts) if isinstance(run_ts, _dt.datetime) else run_ts
    return F.date_format(c, "yyyyMMdd")


def months_between_ym(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("int")


def utc_instant(wall_clock: Column) -> Column:
    """A zone-free UTC wall-clock timestamp as an instant (TIMESTAMP), exactly.

    Event-time watermarks need an instant.  The microseconds since the epoch
    are assembled from the calendar day and the wall-clock time of day, which
    are zone-free, so the result does not depend on the session time zone.
    """
    days = F.datediff(F.to_date(wall_clock), F.lit(_dt.date(1970, 1, 1))).cast("bigint")
    seconds = (F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60
               + F.second(wall_clock)).cast("bigint")
    fraction = F.date_format(wall_clock, "SSSSSS").cast("bigint")
    return F.timestamp_micros(days * 86_400_000_000 + seconds * 1_000_000 + fraction)


def ntz_literal(value: _dt.datetime | None) -> Column:
    """A zone-free TIMESTAMP_NTZ literal of a naive wall-clock datetime.

    ``F.lit`` of a naive datetime yields a zone-aware timestamp read in the
    Python process's local zone; going through the ISO text keeps the wall
    clock exact whatever the process and session zones are.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
