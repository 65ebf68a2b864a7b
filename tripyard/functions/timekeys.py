"""Time keys and date arithmetic.

Trip timestamps are zone-less (``timestamp_ntz``), and every key here is
computed with field extraction and integer arithmetic, so the session time
zone never shifts a minute or merges two minutes on a daylight-saving change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def minute_key(col: Column | str) -> Column:
    """``yyyyMMddHHmm`` of a timestamp as a long; seconds dropped, null stays null."""
    c = _c(col)
    return (
        F.year(c).cast("long") * 100000000
        + F.month(c).cast("long") * 1000000
        + F.dayofmonth(c).cast("long") * 10000
        + F.hour(c).cast("long") * 100
        + F.minute(c).cast("long")
    )


def iso_weekday(col: Column | str) -> Column:
    """ISO day of week, 1 Monday to 7 Sunday."""
    return ((F.dayofweek(_c(col)) + 5) % 7 + 1).cast("int")


def shift_years(col: Column | str, years: int | Column) -> Column:
    """Move a date back by whole calendar years; 29 February becomes 28 February."""
    n = F.lit(years) if isinstance(years, int) else years
    return F.add_months(_c(col), -12 * n)


def shift_years_py(day: dt.date, years: int) -> dt.date:
    """Driver-side twin of :func:`shift_years` for job arguments."""
    target_year = day.year - years
    try:
        return day.replace(year=target_year)
    except ValueError:
        return day.replace(year=target_year, day=28)


def as_date(value: dt.date | str | None, name: str) -> dt.date:
    if value is None:
        raise ValueError(f"{name} is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"{name} must be YYYY-MM-DD, got {value!r}") from exc


def validate_window(start, end) -> tuple[dt.date, dt.date]:
    """Parse an inclusive date window and reject start after end."""
    s = as_date(start, "start")
    e = as_date(end, "end")
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def date_range_days(start: dt.date, end: dt.date) -> list[dt.date]:
    """Days of an inclusive window, for job arguments such as folder lists."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def truncate_ntz(col: Column | str, unit: str) -> Column:
    """Truncate a zone-less timestamp to the ``hour`` or ``minute``.

    Built from the timestamp's fields, so the result stays ``timestamp_ntz``
    and no session time zone (or daylight-saving gap) touches it.
    """
    c = _c(col)
    if unit == "hour":
        minutes = F.lit(0)
    elif unit == "minute":
        minutes = F.minute(c)
    else:
        raise ValueError("unit must be 'hour' or 'minute'")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minutes, F.lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds (double) for zone-less timestamps.

    The difference of two ``timestamp_ntz`` values is a day-time interval,
    which carries no time zone; casting it to seconds keeps a trip that
    crosses a daylight-saving change at its true length.
    """
    interval = (_c(end) - _c(start)).cast("interval second")
    return interval.cast("decimal(20,6)").cast("double")


def ntz_as_utc_instant(col: Column | str) -> Column:
    """Read a zone-less timestamp's wall clock as UTC, giving a ``timestamp``.

    Streaming watermarks need the instant type; reading the fields as UTC
    keeps every wall-clock minute distinct, whatever the session time zone.
    """
    c = _c(col)
    whole_minute = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))
    seconds = seconds_between(whole_minute, c).cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))


def utc_instant_as_ntz(col: Column | str) -> Column:
    """Inverse of :func:`ntz_as_utc_instant`: the UTC wall clock of an instant."""
    micros = F.unix_micros(_c(col))
    days = F.floor(micros / F.lit(86_400_000_000))
    rest = (micros - days * F.lit(86_400_000_000)).cast("decimal(20,6)") / F.lit(1_000_000)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=rest.cast("decimal(18,6)"))
