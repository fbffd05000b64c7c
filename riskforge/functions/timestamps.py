"""Event-time parsing and calendar parts, independent of the session time zone.

Transaction feeds carry the event time as text. Only one shape is accepted:
``YYYY-MM-DD``, then ``T`` or a single space, then ``HH:MM:SS``, then an
optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset. Text without a zone is UTC.
Everything else (epoch numbers, day-first dates, words, impossible dates,
empty text) becomes NULL instead of failing the job.

All functions here are plain Catalyst expressions, so they stay inside
whole-stage code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one space, time, optional 'Z' or +HH:MM/-HH:MM.
# Seconds stop at 59 because make_timestamp would roll 60 into the next minute.
EVENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):([0-5]\d)(Z|([+-])([01]\d|2[0-3]):([0-5]\d))?\z"
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _digits(text: Column, pos: int, length: int) -> Column:
    return text.substr(pos, length).try_cast("int")


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text to a UTC instant (TIMESTAMP), NULL when invalid.

    One regular-expression match validates the layout; the fields then sit
    at fixed positions and are read with ``substr``. The wall-clock parts are
    assembled in UTC with ``try_make_timestamp``, which yields NULL for
    impossible dates such as 2023-02-30; an explicit offset is subtracted in
    microseconds, so the session time zone never enters the computation.
    """
    text = F.col(text) if isinstance(text, str) else text
    wall = F.try_make_timestamp(
        _digits(text, 1, 4),
        _digits(text, 6, 2),
        _digits(text, 9, 2),
        _digits(text, 12, 2),
        _digits(text, 15, 2),
        _digits(text, 18, 2),
        F.lit("UTC"),
    )
    has_offset = F.length(text) == 25
    sign = F.when(text.substr(20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(has_offset, sign * (_digits(text, 21, 2) * 60 + _digits(text, 24, 2))).otherwise(F.lit(0))
    instant = F.timestamp_micros(F.unix_micros(wall) - offset_minutes.cast("long") * MICROS_PER_MINUTE)
    return F.when(text.rlike(EVENT_TIME_PATTERN), instant)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def whole_days_between(earlier: Column, later_micros: Column) -> Column:
    """Whole days from ``earlier`` to an instant given in microseconds, rounded down.

    Exact integer arithmetic: the difference is first reduced to a multiple
    of a day, so negative spans round towards minus infinity as well.
    """
    diff = later_micros - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def time_parts(ts: Column | str) -> dict[str, Column]:
    """hour, day, month, year and dayofweek (Monday = 0) of an instant, in UTC."""
    day = utc_date(ts)
    return {
        "hour": utc_hour(ts),
        "day": F.dayofmonth(day),
        "month": F.month(day),
        "year": F.year(day),
        "dayofweek": F.weekday(day),
    }
