"""Event-time arithmetic.

Times are epoch seconds throughout the library, so no result depends on the session's time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Maximum timestamp allowed in a text feed; larger values are assumed to be milliseconds.
MAX_EPOCH_SECONDS = 9_999_999_999

# The timestamp column on which a stream's watermark is defined.
EVENT_TIME = "event_time"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return _to_column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Compute ``value // divisor``, exact for all 64-bit values."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def window_end(time: Column | str, size: int) -> Column:
    """Return the end of the tumbling window ``[end - size, end)`` that contains ``time``."""
    return floor_to(time, size) + size


def calendar_day(time: Column | str, zone: str = "UTC") -> Column:
    """Return the calendar date of ``time`` in ``zone``."""
    if zone != "UTC":
        time = unix_seconds(from_utc_timestamp(timestamp_seconds(time), zone))
    return date_from_unix_date(floor_div(time, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the start of a UTC date in epoch seconds."""
    return unix_date(day).cast("long") * DAY


def midnight(day: date) -> int:
    """Return the start of a UTC date in epoch seconds, as a Python int."""
    return (day - date(1970, 1, 1)).days * DAY


def format_utc(time: Column | str) -> Column:
    """Format ``time`` as a UTC timestamp string, e.g. ``2024-03-04 09:05:00.0``."""
    second_of_day = pmod(time, lit(DAY))
    return format_string(
        "%s %02d:%02d:%02d.0",
        calendar_day(time).cast("string"),
        floor_div(second_of_day, HOUR),
        floor_div(second_of_day % HOUR, MINUTE),
        second_of_day % MINUTE,
    )
