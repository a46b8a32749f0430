"""Column expressions for timezone-naive timestamps and five-minute slots.

Log timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp``
are avoided because they use the session time zone and shift times in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
SLOT = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Start and length of year, month, day, hour, minute and second in yyyyMMddHHmmss.
_TIME_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def parse_time(digits: Column) -> Column:
    """Parse a 14-digit ``yyyyMMddHHmmss`` string; return null if invalid or before 1970."""
    parts = [
        F.substring(digits, start, length).try_cast("int")
        for start, length in _TIME_PARTS
    ]
    return F.when(digits >= "1970", F.try_make_timestamp_ntz(*parts))


def slot_of_minute(minute: Column) -> Column:
    """Return the five-minute slot for a minute, formatted as ``01`` to ``12``."""
    return F.lpad((F.floor(minute / 5) + 1).cast("string"), 2, "0")


def slot_of_digits(digits: Column) -> Column:
    """Return the slot for a string starting with ``yyyyMMddHHmm``. The date is not validated."""
    return slot_of_minute(F.substring(digits, 11, 2).try_cast("int"))


def extract_hour_prefix(digits: Column) -> Column:
    """Extract the ``yyyyMMddHH`` prefix of a timestamp string."""
    return F.substring(digits, 1, 10)


def extract_day_prefix(digits: Column | str) -> Column:
    """Extract the ``yyyyMMdd`` prefix of a timestamp string."""
    return F.substring(digits, 1, 8)


def slot_start(hour: Column, slot: Column) -> Column:
    """Return the start time of a slot in a ``yyyyMMddHH`` hour; null if invalid or before 1970."""
    is_well_formed = hour.rlike(r"\A[0-9]{10}\z") & slot.rlike(r"\A(?:0[1-9]|1[0-2])\z")
    minute = F.lpad(((slot.try_cast("bigint") - 1) % 12 * 5).cast("string"), 2, "0")
    return F.when(is_well_formed, parse_time(F.concat(hour, minute, F.lit("00"))))


def day_text(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd``."""
    return F.replace(time.cast("date").cast("string"), F.lit("-"))


def hour_text(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHH``."""
    return F.concat(day_text(time), F.lpad(F.hour(time).cast("string"), 2, "0"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end)).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return whole_seconds_between(F.expr(_EPOCH), time)


def epoch_microseconds(time: Column) -> Column:
    return (seconds_between(F.expr(_EPOCH), time) * 1_000_000).cast("bigint")


def add_seconds(time: Column, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), time)


def from_epoch_seconds(seconds: Column | int) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return add_seconds(F.expr(_EPOCH), seconds)


def period_number(time: Column, period_seconds: Column | int) -> Column:
    """Return the number of whole periods of ``period_seconds`` since the Unix epoch."""
    return F.floor(epoch_seconds(time) / period_seconds)


def period_start(time: Column, period_seconds: Column | int) -> Column:
    """Truncate a timestamp to a multiple of ``period_seconds``."""
    return from_epoch_seconds(period_number(time, period_seconds) * period_seconds)
