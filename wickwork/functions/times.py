"""Arithmetic on UTC epoch milliseconds and calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    unix_date,
    when,
)

from wickwork.functions import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_MINUTES = DAY_MS // MINUTE_MS

_YEAR_10000_MS = 253_402_300_800_000


def floor_time(epoch_ms: ColumnOrName, bucket_ms: int | Column) -> Column:
    """Round ``epoch_ms`` down to the start of its epoch-aligned bucket of length ``bucket_ms``."""
    epoch_ms = as_column(epoch_ms)
    return epoch_ms - pmod(epoch_ms, lit(bucket_ms))


def whole_minutes(duration_ms: Column) -> Column:
    """Return the number of whole minutes in a non-negative duration."""
    return (duration_ms / MINUTE_MS).cast("int")


def minute_of_day(epoch_ms: ColumnOrName) -> Column:
    """Return the minutes since UTC midnight, from 0 to 1439."""
    return whole_minutes(pmod(epoch_ms, lit(DAY_MS)))


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Convert ``epoch_ms`` to a UTC date. Guard unvalidated timestamps with :func:`is_calendar_time`."""
    return date_from_unix_date(floor(as_column(epoch_ms) / DAY_MS).try_cast("int"))


def day_start(date: ColumnOrName) -> Column:
    """Return UTC midnight of ``date`` in epoch milliseconds."""
    return unix_date(date).cast("bigint") * DAY_MS


def is_whole_minute(epoch_ms: ColumnOrName) -> Column:
    """Check whether ``epoch_ms`` is aligned to a minute boundary."""
    return as_column(epoch_ms) % MINUTE_MS == 0


def is_within_day(epoch_ms: ColumnOrName, date: ColumnOrName = "file_date") -> Column:
    """Check whether ``epoch_ms`` falls on the UTC day ``date``. Safe for timestamps of any magnitude."""
    epoch_ms = as_column(epoch_ms)
    start_ms = day_start(date)
    return (epoch_ms >= start_ms) & (epoch_ms < start_ms + DAY_MS)


def is_calendar_time(epoch_ms: ColumnOrName) -> Column:
    """Check whether ``epoch_ms`` falls in the years 1970 to 9999, which rules out microsecond timestamps."""
    return as_column(epoch_ms).between(0, _YEAR_10000_MS - 1)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date; return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def compact_date(date: ColumnOrName) -> Column:
    """Format ``date`` as a ``yyyyMMdd`` string."""
    return replace(as_column(date).cast("string"), lit("-"), lit(""))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyyMMdd`` date; return null for other formats and invalid dates."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_text.try_cast("date"))
