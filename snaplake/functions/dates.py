"""Helpers for parsing partition dates and converting dates between layers."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# A scheduled run extracts at the end of the day that it covers.
EXTRACT_LAG = timedelta(days=1)


def as_date(value: date | str) -> date:
    """Return a date from a ``date`` object or a valid date string in strict yyyy-mm-dd format.

    Dates name partition directories that get overwritten, so any other value is rejected before
    it can be used in a path.
    """
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(_ISO_DATE_PATTERN, value):
        return date.fromisoformat(value)
    raise ValueError(f"Not a date of the form yyyy-mm-dd: {value!r}")


def date_literal(value: date | str) -> Column:
    """Return a validated date as a literal column.

    The date is passed as a string because Java's calendar differs before 1583.
    """
    return F.lit(as_date(value).isoformat()).cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a string column like :func:`as_date`, returning null for invalid values."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def to_process_date(extract_date: Column | str) -> Column:
    """Return the process date covered by a scheduled extract."""
    return F.date_sub(extract_date, EXTRACT_LAG.days)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone."""
    since_epoch = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("long")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
