"""Timestamp, hour and date expressions. All use UTC, regardless of the session time zone.

Jobs represent hours as *epoch hours* (hours since 1970), so that offsets such as "one hour later" and
"a week earlier" are integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtide.functions.text import ColumnOrName, as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
DAY_HOURS = 24
WEEK_HOURS = 168

_DATE = r"^(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO date, or datetime with an optional offset, as a timestamp. Return null if invalid."""
    text = as_column(text)
    midnight_seconds = F.unix_date(text.try_cast("date")).cast("bigint") * DAY_SECONDS
    hours = F.substring(text, 12, 2).try_cast("int")
    return (
        # Fast path: nearly all readings are whole UTC hours, which need no expensive offset lookup.
        F.when(
            text.rlike(rf"{_DATE}T(?:[01]\d|2[0-3]):00:00\+00:00\z"),
            F.timestamp_seconds(midnight_seconds + hours * HOUR_SECONDS),
        )
        .when(text.rlike(rf"{_DATE}{_TIME}{_OFFSET}\z"), text.try_cast("timestamp"))
        .when(
            text.rlike(rf"{_DATE}{_TIME}\z"),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
        .when(text.rlike(rf"{_DATE}\z"), F.timestamp_seconds(midnight_seconds))
    )


def parse_local_date(text: ColumnOrName) -> Column:
    """Extract the local date from a timestamp string without applying its offset."""
    return F.when(
        parse_instant(text).isNotNull(), F.substring(text, 1, 10).try_cast("date")
    )


def format_instant(ts: ColumnOrName, suffix: str = "+00:00") -> Column:
    """ISO text such as ``2024-01-14T08:00:00+00:00``, with a fraction only if there is one."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit(suffix))


def truncate(ts: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def add_hours(ts: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp. Negative values shift it earlier."""
    return F.timestamp_micros(F.unix_micros(ts) + hours * HOUR_SECONDS * 1_000_000)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY_SECONDS)


def run_date_of(ts: ColumnOrName) -> Column:
    """Return the run date for a timestamp. Each daily run loads the previous day's data."""
    return F.date_add(utc_date(ts), 1)


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for stored readings."""
    date_string = as_column(day).cast("string")
    return {
        "year": F.substring_index(date_string, "-", 1),
        "month": F.substring(date_string, -5, 2),
        "day": F.substring(date_string, -2, 2),
    }


def date_from_parts() -> Column:
    """Build a date from the partition columns produced by :func:`date_parts`."""
    return F.concat_ws("-", "year", "month", "day").cast("date")


def hour_number(ts: ColumnOrName) -> Column:
    """Convert a timestamp to its epoch hour."""
    return F.floor(F.unix_seconds(ts) / HOUR_SECONDS)


def hour_start(hour: ColumnOrName = "hour") -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(as_column(hour) * HOUR_SECONDS)


def date_of_hour(hour: ColumnOrName = "hour") -> Column:
    """Return the UTC date of an epoch hour."""
    return F.date_from_unix_date(F.floor(as_column(hour) / DAY_HOURS).cast("int"))


def hour_of_day(hour: ColumnOrName = "hour") -> Column:
    """Return the hour of day (0 to 23) of an epoch hour."""
    return F.pmod(hour, F.lit(DAY_HOURS)).cast("int")


def is_weekend(hour: ColumnOrName = "hour") -> Column:
    """Return whether an epoch hour falls on a Saturday or Sunday."""
    return F.weekday(date_of_hour(hour)) >= 5
