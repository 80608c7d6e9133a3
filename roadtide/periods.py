"""Parse date, timestamp and time range job arguments. All are UTC."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

DateLike = str | date
ONE_DAY = timedelta(days=1)

_ISO_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?",
    re.ASCII,
)


def _parse_datetime(value: DateLike) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    if not _ISO_PATTERN.fullmatch(value):
        raise ValueError(f"not an ISO date or timestamp: {value!r}")
    return datetime.fromisoformat(value)


def to_date(value: DateLike) -> date:
    """Return the date part of an ISO date or timestamp, ignoring the time and offset."""
    return _parse_datetime(value).date()


def to_instant(value: DateLike) -> datetime:
    """Convert an ISO date or timestamp to a UTC datetime, assuming UTC if it has no offset."""
    parsed = _parse_datetime(value)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_hour_number(value: DateLike) -> int:
    """Convert a date or timestamp to hours since the Unix epoch, rounded down."""
    return (to_instant(value) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(hours=1)


def date_range(start_date: DateLike, end_date: DateLike) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    start_date, end_date = to_date(start_date), to_date(end_date)
    if start_date > end_date:
        raise ValueError(f"the range of dates is reversed: {start_date} to {end_date}")
    return [
        start_date + offset * ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class TimeRange:
    """A time interval from ``start`` to ``end``. The end is exclusive unless ``closed`` is true."""

    start: datetime
    end: datetime
    closed: bool = False

    @classmethod
    def between(cls, start: DateLike, end: DateLike, closed: bool = False) -> TimeRange:
        """Create a range between two ISO dates or timestamps."""
        if to_instant(start) > to_instant(end):
            raise ValueError(f"the range of time is reversed: {start} to {end}")
        return cls(to_instant(start), to_instant(end), closed)

    @classmethod
    def of_runs(cls, first_run_date: date, last_run_date: date) -> TimeRange:
        """Return the range these daily runs load. It is half-open, so each midnight belongs to only one run."""
        return cls.between(first_run_date - ONE_DAY, last_run_date)

    @classmethod
    def trailing_day(cls, as_of: DateLike) -> TimeRange:
        """Return the 24-hour range ending at ``as_of``, inclusive of both ends."""
        return cls.between(to_instant(as_of) - ONE_DAY, as_of, closed=True)

    def run_dates(self) -> list[date]:
        """Return the dates of the daily runs whose data interval overlaps this range."""
        inclusive_end = (
            self.end if self.closed else self.end - timedelta(microseconds=1)
        )
        return (
            date_range(self.start + ONE_DAY, inclusive_end + ONE_DAY)
            if self.start <= inclusive_end
            else []
        )
