"""Helpers for timestamps, UTC calendar fields and half-hour slots.

Calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions.numbers import floor_div

MINUTE = 60_000_000
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
SLOTS_PER_DAY = DAY // HALF_HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:Z|[+-]\d\d:\d\d)?\z"
)
USUAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\dZ\z"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_lit(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(moment) - EPOCH)))


def audit_timestamp(now: datetime) -> Column:
    """Return the ISO 8601 audit timestamp string shared by all rows written in a run."""
    return F.lit(as_utc(now).isoformat())


def add_duration(moment: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(moment) + to_micros(duration))


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional minutes."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MINUTE


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 text as a timestamp, or null if invalid. A missing offset means UTC.

    Spark's cast requires seconds before an offset and defaults to the session time zone, so
    missing seconds and offsets are filled in first. Time zone resolution dominates the cost of
    the cast, so the common format (whole minutes in UTC) takes a fast path that skips it.
    """
    since_epoch = text.substr(1, 16).try_cast("timestamp_ntz") - F.lit("1970").cast(
        "timestamp_ntz"
    )
    fast_path = F.when(
        text.rlike(USUAL_TIME_PATTERN), F.timestamp_seconds(since_epoch.cast("long"))
    )
    seconds = F.when(text.substr(17, 1) == ":", "").otherwise(":00")
    zone = F.when(text.endswith("Z") | text.substr(-6, 1).isin("+", "-"), "").otherwise(
        "Z"
    )
    normalized = F.concat(text.substr(1, 16), seconds, F.substr(text, F.lit(17)), zone)
    return fast_path.when(
        text.rlike(ISO_TIME_PATTERN), normalized.try_cast("timestamp_ltz")
    )


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Check whether text failed to parse as a timestamp. Null input is not a parse failure."""
    return text.isNotNull() & parsed.isNull()


def parse_time_strict(text: Column) -> Column:
    """Parse like :func:`parse_time`, but fail the job on unparseable text."""
    parse_error = F.raise_error(F.concat(F.lit("Unreadable time: "), text))
    return F.coalesce(parse_time(text), F.when(text.isNotNull(), parse_error))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(floor_div(F.unix_micros(moment), DAY))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * DAY)


def day_key(moment: Column) -> Column:
    """Format the UTC date of a timestamp as ``yyyy-MM-dd``."""
    return utc_date(moment).cast("string")


def month_parts(date: Column) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date or day key."""
    return {"year": F.year(date.cast("date")), "month": F.month(date.cast("date"))}


def calendar_parts(moment: Column) -> dict[str, Column]:
    """Extract UTC ``date`` (as a string), ``year``, ``month``, ``day``, ``hour`` and ``weekday``."""
    date = utc_date(moment)
    return {
        "date": day_key(moment),
        **month_parts(date),
        "day": F.dayofmonth(date),
        "hour": F.pmod(floor_div(F.unix_micros(moment), HOUR), F.lit(24)).cast("int"),
        "weekday": F.get(F.lit(list(WEEKDAYS)), F.weekday(date)),
    }


def slot_number(moment: Column) -> Column:
    """Return the number of whole half hours since the epoch."""
    return floor_div(F.unix_micros(moment), HALF_HOUR)


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a half-hour slot."""
    return F.timestamp_micros(slot * HALF_HOUR)


def slot_date(slot: Column) -> Column:
    """Return the UTC date of a half-hour slot."""
    return epoch_day_to_date(floor_div(slot, SLOTS_PER_DAY))


def slot_of_day(slot: Column) -> Column:
    """Return the index of a half-hour slot within its UTC day, from 0 to 47."""
    return F.pmod(slot, F.lit(SLOTS_PER_DAY))


def is_half_hour_interval(start: Column, end: Column) -> Column:
    """Check whether an interval is exactly 30 minutes long."""
    return F.unix_micros(end) - F.unix_micros(start) == HALF_HOUR


def is_on_grid(moment: Column) -> Column:
    """Check whether a timestamp is aligned to a UTC half-hour boundary."""
    return F.unix_micros(moment) % HALF_HOUR == 0
