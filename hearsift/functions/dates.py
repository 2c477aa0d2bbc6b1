"""Date helpers. Weeks start on Monday, and results are independent of the session time zone."""

import os
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName

SECONDS_PER_DAY = 86_400

# Set this variable to a date such as 2030-01-31 to override the current date for reproducible runs.
TODAY_ENV_VAR = "HEARSIFT_TODAY"


def utc_now() -> datetime:
    return datetime.now(UTC)


def utc_today() -> date:
    """Return the current UTC date, unless overridden through `TODAY_ENV_VAR`."""
    override = os.environ.get(TODAY_ENV_VAR)
    return date.fromisoformat(override) if override else utc_now().date()


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def monday_of(day: date) -> date:
    return day - timedelta(days=day.weekday())


def week_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def day_number(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def day_name(day: ColumnOrName) -> Column:
    """Return the English weekday name, right-padded with spaces to the longest name's length."""
    return F.rpad(F.date_format(day, "EEEE"), len("Wednesday"), " ")


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_day(timestamp: ColumnOrName) -> Column:
    return epoch_day(F.unix_seconds(timestamp))


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`.

    Unlike floating-point seconds, integers give the same sum in any order.
    """
    return F.unix_micros(end) - F.unix_micros(start)
