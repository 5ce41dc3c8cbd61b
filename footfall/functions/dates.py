"""Date and time expressions. Times are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, first_matching_label
from footfall.vocabulary import DAY_PARTS, Period

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string to a date. Slicing is several times faster than a date parser."""
    year = F.substring(text, 1, 4)
    month = F.substring(text, 5, 2)
    day = F.substring(text, 7, 2)
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def format_day(day: ColumnOrName) -> Column:
    return F.date_format(day, "yyyyMMdd")


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(F.floor(F.unix_seconds(timestamp) / 3600), F.lit(24))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def weekday_name(day: ColumnOrName) -> Column:
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= WEEKDAYS.index("Saturday")


def day_part(hour: Column) -> Column:
    return first_matching_label(
        {part: hour.between(*bounds) for part, bounds in DAY_PARTS.items()}, "Night"
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.datediff(end, start).cast("long")


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.floor(F.datediff(end, start) / 7)


def explode_date_range(period: Period) -> Column:
    """Generate one row per date in ``period``, including both endpoints."""
    if period.first_day > period.last_day:
        raise ValueError(
            f"the period ends on {period.last_day}, before {period.first_day}"
        )
    return F.explode(F.sequence(F.lit(period.first_day), F.lit(period.last_day)))
