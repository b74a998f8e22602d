"""Parse opening hours, formatted as ``H:M-H:M`` for each day of the week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlode.functions.columns import ColumnOrName, as_column

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MINUTES_PER_DAY = 24 * 60

_DAY_HOURS_PATTERN = r"\A *\d+:\d+ *- *\d+:\d+ *\z"


def _parse_clock_minutes(time_of_day: Column) -> Column:
    hour, minute = (
        F.substring_index(time_of_day, ":", side).try_cast("double") for side in (1, -1)
    )
    return hour * 60 + minute


def _closing_minus_opening(day: Column) -> Column:
    opening, closing = (
        _parse_clock_minutes(F.substring_index(day, "-", side)) for side in (1, -1)
    )
    return F.when(day.rlike(_DAY_HOURS_PATTERN), closing - opening)


def daily_minutes(hours: ColumnOrName, *, equal_means_all_day: bool) -> Column:
    """Return the minutes open on each day of the week, with null for closed days and malformed values.

    A closing time before the opening time falls on the next day. Equal times, as in ``0:0-0:0``, count as
    24 hours if ``equal_means_all_day`` is true and as zero otherwise.
    """
    hours = as_column(hours)

    def adjust_overnight(duration: Column) -> Column:
        is_overnight = duration <= 0 if equal_means_all_day else duration < 0
        return F.when(is_overnight, duration + MINUTES_PER_DAY).otherwise(duration)

    daily_hours = F.array(*(hours[day] for day in WEEKDAYS))
    return F.transform(
        F.transform(daily_hours, _closing_minus_opening), adjust_overnight
    )


def weekly_minutes(hours: ColumnOrName) -> Column:
    """Sum the minutes open over all valid days, or return 0 if there are none. Equal times count as closed."""
    durations = F.array_compact(daily_minutes(hours, equal_means_all_day=False))
    return F.aggregate(durations, F.lit(0.0), lambda acc, day: acc + day)
