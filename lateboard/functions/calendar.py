"""Column expressions for dates, times, day periods, seasons and holidays."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lateboard.functions.values import flag, map_values, nth_label

# Default holiday calendar: the 2015 US public holidays that affect air travel.
HOLIDAYS = (
    date(2015, 1, 1),
    date(2015, 1, 19),
    date(2015, 2, 16),
    date(2015, 5, 25),
    date(2015, 7, 3),
    date(2015, 7, 4),
    date(2015, 9, 7),
    date(2015, 11, 11),
    date(2015, 11, 26),
    date(2015, 12, 25),
)

# Inclusive hour range of each daytime period; all other hours are overnight.
OVERNIGHT = "overnight"
DAYTIME_HOURS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}
DAY_PERIODS = (OVERNIGHT, *DAYTIME_HOURS)

# Months in each meteorological season (Northern Hemisphere).
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
    "winter": (12, 1, 2),
}
SEASONS = tuple(SEASON_MONTHS)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
SATURDAY = 6


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts. Returns null for invalid dates, where ``make_date`` alone would fail the job."""
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def hhmm_hour(clock: Column) -> Column:
    """Extract the hour from an HHMM time. For example, 5 returns 0 and 2400 returns 24."""
    return F.floor(clock / 100).cast("int")


def day_period(hour: Column) -> Column:
    """Map an hour to morning, afternoon or evening. Any other value, including null, maps to overnight."""
    daytime_cases = (
        F.when(hour.between(start, end), name)
        for name, (start, end) in DAYTIME_HOURS.items()
    )
    return F.coalesce(*daytime_cases, F.lit(OVERNIGHT))


def season(month: Column) -> Column:
    """Return the season for a month number, or null if the month is invalid."""
    return map_values(
        month,
        {number: name for name, months in SEASON_MONTHS.items() for number in months},
    )


def weekday_name(day_of_week: Column) -> Column:
    """Return ``Mon`` to ``Sun`` for days 1 to 7, otherwise null."""
    return nth_label(day_of_week, WEEKDAYS)


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 if ``day_of_week`` is Saturday or later (Monday = 1), otherwise 0."""
    return flag(day_of_week >= SATURDAY)


def is_holiday(day: Column, holidays: Iterable[date] = HOLIDAYS) -> Column:
    """Return 1 if the date is a holiday, otherwise 0."""
    return flag(day.isin(sorted(holidays)))


def near_holiday(
    day: Column, holidays: Iterable[date] = HOLIDAYS, days: int = 1
) -> Column:
    """Return 1 if the date is a holiday or within ``days`` days of one, otherwise 0."""
    offsets = [timedelta(offset) for offset in range(-days, days + 1)]
    return is_holiday(
        day, {holiday + offset for holiday in holidays for offset in offsets}
    )
