"""Month arithmetic and working-day calendar helpers."""

from __future__ import annotations

from datetime import date, timedelta

MONTHS_PER_YEAR = 12
MONDAY, THURSDAY, SATURDAY = 0, 3, 5

# Fixed-date US federal holidays, as (month, day). Holidays that fall on a weekend are not moved to an observed date.
FIXED_HOLIDAYS = (
    (1, 1),  # New Year's Day
    (7, 4),  # Independence Day
    (11, 11),  # Veterans Day
    (12, 25),  # Christmas Day
)

# US federal holidays on a given weekday, as (month, weekday, earliest possible day).
FLOATING_HOLIDAYS = (
    (1, MONDAY, 15),  # third Monday of January
    (2, MONDAY, 15),  # third Monday of February
    (5, MONDAY, 25),  # last Monday of May
    (9, MONDAY, 1),  # first Monday of September
    (10, MONDAY, 8),  # second Monday of October
    (11, THURSDAY, 22),  # fourth Thursday of November
)


def shift_month(day: date, months: int) -> date:
    """Shift a date by ``months``, which may be negative, and return the first day of the resulting month."""
    years, month = divmod(day.month - 1 + months, MONTHS_PER_YEAR)
    return date(day.year + years, month + 1, 1)


def last_finished_month(day: date) -> date:
    """Return the first day of the latest month that ends on or before ``day``."""
    return shift_month(day + timedelta(days=1), -1)


def date_literal(day: date | None) -> str:
    """Format a Python date, or None, as a SQL date literal."""
    return "CAST(NULL AS date)" if day is None else f"DATE'{day.isoformat()}'"


def month_diff(start: str, end: str) -> str:
    """Return the signed number of calendar months from ``start`` to ``end``."""
    return f"((year({end}) - year({start})) * {MONTHS_PER_YEAR} + month({end}) - month({start}))"


def months_to_year_end(month: str) -> str:
    """Return the number of months remaining in the year after ``month``."""
    return f"({MONTHS_PER_YEAR} - month({month}))"


def month_sequence(start: str, end: str) -> str:
    """Return the array of months from ``start`` to ``end``, inclusive."""
    return f"sequence({start}, {end}, INTERVAL 1 MONTH)"


def is_weekday(day: str) -> str:
    """Return whether a date falls on Monday to Friday."""
    return f"(weekday({day}) < {SATURDAY})"


def is_holiday(day: str) -> str:
    """Return whether a date is one of the ten fixed or floating holidays, in any year."""
    fixed = [
        f"month({day}) = {month} AND day({day}) = {day_number}"
        for month, day_number in FIXED_HOLIDAYS
    ]
    floating = [
        f"month({day}) = {month} AND weekday({day}) = {weekday} AND day({day}) BETWEEN {earliest} AND {earliest + 6}"
        for month, weekday, earliest in FLOATING_HOLIDAYS
    ]
    return f"({' OR '.join(fixed + floating)})"


def weekdays_in_month(month: str) -> str:
    """Count the weekdays in the month that starts on ``month``. The first 28 days always contain 20 weekdays."""
    extra_weekdays = [
        f"int(day(last_day({month})) >= {day_number} AND {_is_weekday_in_month(month, day_number)})"
        for day_number in (29, 30, 31)
    ]
    return f"bigint(20 + {' + '.join(extra_weekdays)})"


def working_days_in_month(month: str) -> str:
    """Count the working days in the month that starts on ``month``, without iterating over its days."""
    fixed = [
        f"int(month({month}) = {holiday_month} AND {_is_weekday_in_month(month, day_number)})"
        for holiday_month, day_number in FIXED_HOLIDAYS
    ]
    floating = [
        f"int(month({month}) = {holiday_month})"
        for holiday_month, _, _ in FLOATING_HOLIDAYS
    ]
    return f"({weekdays_in_month(month)} - {' - '.join(fixed + floating)})"


def _is_weekday_in_month(month: str, day_number: int) -> str:
    return is_weekday(f"date_add({month}, {day_number - 1})")
