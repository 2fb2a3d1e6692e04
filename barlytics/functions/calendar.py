"""Calendar periods. Business days are Monday to Friday; holidays are ignored."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRIDAY = 4
_MICROSECONDS_PER_DAY = 86_400_000_000


def year_end(day: Column) -> Column:
    """Return 31 December of the year containing ``day``."""
    return F.make_date(F.year(day), F.lit(12), F.lit(31))


def month_end(day: Column) -> Column:
    """Return the last day of the month containing ``day``."""
    return F.last_day(day)


def quarter_start(day: Column) -> Column:
    """Return the first day of the calendar quarter containing ``day``."""
    return F.trunc(day, "quarter")


def business_year_end(day: Column) -> Column:
    """Return the last weekday of December on or after ``day``. A weekend that ends a year maps to the next year."""
    return _roll_back_to_weekday(year_end(_roll_forward_to_weekday(day)))


def business_quarter_start(day: Column) -> Column:
    """Return the business quarter start on or before ``day``. A quarter's opening weekend maps to the prior quarter."""
    return _roll_forward_to_weekday(quarter_start(_roll_back_to_weekday(day)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight = micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight / _MICROSECONDS_PER_DAY).cast("int"))


def _roll_forward_to_weekday(day: Column) -> Column:
    return F.date_add(
        day, F.when(F.weekday(day) > _FRIDAY, 7 - F.weekday(day)).otherwise(0)
    )


def _roll_back_to_weekday(day: Column) -> Column:
    return F.date_sub(day, F.greatest(F.weekday(day) - _FRIDAY, F.lit(0)))


@dataclass(frozen=True)
class CalendarRule:
    """A resampling rule: ``label`` maps each date to the date that identifies its period."""

    name: str
    label: Callable[[Column], Column]


YEAR_END = CalendarRule("year_end", year_end)
MONTH_END = CalendarRule("month_end", month_end)
QUARTER_START = CalendarRule("quarter_start", quarter_start)
BUSINESS_YEAR_END = CalendarRule("business_year_end", business_year_end)
BUSINESS_QUARTER_START = CalendarRule("business_quarter_start", business_quarter_start)

RULES = (YEAR_END, MONTH_END, QUARTER_START, BUSINESS_YEAR_END, BUSINESS_QUARTER_START)
