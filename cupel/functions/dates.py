"""Column expressions for date parsing, sorting and arithmetic."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    get,
    length,
    lit,
    make_date,
    raise_error,
    trunc,
    unix_date,
    when,
    year,
)

from cupel.functions.numbers import integer_divide

_NULL_DATE_SORT_KEY = 2**31 - 1
# Days per month in a non-leap year, indexed by month number.
_MONTH_LENGTHS = [0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
_LEAP_DAY = 229


def is_valid_date_number(number: Column) -> Column:
    """Check whether an integer has eight digits and is a valid yyyyMMdd date."""
    _, month, day = _split_date_number(number)

    def is_feb_29_in_year_divisible_by(divisor: int) -> Column:
        return number % (divisor * 10_000) == _LEAP_DAY

    is_leap_day = is_feb_29_in_year_divisible_by(4) & (
        ~is_feb_29_in_year_divisible_by(100) | is_feb_29_in_year_divisible_by(400)
    )
    is_valid_day = day.between(1, get(lit(_MONTH_LENGTHS), month)) | is_leap_day
    return number.between(10_000_000, 99_999_999) & is_valid_day


def date_from_number(number: Column, strict: bool = False) -> Column:
    """Convert a yyyyMMdd integer to a date, or null if invalid. Arithmetic is ten times faster than string parsing.

    With `strict`, a number that has eight characters (sign included) but is not a valid date fails the query:
    it is probably a mistyped date, whereas the source uses 0 and other lengths to mean unknown.
    """
    parsed = when(is_valid_date_number(number), make_date(*_split_date_number(number)))
    if not strict:
        return parsed
    digits = number.cast("string")
    error_message = concat(digits, lit(" is not a date in the form yyyyMMdd"))
    return parsed.when(length(digits) == 8, raise_error(error_message))


def date_to_number(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def null_if_future(day: Column, today: date) -> Column:
    """Return `day`, or null if it is after `today`."""
    return when(day <= date_literal(today), day)


def date_desc_sort_key(day: Column | str) -> Column:
    """Return an integer key that, sorted ascending, puts the latest date first and nulls last."""
    return coalesce(-unix_date(day), lit(_NULL_DATE_SORT_KEY))


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of calendar months since year 0, so that differences count month boundaries."""
    return year(day) * 12 + F.month(day) - 1


def age_in_years(birthdate: Column, day: Column) -> Column:
    """Return the age on `day`, or null before birth. A 29 February birthday falls on 1 March in non-leap years."""
    years = integer_divide(date_to_number(day) - date_to_number(birthdate), 10_000)
    return when(day >= birthdate, years.cast("int"))


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, a wall-clock time that is independent of the time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _split_date_number(number: Column) -> tuple[Column, Column, Column]:
    return (
        integer_divide(number, 10_000),
        integer_divide(number, 100) % 100,
        number % 100,
    )
