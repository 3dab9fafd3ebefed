"""Data quality predicates that are true for invalid values. Null input may give null, which counts as a pass."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, rtrim, trim

from cupel.functions.dates import date_literal

# Inclusive bounds for plausible sales dates (as yyyyMMdd integers) and birthdates.
EARLIEST_SALES_DATE = 19000101
LATEST_SALES_DATE = 20500101
EARLIEST_BIRTHDATE = date(1924, 1, 1)


def has_untrimmed_spaces(text: Column, trailing_too: bool = False) -> Column:
    """Check for leading spaces. Trailing spaces don't affect key matching, so they count only with `trailing_too`."""
    return (text if trailing_too else rtrim(text)) != trim(text)


def is_missing_or_negative(number: Column) -> Column:
    """Check whether a numeric value, such as a cost, is null or negative."""
    return number.isNull() | (number < 0)


def is_after_any(first: Column, *later: Column) -> Column:
    """Check whether the date `first` is after any of the `later` dates."""
    return first > (least(*later) if len(later) > 1 else later[0])


def is_implausible_date_number(
    number: Column, earliest: int = EARLIEST_SALES_DATE, latest: int = LATEST_SALES_DATE
) -> Column:
    """Check whether a yyyyMMdd integer is out of range.

    Eight-digit bounds also reject zero, negative numbers and other lengths.
    """
    return ~number.between(earliest, latest)


def is_implausible_birthdate(
    birthdate: Column, today: date, earliest: date = EARLIEST_BIRTHDATE
) -> Column:
    """Check whether a birthdate is in the future or too far in the past for a living customer."""
    return ~birthdate.between(date_literal(earliest), date_literal(today))


def has_invalid_amounts(sales: Column, quantity: Column, price: Column) -> Column:
    """Return true unless all three values are positive and `sales` equals quantity times price. Never null."""
    is_valid = (quantity > 0) & (price > 0) & (sales == quantity.cast("bigint") * price)
    return ~coalesce(is_valid, lit(False))
