"""Regular expressions that validate the format of extract fields for each data type.

Spark's casts also accept padding, fractions and partial dates, and are slow to reject invalid values. These
patterns match exactly the valid strings, so a single match validates a whole line.
"""

from pyspark.sql.types import DataType

from cupel.schemas import BIGINT, DATE, INT, MAX_TEXT_LENGTH, TEXT, TIMESTAMP

ANY_FIELD = "[^,]*+"

# Matches MM-dd: days 1 to 28 of any month, 29 and 30 of any month except February, and 31 of the 31-day months.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE_PATTERN = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR})-02-29)"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _digits_up_to_pattern(max_value: int) -> str:
    """Return a regex for unsigned integers up to `max_value`, allowing leading zeros.

    A match has fewer digits than `max_value`, has a smaller digit at the first differing position, or equals it.
    """
    digits = str(max_value)
    smaller_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"0*(?:\d{{1,{len(digits) - 1}}}|{'|'.join(smaller_patterns)}|{digits})"


def _integer_pattern(bits: int) -> str:
    return rf"\+?{_digits_up_to_pattern(2 ** (bits - 1) - 1)}|-{_digits_up_to_pattern(2 ** (bits - 1))}"


_VALUE_PATTERNS = {
    BIGINT: _integer_pattern(64),
    INT: _integer_pattern(32),
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
    TEXT: f"[^,]{{1,{MAX_TEXT_LENGTH}}}+",
}


def field_pattern(data_type: DataType) -> str:
    """Return a regex for an entire field that is either empty or a valid `data_type` value.

    The group is atomic, so a mismatch later in the line never causes backtracking into this field.
    """
    return f"(?>(?:{_VALUE_PATTERNS[data_type]}|)(?![^,]))"
