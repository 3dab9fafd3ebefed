"""Column expressions for normalizing, decoding and stripping strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    rtrim,
    substr,
    substring,
    trim,
    upper,
    when,
)

UNKNOWN = "n/a"


def normalize_key(text: Column | str) -> Column:
    """Normalize a string key for comparison by uppercasing it and trimming trailing spaces.

    The source systems treat keys that differ only in this way as equal. Accents and leading spaces are significant.
    """
    return upper(rtrim(text))


def decode(
    code: Column | str, labels: Mapping[str, str], otherwise: Column | str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces. `labels` must have uppercase keys."""
    normalized_code = upper(trim(code))
    (first_code, first_label), *remaining = labels.items()
    decoded = when(normalized_code == first_code, first_label)
    for other_code, label in remaining:
        decoded = decoded.when(normalized_code == other_code, label)
    return decoded.otherwise(otherwise)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading `prefix` from `text`, ignoring case."""
    has_prefix = upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def strip_separator(text: Column, separator: str) -> Column:
    """Remove all occurrences of `separator` from `text`."""
    return replace(text, lit(separator), lit(""))


def coalesce_known(primary: Column, fallback: Column) -> Column:
    """Return `primary` unless it is null or `UNKNOWN`, then `fallback` unless it is null, and otherwise `UNKNOWN`."""
    return coalesce(when(primary != UNKNOWN, primary), fallback, lit(UNKNOWN))
