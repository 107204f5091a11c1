"""Strict parsers for exported strings. Each returns null for invalid input.

Spark's casts are lenient: they trim whitespace and accept `2025-09` as a date and `NaN` as a
number. Each parser therefore validates the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, rpad, when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"
_AMOUNT_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Strings such as `NA` are valid values and are preserved."""
    return when(text != "", text)


def parse_iso_date(text: Column) -> Column:
    """Parse a year-month-day date with a one- or two-digit month and day."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a day/month/year date with a one- or two-digit day and month."""
    iso_text = regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso_text.try_cast("date"))


def parse_clock(text: Column) -> Column:
    """Normalize an HH:mm or HH:mm:ss time to HH:mm:ss, which sorts chronologically."""
    return when(text.rlike(_TIME_PATTERN), rpad(text, 8, ":00"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string such as `120` or `-85.5` as a double."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast("double"))
