"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    lit,
    month,
    substring,
    timestamp_add,
    unix_date,
    weekday,
    when,
    year,
)

MINUTES_PER_DAY = 24 * 60

# Maps each age bracket to its exclusive upper bound.
AGE_BRACKETS = {
    "<18": 18,
    "18-24": 25,
    "25-34": 35,
    "35-44": 45,
    "45-54": 55,
    "55-64": 65,
}
OLDEST_BRACKET = "65+"


def midnight(date_col: Column) -> Column:
    return date_col.cast("timestamp_ntz")


def year_month(date_col: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return date_format(date_col, "yyyy-MM")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(date_col) + 1).cast("bigint")


def weekday_name(date_col: Column | str) -> Column:
    return date_format(date_col, "EEEE")


def minute_of_day(time_col: Column | str) -> Column:
    """Convert an HH:mm:ss time to minutes since midnight, ignoring seconds."""
    return substring(time_col, 1, 2).cast("bigint") * 60 + substring(
        time_col, 4, 2
    ).cast("bigint")


def is_overnight(departure: Column, arrival: Column) -> Column:
    """Check whether the arrival time precedes the departure time, implying a next-day arrival."""
    return arrival < departure


def duration_minutes(departure: Column, arrival: Column) -> Column:
    """Return the minutes between two times at most a day apart, truncating each to the minute."""
    rollover = when(is_overnight(departure, arrival), MINUTES_PER_DAY).otherwise(0)
    return minute_of_day(arrival) - minute_of_day(departure) + rollover


def epoch_minute(date_col: Column | str, time_col: Column | str) -> Column:
    """Convert a date and time to whole minutes since 1970-01-01 00:00."""
    return unix_date(date_col).cast("bigint") * MINUTES_PER_DAY + minute_of_day(
        time_col
    )


def from_epoch_minute(minutes: Column | str) -> Column:
    """Convert an `epoch_minute` value to a `timestamp_ntz`."""
    return timestamp_add("MINUTE", minutes, lit("1970-01-01").cast("timestamp_ntz"))


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Return the number of full years from `start` to `end`, negative if `end` is earlier.

    Encoded as yyyymmdd integers, two dates differ by 10,000 per full year. As a result, a
    29 February anniversary falls on 1 March in non-leap years.
    """

    def to_yyyymmdd(date_col: Column | str) -> Column:
        return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")


def age_bracket(age: Column, unknown: str = OLDEST_BRACKET) -> Column:
    """Map an age to its reporting bracket. Null ages get the label passed as `unknown`."""
    bracket = when(age.isNull(), unknown)
    for label, upper_bound in AGE_BRACKETS.items():
        bracket = bracket.when(age < upper_bound, label)
    return bracket.otherwise(OLDEST_BRACKET)
