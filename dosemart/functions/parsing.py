"""Strict parsers for numbers, dates and timestamps stored as strings in the source data.

Malformed input parses to null. Results do not depend on ANSI mode or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    rpad,
    substring,
    when,
)

FIRST_DOSE = "1"
SECOND_DOSE = "2"
OLDEST_AGE_BAND = 80

_DAY = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DAY + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
_INTEGER = r"^-?[0-9]{1,9}\z"
_AGE = r"^[0-9]{1,3}\z"


def day_of(column: str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    text = col(column)
    return when(text.rlike(_DAY), text.substr(1, 10).try_cast("date"))


def parse_month(column: str) -> Column:
    """Return the yyyy-MM prefix, or 'unknown' if `day_of` cannot parse the value."""
    return when(day_of(column).isNotNull(), substring(column, 1, 7)).otherwise(
        "unknown"
    )


def instant_of(column: str) -> Column:
    """The UTC time of a text like 2021-05-04T13:07:55.000Z, as a timestamp without zone."""
    text = col(column)
    return when(text.rlike(_TIMESTAMP), text.substr(1, 23).try_cast("timestamp_ntz"))


def format_timestamp(column: str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string. This is the inverse of `instant_of`."""
    text = col(column).cast("string")
    milliseconds = rpad(text.substr(21, 3), 3, "0")
    return concat(
        text.substr(1, 10),
        lit("T"),
        text.substr(12, 8),
        lit("."),
        milliseconds,
        lit("Z"),
    )


def integer_of(column: str) -> Column:
    """Parse an integer of one to nine ASCII digits with an optional minus sign."""
    text = col(column)
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def age_of(column: str) -> Column:
    """Parse an age of one to three ASCII digits."""
    text = col(column)
    return when(text.rlike(_AGE), text.try_cast("int"))


def cast_to_declared_type(column: str, declared_type: str) -> Column:
    """Cast a star-schema column to its declared type."""
    parsers = {"string": col, "int": integer_of, "date": day_of}
    return parsers[declared_type](column)


def dose_number(column: str) -> Column:
    """Extract the first ASCII digit of a dose label as a string, or '' if it has none (e.g. a booster)."""
    first_char = substring(column, 1, 1)
    return when(first_char.between("0", "9"), first_char).otherwise(
        regexp_extract(column, "[0-9]", 0)
    )


def dose_kind(column: str) -> Column:
    """Classify a dose label as 'first', 'second', 'booster' or 'single', or null if unrecognized.

    Some systems record a booster as the third or a later dose.
    """
    label = col(column)
    return (
        when(label.rlike("(?i)refor"), "booster")
        .when(label.rlike("^[^0-9]*1"), "first")
        .when(label.rlike("^[^0-9]*2"), "second")
        .when(label.rlike("^[^0-9]*[3-9]"), "booster")
        .when(label.rlike("(?i)nica"), "single")
    )


def years_between(birth_date: str, as_of_date: str) -> Column:
    """Compute age in completed years from a birth date column and an as-of date column."""
    before_birthday = f"100 * month({as_of_date}) + day({as_of_date}) < 100 * month({birth_date}) + day({birth_date})"
    return expr(f"year({as_of_date}) - year({birth_date}) - int({before_birthday})")


def age_band(age: Column) -> Column:
    """Return the lower bound of an age's ten-year band. The oldest band is open-ended."""
    return when(age >= OLDEST_AGE_BAND, OLDEST_AGE_BAND).otherwise(age - age % 10)
