"""Strict parsers for individual text fields. Each returns null for invalid input instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import finite_or_null

# Integers may end in ".0", a suffix left by tools that convert them to floats.
_TOKEN_PATTERN = r"\A[0-9]{1,18}(?:\.0)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?\z"

# Accepted holiday date formats, in order of precedence: ambiguous dates with slashes are parsed month first.
HOLIDAY_FORMATS = (
    "yyyy-MM-dd",
    "yyyyMMdd",
    "dd-MMM-yyyy",
    "MMMM d, yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
)


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.when(text != "", text)


def parse_token(text: Column) -> Column:
    """Parse an instrument token of 1 to 18 digits."""
    return F.when(
        text.rlike(_TOKEN_PATTERN), F.substring_index(text, ".", 1).try_cast("long")
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("long")
    )


def parse_figure(text: Column) -> Column:
    """Parse a plain decimal such as ``-12`` or ``3.50``, with no exponent or thousands separator."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_event_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` with up to nine fractional digits, rounded down to microseconds."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_holiday(text: Column, formats: Sequence[str] = HOLIDAY_FORMATS) -> Column:
    """Parse a manually entered date with the first matching format, ignoring case and surrounding spaces."""
    return F.coalesce(
        *[F.try_to_date(F.trim(text), date_format) for date_format in formats]
    )
