"""Lenient parsing of exported text: malformed values become null instead of failing the job.

Spark's casts accept formats that are invalid in an export (time zones, bare years, non-ASCII digits), so each
cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    overlay,
    replace,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tillroll.schemas import LONG, TIMESTAMP

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_YEAR = r"(?!0000)[0-9]{4}"
_ONE_OR_TWO_DIGITS = r"[0-9]{1,2}"
_MONTH_FIRST = rf"{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_YEAR}"
_YEAR_FIRST = rf"{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}"
_OPTIONAL_TIME = (
    rf"(?: {_ONE_OR_TWO_DIGITS}:{_ONE_OR_TWO_DIGITS}(?::{_ONE_OR_TWO_DIGITS})?)?"
)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a number with optional sign, decimal point and exponent, rounding half away from zero to fit `dtype`."""
    text = trim(text)
    # Check the magnitude as a double first so that values like `1e-999999999` are never fully expanded.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
    return (
        when(_full_match(text, _DECIMAL), text)
        .when(_full_match(text, _DECIMAL + _EXPONENT), bounded_text)
        .try_cast(dtype)
    )


def parse_integer(text: Column, dtype: DataType) -> Column:
    """Parse a number and truncate it to an integer: `6.0` and `6.9` both become 6."""
    text = trim(text)
    return (
        when(
            _full_match(text, r"[+-]?[0-9]++\.?[0-9]*+"),
            substring_index(text, ".", 1).try_cast(dtype),
        )
        .when(_full_match(text, r"[+-]?\.[0-9]++"), lit(0).cast(dtype))
        .otherwise(parse_decimal(text, DecimalType(38, 19)).try_cast(dtype))
    )


def parse_customer_id(text: Column) -> Column:
    """Normalize a customer ID: `0013` and `13.0` both become `13`. Zero indicates a guest and becomes null."""
    return nullif(parse_integer(text, LONG), lit(0)).cast("string")


def parse_timestamp(text: Column) -> Column:
    """Parse `month/day/year` or `year-month-day`, optionally followed by `hour:minute[:second]`."""
    text = trim(text)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_and_time = substring_index(text, "/", -1)
    year_first_text = overlay(
        year_and_time, concat(lit("-"), month_and_day), len("yyyy") + 1, 0
    )
    return (
        when(_full_match(text, _MONTH_FIRST + _OPTIONAL_TIME), year_first_text)
        .when(_full_match(text, _YEAR_FIRST + _OPTIONAL_TIME), text)
        .try_cast(TIMESTAMP)
    )
