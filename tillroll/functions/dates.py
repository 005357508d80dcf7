"""Date expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    datediff,
    lit,
    month,
    rpad,
    sequence,
    to_date,
    transform,
    trunc,
    weekday,
    year,
)

from tillroll.schemas import TIMESTAMP

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}
GRAINS = ("day", *MONTHS_PER_GRAIN)

# Day and month names are padded to the length of the longest ones, Wednesday and September.
NAME_WIDTH = 9


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate a date to the start of its day, month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return to_date(date_col) if grain == "day" else trunc(date_col, grain)


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def periods_between(start: Column, end: Column, grain: str) -> Column:
    """Return an array of period start dates from `start` to `end`, inclusive. Both must be aligned to `grain`."""
    if grain == "day":
        return transform(
            sequence(lit(0), datediff(end, start)), lambda days: date_add(start, days)
        )
    offsets = sequence(lit(0), months_apart(start, end), lit(MONTHS_PER_GRAIN[grain]))
    return transform(offsets, lambda months: add_months(start, months))


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def day_name(date_col: Column | str) -> Column:
    """Return the English weekday name, right-padded with spaces."""
    return rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " ")


def month_name(date_col: Column | str) -> Column:
    """Return the English month name, right-padded with spaces."""
    return rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " ")


def month_labels(date_col: Column | str) -> list[Column]:
    """Return the leading columns of the monthly reports: `year`, `month_number` and `month_name`."""
    return [
        year(date_col).alias("year"),
        month(date_col).alias("month_number"),
        month_name(date_col).alias("month_name"),
    ]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast(TIMESTAMP)
