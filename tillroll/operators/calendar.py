"""Build and extend the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    make_date,
    quarter,
    trunc,
    weekofyear,
    year,
)

from tillroll.functions.dates import (
    day_name,
    iso_weekday,
    month_labels,
    periods_between,
)
from tillroll.schemas import DIM_DATE

# Default date range for a new warehouse's calendar.
FIRST_DAY = date(2009, 1, 1)
LAST_DAY = date(2026, 12, 31)

_SATURDAY = 6


def generate_date_range(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Generate one `date_id` per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_id")
    )


def generate_covering_date_range(df: DataFrame, whole_years: bool = False) -> DataFrame:
    """Generate one `date_id` per day across the date range of `df`, optionally extended to whole years."""
    start_date = F.min("date_id")
    end_date = F.max("date_id")
    if whole_years:
        start_date = trunc(start_date, "year")
        end_date = make_date(year(end_date), lit(12), lit(31))
    bounds = df.agg(start_date.alias("first"), end_date.alias("last"))
    return bounds.select(
        explode(periods_between(col("first"), col("last"), "day")).alias("date_id")
    )


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build a calendar row for each `date_id`. `is_holiday` defaults to false if the column is absent."""
    is_holiday = col("is_holiday") if "is_holiday" in dates.columns else lit(False)
    return dates.select(
        "date_id",
        iso_weekday("date_id").alias("day_of_week"),
        day_name("date_id").alias("day_name"),
        weekofyear("date_id").alias("week_number"),
        *month_labels("date_id"),
        quarter("date_id").alias("quarter"),
        (iso_weekday("date_id") >= _SATURDAY).alias("is_weekend"),
        is_holiday.alias("is_holiday"),
    ).select(*DIM_DATE.names)


def build_missing_calendar_rows(calendar: DataFrame, df: DataFrame) -> DataFrame:
    """Build calendar rows for the `date_id`s in `df` that are missing from `calendar`."""
    return build_calendar_rows(
        df.select("date_id").distinct().join(calendar, "date_id", "left_anti")
    )


def extend_calendar(calendar: DataFrame, df: DataFrame) -> DataFrame:
    """Append any missing dates from `df` to the calendar, leaving existing rows unchanged."""
    return calendar.unionByName(build_missing_calendar_rows(calendar, df))
