"""Forecast daily revenue per category from its weekday pattern, the current overall level and yearly seasonality.

All components use medians, since outliers such as a wholesale order or sales event would skew a mean.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from tillroll.functions.dates import periods_between
from tillroll.functions.money import line_total, zero_if_null, ratio
from tillroll.operators.joins import join_null_safe
from tillroll.operators.sales import valid_sales, with_category
from tillroll.sources.scratch import materialize

# Use whole weeks to keep weekdays aligned.
_DAYS_PER_WEEK = 7
_LEVEL_WINDOW_DAYS = 8 * _DAYS_PER_WEEK
_DAYS_PER_YEAR = 365.2425


def forecast_revenue(
    fact: DataFrame, products: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return `forecast_revenue` per category and day from `start`, fitted on all earlier sales.

    For evaluation, also returns `actual_revenue` and a `naive_revenue` baseline that repeats the week before `start`.
    """
    end = start + timedelta(days=days - 1)
    sales = with_category(valid_sales(fact).filter(col("date_id") <= end), products)
    daily_revenue = materialize(
        sales.groupBy("category", "date_id").agg(line_total().alias("revenue"))
    )
    date_spine = (
        daily_revenue.filter(col("date_id") < start)
        .groupBy("category")
        .agg(F.min("date_id").alias("first_day"))
        .select(
            "category",
            explode(periods_between(col("first_day"), lit(end), "day")).alias(
                "date_id"
            ),
        )
    )
    series = join_null_safe(
        date_spine, daily_revenue, ["category", "date_id"], "left"
    ).withColumns(
        {
            "revenue": zero_if_null("revenue"),
            "day": datediff("date_id", lit(start)),
            "weekday": weekday("date_id"),
        }
    )
    day, revenue = col("day"), col("revenue")
    levels = materialize(_compute_revenue_levels(series.filter(day < 0)))

    # Normalize by the overall revenue level at the time so that days are comparable across years.
    weekday_window = Window.partitionBy("category", "weekday")
    weekday_median = greatest(
        median(ratio(revenue, "level_then")).over(weekday_window), lit(0.0)
    )
    forecast = series.join(levels, "day", "left").select(
        "category",
        "date_id",
        revenue.alias("actual_revenue"),
        zero_if_null(
            F.max(when(day.between(-_DAYS_PER_WEEK, -1), revenue)).over(weekday_window)
        ).alias("naive_revenue"),
        (weekday_median * _forecast_revenue_level(levels, days)).alias(
            "forecast_revenue"
        ),
    )
    return forecast.filter(col("date_id") >= start)


def _compute_revenue_levels(history: DataFrame) -> DataFrame:
    """Compute each day's `level` (total revenue / weekday median) and its eight-week period's median, `level_then`."""
    daily_totals = history.groupBy("day", "weekday").agg(
        F.sum("revenue").alias("revenue")
    )
    level = ratio("revenue", median("revenue").over(Window.partitionBy("weekday")))
    period_window = Window.partitionBy(floor(col("day") / _LEVEL_WINDOW_DAYS))
    return daily_totals.select("day", level.alias("level")).withColumn(
        "level_then", median("level").over(period_window)
    )


def _forecast_revenue_level(levels: DataFrame, days: int) -> float:
    """Forecast the level for the next `days` days as the recent level times a seasonal factor from prior years."""
    years_back = explode(sequence(lit(0), ceil(-col("day") / _DAYS_PER_YEAR))).alias(
        "years_back"
    )
    offset = col("day") + _DAYS_PER_WEEK * F.round(
        col("years_back") * _DAYS_PER_YEAR / _DAYS_PER_WEEK
    )
    yearly_levels = (
        levels.select("*", years_back)
        .groupBy("years_back")
        .agg(
            median(when(offset.between(-_LEVEL_WINDOW_DAYS, -1), col("level"))).alias(
                "before"
            ),
            median(
                when(
                    offset.between(-_DAYS_PER_WEEK, days + _DAYS_PER_WEEK - 1),
                    col("level"),
                )
            ).alias("during"),
        )
    )
    is_current_year = col("years_back") == 0
    has_revenue = (col("before") > 0) & (col("during") > 0)
    recent_level, seasonal_factor = yearly_levels.agg(
        F.max(when(is_current_year, col("before"))),
        median(when(~is_current_year & has_revenue, ratio("during", "before"))),
    ).first()
    return max((recent_level or 1.0) * (seasonal_factor or 1.0), 0.0)
