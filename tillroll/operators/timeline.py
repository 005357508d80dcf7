"""Gap-filled time series, so that "previous month" means the previous calendar month, not the last one with sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from tillroll.functions.dates import periods_between
from tillroll.operators.joins import join_null_safe


def fill_missing_periods(
    df: DataFrame, period: str, grain: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add null-filled rows so that each `by` group has every period between the global minimum and maximum.

    `df` is read three times, so materialize it first.
    """
    period_bounds = df.agg(
        struct(F.min(period).alias("first"), F.max(period).alias("last"))
    ).scalar()
    groups_df = df.select(*by, period_bounds.alias("_span")).distinct()
    periods = periods_between(col("_span.first"), col("_span.last"), grain)
    return join_null_safe(
        groups_df.select(explode(periods).alias(period), *by), df, [period, *by], "left"
    )


def look_up(
    series: DataFrame,
    source: DataFrame,
    period: str,
    by: Sequence[str],
    at: Column,
    **columns: str
) -> DataFrame:
    """Left-join values from `source` for the same `by` group in period `at`.

    `columns` maps output column names to source column names.
    """
    lookup_df = source.select(
        col(period).alias("_at"),
        *by,
        *(col(old).alias(new) for new, old in columns.items())
    )
    return join_null_safe(
        series.withColumn("_at", at), lookup_df, ["_at", *by], "left"
    ).drop("_at")
