"""Avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown so later filters reuse the computed values.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would repeat the
    parsing for every reference to a parsed column. Filters on a generator's output are not pushed down.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    exploded = df.withColumn("_once", explode(array(values)))
    return exploded.withColumns({name: col("_once")[name] for name in columns}).drop(
        "_once"
    )
