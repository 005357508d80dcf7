"""Exact medians and equal-frequency bins, computed from counts to avoid holding a group's values in memory."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
    when,
)

from tillroll.functions.money import whole_quotient
from tillroll.operators.ordering import with_position, with_running_total


def compute_exact_median(
    df: DataFrame, group_col: str, value: str, weight_col: str | None = None
) -> DataFrame:
    """Return the `median` of a decimal column per group, rounded half away from zero to the column's scale.

    `weight_col` is an optional column of frequency weights: the number of rows that each row represents.
    """
    frequency = F.sum(weight_col) if weight_col else count("*")
    histogram_df = (
        df.filter(col(value).isNotNull())
        .groupBy(group_col, value)
        .agg(frequency.alias("_rows"))
    )
    cumulative_df = with_running_total(
        histogram_df, [value], "_rows", within=[group_col]
    )
    cumulative_count = col("running_total")
    n = col("group_total")
    middle_df = cumulative_df.filter(
        n.between(2 * (cumulative_count - col("_rows")), 2 * cumulative_count)
    )
    median = (F.min(value) + F.max(value)) / 2
    return middle_df.groupBy(group_col).agg(
        median.cast(df.schema[value].dataType).alias("median")
    )


@dataclass(frozen=True)
class Binning:
    """A strategy for binning rows sorted by ascending `value`, with nulls first.

    `last_position(i, bins, n)` returns the position, from 1 to n, of the last row in bin i.
    """

    value: Column
    last_position: Callable[[Column, int, Column], Column]
    splits_ties: bool


def _quantile_position(i: Column, bins: int, n: Column) -> Column:
    # An interpolated quantile is at least this row's value and less than the next higher one. The values above
    # the quantile are therefore exactly those above this row's value, so no interpolation is needed.
    return whole_quotient((n - 1) * i, lit(bins)) + 1


def _tile_position(i: Column, bins: int, n: Column) -> Column:
    return whole_quotient(n, lit(bins)) * i + least(n % bins, i)


def quantile_bins(value: Column) -> Binning:
    """Define right-closed bins between the interpolated quantiles of the values. Equal values share a bin."""
    return Binning(value, _quantile_position, splits_ties=False)


def rank_bins(value: Column) -> Binning:
    """Define bins between the quantiles of the row numbers. Seven rows fall in bins 1, 1, 2, 3, 4, 5, 5."""
    return Binning(value, _quantile_position, splits_ties=True)


def tile_bins(value: Column) -> Binning:
    """Define bins that match SQL's NTILE, with larger bins first. Seven rows fall in bins 1, 1, 2, 2, 3, 4, 5."""
    return Binning(value, _tile_position, splits_ties=True)


def with_bins(
    df: DataFrame,
    binnings: Mapping[str, Binning],
    tiebreak_col: str,
    date_col: str,
    bins: int = 5,
) -> DataFrame:
    """Add a 1-based bin number column for each entry in `binnings`, binning each date in `date_col` separately.

    Rows are counted per value bucket, and only the buckets that contain a bin boundary are sorted. Every row is then
    compared with those boundaries. `df` is read more than once, so materialize it first.
    """
    values = array(*(binning.value for binning in binnings.values()))
    exploded_df = df.select(
        date_col, tiebreak_col, posexplode(values).alias("_binning", "_value")
    )
    exploded_df = exploded_df.withColumn("_range_of_values", _log_bucket(col("_value")))
    bucket_keys = [date_col, "_binning", "_range_of_values"]

    def when_binning(index: int, value: Column) -> Column:
        return when(col("_binning") == index, value)

    boundary_positions = []
    boundary_aggs = []
    bin_columns = {}
    for index, (name, binning) in enumerate(binnings.items()):
        boundary_positions.append(
            when_binning(index, binning.last_position(col("_bin"), bins, col("_total")))
        )
        tiebreakers = [tiebreak_col] if binning.splits_ties else []
        boundary_aggs.append(
            collect_list(when_binning(index, struct("_value", *tiebreakers))).alias(
                name
            )
        )
        sort_key = struct(values[index].alias("_value"), *tiebreakers)
        bin_columns[name] = sum(
            ((sort_key > col(name)[i]).cast("int") for i in range(bins - 1)), lit(1)
        )

    window = Window.partitionBy(date_col, "_binning")
    size = col("count")
    sums = {
        "_before": F.sum(size).over(window.orderBy("_range_of_values")) - size,
        "_total": F.sum(size).over(window),
    }
    positions_df = (
        exploded_df.groupBy(*bucket_keys)
        .count()
        .withColumns(sums)
        .withColumn("_bin", explode(lit(list(range(1, bins)))))
        .withColumn("position", coalesce(*boundary_positions) - col("_before"))
        .filter(col("position").between(1, size))
    )
    # Both broadcasts hold only a few rows per date, so their size is bounded by the number of dates.
    positions_df = broadcast(
        df.sparkSession.createDataFrame(
            positions_df.select(*bucket_keys, "position").toArrow()
        )
    )
    numbered_df = with_position(
        exploded_df.join(positions_df, bucket_keys, "semi"),
        ["_value", tiebreak_col],
        bucket_keys,
        few_groups=True,
    )
    boundaries_df = (
        numbered_df.join(positions_df, [*bucket_keys, "position"])
        .groupBy(date_col)
        .agg(*boundary_aggs)
    )
    return (
        df.join(broadcast(boundaries_df), date_col)
        .withColumns(bin_columns)
        .select(*df.columns, *binnings)
    )


def _log_bucket(value: Column) -> Column:
    """Map `value` to a non-decreasing, log-scale bucket id. Buckets are about 2% wide, and nulls sort first."""
    bucket = floor(log1p(F.abs(value.cast("double"))) * 50) * signum(value)
    return coalesce(bucket, lit(-(2.0**31))).cast("long")
