"""Exact row numbers, running totals and ranks that avoid moving a whole table or group into one task.

A window function processes each window partition in a single task. These operators instead range-partition the rows
into roughly equal sizes, process each partition independently, and then add the offset of the preceding partitions.
The partition boundaries affect only task balance, never the result.

`order_by` must be unique within each group, so that ties can span partitions and results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    rank,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from tillroll.operators.joins import join_null_safe
from tillroll.sources.scratch import materialize

RANGE_ID_COLUMN = "_range"
_GLOBAL_GROUP_COLUMN = "_everything"

SortOrder = Sequence[Column | str]


def partition_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by `order_by` and add the partition id as `RANGE_ID_COLUMN`.

    Spark samples the data to pick the boundaries, so materialize any derived result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )


def _pieces(
    partitioned_df: DataFrame, within: Sequence[str], size: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `size` and `extra_aggs` per group and range partition.

    Also adds the offset of the preceding partitions (`_before`), the group total (`_total`) and the number of
    partitions that the group spans (`_n_ranges`).
    """
    # Without grouping columns, treat the table as one group. The window still sees only one row per range partition.
    group_cols = list(within) or [_GLOBAL_GROUP_COLUMN]
    group_window = Window.partitionBy(*group_cols)
    return (
        partitioned_df.groupBy(*group_cols, RANGE_ID_COLUMN)
        .agg(size.alias("_size"), *extra_aggs)
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy(RANGE_ID_COLUMN)) - col("_size"),
        )
        .withColumns(
            {
                "_total": F.sum("_size").over(group_window),
                "_n_ranges": count("*").over(group_window),
            }
        )
        .drop(_GLOBAL_GROUP_COLUMN)
    )


def _materialize_ranges(partitioned_df: DataFrame) -> DataFrame:
    return materialize(partitioned_df.withColumn(_GLOBAL_GROUP_COLUMN, lit(True)))


def with_position(
    df: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add the 1-based row number (`position`) and `group_size`, globally or per `within` group.

    Set `few_groups` if the number of groups does not grow with the table; a broadcast join then avoids a shuffle.
    """
    sort_keys = [*within, *order_by]
    sorted_df = partition_by_range(df, sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = _materialize_ranges(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    offsets_df = _pieces(
        partitioned_df, within, count("*"), F.min("_serial").alias("_first_serial")
    )
    if few_groups or not within:
        # Safe to broadcast: at most one row per group plus one per shuffle partition.
        offsets_df = broadcast(offsets_df)
    position = col("_before") + col("_serial") - col("_first_serial") + 1
    joined_df = join_null_safe(partitioned_df, offsets_df, [*within, RANGE_ID_COLUMN])
    return joined_df.select(
        *df.columns, position.alias("position"), col("_total").alias("group_size")
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the `running_total` of `value_col`, including the current row, and the `group_total`."""
    range_window = Window.partitionBy(RANGE_ID_COLUMN, *within)
    running_window = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_sums = {
        "_so_far": F.sum(value_col).over(running_window),
        "_piece_total": F.sum(value_col).over(range_window),
    }
    partitioned_df = _materialize_ranges(
        partition_by_range(df, [*within, *order_by]).withColumns(local_sums)
    )
    # Only groups that span partitions need an offset, so the broadcast has at most two rows per shuffle partition.
    offsets_df = broadcast(
        _pieces(partitioned_df, within, F.sum(value_col)).filter(col("_n_ranges") > 1)
    )
    return join_null_safe(
        partitioned_df, offsets_df, [*within, RANGE_ID_COLUMN], "left"
    ).select(
        *df.columns,
        (col("_so_far") + zeroifnull("_before")).alias("running_total"),
        coalesce("_total", "_piece_total").alias("group_total"),
    )


def rank_distinct_values(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value of `value_col` with its `rank`: 1 plus the number of rows with a higher value."""
    counts_df = df.groupBy(*within, value_col).agg(count("*").alias("_ties"))
    cumulative_df = with_running_total(counts_df, [desc(value_col)], "_ties", within)
    return cumulative_df.select(
        *within, value_col, (col("running_total") - col("_ties") + 1).alias("rank")
    )


def select_top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the rows with `rank` <= `k` by descending `value_col`. `df` is read twice, so materialize it first."""
    top_k_df = (
        df.select(value_col)
        .orderBy(desc(value_col))
        .limit(k)
        .agg(sort_array(collect_list(value_col), asc=False))
    )
    return df.withColumn(
        "rank", array_position(top_k_df.scalar(), col(value_col))
    ).filter(col("rank") > 0)


def select_top_k_per_group(
    df: DataFrame, value_col: str, k: int, within: Sequence[str]
) -> DataFrame:
    """Return the rows with `rank` <= `k` by descending `value_col` within each group.

    For a small `k`, Spark's window group limit filters each task's rows before the shuffle, so the window stays small.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank", rank().over(Window.partitionBy(*within).orderBy(desc(value_col)))
        )
    else:
        ranked_df = join_null_safe(
            df, rank_distinct_values(df, value_col, within), [*within, value_col]
        )
    return ranked_df.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("long")
    )
