"""Shuffles whose partition count scales with the input size.

An aggregation holds all of a task's groups in memory. When the grouping keys are nearly unique, this takes ten or more
times the compressed size that Spark uses to split scans and coalesce shuffle partitions. Such data is therefore
repartitioned before aggregation with an explicit partition count, which adaptive query execution does not coalesce.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from tillroll.session import session_settings
from tillroll.sources.scratch import materialize

# About half a million fact rows when stored as Parquet.
STORED_BYTES_PER_TASK = 6 * 2**20

TASK_ID_COLUMN = "_task"

# Multiples of `STORED_BYTES_PER_TASK`. As with Spark's defaults, an input split holds up to 32 small files.
_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2,
    "spark.sql.files.openCostInBytes": 2 / 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2,
}
_SKEW_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_MAX_SKEW = 1.5
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_task_count(rows: DataFrame, weight: float = 1) -> int:
    """Estimate the task count: `weight` tasks per `STORED_BYTES_PER_TASK` of source data, and at least one per core."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    # Spark reports Long.MaxValue for a source of unknown size.
    if n_bytes >= 2**63 - 1:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(weight * n_bytes / STORED_BYTES_PER_TASK),
    )


def repartition_by_keys(
    rows: DataFrame, *keys: Column | str, weight: float = 1
) -> DataFrame:
    """Hash-partition by `keys` into partitions of bounded size.

    Aggregations whose grouping columns include `keys` need no further shuffle.
    """
    return rows.repartition(estimate_task_count(rows, weight), *keys)


def repartition_bounded(rows: DataFrame, *colocate_by: Column | str) -> DataFrame:
    """Repartition into tasks of bounded size for partial aggregation, adding the task id as `TASK_ID_COLUMN`.

    Rows with the same input partition and `colocate_by` values stay together. A hot key keeps its existing spread.
    """
    n_tasks = estimate_task_count(rows)
    task_id = pmod(F.hash(spark_partition_id(), *colocate_by), lit(n_tasks))
    return rows.withColumn(TASK_ID_COLUMN, task_id).repartitionById(
        n_tasks, TASK_ID_COLUMN
    )


def limit_task_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits the size of scan and implicit shuffle tasks in jobs over `rows`.

    A task that writes to over 200 shuffle partitions sorts its whole output first, which takes gigabytes at the default
    split size. A split cannot be smaller than a row group, however. Join partitions skewed by a hot key, such as a best
    seller, are split to the same size; by default they are not split below 256 MB. Stricter settings are preserved.
    """
    spark = rows.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    byte_limits = {
        key: math.ceil(factor * STORED_BYTES_PER_TASK)
        for key, factor in _SIZE_SETTINGS.items()
    }
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), limit)
        for key, limit in byte_limits.items()
    }
    configured_partitions = spark.conf.get(_PARTITIONS_SETTING, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings[_PARTITIONS_SETTING] = max(
        int(configured_partitions), estimate_task_count(rows)
    )
    settings[_SKEW_SETTING] = min(float(spark.conf.get(_SKEW_SETTING)), _MAX_SKEW)
    return session_settings(spark, {key: str(value) for key, value in settings.items()})


def materialize_bounded(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` with `limit_task_size` applied."""
    with limit_task_size(rows):
        return materialize(rows)
