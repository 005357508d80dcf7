"""Aggregate revenue and exact distinct counts at multiple grouping levels at once.

GROUPING SETS would shuffle every line once per level and count. Instead, lines are pre-aggregated to the finest grain
per counted member (such as an invoice or customer). Once partitioned by member, they roll up to coarser levels without
another shuffle. A member never has more groups than the report has rows, regardless of its line count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from tillroll.functions.dates import period_start
from tillroll.functions.money import amount_parts, line_total, sum_amount_parts
from tillroll.operators.tasks import (
    TASK_ID_COLUMN,
    repartition_bounded,
    repartition_by_keys,
)

# Maps a finest-grain key to the struct of grouping columns for one level.
Level = Callable[[Column], Column]

_MEMBER_KEYS = ["_count", "_member"]
_REVENUE_PART_COLUMNS = ["_units", "_fractions"]


def aggregate_by_level(
    sales: DataFrame,
    base_key: Column,
    levels: Sequence[Level],
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `revenue` and the distinct `counts`, grouped by `by` and each level's grouping columns.

    Sales are scanned once. Revenue is carried only on the rows of the first count, including its null member.
    """
    members = [member.cast("string") for member in counts.values()]
    revenue_parts = [
        part.alias(name) for name, part in zip(_REVENUE_PART_COLUMNS, amount_parts())
    ]
    sums = [F.sum(name).alias(name) for name in _REVENUE_PART_COLUMNS]
    level_key = explode(array(*(level(col("_finest")) for level in levels)))
    lines = sales.select(
        *by,
        base_key.alias("_finest"),
        struct(*members).alias("_members"),
        *revenue_parts
    )
    if counts:
        members = [
            col("_members")[name] for name in lines.schema["_members"].dataType.names
        ]
        base_agg = (
            repartition_bounded(lines, members[0])
            .select("*", posexplode(array(*members)).alias(*_MEMBER_KEYS))
            .withColumns(
                {
                    name: when(col("_count") == 0, col(name))
                    for name in _REVENUE_PART_COLUMNS
                }
            )
            .groupBy(TASK_ID_COLUMN, *by, *_MEMBER_KEYS, "_finest")
            .agg(*sums)
        )
        # The number of groups per task grows with the number of levels.
        by_member = repartition_by_keys(
            base_agg.drop(TASK_ID_COLUMN),
            *by,
            *_MEMBER_KEYS,
            weight=max(1, len(levels) / 2)
        )
        rollup = (
            by_member.withColumn("_cell", level_key)
            .groupBy(*by, *_MEMBER_KEYS, "_cell")
            .agg(*sums)
        )
    else:
        rollup = lines.groupBy(*by, "_finest").agg(*sums).withColumn("_cell", level_key)
    keys = [
        col("_cell")[field.name].alias(field.name)
        for field in rollup.schema["_cell"].dataType
    ]
    count_inputs = (
        when(col("_count") == index, col("_member")) for index in range(len(counts))
    )
    count_aggs = (
        count(member).alias(name) for name, member in zip(counts, count_inputs)
    )
    return rollup.groupBy(*keys, *by).agg(
        sum_amount_parts(*map(col, _REVENUE_PART_COLUMNS)).alias("revenue"), *count_aggs
    )


def aggregate_by_grain(
    sales: DataFrame,
    grains: Sequence[str],
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `revenue` and the distinct `counts` per `grain`, `period_start` and `by`, for periods with sales."""
    if len(grains) == 1:
        keys = lit(grains[0]).alias("grain"), period_start("date_id", grains[0]).alias(
            "period_start"
        )
        count_aggs = (
            count_distinct(member).alias(name) for name, member in counts.items()
        )
        return sales.groupBy(*keys, *by).agg(line_total().alias("revenue"), *count_aggs)

    def make_level(grain: str) -> Level:
        return lambda day: struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )

    return aggregate_by_level(
        sales, col("date_id"), [make_level(grain) for grain in grains], counts, by
    )
