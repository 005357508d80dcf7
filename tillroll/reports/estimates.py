"""Approximate aggregations using mergeable sketches, for when an exact result is not worth the shuffle cost."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from tillroll.functions.dates import truncate_to_month, period_start
from tillroll.functions.money import line_total
from tillroll.functions.segments import MAX_SCORE, rfm_segment
from tillroll.operators.sales import filter_purchases, valid_sales
from tillroll.operators.timeline import fill_missing_periods
from tillroll.reports import rfm
from tillroll.reports.customers import ACTIVE_WINDOW_DAYS
from tillroll.sources.scratch import materialize

# 2**13 HyperLogLog registers take at most 8 KB and give a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many products bounds the error of each line count to 0.04% of all lines.
MAX_TRACKED_PRODUCTS = 10_000

_MERGE_BRANCHES = 512


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings, which are valid values here.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )


def daily_sketches(fact: DataFrame) -> DataFrame:
    """Build HLL sketches of `customers` and `orders` per day and country."""
    grouped_sales = valid_sales(fact).groupBy("date_id", "country")
    return grouped_sales.agg(
        _build_hll_sketch("customer_id").alias("customers"),
        _build_hll_sketch("invoice_no").alias("orders"),
    )


def estimate_distinct_rollup(
    sketches: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Merge `daily_sketches` to estimate distinct customers and orders per country, at each grain and for `all` time."""
    start_by_grain = {grain: period_start("date_id", grain) for grain in grains} | {
        "all": lit(None).cast("date")
    }
    period_map = map_from_arrays(
        lit(list(start_by_grain)), array(*start_by_grain.values())
    )
    return (
        sketches.select("*", explode(period_map).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "country")
        .agg(
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def estimate_rolling_active_customers(
    sales: DataFrame, by: Sequence[str], lookback_days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct known customers per group over each day and the prior `lookback_days`. Zero counts are omitted.

    Dates are split into blocks the size of the rolling window. Each window is then a suffix of one block plus a
    prefix of the next, so two cumulative sketch unions replace one union per day in the window.
    """
    customer_sales = sales.filter(col("customer_id").isNotNull())
    sketches = materialize(
        customer_sales.groupBy("date_id", *by).agg(
            _build_hll_sketch("customer_id").alias("sketch")
        )
    )
    series_window = Window.partitionBy(*by).orderBy("date_id")
    block_window = Window.partitionBy(*by, "block")
    sketch_union = hll_union_agg("sketch", allowDifferentLgConfigK=True)
    cumulative_sketches = (
        fill_missing_periods(sketches, "date_id", "day", by)
        .withColumn(
            "block", floor((row_number().over(series_window) - 1) / (lookback_days + 1))
        )
        .withColumn(
            "since_block_start", sketch_union.over(block_window.orderBy("date_id"))
        )
        .withColumn(
            "until_block_end", sketch_union.over(block_window.orderBy(desc("date_id")))
        )
    )
    suffix_sketch = coalesce(
        lag("until_block_end", lookback_days).over(series_window), "since_block_start"
    )
    estimate = hll_sketch_estimate(
        hll_union("since_block_start", suffix_sketch, allowDifferentLgConfigK=True)
    )
    return cumulative_sketches.select(
        "date_id", *by, estimate.alias("approx_active")
    ).filter(col("approx_active") > 0)


def rfm_scores(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries to avoid a sort. Ties always get the same score."""
    metrics = materialize(rfm.metrics(rfm.exclude_guests(fact), as_of))
    measure_columns = [
        coalesce(col(name).cast("double"), lit(float("-inf"))) for name in rfm.MEASURES
    ]
    probabilities = [i / MAX_SCORE for i in range(1, MAX_SCORE)]
    measure_boundaries = metrics.agg(
        *(
            percentile_approx(column, probabilities, QUANTILE_ACCURACY)
            for column in measure_columns
        )
    ).first()

    def assign_quintile(column: Column, boundaries: list[float] | None) -> Column:
        return sum(
            ((column > boundary).cast("int") for boundary in boundaries or ()), lit(1)
        )

    recency_bin, frequency_bin, monetary_bin = map(
        assign_quintile, measure_columns, measure_boundaries
    )
    return (
        metrics.select(col("customer_id").alias("customer_code"), *rfm.MEASURES)
        .withColumns(
            {
                "r_score": MAX_SCORE + 1 - recency_bin,
                "f_score": frequency_bin,
                "m_score": monetary_bin,
            }
        )
        .withColumn("rfm_segment", rfm_segment())
    )


def estimate_order_value_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the order count and approximate order value percentiles per month and country."""
    orders = (
        valid_sales(fact)
        .filter(col("quantity").isNotNull())
        .groupBy(truncate_to_month("date_id").alias("month"), "country", "invoice_no")
        .agg(line_total().alias("value"))
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    # The sketch stores doubles, so clamp to keep rounding errors from pushing a result outside the observed range.
    clamped_quantiles = (
        least(greatest(quantiles[i], F.min("value")), F.max("value"))
        for i in range(len(percentiles))
    )
    percentile_columns = (
        quantile.alias(f"p{percentile}")
        for quantile, percentile in zip(clamped_quantiles, percentiles)
    )
    return orders.groupBy("month", "country").agg(
        count("*").alias("n_orders"), *percentile_columns
    )


def estimate_best_sellers(fact: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return products with at least `min_share` of each year's purchase lines, estimated by a frequent-items sketch."""
    max_items_tracked = lit(MAX_TRACKED_PRODUCTS)
    partial_sketch = call_function(
        "approx_top_k_accumulate", "product_id", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    return (
        filter_purchases(fact)
        # Merge the per-partition sketches in two stages so that no single task reads all of a year's sketches.
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy(year("date_id").alias("year"), "branch")
        .agg(partial_sketch.alias("sketch"), count("*").alias("lines"))
        .groupBy("year")
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("year_lines"))
        .withColumn(
            "products",
            call_function("approx_top_k_estimate", "sketch", max_items_tracked),
        )
        .select(
            "year", inline("products").alias("product_id", "approx_lines"), "year_lines"
        )
        .filter(col("approx_lines") >= col("year_lines") * min_share)
    )
