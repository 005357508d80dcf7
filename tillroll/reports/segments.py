"""Reports on the customer segments assigned by RFM scoring."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from tillroll.functions.money import zero_if_null, ratio, total
from tillroll.functions.segments import CHAMPIONS
from tillroll.operators.joins import join_customers
from tillroll.operators.levels import aggregate_by_level
from tillroll.operators.sales import valid_sales, with_category
from tillroll.operators.tasks import materialize_bounded
from tillroll.reports.measures import get_distinct_count_columns
from tillroll.reports.rfm import compute_historical_scores
from tillroll.sources.scratch import materialize

NEW_SEGMENT = "New"
GUEST_SEGMENT = "Guest"


def apply_segments(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Update the customer dimension's segments from one score snapshot. Unscored customers keep their segment."""
    scored = customers.join(
        scores.select("customer_code", "rfm_segment"), "customer_code", "left"
    )
    return scored.withColumn("segment", coalesce("rfm_segment", "segment")).select(
        *customers.columns
    )


def count_customers_by_segment(scores: DataFrame) -> DataFrame:
    """Count customers per segment, largest segment first."""
    counts = scores.groupBy("rfm_segment").agg(count("*").alias("n_customers"))
    return counts.orderBy(desc("n_customers"), "rfm_segment")


def compute_distribution(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer count and monetary value per segment and customer country, largest segment first."""
    totals = (
        scores.join(
            customers.select("customer_code", "country"), "customer_code", "left"
        )
        .groupBy("rfm_segment", "country")
        .agg(count("*").alias("n_customers"), total("monetary").alias("monetary"))
    )
    return totals.select(
        "rfm_segment",
        "country",
        "n_customers",
        ratio(
            "n_customers", F.sum("n_customers").over(Window.partitionBy("country"))
        ).alias("customer_share"),
        "monetary",
        F.sum("n_customers")
        .over(Window.partitionBy("rfm_segment"))
        .alias("segment_customers"),
    ).orderBy(desc("segment_customers"), "rfm_segment", "country")


def summarize_champions(scores: DataFrame) -> DataFrame:
    """Compute the count, share and monetary value of Champions per analysis date."""
    is_champion = col("rfm_segment") == CHAMPIONS
    return scores.groupBy("analysis_date").agg(
        count("*").alias("n_customers"),
        count_if(is_champion).alias("champion_count"),
        ratio(count_if(is_champion), count("*")).alias("champion_share"),
        total(when(is_champion, col("monetary"))).alias("champion_monetary"),
    )


def compute_migration(fact: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the customer count and change in monetary value for each segment transition between two dates."""
    is_start = col("analysis_date") == start_date
    is_end = col("analysis_date") == end_date
    start_value, end_value = (
        zero_if_null(total(when(on_date, col("monetary"))))
        for on_date in (is_start, is_end)
    )
    transitions = (
        compute_historical_scores(fact, [start_date, end_date])
        .groupBy("customer_code")
        .agg(
            coalesce(F.max(when(is_start, col("rfm_segment"))), lit(NEW_SEGMENT)).alias(
                "from_segment"
            ),
            F.max(when(is_end, col("rfm_segment"))).alias("to_segment"),
            (end_value - start_value).alias("change"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("n_customers"), total("change").alias("monetary_change"))
    )
    share = ratio(
        "n_customers", F.sum("n_customers").over(Window.partitionBy("from_segment"))
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "n_customers",
        share.alias("share"),
        "monetary_change",
    )


def compute_category_revenue(
    fact: DataFrame, products: DataFrame, scores: DataFrame
) -> DataFrame:
    """Aggregate sales by segment and product category. Unscored customers count as guests."""
    # Materialize so that adaptive query execution can broadcast the segments or split skewed join partitions.
    segments = materialize(scores.select("customer_code", "rfm_segment"))
    sales = join_customers(with_category(valid_sales(fact), products), segments)
    group_key = struct(
        coalesce("rfm_segment", lit(GUEST_SEGMENT)).alias("rfm_segment"), "category"
    )
    totals = aggregate_by_level(
        sales,
        group_key,
        [lambda key: key],
        get_distinct_count_columns(["order_count", "unique_customers"]),
    )
    share = ratio("revenue", F.sum("revenue").over(Window.partitionBy("rfm_segment")))
    return materialize_bounded(totals).withColumn("revenue_share", share)
