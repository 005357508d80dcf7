"""Customer scoring by recency, frequency and monetary value (RFM).

The two scoring methods use opposite scales. The persisted `scores` give the best customers a 5.
The live report, `compute_current_segments`, gives them a 1 by default, but applies the same segment rules.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    row_number,
    when,
)

from tillroll.functions.money import line_total, total
from tillroll.functions.segments import SCORE_COLUMNS, MAX_SCORE, rfm_segment
from tillroll.operators.orders import to_additive_customer_sales, sum_revenue
from tillroll.operators.quantiles import quantile_bins, rank_bins, tile_bins, with_bins
from tillroll.operators.sales import filter_customer_sales
from tillroll.schemas import RFM_SCORES
from tillroll.sources.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary")

# Sentinel customer ID for guests in sources that were not cleaned on ingestion.
GUEST_ID = "0"


def exclude_guests(fact: DataFrame) -> DataFrame:
    """Filter out guest lines (null or `GUEST_ID` customer ID), which cannot be scored."""
    return fact.filter(col("customer_id") != GUEST_ID)


def metrics(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM metrics per known customer over all valid sales. Future-dated orders make recency negative."""
    customers = (
        to_additive_customer_sales(fact)
        .groupBy("customer_id")
        .agg(
            F.max("date_id").alias("last_order_date"),
            count_distinct("invoice_no").alias("frequency"),
            sum_revenue().alias("monetary"),
        )
    )
    return _with_recency(customers.withColumn("analysis_date", lit(as_of)))


def compute_historical_metrics(fact: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute RFM metrics as of each of `dates`, in a single pass over the sales up to the latest date."""
    dates = sorted(set(dates))
    next_date = coalesce(*(when(col("date_id") <= day, day) for day in dates)).alias(
        "next_date"
    )
    shared_aggregates = [
        F.max("last_order_date").alias("last_order_date"),
        total("monetary").alias("monetary"),
    ]
    # An invoice whose lines span an analysis date counts toward frequency only on its first occurrence.
    first_seen = (
        row_number().over(
            Window.partitionBy("customer_id", "invoice_no").orderBy("next_date")
        )
        == 1
    )
    increments = (
        filter_customer_sales(fact)
        .filter(col("date_id") <= dates[-1])
        .groupBy("customer_id", "invoice_no", next_date)
        .agg(F.max("date_id").alias("last_order_date"), line_total().alias("monetary"))
        .withColumn("first_seen", first_seen)
        .groupBy("customer_id", "next_date")
        .agg(count_if("first_seen").alias("frequency"), *shared_aggregates)
    )
    return _with_recency(
        increments.withColumn("analysis_date", explode(lit(dates)))
        .filter(col("analysis_date") >= col("next_date"))
        .groupBy("customer_id", "analysis_date")
        .agg(F.sum("frequency").alias("frequency"), *shared_aggregates)
    )


def _with_recency(customers: DataFrame) -> DataFrame:
    rfm_metrics = customers.withColumn(
        "recency_days", datediff("analysis_date", "last_order_date")
    )
    return rfm_metrics.select(
        "customer_id", "last_order_date", *MEASURES, "analysis_date"
    )


def score(rfm_metrics: DataFrame) -> DataFrame:
    """Assign RFM scores and segments per analysis date, with 5 as the best score.

    Recency is binned by value quintiles, so equal values get the same score. Frequency and monetary value are
    binned by rank quintiles, with ties broken by customer code.
    """
    bin_specs = {
        "staleness": quantile_bins(col("recency_days")),
        "f_score": rank_bins(col("frequency")),
        "m_score": rank_bins(col("monetary")),
    }
    return (
        with_bins(
            materialize(rfm_metrics),
            bin_specs,
            "customer_id",
            "analysis_date",
            MAX_SCORE,
        )
        .withColumns(
            {
                "customer_code": col("customer_id"),
                "r_score": MAX_SCORE + 1 - col("staleness"),
            }
        )
        .withColumn("rfm_segment", rfm_segment())
        .select(*RFM_SCORES.names)
    )


def scores(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM scores for the analysis date `as_of`, using all sales."""
    return score(metrics(exclude_guests(fact), as_of))


def compute_historical_scores(fact: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute RFM scores for each of `dates`, using the sales up to and including that date."""
    return score(compute_historical_metrics(exclude_guests(fact), dates))


def with_ntile_scores(
    rfm_metrics: DataFrame, higher_is_better: bool = False
) -> DataFrame:
    """Add scores that split customers into five equal-sized buckets. 1 is best unless `higher_is_better` is set."""
    sign = -1 if higher_is_better else 1
    sort_keys = (
        col("recency_days") * sign,
        col("frequency") * -sign,
        col("monetary") * -sign,
    )
    bin_specs = {
        name: tile_bins(sort_key) for name, sort_key in zip(SCORE_COLUMNS, sort_keys)
    }
    return with_bins(
        materialize(rfm_metrics), bin_specs, "customer_id", "analysis_date", MAX_SCORE
    )


def compute_current_segments(
    fact: DataFrame, customers: DataFrame, as_of: date, higher_is_better: bool = False
) -> DataFrame:
    """Build the live segment report. All customers are scored, but only those in the customer dimension are returned.

    By default 1 is best, so inactive, infrequent buyers are labeled Champions. Set `higher_is_better` to give the
    segment names their conventional meaning.
    """
    customer_countries = customers.select("customer_code", "country")
    return (
        with_ntile_scores(metrics(fact, as_of), higher_is_better)
        .join(customer_countries, col("customer_id") == col("customer_code"))
        .select(
            *customer_countries.columns,
            "customer_id",
            "last_order_date",
            *MEASURES,
            *SCORE_COLUMNS
        )
        .withColumn("rfm_segment", rfm_segment())
    )
