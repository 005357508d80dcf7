"""RFM scoring and customer segmentation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.functions.segments import SCORE_COLUMNS
from tillroll.operators import quantiles
from tillroll.operators.tasks import limit_task_size
from tillroll.plans.scoring import (
    backfill_scores,
    get_previous_month_ends,
    score_customers,
)
from tillroll.queries.common import AS_OF, open_warehouse
from tillroll.reports import rfm, segments
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_customers, read_fact, read_products
from tillroll.sources.warehouse import Snapshot


def rfm_metrics(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute recency, frequency and monetary value for each known customer."""
    return rfm.metrics(read_fact(spark, data_dir), as_of)


def _bin_customers(
    metrics: DataFrame, measure: str, binning: quantiles.Binning
) -> DataFrame:
    customers = materialize(metrics.select("customer_id", measure, "analysis_date"))
    return quantiles.with_bins(
        customers, {"bin": binning}, "customer_id", "analysis_date"
    ).drop("analysis_date")


def quantile_bins(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Assign each customer a recency quintile, where 1 is the most recent. Ties share a quintile."""
    return _bin_customers(
        rfm_metrics(spark, data_dir, as_of),
        "recency_days",
        quantiles.quantile_bins(col("recency_days")),
    )


def rank_bins(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Assign each customer a frequency quintile by rank, where 1 is the least frequent. Ties may be split."""
    return _bin_customers(
        rfm_metrics(spark, data_dir, as_of),
        "frequency",
        quantiles.rank_bins(col("frequency")),
    )


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each customer's RFM scores (5 is best) and segment without writing them to the warehouse."""
    return rfm.scores(read_fact(spark, data_dir), as_of)


def rfm_segment_rules(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each observed score combination with its assigned segment and customer count."""
    return (
        rfm_scores(spark, data_dir, as_of)
        .groupBy(*SCORE_COLUMNS, "rfm_segment")
        .agg(count("*").alias("n_customers"))
    )


def rfm_ntile_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score customers using five equal-sized buckets (1 is best)."""
    return rfm.with_ntile_scores(rfm_metrics(spark, data_dir, as_of))


def rfm_current(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the live segment report. Its score scale is reversed relative to the stored scores."""
    return rfm.compute_current_segments(
        read_fact(spark, data_dir), read_customers(spark, data_dir), as_of
    )


def _score_and_store(
    spark: SparkSession, data_dir: str, location: str | None, as_of: date
) -> Snapshot:
    warehouse = open_warehouse(
        spark, location, dim_customer=read_customers(spark, data_dir)
    )
    with warehouse.change() as transaction:
        score_customers(transaction, read_fact(spark, data_dir), as_of)
    return warehouse.snapshot()


def rfm_scoring(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Score the customers, store the dated snapshot, update their segments, and return the snapshot."""
    return _score_and_store(spark, data_dir, location, as_of).read(
        "rfm_scores", [as_of.isoformat()]
    )


def apply_customer_segments(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Score the customers and return the stored customer dimension with updated segments."""
    return _score_and_store(spark, data_dir, location, as_of).read("dim_customer")


def rfm_snapshot_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Backfill scores for the last twelve month ends and return the Champions summary for each."""
    warehouse = open_warehouse(spark, location)
    month_ends = get_previous_month_ends(as_of, 12)
    backfill_scores(warehouse, read_fact(spark, data_dir), month_ends)
    return segments.summarize_champions(
        warehouse.read("rfm_scores").filter(col("analysis_date").isin(month_ends))
    )


def champion_count(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the customers in the Champions segment."""
    return segments.summarize_champions(rfm_scores(spark, data_dir, as_of)).select(
        "analysis_date", "champion_count"
    )


def champion_share(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the share of scored customers in the Champions segment."""
    return segments.summarize_champions(rfm_scores(spark, data_dir, as_of)).select(
        "analysis_date", "champion_share"
    )


def segment_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return customer count and value by segment and home country."""
    return segments.compute_distribution(
        rfm_scores(spark, data_dir, as_of), read_customers(spark, data_dir)
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    start_date: date = AS_OF.replace(year=AS_OF.year - 1),
    end_date: date = AS_OF,
) -> DataFrame:
    """Report customer migration between segments from `start_date` to `end_date`, one year apart by default."""
    return segments.compute_migration(read_fact(spark, data_dir), start_date, end_date)


def segment_category_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return revenue, order count and customer count by segment and product category."""
    fact = read_fact(spark, data_dir)
    with limit_task_size(fact):
        scores = rfm.scores(fact, as_of)
    return segments.compute_category_revenue(
        fact, read_products(spark, data_dir), scores
    )
