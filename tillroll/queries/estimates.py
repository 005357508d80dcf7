"""Approximate counts, quantiles and scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sales import valid_sales, with_category
from tillroll.queries.common import AS_OF, open_warehouse
from tillroll.reports import estimates
from tillroll.sources.tables import read_fact, read_products


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate each country's distinct customers and orders per month, year and overall."""
    with open_warehouse(spark, location).change() as txn:
        txn.replace(
            "daily_sketches", estimates.daily_sketches(read_fact(spark, data_dir))
        )
    return estimates.estimate_distinct_rollup(txn.read("daily_sketches"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active customer counts by category over a rolling 90-day window."""
    sales = with_category(
        valid_sales(read_fact(spark, data_dir)), read_products(spark, data_dir)
    )
    return estimates.estimate_rolling_active_customers(sales, by=["category"])


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute customer RFM scores using approximate quintile boundaries."""
    return estimates.rfm_scores(read_fact(spark, data_dir), as_of)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and country."""
    return estimates.estimate_order_value_quantiles(read_fact(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently ordered products per year, with approximate line counts."""
    return estimates.estimate_best_sellers(read_fact(spark, data_dir))
