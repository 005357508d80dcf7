"""Revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.common import AS_OF
from tillroll.reports import revenue
from tillroll.sources.tables import read_fact, read_products


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, customer count and average basket value for each day with sales."""
    return revenue.compute_daily_revenue(read_fact(spark, data_dir))


def latest_sales_days(
    spark: SparkSession, data_dir: str, n_days: int = 365
) -> DataFrame:
    """Return the latest `n_days` rows of `revenue_daily`. The limit counts days with sales, not calendar days."""
    return revenue_daily(spark, data_dir).limit(n_days)


def revenue_monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue with the same month of the latest prior year that had sales in that month."""
    return revenue.compute_monthly_revenue(read_fact(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Summarize all-time revenue, orders, customers and products in a single row."""
    return revenue.build_kpi_summary(read_fact(spark, data_dir), as_of)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly totals of the summary, cohort, product and net revenue reports."""
    return revenue.build_reconciliation(
        read_fact(spark, data_dir), read_products(spark, data_dir)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's year-over-year revenue change into new product, lost product, volume and price effects."""
    return revenue.build_revenue_bridge(read_fact(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a category's revenue was more than double or less than half its weekday baseline."""
    return revenue.detect_anomalies(
        read_fact(spark, data_dir), read_products(spark, data_dir)
    )
