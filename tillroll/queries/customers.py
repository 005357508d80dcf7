"""Cohort and customer behaviour queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.common import AS_OF
from tillroll.reports import cohorts, customers
from tillroll.sources.tables import read_fact


def customer_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning customers per month, treating lines on the first purchase date as new."""
    return customers.count_new_and_returning(read_fact(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each known customer to a cohort by first purchase month."""
    return cohorts.assign_customer_cohorts(read_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each monthly cohort that purchases in each subsequent month."""
    return cohorts.compute_retention(read_fact(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention to one row per cohort and one column per elapsed month, covering four years."""
    return cohorts.build_retention_matrix(read_fact(spark, data_dir))


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's lifetime revenue, lifetime value per customer and order metrics."""
    return cohorts.compute_lifetime_value(read_fact(spark, data_dir))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer by cohort and elapsed month."""
    return cohorts.compute_revenue_curve(read_fact(spark, data_dir))


def active_customers_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily active customer counts over a rolling 90-day window."""
    return customers.count_rolling_active_customers(read_fact(spark, data_dir))


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return customers.count_lifecycle_stages(read_fact(spark, data_dir))


def purchase_intervals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each repeat customer's purchase intervals and how overdue their next purchase is."""
    return customers.compute_purchase_intervals(read_fact(spark, data_dir), as_of)


def repeat_purchase_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each cohort's time-to-second-purchase curve, accounting for right-censored customers."""
    return customers.compute_repeat_purchase_curve(read_fact(spark, data_dir), as_of)


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's country history with effective dates. The dimension keeps only the first country."""
    return customers.build_country_history(read_fact(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the purchase it most likely reverses."""
    return customers.match_cancellations(read_fact(spark, data_dir))
