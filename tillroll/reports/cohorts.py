"""Monthly cohorts: customers grouped by the month of their first non-cancelled purchase.

Lines are aggregated to one row per customer and month before any window function, so the number of months bounds
the window partition size even for heavily skewed customers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import truncate_to_month, months_apart
from tillroll.functions.money import zero_if_null, rounded_ratio, total, whole_quotient
from tillroll.operators.orders import to_additive_customer_sales, sum_revenue
from tillroll.operators.timeline import fill_missing_periods
from tillroll.sources.scratch import materialize

_PERCENT_TYPE = DecimalType(4, 1)


def _members(fact: DataFrame) -> DataFrame:
    return (
        to_additive_customer_sales(fact)
        .groupBy("customer_id")
        .agg(
            truncate_to_month(F.min("date_id")).alias("cohort_month"),
            sum_revenue().alias("revenue"),
            F.sum("priced_lines").alias("priced_lines"),
        )
    )


def _aggregate_cohort_activity(fact: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue per cohort for each month with purchases."""
    return (
        to_additive_customer_sales(fact)
        .groupBy("customer_id", truncate_to_month("date_id").alias("activity_month"))
        .agg(sum_revenue().alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("activity_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )


def _with_cohort_age_and_size(activity: DataFrame) -> DataFrame:
    # All members are active in the cohort's first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumns(
        {
            "month_number": months_apart("cohort_month", "activity_month"),
            "cohort_size": cohort_size,
        }
    )


def assign_customer_cohorts(fact: DataFrame) -> DataFrame:
    """Return the `cohort_month` of each known customer."""
    return _members(fact).select("customer_id", "cohort_month")


def compute_retention(fact: DataFrame) -> DataFrame:
    """Compute the percentage of each cohort that purchases in each month. Months without purchases are omitted."""
    retention_rate = rounded_ratio(
        col("active_customers") * 100, "cohort_size", _PERCENT_TYPE
    )
    return (
        _with_cohort_age_and_size(_aggregate_cohort_activity(fact))
        .select(
            "cohort_month",
            "activity_month",
            "month_number",
            "active_customers",
            "cohort_size",
        )
        .withColumn("retention_rate", retention_rate)
        .orderBy("cohort_month", "activity_month")
    )


def build_retention_matrix(fact: DataFrame, months: int = 48) -> DataFrame:
    """Pivot retention rates to one row per cohort, with columns `m0`, `m1`, ... for cohort age in months."""
    rates = (
        when(col("month_number") == age, col("retention_rate")) for age in range(months)
    )
    pivot_columns = (F.max(rate).alias(f"m{age}") for age, rate in enumerate(rates))
    return (
        compute_retention(fact)
        .groupBy("cohort_month", "cohort_size")
        .agg(*pivot_columns)
        .orderBy("cohort_month")
    )


def compute_lifetime_value(fact: DataFrame, per_order: bool = False) -> DataFrame:
    """Compute each cohort's total revenue, average customer lifetime value and order metrics.

    By the report's convention, `avg_order_value` is a mean per line and `avg_orders_per_customer` is truncated to
    an integer. With `per_order=True`, the mean is per order and the ratio is not truncated.
    """
    # Materialize so that adaptive query execution can broadcast the members or split skewed join partitions.
    members = materialize(_members(fact))
    order_counts = (
        to_additive_customer_sales(fact)
        .select("customer_id", "invoice_no")
        .distinct()
        .join(members.select("customer_id", "cohort_month"), "customer_id")
        .groupBy("cohort_month")
        .agg(count_distinct("invoice_no").alias("orders"))
    )
    cohort_totals = members.groupBy("cohort_month").agg(
        count("*").alias("nb_customers"),
        total("revenue").alias("total_revenue"),
        F.sum("priced_lines").alias("lines"),
    )
    divide = rounded_ratio if per_order else whole_quotient
    return (
        cohort_totals.join(order_counts, "cohort_month")
        .select(
            "cohort_month",
            "nb_customers",
            "total_revenue",
            rounded_ratio("total_revenue", "nb_customers").alias("avg_ltv"),
            rounded_ratio("total_revenue", "orders" if per_order else "lines").alias(
                "avg_order_value"
            ),
            divide("orders", "nb_customers").alias("avg_orders_per_customer"),
        )
        .orderBy("cohort_month")
    )


def compute_revenue_curve(fact: DataFrame) -> DataFrame:
    """Compute cumulative revenue per customer by cohort and age, so cohorts can be compared at the same age."""
    activity = fill_missing_periods(
        materialize(_aggregate_cohort_activity(fact)),
        "activity_month",
        "month",
        by=["cohort_month"],
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_number")
    return (
        _with_cohort_age_and_size(
            activity.filter(col("activity_month") >= col("cohort_month"))
        )
        .select(
            "cohort_month",
            "month_number",
            "cohort_size",
            zero_if_null("revenue").alias("revenue"),
        )
        .withColumn(
            "cumulative_revenue", zero_if_null(F.sum("revenue").over(cumulative_window))
        )
        .withColumn(
            "cumulative_ltv", rounded_ratio("cumulative_revenue", "cohort_size")
        )
    )
