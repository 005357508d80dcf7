"""Customer acquisition, retention, country history and cancellation reports.

The data can be skewed, as a single reseller may account for a large share of all lines. To bound partition size,
per-customer windows run over daily or monthly aggregates, or over range-partitioned lines.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    posexplode,
    product,
    sequence,
    struct,
    when,
)

from tillroll.functions.dates import month_labels, truncate_to_month, months_apart
from tillroll.functions.money import ratio
from tillroll.operators.ordering import RANGE_ID_COLUMN, partition_by_range
from tillroll.operators.orders import to_additive_customer_sales
from tillroll.operators.sales import filter_customer_sales, filter_purchases
from tillroll.operators.timeline import fill_missing_periods, look_up
from tillroll.sources.scratch import materialize

ACTIVE_WINDOW_DAYS = 90


def _aggregate_purchase_days(fact: DataFrame) -> DataFrame:
    """Return one row per customer and purchase date, with `n_lines` and the `gap` in days to the next purchase."""
    purchase_days = (
        to_additive_customer_sales(fact)
        .groupBy("customer_id", "date_id")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    next_purchase_date = lead("date_id").over(
        Window.partitionBy("customer_id").orderBy("date_id")
    )
    return purchase_days.withColumn("gap", datediff(next_purchase_date, "date_id"))


def count_new_and_returning(fact: DataFrame, count_lines: bool = True) -> DataFrame:
    """Count new and returning customers per month.

    By the report's convention, every line on a customer's first purchase date counts as a new customer, so
    `returning_customers` can be negative. With `count_lines=False`, each new customer counts once.
    """
    first_purchase_date = F.min("date_id").over(Window.partitionBy("customer_id"))
    new_count = when(
        col("date_id") == first_purchase_date, col("n_lines") if count_lines else 1
    ).otherwise(0)
    monthly_counts = (
        _aggregate_purchase_days(fact)
        .withColumn("new", new_count)
        .groupBy(truncate_to_month("date_id").alias("month"))
        .agg(
            F.sum("new").alias("new_customers"),
            count_distinct("customer_id").alias("total_customers"),
        )
    )
    returning_count = (col("total_customers") - col("new_customers")).alias(
        "returning_customers"
    )
    return monthly_counts.orderBy("month").select(
        *month_labels("month"), "new_customers", returning_count, "total_customers"
    )


def count_lifecycle_stages(fact: DataFrame) -> DataFrame:
    """Count new, retained and reactivated customers per month, plus those who lapsed since the previous month."""
    customer_months = (
        filter_customer_sales(fact)
        .select("customer_id", truncate_to_month("date_id").alias("month"))
        .distinct()
    )
    prev_active_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_counts = materialize(
        customer_months.withColumn("away", months_apart(prev_active_month, "month"))
        .groupBy("month")
        .agg(
            count("*").alias("n_active"),
            count_if(isnull("away")).alias("n_new"),
            count_if(col("away") == 1).alias("n_retained"),
            count_if(col("away") > 1).alias("n_reactivated"),
        )
    )
    return (
        fill_missing_periods(monthly_counts, "month", "month")
        .transform(
            look_up,
            monthly_counts,
            "month",
            [],
            add_months("month", -1),
            active_before="n_active",
        )
        .fillna(0)
        .select(
            *monthly_counts.columns,
            (col("active_before") - col("n_retained")).alias("n_lapsed")
        )
    )


def count_rolling_active_customers(
    fact: DataFrame, lookback_days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Return exact customer counts for each calendar day and for the window of that day plus the prior `lookback_days`.

    Each purchase date starts an active interval that ends at the customer's next purchase or when it leaves the
    window. A customer's intervals never overlap, so summing them avoids a distinct count per day.
    """
    interval_length = least("gap", lit(lookback_days + 1)).alias("length")
    intervals = materialize(
        _aggregate_purchase_days(fact)
        .groupBy("date_id", interval_length)
        .agg(count("*").alias("customers"))
    )
    rolling_counts = (
        intervals.select(
            "*", explode(sequence(lit(0), col("length") - 1)).alias("elapsed")
        )
        .groupBy(date_add("date_id", "elapsed").alias("date_id"))
        .agg(F.sum("customers").alias("active_customers"))
    )
    daily_counts = intervals.groupBy("date_id").agg(
        F.sum("customers").alias("customers_today")
    )
    return (
        fill_missing_periods(daily_counts, "date_id", "day")
        .join(rolling_counts, "date_id", "left")
        .fillna(0)
    )


def compute_purchase_intervals(fact: DataFrame, as_of: date) -> DataFrame:
    """Summarize each repeat customer's gaps between purchase dates, including the ratio of recency to median gap."""
    return (
        _aggregate_purchase_days(fact)
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_days"),
            min_by("gap", "date_id").alias("first_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            datediff(lit(as_of), F.max("date_id")).alias("recency_days"),
        )
        .filter(col("n_days") > 1)
        .withColumn("overdue_ratio", ratio("recency_days", "median_gap"))
    )


def compute_repeat_purchase_curve(fact: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of each monthly cohort (`repeat_share`) that purchases again within each number of `days`.

    Uses the Kaplan-Meier estimator: customers with no repeat purchase by `as_of` are right-censored, which avoids
    bias against recent cohorts. Only durations with at least one repeat purchase have a row.
    """
    customers = (
        _aggregate_purchase_days(fact.filter(col("date_id") <= as_of))
        .groupBy("customer_id")
        .agg(
            F.min("date_id").alias("first_day"),
            min_by("gap", "date_id").alias("first_gap"),
        )
    )
    duration = coalesce("first_gap", datediff(lit(as_of), "first_day")).alias("days")
    cohort_window = Window.partitionBy("cohort_month")
    conditional_survival = 1 - ratio("n_returned", "n_waiting")
    return (
        customers.groupBy(
            truncate_to_month("first_day").alias("cohort_month"), duration
        )
        .agg(count("*").alias("n_customers"), count("first_gap").alias("n_returned"))
        .withColumn(
            "n_waiting", F.sum("n_customers").over(cohort_window.orderBy(desc("days")))
        )
        .filter(col("n_returned") > 0)
        .withColumn(
            "repeat_share",
            1 - product(conditional_survival).over(cohort_window.orderBy("days")),
        )
        .select("cohort_month", "days", "n_waiting", "n_returned", "repeat_share")
    )


def build_country_history(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of a customer's consecutive lines from the same country."""
    runs = materialize(_find_country_runs(fact))
    range_summaries = runs.groupBy("customer_id", RANGE_ID_COLUMN).agg(
        min_by("country", "stretch").alias("opening"),
        max_by("country", "stretch").alias("closing"),
        count("*").alias("stretches"),
    )
    # A range's first run does not start a new version if the previous range ended with the same country.
    customer_window = Window.partitionBy("customer_id").orderBy(RANGE_ID_COLUMN)
    is_continuation = (
        col("opening").eqNullSafe(lag("closing").over(customer_window)).cast("int")
    )
    offsets = range_summaries.withColumn(
        "started", col("stretches") - is_continuation
    ).select(
        "customer_id",
        RANGE_ID_COLUMN,
        (F.sum("started").over(customer_window) - col("stretches")).alias("offset"),
    )
    # Emit each run twice: once for its own version and once to set the previous version's `valid_to`.
    version = col("offset") + col("stretch")
    is_own_version = col("role") == 0
    return (
        runs.join(offsets, ["customer_id", RANGE_ID_COLUMN])
        .select("*", posexplode(array(version, version - 1)).alias("role", "version"))
        .filter(col("version") > 0)
        .groupBy("customer_id", "version")
        .agg(
            F.max(when(is_own_version, col("country"))).alias("country"),
            F.min(when(is_own_version, col("first_day"))).alias("valid_from"),
            F.min(when(~is_own_version, col("first_day"))).alias("valid_to"),
            F.sum(when(is_own_version, col("n_lines"))).alias("n_lines"),
        )
    )


def _find_country_runs(fact: DataFrame) -> DataFrame:
    """Number the runs of consecutive same-country lines per customer and range. A run may continue in the next range."""
    sort_columns = ["date_id", "sale_id"]
    lines = partition_by_range(
        fact.select("customer_id", "country", *sort_columns).dropna(),
        ["customer_id", *sort_columns],
    )
    range_window = Window.partitionBy("customer_id", RANGE_ID_COLUMN).orderBy(
        *sort_columns
    )
    return (
        lines.withColumn(
            "moved", ~col("country").eqNullSafe(lag("country").over(range_window))
        )
        .withColumn(
            "stretch",
            count_if("moved").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("customer_id", RANGE_ID_COLUMN, "stretch", "country")
        .agg(F.min("date_id").alias("first_day"), count("*").alias("n_lines"))
    )


def match_cancellations(fact: DataFrame) -> DataFrame:
    """As-of join each cancelled line to the customer's latest purchase of the product on or before that date."""
    join_keys = ["customer_id", "product_id"]
    cancellations = materialize(
        fact.filter("is_cancelled").select(*join_keys, "date_id", "sale_id", "quantity")
    )
    purchase_struct = struct(col("date_id").alias("day"), "sale_id", "quantity").alias(
        "purchase"
    )
    purchases = (
        filter_purchases(fact)
        .join(cancellations, join_keys, "left_semi")
        .select(*join_keys, "date_id", purchase_struct)
    )
    cancellation_dates = cancellations.select(*join_keys, "date_id").dropna()
    latest_purchases = (
        purchases.unionByName(cancellation_dates, allowMissingColumns=True)
        .groupBy(*join_keys, "date_id")
        .agg(F.max("purchase").alias("purchase"))
        .withColumn(
            "purchase",
            F.max("purchase").over(Window.partitionBy(*join_keys).orderBy("date_id")),
        )
    )
    return cancellations.join(
        materialize(latest_purchases), [*join_keys, "date_id"], "left"
    ).select(
        "sale_id",
        col("purchase.sale_id").alias("purchase_sale_id"),
        datediff("date_id", "purchase.day").alias("days_to_cancel"),
        (F.abs(col("quantity").cast("long")) > col("purchase.quantity")).alias(
            "exceeds_purchase"
        ),
    )
