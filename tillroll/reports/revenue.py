"""Revenue reports: daily and monthly totals, KPI summary, reconciliation, revenue bridge and anomaly detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    weekday,
    when,
    year,
)

from tillroll.functions.dates import month_labels, month_name, truncate_to_month
from tillroll.functions.money import line_total, zero_if_null, rounded_ratio, total
from tillroll.operators.orders import to_additive_sales, sum_revenue
from tillroll.operators.sales import (
    with_line_amount,
    filter_purchases,
    valid_sales,
    with_category,
)
from tillroll.operators.timeline import fill_missing_periods
from tillroll.schemas import AMOUNT
from tillroll.sources.scratch import materialize


def daily_aggregates() -> list[Column]:
    """Return the daily revenue, order count and known customer count aggregates over `to_additive_sales` rows."""
    return [
        sum_revenue().alias("ca_day"),
        count_distinct("invoice_no").alias("nb_orders"),
        count_distinct("customer_id").alias("nb_customers"),
    ]


def compute_daily_revenue(fact: DataFrame) -> DataFrame:
    """Compute revenue, orders, customers and average basket value for each day with sales, newest first."""
    daily_totals = to_additive_sales(fact).groupBy("date_id").agg(*daily_aggregates())
    return daily_totals.select(
        "date_id",
        month_name("date_id").alias("month_name"),
        year("date_id").alias("year"),
        "ca_day",
        "nb_orders",
        "nb_customers",
        rounded_ratio("ca_day", "nb_orders").alias("avg_basket"),
    ).orderBy(desc("date_id"))


def compute_monthly_revenue(fact: DataFrame, strict_year: bool = False) -> DataFrame:
    """Compare each month's revenue with the same month of the latest earlier year that had sales in that month.

    If `strict_year` is set, compare only with the immediately preceding year.
    """
    monthly_totals = (
        to_additive_sales(fact)
        .groupBy(truncate_to_month("date_id").alias("month"))
        .agg(sum_revenue().alias("ca_month"))
    )
    same_month_window = Window.partitionBy("month_number").orderBy("year")
    prev_revenue = lag("ca_month").over(same_month_window)
    if strict_year:
        prev_revenue = when(
            lag("year").over(same_month_window) == col("year") - 1, prev_revenue
        )
    change = col("ca_month") - col("ca_same_month_n1")
    return (
        monthly_totals.select(*month_labels("month"), "ca_month")
        .withColumn("ca_same_month_n1", prev_revenue)
        .withColumn("pct_vs_n1", rounded_ratio(change * 100, "ca_same_month_n1"))
        .orderBy("year", "month_number")
    )


def build_kpi_summary(
    fact: DataFrame, as_of: date, by_product: DataFrame | None = None
) -> DataFrame:
    """Summarize all-time KPIs in one row. Current-month revenue has no end date, so it includes future-dated orders.

    Order totals have no product IDs. When using them, pass `by_product` with one row per product with a valid line.
    """
    n_products = (
        count_distinct("product_id")
        if by_product is None
        else by_product.groupBy().count().scalar()
    )
    totals = to_additive_sales(fact).agg(
        sum_revenue().alias("total_revenue"),
        sum_revenue(where=col("date_id") >= as_of.replace(day=1)).alias(
            "revenue_current_month"
        ),
        count_distinct("invoice_no").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
        n_products.alias("distinct_products"),
    )
    return totals.select(
        "total_revenue",
        "revenue_current_month",
        "total_orders",
        "total_customers",
        rounded_ratio("total_revenue", "total_orders").alias("avg_basket"),
        "distinct_products",
        rounded_ratio("total_revenue", "total_customers").alias(
            "avg_revenue_per_customer"
        ),
    )


def build_reconciliation(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile report totals by listing the monthly amounts that some reports include and others exclude."""
    known_products = products.select("product_id", lit(True).alias("listed"))
    subtotals = (
        with_line_amount(fact)
        .join(known_products, "product_id", "left")
        .groupBy(
            truncate_to_month("date_id").alias("month"),
            (~col("is_cancelled")).alias("valid"),
            isnull("customer_id").alias("guest"),
            (col("quantity") > 0).alias("sold"),
            isnotnull("listed").alias("known"),
        )
        .agg(line_total().alias("amount"))
    )
    is_valid, is_guest, is_sold, is_known = (
        col(name) for name in ("valid", "guest", "sold", "known")
    )
    conditions = {
        "net_revenue": lit(True),
        "cancelled_amount": ~is_valid,
        "revenue": is_valid,
        "customer_revenue": is_valid & ~is_guest,
        "guest_revenue": is_valid & is_guest,
        "ranked_revenue": is_valid & is_sold & is_known,
        "unknown_product_revenue": is_valid & is_sold & ~is_known,
        "negative_quantity_amount": is_valid & ~is_sold,
    }
    sums = (
        zero_if_null(total(when(condition, col("amount")))).alias(name)
        for name, condition in conditions.items()
    )
    return subtotals.groupBy("month").agg(*sums)


def build_revenue_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year change into new product, lost product, volume and price effects."""
    monthly_sales = (
        filter_purchases(fact)
        .groupBy("product_id", truncate_to_month("date_id").alias("sold_in"))
        .agg(F.sum("quantity").alias("units"), line_total().alias("amount"))
    )
    # Emit each product-month twice: as the baseline for the same month next year, and as the current period.
    report_months = array(add_months("sold_in", 12), col("sold_in"))
    is_baseline = col("role") == 0
    is_current = col("role") == 1
    comparison = (
        monthly_sales.select("*", posexplode(report_months).alias("role", "month"))
        .groupBy("product_id", "month")
        .agg(
            F.max(when(is_baseline, col("units"))).alias("q0"),
            F.max(when(is_baseline, col("amount"))).alias("r0"),
            F.max(when(is_current, col("units"))).alias("q1"),
            F.max(when(is_current, col("amount"))).alias("r1"),
        )
    )
    q0, r0, q1, r1 = (col(name) for name in ("q0", "r0", "q1", "r1"))
    effects = {
        "new_effect": when(r0.isNull(), r1),
        "lost_effect": when(r1.isNull(), -r0),
        "volume_effect": col("volume"),
        "price_effect": r1 - r0 - col("volume"),
    }
    return (
        comparison.withColumn("volume", rounded_ratio((q1 - q0) * r0, q0, AMOUNT))
        .groupBy("month")
        .agg(
            total(r1).alias("revenue"),
            total(r0).alias("revenue_prev_year"),
            *(
                zero_if_null(total(effect)).alias(name)
                for name, effect in effects.items()
            ),
        )
        .dropna(subset=["revenue", "revenue_prev_year"])
    )


def detect_anomalies(
    fact: DataFrame, products: DataFrame, weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Find days when a category's revenue is more than `factor` times above or below its baseline.

    The baseline is the median revenue on the same weekday over the preceding `weeks` weeks.
    """
    sales = with_category(valid_sales(fact), products)
    daily_totals = materialize(
        sales.groupBy("date_id", "category").agg(line_total().alias("revenue"))
    )
    lookback_window = (
        Window.partitionBy("category", weekday("date_id"))
        .orderBy("date_id")
        .rowsBetween(-weeks, -1)
    )
    revenue = col("revenue")
    history = col("usual")
    baseline = col("baseline")
    return (
        fill_missing_periods(daily_totals, "date_id", "day", by=["category"])
        .withColumn("revenue", zero_if_null("revenue"))
        .withColumn("usual", sort_array(collect_list("revenue").over(lookback_window)))
        .filter(size(history) == weeks)
        .withColumn(
            "baseline",
            ((get(history, (weeks - 1) // 2) + get(history, weeks // 2)) / 2).cast(
                "decimal(25,5)"
            ),
        )
        .withColumn(
            "direction",
            when(revenue > baseline * factor, "high").when(
                revenue * factor < baseline, "low"
            ),
        )
        .filter((baseline > 0) & col("direction").isNotNull())
        .select("date_id", "category", "revenue", "baseline", "direction")
    )
