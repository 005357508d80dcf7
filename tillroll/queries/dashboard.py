"""Queries for dashboard visuals, and for individual measures with configurable time grain and grouping columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.calendar import (
    generate_date_range,
    generate_covering_date_range,
    build_calendar_rows,
    extend_calendar,
)
from tillroll.operators.sales import with_line_amount, valid_sales, with_category
from tillroll.queries.common import AS_OF
from tillroll.reports import measures, rfm
from tillroll.reports.selections import (
    Selection,
    saved_selection_measures,
    compute_selection_measures,
)
from tillroll.sources.tables import read_fact, read_products, read_star, read_table

SliceColumns = Sequence[str]

# Predefined filter selections offered as dashboard bookmarks.
BOOKMARKS = (
    Selection("everything"),
    Selection("weekends abroad", days="is_weekend", countries="country <> 'France'"),
    Selection(
        "gifts in the fourth quarter",
        days="quarter = 4",
        products="category IN ('Gifts', 'Seasonal')",
    ),
    Selection(
        "open accounts on spring Mondays",
        days="day_of_week = 1 AND quarter = 2",
        customers="is_active",
    ),
)

_PERIOD_COLUMNS = {
    "day": "date_id",
    "month": "month",
    "quarter": "quarter_start",
    "year": "year_start",
}


def _read_sales(spark: SparkSession, data_dir: str, by: SliceColumns) -> DataFrame:
    sales = valid_sales(read_fact(spark, data_dir))
    return (
        with_category(sales, read_products(spark, data_dir))
        if "category" in by
        else sales
    )


def _build_time_series(
    spark: SparkSession,
    data_dir: str,
    measure_names: Sequence[str],
    grain: str,
    by: SliceColumns,
) -> DataFrame:
    series = measures.compute_period_measures(
        _read_sales(spark, data_dir, by), measure_names, grain, by
    )
    return series.withColumnRenamed("period_start", _PERIOD_COLUMNS[grain])


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all monthly revenue, order, customer and product measures with prior-period comparisons."""
    return _build_time_series(spark, data_dir, measures.DASHBOARD_MEASURES, "month", [])


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily month-to-date and year-to-date revenue by country, with prior-month and prior-year comparisons."""
    measure_names = [
        "revenue",
        "revenue_mtd",
        "revenue_ytd",
        "revenue_prev_month",
        "revenue_prev_year",
        "growth_mom",
    ]
    return _build_time_series(spark, data_dir, measure_names, "day", ["country"])


def growth_mom_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth by category, with the trend color and icon."""
    measure_names = [
        "revenue",
        "revenue_prev_month",
        "growth_mom",
        "trend_color",
        "trend_icon",
    ]
    return _build_time_series(spark, data_dir, measure_names, "month", ["category"])


def growth_yoy_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly year-over-year growth by country, using both the dashboard definition and aligned periods."""
    measure_names = [
        "revenue",
        "revenue_ytd",
        "revenue_prev_year",
        "revenue_prev_ytd",
        "growth_yoy",
        "growth_aligned",
    ]
    return _build_time_series(spark, data_dir, measure_names, "quarter", ["country"])


def basket_vs_prev_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count and average order value by category, alongside the full previous month's average."""
    return _build_time_series(
        spark,
        data_dir,
        ["order_count", "avg_basket", "avg_basket_prev_month"],
        "day",
        ["category"],
    )


def net_revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of cancellations by country, with month-over-month growth."""
    lines = with_line_amount(read_fact(spark, data_dir))
    series = measures.compute_period_measures(
        lines, ["revenue", "revenue_prev_month", "growth_mom"], "month", ["country"]
    )
    return series.toDF(
        "month", "country", "net_revenue", "net_revenue_prev_month", "growth_mom"
    )


def valid_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of non-cancelled lines per month and category."""
    lines = with_category(read_fact(spark, data_dir), read_products(spark, data_dir))
    return measures.compute_valid_line_share(
        lines, "month", ["category"]
    ).withColumnRenamed("period_start", "month")


def measures_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order, customer and product measures by country at day, month, quarter and year grain."""
    return measures.build_drill_down(
        valid_sales(read_fact(spark, data_dir)), by=["country"]
    )


def active_customers_90d(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customers active in the last 90 days, per country and overall."""
    return measures.active_customers(
        valid_sales(read_fact(spark, data_dir)), as_of, by=["country"]
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over year, country and category."""
    sales = _read_sales(spark, data_dir, ["category"]).selectExpr(
        "*", "year(date_id) AS year"
    )
    return measures.build_cube(
        sales, all_years="year", all_countries="country", all_categories="category"
    )


def measures_for_any_selection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute all measures for each user-saved selection of dates, products, customers and countries."""
    star = read_star(spark, data_dir)
    selections_df = read_table(spark, data_dir, "saved_selections")
    return saved_selection_measures(
        selections_df,
        star,
        _build_calendar(spark, data_dir),
        rfm.scores(star.fact, as_of),
        as_of,
    )


def measures_for_bookmarks(
    spark: SparkSession,
    data_dir: str,
    selections: Sequence[Selection] = BOOKMARKS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute all measures for selections defined by SQL predicates, defaulting to the dashboard bookmarks."""
    star = read_star(spark, data_dir)
    return compute_selection_measures(
        star,
        _build_calendar(spark, data_dir),
        rfm.scores(star.fact, as_of),
        selections,
        as_of,
    )


def _build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from manual entries, the default setup date range and all years with sales."""
    dates = generate_date_range(spark).union(
        generate_covering_date_range(read_fact(spark, data_dir), whole_years=True)
    )
    return extend_calendar(
        build_calendar_rows(read_table(spark, data_dir, "calendar_entries")), dates
    )


def revenue_total(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Compute revenue, excluding cancellations."""
    return _build_time_series(spark, data_dir, ["revenue"], grain, by)


def revenue_mtd(
    spark: SparkSession, data_dir: str, grain: str = "day", by: SliceColumns = ()
) -> DataFrame:
    """Compute month-to-date revenue."""
    return _build_time_series(spark, data_dir, ["revenue_mtd"], grain, by)


def revenue_prev_month(
    spark: SparkSession, data_dir: str, grain: str = "day", by: SliceColumns = ()
) -> DataFrame:
    """Compute revenue for the full previous month."""
    return _build_time_series(spark, data_dir, ["revenue_prev_month"], grain, by)


def growth_mom(
    spark: SparkSession, data_dir: str, grain: str = "day", by: SliceColumns = ()
) -> DataFrame:
    """Compute month-over-month growth against both the full previous month and the same days of that month."""
    return _build_time_series(
        spark, data_dir, ["growth_mom", "growth_mom_aligned"], grain, by
    )


def revenue_ytd(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Compute year-to-date revenue."""
    return _build_time_series(spark, data_dir, ["revenue_ytd"], grain, by)


def revenue_prev_year(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Compute revenue for the same period of the previous year."""
    return _build_time_series(spark, data_dir, ["revenue_prev_year"], grain, by)


def growth_yoy(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Compute growth of year-to-date revenue over the same single period (not year-to-date) of the previous year."""
    return _build_time_series(spark, data_dir, ["growth_yoy"], grain, by)


def order_count(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Count distinct invoices."""
    return _build_time_series(spark, data_dir, ["order_count"], grain, by)


def avg_basket(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Compute average order value."""
    return _build_time_series(spark, data_dir, ["avg_basket"], grain, by)


def avg_basket_prev_month(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Compute average order value for the full previous month."""
    return _build_time_series(spark, data_dir, ["avg_basket_prev_month"], grain, by)


def unique_customers(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Count distinct known customers."""
    return _build_time_series(spark, data_dir, ["unique_customers"], grain, by)


def revenue_per_customer(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Divide total revenue, including guest orders, by the number of known customers."""
    return _build_time_series(spark, data_dir, ["revenue_per_customer"], grain, by)


def products_sold(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Count distinct products with at least one unit sold."""
    return _build_time_series(spark, data_dir, ["products_sold"], grain, by)


def trend_indicators(
    spark: SparkSession, data_dir: str, grain: str = "month", by: SliceColumns = ()
) -> DataFrame:
    """Return the trend color and icon for month-over-month growth."""
    return _build_time_series(spark, data_dir, ["trend_color", "trend_icon"], grain, by)
