"""Dashboard measures for any calendar grain and grouping columns.

These functions take fact table rows, such as `valid_sales(fact)`. Apply date filters to the output, not the input,
because period-over-period comparisons need the earlier history.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import (
    GRAINS,
    MONTHS_PER_GRAIN,
    truncate_to_month,
    period_start,
)
from tillroll.functions.money import growth, ratio
from tillroll.operators.levels import aggregate_by_grain, aggregate_by_level
from tillroll.operators.tasks import materialize_bounded
from tillroll.operators.timeline import fill_missing_periods, look_up
from tillroll.reports.customers import ACTIVE_WINDOW_DAYS
from tillroll.schemas import AMOUNT

# Trend indicators: FALLING_* for negative growth, RISING_* otherwise (including zero and null).
FALLING_COLOR, FALLING_ICON = "#EF4444", "▼"
RISING_COLOR, RISING_ICON = "#22C55E", "▲"

# Maps each derived measure to (function, *input columns). Each entry must come after its dependencies.
DERIVED_MEASURES = {
    "avg_basket": (ratio, "revenue", "order_count"),
    "avg_basket_prev_month": (ratio, "revenue_prev_month", "order_count_prev_month"),
    "revenue_per_customer": (ratio, "revenue", "unique_customers"),
    # The dashboard compares period-to-date revenue with a full prior period...
    "growth_mom": (growth, "revenue_mtd", "revenue_prev_month"),
    "growth_yoy": (growth, "revenue_ytd", "revenue_prev_year"),
    # ...whereas these two compare like-for-like date ranges.
    "growth_mom_aligned": (growth, "revenue_mtd", "revenue_prev_mtd"),
    "growth_aligned": (growth, "revenue_ytd", "revenue_prev_ytd"),
    "trend_color": (
        lambda trend: when(trend < 0, FALLING_COLOR).otherwise(RISING_COLOR),
        "growth_mom",
    ),
    "trend_icon": (
        lambda trend: when(trend < 0, FALLING_ICON).otherwise(RISING_ICON),
        "growth_mom",
    ),
}

DASHBOARD_MEASURES = (
    "revenue",
    "revenue_prev_month",
    "growth_mom",
    "revenue_ytd",
    "revenue_prev_year",
    "growth_yoy",
    "order_count",
    "avg_basket",
    "avg_basket_prev_month",
    "unique_customers",
    "revenue_per_customer",
    "products_sold",
    "trend_color",
    "trend_icon",
)

_PERIOD_COLUMN = "period_start"


def get_distinct_count_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map each distinct-count measure in `names` to the column expression it counts."""
    count_columns = {
        "order_count": col("invoice_no"),
        "unique_customers": col("customer_id"),
        "products_sold": when(col("quantity") > 0, col("product_id")),
    }
    return {name: count_columns[name] for name in names if name in count_columns}


def with_derived_measures(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Add the derived measures listed in `measures`, along with any derived measures they depend on."""
    required_measures = _resolve_measure_dependencies(measures)
    for name, (function, *inputs) in DERIVED_MEASURES.items():
        if name in required_measures:
            df = df.withColumn(name, function(*map(col, inputs)))
    return df


def _resolve_measure_dependencies(measures: Iterable[str]) -> set[str]:
    required_measures = set(measures)
    for name, (_, *inputs) in reversed(DERIVED_MEASURES.items()):
        if name in required_measures:
            required_measures.update(inputs)
    return required_measures


def compute_period_measures(
    sales: DataFrame,
    measures: Sequence[str],
    grain: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `measures` for each `by` group and calendar period, including periods without sales.

    Supports `revenue`, the distinct counts, `DERIVED_MEASURES` and the following time-based measures:

    - `revenue_mtd`, `revenue_ytd`: month-to-date and year-to-date revenue as of the period's last day.
    - `revenue_prev_mtd`, `revenue_prev_ytd`: the same date ranges one month or one year earlier.
    - `revenue_prev_month`, `order_count_prev_month`: the full month before the one in which the period starts.
    - `revenue_prev_year`: the same period one year earlier, with 29 February mapped to 28 February.
    """
    required_measures = _resolve_measure_dependencies(measures)
    count_columns = get_distinct_count_columns(
        sorted(name.removesuffix("_prev_month") for name in required_measures)
    )
    needs_monthly_totals = any(
        name.endswith("_prev_month") or (name.endswith("_mtd") and grain != "day")
        for name in required_measures
    )
    grains = sorted({grain, "month"}) if needs_monthly_totals else [grain]
    totals = materialize_bounded(aggregate_by_grain(sales, grains, count_columns, by))
    period_totals, monthly_totals = (
        totals.filter(col("grain") == target_grain).drop("grain")
        for target_grain in (grain, "month")
    )

    series = fill_missing_periods(period_totals, _PERIOD_COLUMN, grain, by).fillna(
        0, list(count_columns)
    )
    series = series.withColumn("revenue_ytd", _sum_revenue_to_date("year", by))
    if grain in ("day", "month"):
        series = series.withColumn(
            "revenue_mtd",
            _sum_revenue_to_date("month", by) if grain == "day" else col("revenue"),
        )
    for source, lookup_period, column_mapping in _build_comparison_lookups(
        series, period_totals, monthly_totals, grain
    ):
        if lookup_columns := {
            name: column
            for name, column in column_mapping.items()
            if name in required_measures
        }:
            series = look_up(
                series, source, _PERIOD_COLUMN, by, lookup_period, **lookup_columns
            )
    return with_derived_measures(series, measures).select(
        _PERIOD_COLUMN, *by, *measures
    )


def _build_comparison_lookups(
    series: DataFrame, period_totals: DataFrame, monthly_totals: DataFrame, grain: str
) -> list[tuple[DataFrame, Column, dict[str, str]]]:
    """Return a (source DataFrame, lookup period, measure-to-source-column mapping) tuple for each comparison."""
    prev_month = add_months(_PERIOD_COLUMN, -1)
    prev_year = add_months(_PERIOD_COLUMN, -12)
    comparisons = [
        (
            monthly_totals,
            truncate_to_month(prev_month),
            {"revenue_prev_month": "revenue", "order_count_prev_month": "order_count"},
        ),
        (period_totals, prev_year, {"revenue_prev_year": "revenue"}),
        (series, prev_year, {"revenue_prev_ytd": "revenue_ytd"}),
    ]
    if "revenue_mtd" in series.columns:
        return [*comparisons, (series, prev_month, {"revenue_prev_mtd": "revenue_mtd"})]
    period_end_month = add_months(_PERIOD_COLUMN, MONTHS_PER_GRAIN[grain] - 1)
    return [
        *comparisons,
        (monthly_totals, period_end_month, {"revenue_mtd": "revenue"}),
        (
            monthly_totals,
            add_months(period_end_month, -1),
            {"revenue_prev_mtd": "revenue"},
        ),
    ]


def _sum_revenue_to_date(grain: str, by: Sequence[str]) -> Column:
    return (
        F.sum("revenue")
        .over(
            Window.partitionBy(*by, period_start(_PERIOD_COLUMN, grain)).orderBy(
                _PERIOD_COLUMN
            )
        )
        .cast(AMOUNT)
    )


def build_drill_down(
    sales: DataFrame, by: Sequence[str] = (), grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate revenue and exact distinct counts per group at each grain. Periods without sales are omitted."""
    totals = aggregate_by_grain(
        sales,
        grains,
        get_distinct_count_columns(
            ["order_count", "unique_customers", "products_sold"]
        ),
        by,
    )
    return with_derived_measures(materialize_bounded(totals), ["revenue_per_customer"])


def build_cube(sales: DataFrame, **dimensions: str) -> DataFrame:
    """Build a cube of the headline measures over `dimensions`, including all subtotals.

    Each keyword maps a subtotal flag to the dimension it marks as rolled up, as in `all_countries="country"`.
    """
    columns = list(dimensions.values())

    def roll_up(rollup_mask: Sequence[bool], group_key: Column) -> Column:
        flags = (
            lit(is_rolled_up).alias(flag)
            for flag, is_rolled_up in zip(dimensions, rollup_mask)
        )
        values = (
            when(lit(not is_rolled_up), group_key[name]).alias(name)
            for name, is_rolled_up in zip(columns, rollup_mask)
        )
        return struct(*flags, *values)

    levels = [
        partial(roll_up, rollup_mask)
        for rollup_mask in product((False, True), repeat=len(columns))
    ]
    totals = aggregate_by_level(
        sales,
        struct(*columns),
        levels,
        get_distinct_count_columns(["order_count", "unique_customers"]),
    )
    return with_derived_measures(materialize_bounded(totals), ["avg_basket"])


def is_recent(as_of: date, lookback_days: int = ACTIVE_WINDOW_DAYS) -> Column:
    """Check whether `date_id` is at most `lookback_days` before `as_of`. Dates after `as_of` also match."""
    return col("date_id") >= as_of - timedelta(days=lookback_days)


def active_customers(
    sales: DataFrame,
    as_of: date,
    by: Sequence[str] = (),
    lookback_days: int = ACTIVE_WINDOW_DAYS,
) -> DataFrame:
    """Count recently active customers per `by` group, with a grand total row flagged by `is_total`.

    `active_customers` counts all guests as a single additional customer; `known_customers` excludes them.
    """
    in_window = is_recent(as_of, lookback_days)
    active_customer_id = when(in_window, col("customer_id"))
    is_active_guest = in_window & isnull("customer_id")
    flagged_sales = sales.withColumns(
        {"known": active_customer_id, "guest": is_active_guest}
    )
    aggregations = [
        (count_distinct("known") + least(count_if("guest"), lit(1))).alias(
            "active_customers"
        ),
        count_distinct("known").alias("known_customers"),
    ]
    # Finding every group requires a full history scan, but the grand total only needs the lookback window.
    counts = (
        flagged_sales.filter(in_window)
        .agg(*aggregations)
        .withColumn("is_total", lit(True))
    )
    if by:
        group_counts = (
            flagged_sales.groupBy(*by)
            .agg(*aggregations)
            .withColumn("is_total", lit(False))
        )
        counts = counts.unionByName(group_counts, allowMissingColumns=True)
    return counts.select("is_total", *by, "active_customers", "known_customers")


def compute_valid_line_share(
    lines: DataFrame, grain: str = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the share of non-cancelled lines per period and group. Expects all lines, including cancellations."""
    counts = lines.groupBy(
        period_start("date_id", grain).alias(_PERIOD_COLUMN), *by
    ).agg(count("*").alias("n_lines"), count_if(~col("is_cancelled")).alias("n_valid"))
    return counts.withColumn("valid_share", ratio("n_valid", "n_lines"))
