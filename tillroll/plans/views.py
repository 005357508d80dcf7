"""Define the eight standard reports and publish them as views for SQL users and dashboard tools."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc, lit

from tillroll.functions.money import total
from tillroll.operators.orders import order_totals
from tillroll.operators.tasks import limit_task_size
from tillroll.reports import cohorts, customers, products, revenue, rfm
from tillroll.schemas import AMOUNT
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.star import Star

PRODUCT_EXPORT_LIMIT = 50


@dataclass(frozen=True)
class Basis:
    """Shared inputs for all eight reports: order-level and product-level aggregates, plus the dimensions."""

    orders: DataFrame
    by_product: DataFrame
    products: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, star: Star) -> "Basis":
        """Materialize the aggregates in two scans of the fact table, so the reports do not rescan it."""
        steps = (
            partial(materialize, aggregate(star.fact))
            for aggregate in (order_totals, products.product_totals)
        )
        with limit_task_size(star.fact):
            return cls(
                *run_concurrently(star.fact.sparkSession, steps),
                star.products,
                star.customers
            )

    @classmethod
    def for_export(cls, star: Star) -> "Basis":
        """Build inputs for `Report.for_export` only. A third fact table scan avoids shuffling nearly all its rows."""
        steps = (
            lambda: materialize(order_totals(star.fact)),
            lambda: materialize(
                products.compute_top_k_totals(
                    star.fact, star.products, PRODUCT_EXPORT_LIMIT
                )
            ),
        )
        return cls(
            *run_concurrently(star.fact.sparkSession, steps),
            star.products,
            star.customers
        )


@dataclass(frozen=True)
class Report:
    """A report definition: view and export names, control total column, and sort keys (`-` prefix for descending)."""

    view: str
    export: str
    build: Callable[[Basis, date], DataFrame]
    control: str
    order: tuple[str, ...] = ()
    export_rows: int | None = None
    build_leading: Callable[[Basis, int], DataFrame] | None = None

    def for_export(self, basis: Basis, as_of: date) -> DataFrame:
        """Return the sorted rows to export, using `build_leading` as a top-N fast path when it is set."""
        df = (
            self.build_leading(basis, self.export_rows)
            if self.build_leading
            else self.build(basis, as_of)
        )
        return self.in_order(df, self.export_rows)

    def in_order(self, df: DataFrame, limit: int | None = None) -> DataFrame:
        """Sort `df` by the report's sort keys, optionally keeping only the first `limit` rows."""
        if self.order:
            df = df.orderBy(
                *(
                    desc(key[1:]) if key.startswith("-") else asc(key)
                    for key in self.order
                )
            )
        return df if limit is None else df.limit(limit)

    def control_figures(self) -> list[Column]:
        return [
            count("*").alias("n_rows"),
            total(col(self.control).cast(AMOUNT)).alias("control_total"),
        ]


REPORTS = (
    Report(
        view="v_kpis_summary",
        export="kpis_summary",
        build=lambda basis, as_of: revenue.build_kpi_summary(
            basis.orders, as_of, basis.by_product
        ),
        control="total_revenue",
    ),
    Report(
        view="v_ca_monthly",
        export="ca_monthly",
        build=lambda basis, _: revenue.compute_monthly_revenue(basis.orders),
        control="ca_month",
        order=("year", "month_number"),
    ),
    Report(
        view="v_ca_daily",
        export="ca_daily",
        build=lambda basis, _: revenue.compute_daily_revenue(basis.orders),
        control="ca_day",
        order=("-date_id",),
        export_rows=365,
    ),
    Report(
        view="v_top_products",
        export="top_products",
        build=lambda basis, _: products.rank_totals(basis.by_product, basis.products),
        control="revenue",
        order=("-revenue", "stock_code"),
        export_rows=PRODUCT_EXPORT_LIMIT,
        build_leading=lambda basis, n: products.rank_totals(
            basis.by_product, basis.products, n
        ),
    ),
    Report(
        view="v_rfm_current",
        export="rfm_current",
        build=lambda basis, as_of: rfm.compute_current_segments(
            basis.orders, basis.customers, as_of
        ),
        control="monetary",
        order=("customer_code",),
    ),
    Report(
        view="v_cohort_retention",
        export="cohort_retention",
        build=lambda basis, _: cohorts.compute_retention(basis.orders),
        control="active_customers",
        order=("cohort_month", "activity_month"),
    ),
    Report(
        view="v_ltv_cohort",
        export="ltv_cohort",
        build=lambda basis, _: cohorts.compute_lifetime_value(basis.orders),
        control="total_revenue",
        order=("cohort_month",),
    ),
    Report(
        view="v_customer_type_monthly",
        export="customer_type",
        build=lambda basis, _: customers.count_new_and_returning(basis.orders),
        control="total_customers",
        order=("year", "month_number"),
    ),
)

REPORTS_BY_VIEW = {report.view: report for report in REPORTS}


def publish_views(
    star: Star, as_of: date, views: Iterable[str] = tuple(REPORTS_BY_VIEW)
) -> None:
    """Register the reports as temp views in the Spark session of `star`, replacing any existing versions.

    The views are materialized snapshots of the current data. Republish them after each load.
    """
    basis = Basis.of(star)

    def publish_view(view: str) -> None:
        report = REPORTS_BY_VIEW[view]
        report.in_order(
            materialize(report.build(basis, as_of))
        ).createOrReplaceTempView(view)

    with limit_task_size(star.fact):
        run_concurrently(
            star.fact.sparkSession, [partial(publish_view, view) for view in views]
        )


def verify_views(read_view: Callable[[str], DataFrame]) -> DataFrame:
    """Return each report's row count and control total. Pass `spark.table` as `read_view` to check published views."""

    def compute_control_totals(report: Report) -> DataFrame:
        return read_view(report.view).agg(
            lit(report.view).alias("view_name"), *report.control_figures()
        )

    return reduce(DataFrame.union, map(compute_control_totals, REPORTS))


def preview(spark: SparkSession, view: str, n_rows: int) -> DataFrame:
    """Return the first `n_rows` rows of a published view in the report's sort order."""
    return REPORTS_BY_VIEW[view].in_order(spark.table(view), n_rows)
