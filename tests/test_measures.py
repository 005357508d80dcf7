"""Test period comparison edge cases and check dashboard selections against a brute-force reference."""

from calendar import monthrange
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    create_duckdb_from_dir,
    create_fact_df,
    make_sale,
    collect_tuples,
)
from tillroll.operators.sales import valid_sales
from tillroll.queries.catalog import render_equivalent_sql
from tillroll.queries.dashboard import (
    BOOKMARKS,
    dashboard_refresh,
    measures_for_any_selection,
    measures_for_bookmarks,
)
from tillroll.reports import measures, revenue
from tillroll.reports.selections import SELECTIONS_PER_PASS, Selection
from tillroll.sources.tables import read_table


def test_yoy_comparison_skips_years_without_sales_unless_strict(spark):
    fact_df = create_fact_df(
        spark, [make_sale("2010-03-05"), make_sale("2012-03-05", quantity=3)]
    )
    assert collect_tuples(revenue.compute_monthly_revenue(fact_df), "pct_vs_n1") == [
        (None,),
        (200,),
    ]
    assert collect_tuples(
        revenue.compute_monthly_revenue(fact_df, strict_year=True), "pct_vs_n1"
    ) == [(None,), (None,)]


def test_month_measures_at_quarter_grain(spark):
    quantities = {"2023-12-31": 1, "2024-01-15": 2, "2024-02-29": 4, "2024-03-01": 8}
    sales_df = valid_sales(
        create_fact_df(
            spark, [make_sale(day, quantity=qty) for day, qty in quantities.items()]
        )
    )
    measure_names = [
        "revenue",
        "revenue_mtd",
        "revenue_prev_mtd",
        "revenue_prev_month",
        "avg_basket_prev_month",
    ]
    expected = [
        (date(2023, 10, 1), 10, 10, None, None, None),
        (date(2024, 1, 1), 140, 80, 40, 10, 10.0),
    ]
    assert_same_rows(
        measures.compute_period_measures(sales_df, measure_names, "quarter"), expected
    )


def test_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        measures.compute_period_measures(
            valid_sales(create_fact_df(spark, [])), ["revenue"], "fortnight"
        )


def test_active_customers_uses_90_day_lookback_with_no_upper_bound(spark):
    today = date(2025, 6, 18)
    purchases = [("1", -91), ("2", -90), ("3", 1), (None, 0), (None, -5)]
    sales_df = valid_sales(
        create_fact_df(
            spark,
            [
                make_sale(today + timedelta(offset), customer)
                for customer, offset in purchases
            ],
        )
    )
    assert collect_tuples(measures.active_customers(sales_df, today)) == [(True, 3, 2)]


SELECTIONS = [
    *BOOKMARKS,
    Selection("a whole February", days="year = 2025 AND month_number = 2"),
    Selection(
        "scattered days",
        days="date_id IN (DATE '2024-02-29', DATE '2025-03-20')",
        countries="country IS NULL",
    ),
    Selection(
        "named",
        products="product_id IN (1, 2)",
        customers="customer_code IN ('7001', '9')",
    ),
    Selection("holidays", days="is_holiday"),
    Selection("nothing", days="false", customers="false"),
]


def same_period_last_year(days):
    shifted_days = {
        date(
            day.year - 1,
            day.month,
            min(day.day, monthrange(day.year - 1, day.month)[1]),
        )
        for day in days
    }
    has_full_february = all(
        date(2025, 2, day_of_month) in days for day_of_month in range(1, 29)
    )
    return shifted_days | ({date(2024, 2, 29)} if has_full_february else set())


@pytest.fixture(scope="module")
def shop(awkward_dir):
    conn = create_duckdb_from_dir(awkward_dir)
    conn.sql(f"""
        CREATE TABLE calendar AS
        SELECT days.* REPLACE (if(entries.date_id IS NULL, false, entries.is_holiday) AS is_holiday)
        FROM ({render_equivalent_sql("calendar_days")}) days LEFT JOIN calendar_entries entries USING (date_id)
        WHERE year BETWEEN 2009 AND 2026 OR entries.date_id IS NOT NULL;
        CREATE TABLE sales AS {render_equivalent_sql("valid_sales")};
        CREATE TABLE scores AS SELECT customer_code AS customer_id, rfm_segment FROM ({render_equivalent_sql("rfm_scores")})
    """)
    return conn


def brute_force_measures(conn, date_filter, sales_filter, customer_filter):
    days = {
        row[0]
        for row in conn.sql("SELECT * FROM calendar")
        .filter(date_filter)
        .project("date_id")
        .fetchall()
    }
    sales = conn.table("sales").filter(sales_filter).filter(customer_filter)
    scores = conn.table("scores").filter(customer_filter)
    sale_dates = {
        day for day, in conn.sql("SELECT DISTINCT date_id FROM sales").fetchall()
    }

    def aggregate(period, agg_expr="sum(amount)"):
        selected_dates = [str(day) for day in period if day in sale_dates]
        return (
            sales.filter(f"date_id IN {selected_dates}::DATE[]")
            .aggregate(agg_expr)
            .fetchall()[0][0]
        )

    def list_dates(end, start):
        return (
            [end - timedelta(offset) for offset in range((end - start).days + 1)]
            if days
            else []
        )

    first_day = min(days, default=date(2000, 1, 1))
    last_day = max(days, default=date(2000, 1, 1))
    prev_month_end = first_day.replace(day=1) - timedelta(1)
    prev_month_days = list_dates(prev_month_end, prev_month_end.replace(day=1))
    return {
        "revenue": aggregate(days),
        "revenue_mtd": aggregate(list_dates(last_day, last_day.replace(day=1))),
        "revenue_ytd": aggregate(list_dates(last_day, date(last_day.year, 1, 1))),
        "revenue_prev_month": aggregate(prev_month_days),
        "revenue_prev_year": aggregate(same_period_last_year(days)),
        "avg_basket_prev_month": pytest.approx(
            aggregate(prev_month_days, "sum(amount) / count(DISTINCT invoice_no)")
        ),
        "order_count": aggregate(days, "count(DISTINCT invoice_no)"),
        "unique_customers": aggregate(days, "count(DISTINCT customer_id)"),
        "products_sold": aggregate(
            days, "count(DISTINCT product_id) FILTER (quantity > 0)"
        ),
        "active_customers": aggregate(
            (day for day in days if day >= date(2025, 3, 20)),
            "count(DISTINCT [customer_id])",
        ),
        "champion_count": len(scores.filter("rfm_segment = 'Champions'")),
    }


def test_selection_measures_match_brute_force(spread, awkward_dir, shop):
    def build_in_filter(key, select_clause, condition):
        return (
            f"{key} IN (SELECT {select_clause} WHERE {condition})"
            if condition
            else "true"
        )

    actual = {
        row.selection: row
        for row in measures_for_bookmarks(spread, awkward_dir, SELECTIONS).collect()
    }
    for selection in SELECTIONS:
        product_filter = build_in_filter(
            "product_id", "product_id FROM dim_product", selection.products
        )
        customer_filter = build_in_filter(
            "customer_id", "customer_code FROM dim_customer", selection.customers
        )
        sales_filter = f"{selection.countries or 'true'} AND {product_filter}"
        expected = brute_force_measures(
            shop, selection.days or "true", sales_filter, customer_filter
        )
        assert {
            name: actual[selection.name][name] for name in expected
        } == expected, selection.name


def test_saved_selection_measures_match_brute_force(spark, awkward_dir, shop):
    def build_filter(expr, values):
        predicates = (
            f"{expr} IS NULL" if value is None else f"{expr} = '{value}'"
            for value in values or ()
        )
        return f"({' OR '.join(predicates) or 'true'})"

    def build_product_lookup(column):
        return f"(SELECT {column} FROM dim_product WHERE dim_product.product_id = sales.product_id)"

    actual = {
        row.selection_id: row
        for row in measures_for_any_selection(spark, awkward_dir).collect()
    }
    selections = read_table(spark, awkward_dir, "saved_selections").collect()
    assert len(actual) == len(selections) > SELECTIONS_PER_PASS
    for selection in selections:
        date_filters = [
            f"date_id BETWEEN '{selection.date_from or date.min}' AND '{selection.date_to or date.max}'",
            build_filter("date_id", selection.days),
            build_filter(
                "is_holiday",
                () if selection.is_holiday is None else [selection.is_holiday],
            ),
        ]
        sales_filters = [
            build_filter(build_product_lookup("stock_code"), selection.stock_codes),
            build_filter(build_product_lookup("category"), selection.categories),
            build_filter("country", selection.countries),
        ]
        segment_sql = (
            "(SELECT segment FROM dim_customer WHERE customer_code = customer_id)"
        )
        customer_filters = [
            build_filter("customer_id", selection.customer_ids),
            build_filter(segment_sql, selection.segments),
        ]
        expected = brute_force_measures(
            shop, *map(" AND ".join, (date_filters, sales_filters, customer_filters))
        )
        assert {
            name: actual[selection.selection_id][name] for name in expected
        } == expected, selection


def test_month_selections_match_dashboard_and_empty_month_reports_prior_periods(
    spark, small_dir
):
    dashboard = sorted(dashboard_refresh(spark, small_dir).collect())
    months = [
        *(row.month for row in dashboard),
        (dashboard[-1].month + timedelta(31)).replace(day=1),
    ]
    selections = [
        Selection(str(month), days=f"trunc(date_id, 'month') = '{month}'")
        for month in months
    ]
    *actual, next_month = sorted(
        measures_for_bookmarks(spark, small_dir, selections).collect()
    )
    assert_same_rows(
        [row[1 : len(dashboard[0])] for row in actual], [row[1:] for row in dashboard]
    )
    assert (next_month.revenue, next_month.revenue_prev_month) == (
        None,
        dashboard[-1].revenue,
    )
    assert (next_month.revenue_ytd, next_month.revenue_prev_year) == (
        dashboard[-1].revenue_ytd,
        dashboard[-12].revenue,
    )
