"""Compare approximate queries with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import create_duckdb_from_dir, collect_tuples
from tillroll.queries import estimates
from tillroll.queries.catalog import render_equivalent_sql

SALES_SQL = f"({render_equivalent_sql('category_sales')})"


@pytest.fixture(scope="module", params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(input_dir, sql):
    return create_duckdb_from_dir(input_dir).sql(sql).fetchall()


def assert_close_counts(estimated, exact, key_length):
    estimated, exact = (
        {row[:key_length]: row[key_length:] for row in rows}
        for rows in (collect_tuples(estimated), exact)
    )
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimate - count), count)
        for key in exact
        for estimate, count in zip(estimated[key], exact[key])
    ]
    assert all(error <= 0.15 * count + 3 for error, count in errors)
    assert sum(error <= 0.05 * count + 2 for error, count in errors) >= 0.99 * len(
        errors
    )


def test_distinct_counts_from_daily_sketches(spark, folder):
    sql = f"""
        SELECT grain, date_trunc(nullif(grain, 'all'), date_id)::DATE, country,
               count(DISTINCT customer_id), count(DISTINCT invoice_no)
        FROM {SALES_SQL}, unnest(['month', 'year', 'all']) grains(grain) GROUP BY ALL
    """
    assert_close_counts(
        estimates.approx_distinct_rollup(spark, folder),
        run_reference_query(folder, sql),
        3,
    )


def test_rolling_active_customers(spread, folder):
    sql = f"""
        WITH visits AS (SELECT DISTINCT category, customer_id, date_id FROM {SALES_SQL} WHERE customer_id IS NOT NULL)
        SELECT date_id + later::INT AS day, category, count(DISTINCT customer_id) FROM visits, range(91) days(later)
        WHERE day <= (SELECT max(date_id) FROM visits) GROUP BY ALL
    """
    assert_close_counts(
        estimates.approx_active_customers(spread, folder),
        run_reference_query(folder, sql),
        2,
    )


def test_rfm_scores_are_monotonic_and_approximate_quintiles(spark, folder):
    rfm_rows = collect_tuples(estimates.approx_rfm_scores(spark, folder))
    assert {row[:4] for row in rfm_rows} == {
        row[:4]
        for row in run_reference_query(folder, render_equivalent_sql("rfm_scores"))
    }
    assert {row[4:] for row in rfm_rows} <= set(
        run_reference_query(folder, render_equivalent_sql("segment_grid"))
    )
    for col_index in (1, 2, 3):
        ranked = sorted(
            (
                float("-inf") if row[col_index] is None else float(row[col_index]),
                row[col_index + 3],
            )
            for row in rfm_rows
        )
        values = [value for value, _ in ranked]
        bins = [6 - score if col_index == 1 else score for _, score in ranked]
        assert bins == sorted(bins) and len(set(ranked)) == len(set(values))
        for quintile in range(1, 5):
            cumulative_count = bisect_right(bins, quintile)
            assert cumulative_count >= (0.2 * quintile - 0.01) * len(bins) - 1
            assert (
                bisect_left(values, values[cumulative_count - 1])
                <= (0.2 * quintile + 0.01) * len(bins) + 1
            )


def test_order_value_quantiles(spark, folder):
    sql = f"""
        SELECT month, country, list(value ORDER BY value)
        FROM (SELECT date_trunc('month', date_id)::DATE AS month, country, invoice_no, sum(amount) AS value
              FROM {SALES_SQL} WHERE quantity IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    """
    order_values = {
        (month, country): values
        for month, country, values in run_reference_query(folder, sql)
    }
    for month, country, n_orders, *quantiles in collect_tuples(
        estimates.approx_basket_quantiles(spark, folder)
    ):
        values = order_values.pop((month, country))
        assert n_orders == len(values) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(values, value) <= (q + 0.005) * n_orders + 1
                and bisect_right(values, value) >= (q - 0.005) * n_orders - 1
            )
    assert not order_values


def test_best_sellers(spark, folder):
    sql = f"""
        SELECT year(date_id), product_id, count(*), sum(count(*)) OVER (PARTITION BY year(date_id))
        FROM {SALES_SQL} WHERE quantity > 0 GROUP BY 1, 2
    """
    best_sellers = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_best_sellers(spark, folder))
    }
    for year, product_id, exact_count, year_total in run_reference_query(folder, sql):
        if (year, product_id) in best_sellers:
            estimate, reported_total = best_sellers.pop((year, product_id))
            assert (
                reported_total == year_total
                and exact_count >= 0.001 * year_total >= abs(estimate - exact_count)
            )
        else:
            assert exact_count < 0.002 * year_total
    assert not best_sellers
