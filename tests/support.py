"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import INPUT_TABLES

# Maps each report view to the query that returns the same rows.
VIEW_QUERIES = {
    "v_kpis_summary": "kpi_summary",
    "v_ca_monthly": "revenue_monthly_yoy",
    "v_ca_daily": "revenue_daily",
    "v_top_products": "product_ranking",
    "v_rfm_current": "rfm_current",
    "v_cohort_retention": "cohort_retention",
    "v_ltv_cohort": "cohort_ltv",
    "v_customer_type_monthly": "customer_type_monthly",
}


def create_duckdb_from_dir(data_dir):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir, **rows):
    """Write all input tables to `data_dir` as Parquet and return its path. Tables are empty unless rows are given."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_sale(
    day,
    customer="11",
    quantity=1,
    price="10",
    product=1,
    invoice=None,
    cancelled=False,
    country="France",
    **overrides,
):
    return {
        "invoice_no": invoice,
        "date_id": date.fromisoformat(day) if isinstance(day, str) else day,
        "product_id": product,
        "customer_id": customer,
        "quantity": quantity,
        "unit_price": Decimal(price),
        "is_cancelled": cancelled,
        "country": country,
        "created_at": datetime(2025, 1, 1),
    } | overrides


def assign_sale_ids(sales):
    """Return the sales with sequential IDs starting at 1, generating an invoice number for each sale without one."""
    return [
        {
            "sale_id": i,
            **row,
            "invoice_no": f"I{i}" if row["invoice_no"] is None else row["invoice_no"],
        }
        for i, row in enumerate(sales, 1)
    ]


def create_fact_df(spark, sales):
    return create_df(spark, INPUT_TABLES["fact_sales"], assign_sale_ids(sales))


def collect_tuples(rows, *columns):
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(check=None):
    """Capture the physical plan of each DataFrame written inside the block, or pass it to `check` instead if given."""
    plans = []

    def spy_writer_init(writer, rows, wrapped=DataFrameWriter.__init__):
        (check or plans.append)(get_physical_plan(rows))
        wrapped(writer, rows)

    with patch.object(DataFrameWriter, "__init__", spy_writer_init):
        yield plans


def get_join_row_counts(rows):
    """Execute the DataFrame and return the output row count of each inner join in its physical plan."""

    def collect_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        is_inner_join = (
            "Join" in node.nodeName() and node.joinType().toString() == "Inner"
        )
        row_counts = (
            [node.metrics().apply("numOutputRows").value()] if is_inner_join else []
        )
        children = node.children()
        return row_counts + [
            count
            for index in range(children.size())
            for count in collect_counts(children.apply(index))
        ]

    rows.collect()
    return collect_counts(rows._jdf.queryExecution().executedPlan())


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order. Floats are compared with a tolerance; other values must match exactly."""

    def sort_rows(rows):
        rows = (
            collect_tuples(rows)
            if isinstance(rows, DataFrame)
            else [tuple(row) for row in rows]
        )
        return sorted(
            rows,
            key=lambda row: [
                (
                    v is None,
                    0 if v is None else round(v, 6) if isinstance(v, float) else v,
                )
                for v in row
            ],
        )

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(rows, connection, sql):
    expected = connection.sql(sql)
    assert rows.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
