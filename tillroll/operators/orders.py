"""Additive sales measures that can be pre-aggregated per order and shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tillroll.functions.money import amount_parts, sum_amount_parts

_ADDITIVE_COLUMNS = ("units", "fractions", "n_lines", "priced_lines")


def to_additive_sales(sales: DataFrame) -> DataFrame:
    """Return the non-cancelled fact lines with additive measures.

    Input that already has these measures, such as the result of `order_totals`, is returned unchanged.
    """
    if set(_ADDITIVE_COLUMNS) <= set(sales.columns):
        return sales
    measures = *amount_parts(), lit(1), isnotnull("quantity").cast("int")
    return sales.filter(~col("is_cancelled")).withColumns(
        dict(zip(_ADDITIVE_COLUMNS, measures))
    )


def to_additive_customer_sales(sales: DataFrame) -> DataFrame:
    """Return additive sales excluding guests, whose null customer id would otherwise form one large group."""
    return to_additive_sales(sales).filter(col("customer_id").isNotNull())


def order_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer, invoice and day.

    The result can replace the fact table in reports that start from `to_additive_sales`.
    """
    by_order = to_additive_sales(sales).groupBy("customer_id", "invoice_no", "date_id")
    return by_order.agg(*(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS))


def sum_revenue(where: Column | None = None) -> Column:
    """Sum the revenue of rows from `to_additive_sales`, optionally filtered by `where`."""
    return sum_amount_parts(col("units"), col("fractions"), where)
