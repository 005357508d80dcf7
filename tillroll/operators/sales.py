"""Filters and derived columns on the sales fact table, shared by reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions.money import line_amount


def with_line_amount(fact: DataFrame) -> DataFrame:
    """Add `amount` to every line, including cancellations."""
    return fact.withColumn("amount", line_amount())


def valid_sales(fact: DataFrame) -> DataFrame:
    """Return the non-cancelled lines with their `amount`."""
    return with_line_amount(fact).filter(~col("is_cancelled"))


def filter_customer_sales(fact: DataFrame) -> DataFrame:
    """Return valid sales excluding guests, whose null customer id would otherwise form one large group."""
    return valid_sales(fact).filter(col("customer_id").isNotNull())


def filter_purchases(fact: DataFrame) -> DataFrame:
    """Return valid sales with a positive quantity."""
    return valid_sales(fact).filter(col("quantity") > 0)


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category`, which is null for products missing from the dimension."""
    return lines.join(products.select("product_id", "category"), "product_id", "left")
