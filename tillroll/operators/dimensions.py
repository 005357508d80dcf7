"""Build the product and customer dimensions and the sales fact table from cleaned lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillroll.functions.segments import NOT_SCORED
from tillroll.operators.joins import join_customers
from tillroll.operators.ordering import with_position
from tillroll.operators.quantiles import compute_exact_median
from tillroll.sources.scratch import materialize


def get_first_row_per_key(
    lines: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the lowest `row_id` per key, that row's `columns` (including nulls), and the aggregates in `aggs`."""
    return (
        lines.groupBy(*keys)
        .agg(
            F.min(struct("row_id", *columns)).alias("_first"),
            *(expr.alias(name) for name, expr in aggs.items())
        )
        .select(*keys, "_first.*", *aggs)
    )


def with_surrogate_key(df: DataFrame, key_column: str, after: int = 0) -> DataFrame:
    """Replace `row_id` with a consecutive surrogate key in `row_id` order, starting at `after` + 1."""
    numbered = with_position(df, ["row_id"])
    return numbered.select(
        (col("position") + after).alias(key_column), *df.columns
    ).drop("row_id")


def compute_median_prices(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the median `unit_price` across each stock code's lines, regardless of quantity."""
    return compute_exact_median(
        lines, "stock_code", "unit_price", weight
    ).withColumnRenamed("median", "unit_price")


def extract_products(lines: DataFrame) -> DataFrame:
    """Return each stock code with its median price and the `row_id`, description and category of its first line."""
    attributes = ["description", "category"]
    variants = lines.groupBy("stock_code", "unit_price", *attributes)
    variants = materialize(
        variants.agg(F.min("row_id").alias("row_id"), count("*").alias("n_lines"))
    )
    return (
        get_first_row_per_key(variants, ["stock_code"], attributes)
        .join(compute_median_prices(variants, weight="n_lines"), "stock_code")
        .withColumn("is_active", lit(True))
    )


def extract_customers(lines: DataFrame) -> DataFrame:
    """Return each non-guest customer with the `row_id` and country of their first line.

    `first_order_date` is the customer's earliest invoice date, including cancellations.
    """
    identified = lines.filter(col("customer_id").isNotNull()).withColumnRenamed(
        "customer_id", "customer_code"
    )
    # Taking the minimum of a struct forces a sort, so pre-aggregate to one row per customer and country.
    variants = identified.groupBy("customer_code", "country").agg(
        F.min("row_id").alias("row_id"), F.min("invoice_date").alias("invoice_date")
    )
    first_order_date = F.min("invoice_date").cast("date")
    customers = get_first_row_per_key(
        variants, ["customer_code"], ["country"], first_order_date=first_order_date
    )
    return customers.withColumns({"segment": lit(NOT_SCORED), "is_active": lit(True)})


def build_products(lines: DataFrame) -> DataFrame:
    """Build the product dimension with surrogate keys 1 to n in order of first appearance."""
    return with_surrogate_key(extract_products(lines), "product_id")


def build_customers(lines: DataFrame) -> DataFrame:
    """Build the customer dimension with surrogate keys 1 to n in order of first appearance."""
    return with_surrogate_key(extract_customers(lines), "customer_key")


def with_customer_key(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up `customer_key`, which is null for guests and unknown customers."""
    return join_customers(
        lines.drop("customer_key"), customers.select("customer_code", "customer_key")
    )


def with_date_id(lines: DataFrame) -> DataFrame:
    """Add `date_id`, the date part of `invoice_date`."""
    return lines.withColumn("date_id", col("invoice_date").cast("date"))


def with_dimension_keys(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add `date_id`, `product_id` and `customer_key` to every line, with null where a dimension has no match."""
    return (
        with_date_id(lines)
        .drop("product_id")
        .join(products.select("stock_code", "product_id"), "stock_code", "left")
        .transform(with_customer_key, customers)
    )


def build_fact(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one sales fact row per line with a known product, including guest lines. `row_id` becomes `sale_id`."""
    keyed_lines = with_dimension_keys(lines, products, customers)
    return keyed_lines.filter(col("product_id").isNotNull()).withColumnRenamed(
        "row_id", "sale_id"
    )
